"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking (Manku et al., 2007).

Fingerprints that differ in at most d bits differ in at most d blocks. Distinct fingerprints are
therefore joined on every combination of all but d blocks, and candidate pairs are verified by
Hamming distance. Oversized buckets are split the same way on their remaining bits until each has a
bounded number of salted parts. Pairs of parts are compared in separate tasks, which emit spanning
edges instead of all matching pairs. Connectivity is preserved, and neither blocking nor salting
changes the result.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapwarden.llm.batches import slice_batches
from tapwarden.llm.components import find_connected_components, compute_spanning_edges
from tapwarden.llm.documents import KEY, document_key, unique_column_name, text_or_empty
from tapwarden.session import materialize, materialize_with_metrics
from tapwarden.side_table import SideTable

_BITS = 64
_SHINGLES_PER_BATCH = 2**15
_BUCKET_KEYS = ["mask", "block_bits"]


@dataclass(frozen=True)
class SimHashSettings:
    """Words per shingle, the hash seed, and the maximum Hamming distance between near duplicates.

    A task compares two parts of about ``part_size`` fingerprints each at a time. A bucket with more
    than ``max_parts`` parts is considered oversized.
    """

    shingle_words: int = 4
    seed: int = 42
    max_distance: int = 4
    part_size: int = 1024
    max_parts: int = 64


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a long) and ``component_id`` for each input row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component, including its own.
    Text shorter than a shingle is treated as one shingle. Null, empty or blank text has fingerprint
    0 and is matched like any other. Rows with null ids are also matched; a component with only null
    ids has a null id. Sharing an id does not connect rows with different texts. Other columns are
    ignored, and empty input returns no rows.
    """
    fingerprints = materialize(compute_fingerprints(docs, settings))
    representatives = materialize(_select_representatives(fingerprints, settings))
    return fingerprints.join(representatives.hint("merge"), "fingerprint").select(
        F.col(KEY)["doc_id"].alias("doc_id"),
        "fingerprint",
        F.col("keeper.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep only the row with the smallest id in each component, preserving all columns.

    Null ids sort last, and ties are broken by text hash. Rows with the same id and text are
    deduplicated.
    """
    key = unique_column_name(docs, KEY)
    representatives = _select_representatives(
        compute_fingerprints(docs, settings), settings
    )
    keys_to_keep = representatives.where(F.col("first") == F.col("keeper")).select(
        F.col("keeper").alias(key)
    )
    deduped = docs.withColumn(key, document_key()).dropDuplicates([key])
    return deduped.join(keys_to_keep, key, "left_semi").drop(key)


def compute_fingerprints(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's key and ``fingerprint``, the bitwise majority of its XXH64 shingle hashes."""

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            fingerprints = [
                _fingerprint(text, settings) for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {KEY: batch[KEY], "fingerprint": pa.array(fingerprints, pa.int64())}
            )

    texts = docs.select(document_key(), text_or_empty().cast("binary").alias("text"))
    return texts.mapInArrow(
        fingerprint_batches, texts.select(KEY).schema.add("fingerprint", "long")
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, count: int, settings: SimHashSettings
) -> DataFrame:
    """Return ``(high, low)`` edges spanning near duplicates among ``count`` distinct fingerprints."""
    masks = F.array(
        *(F.lit(mask).cast("long") for mask in build_block_masks(count, settings))
    )
    parts = _split_buckets(assign_bounded_buckets(fingerprints, masks, settings))
    second_part = F.explode(F.sequence(F.col("part"), F.col("parts") - 1)).alias(
        "second"
    )
    first_part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("part"))).alias(
        "first"
    )
    left = parts.select(
        *_BUCKET_KEYS,
        F.col("part").alias("first"),
        second_part,
        F.col("held").alias("left"),
    )
    right = parts.select(
        *_BUCKET_KEYS,
        first_part,
        F.col("part").alias("second"),
        F.col("held").alias("right"),
    )
    part_pairs = left.join(right.hint("merge"), [*_BUCKET_KEYS, "first", "second"])
    verify = partial(_verify_candidate_pairs, max_distance=settings.max_distance)
    return part_pairs.select("left", "right").mapInArrow(verify, "high long, low long")


def build_block_masks(count: int, settings: SimHashSettings) -> list[int]:
    """Return signed bitmasks such that any two near duplicates are equal under at least one.

    Larger inputs use more blocks and therefore longer join keys, which limits random collisions.
    """
    distance = settings.max_distance
    min_key_bits = math.log2(max(2 * count / settings.part_size, 1))
    blocks_per_key = next(
        n for n in range(1, _BITS) if _BITS * n // (n + distance) >= min_key_bits
    )
    blocks = [
        sum(1 << bit for bit in range(block, _BITS, blocks_per_key + distance))
        for block in range(blocks_per_key + distance)
    ]
    masks = np.array(
        [sum(subset) for subset in combinations(blocks, blocks_per_key)], np.uint64
    )
    return masks.view(np.int64).tolist()


def assign_bounded_buckets(
    fingerprints: DataFrame, masks: Column, settings: SimHashSettings
) -> DataFrame:
    """Return one row per ``fingerprint`` and bucket, with the bucket's number of ``parts``.

    Near duplicates that are equal under one of the masks share a bucket that is not oversized.
    """
    bucketed = _assign_buckets(fingerprints, masks)
    finalized = []
    parts, mask = F.col("parts"), F.col("mask")
    is_splittable = _BITS - F.bit_count(mask) > settings.max_distance
    refined_masks = F.when(
        (parts > settings.max_parts) & is_splittable, _refine_mask(mask, settings)
    )
    while True:
        n_parts = F.ceil(F.count("*") / settings.part_size).alias("parts")
        large_buckets = (
            bucketed.groupBy(*_BUCKET_KEYS)
            .agg(n_parts)
            .where(parts > 1)
            .withColumn("finer", refined_masks)
        )
        bucket_sizes = SideTable.of(large_buckets, crowded=F.count("finer"))
        with_sizes = bucket_sizes.attach(bucketed, _BUCKET_KEYS).fillna({"parts": 1})
        finalized.append(with_sizes.where(F.col("finer").isNull()).drop("finer"))
        if not bucket_sizes.measured["crowded"]:
            return reduce(DataFrame.unionByName, finalized)
        bucketed = materialize(_assign_buckets(with_sizes, F.col("finer")))


def _assign_buckets(fingerprints: DataFrame, masks: Column) -> DataFrame:
    masked = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    return masked.withColumn(
        "block_bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )


def _refine_mask(mask: Column, settings: SimHashSettings) -> Column:
    """Split the mask's unset bits into d + 1 blocks and return one extended mask per block."""
    n_blocks = settings.max_distance + 1
    one = F.lit(1).cast("long")
    unset_bits = F.filter(
        F.sequence(F.lit(0), F.lit(_BITS - 1)), lambda bit: F.getbit(mask, bit) == 0
    )

    def extend_mask(block: Column) -> Column:
        bits = F.filter(unset_bits, lambda _, index: index % n_blocks == block)
        values = F.transform(bits, lambda bit: F.call_function("shiftleft", one, bit))
        return F.aggregate(values, mask, lambda acc, value: acc.bitwiseOR(value))

    return F.transform(F.sequence(F.lit(0), F.lit(n_blocks - 1)), extend_mask)


def _fingerprint(text: bytes, settings: SimHashSettings) -> int:
    words = text.lower().split()
    width = min(settings.shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(settings.seed))
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    while (batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")).size:
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += batch.size
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def _split_buckets(bucketed: DataFrame) -> DataFrame:
    """Salt buckets and collect fingerprints per ``part`` into ``held``, dropping singleton buckets."""
    salted = bucketed.withColumn(
        "part", F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    )
    fingerprints = F.collect_list("fingerprint").alias("held")
    parts = salted.groupBy(*_BUCKET_KEYS, "parts", "part").agg(fingerprints)
    return parts.where((F.size("held") > 1) | (F.col("parts") > 1))


def _verify_candidate_pairs(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = []
        for left, right in zip(batch["left"], batch["right"]):
            left = left.values.to_numpy()
            right = right.values.to_numpy()
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            match_indices = np.flatnonzero(
                (distances <= max_distance) & (distances > 0)
            )
            if match_indices.size:
                rows, columns = np.divmod(match_indices, len(right))
                edges.append(compute_spanning_edges(left[rows], right[columns]))
        if edges:
            yield pa.record_batch(
                [np.concatenate(nodes) for nodes in zip(*edges)], ["high", "low"]
            )


def _select_representatives(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return the smallest key of each fingerprint (``first``) and of its component (``keeper``)."""
    distinct, metrics = materialize_with_metrics(
        fingerprints.groupBy("fingerprint").agg(F.min(KEY).alias("first")),
        count=F.count("*"),
    )
    edges = find_near_duplicate_edges(distinct, metrics["count"], settings)
    roots = find_connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_roots = distinct.join(roots, "fingerprint")
    representatives = materialize(
        with_roots.groupBy("root").agg(F.min("first").alias("keeper"))
    )
    assignments = roots.join(representatives.hint("merge"), "root").drop("root")
    representative_key = F.coalesce("keeper", "first")
    return distinct.join(assignments, "fingerprint", "left").withColumn(
        "keeper", representative_key
    )
