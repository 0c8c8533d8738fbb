"""Tests for SimHash fingerprints and connected components against a brute-force reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tapwarden.llm import queries, simhash
from tapwarden.llm.components import find_connected_components, compute_spanning_edges
from tapwarden.llm.simhash import SimHashSettings
from tapwarden.sources.tables import local_table
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text


def _fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def _expected_groups(rows) -> list[tuple]:
    fingerprints = [_fingerprint(text) for _, text in rows]
    components = [{idx} for idx in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 4:
            merged = components[i] | components[j]
            for idx in merged:
                components[idx] = merged
    ids = [
        [rows[idx][0] for idx in group if rows[idx][0] is not None]
        for group in components
    ]
    return [
        (row[0], fp, min(group, default=None))
        for row, fp, group in zip(rows, fingerprints, ids)
    ]


@pytest.fixture(scope="module")
def rows():
    near_duplicates = [
        (i, f"{generate_text(i % 3, 300)} {generate_text(100 + i, i % 12)}")
        for i in range(90)
    ]
    return [
        *near_duplicates,
        (95, generate_text(0, 300).replace("b", "B")),
        *EDGE_CASE_ROWS,
    ]


def test_components_match_brute_force_with_split_buckets(spark, rows):
    groups_df = simhash.find_near_duplicate_groups(
        documents(spark, rows), SimHashSettings(part_size=4)
    )
    actual = [
        (doc_id, fp % 2**64, component) for doc_id, fp, component in groups_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(_expected_groups(rows))


def test_query_returns_hex_fingerprints(spark, odd_corpus_dir):
    expected = (
        (doc_id, f"{fp:016x}", group)
        for doc_id, fp, group in _expected_groups(EDGE_CASE_ROWS)
    )
    assert collect_sorted_rows(
        queries.simhash_groups(spark, odd_corpus_dir)
    ) == sort_rows(expected)


def test_dedup_keeps_one_row_per_component(spark, rows):
    docs_df = documents(spark, rows)
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    # ID 9006 is shared by two unrelated texts, so it is the root of two components.
    root_ids = [*{component for _, _, component in _expected_groups(rows)}, 9006]
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(root_ids)


@pytest.mark.parametrize("count", [0, 10**7, 10**10, 10**12])
def test_near_duplicates_share_a_block_at_any_corpus_size(count):
    masks = simhash.build_block_masks(count, SimHashSettings())
    rng = random.Random(count)
    assert 2 ** min((mask % 2**64).bit_count() for mask in masks) * 1024 >= count
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not flipped_bits & mask for mask in masks)


@pytest.fixture(scope="module")
def crowd(spark):
    """Build a skewed bucket: fingerprints sharing one block, paired at Hamming distances 1 to 5."""
    rng = random.Random(0)
    shared_mask = simhash.build_block_masks(0, SimHashSettings())[0]
    free_bits = [1 << bit for bit in range(64) if not shared_mask >> bit & 1]
    originals = [sum(rng.sample(free_bits, 25)) for _ in range(400)]
    variants = [
        fp ^ sum(rng.sample(free_bits, 1 + i % 5)) for i, fp in enumerate(originals)
    ]
    signed = np.array(originals + variants, np.uint64).view(np.int64)
    return local_table(spark, signed[:, None].tolist(), "fingerprint long")


def test_splitting_skewed_bucket_preserves_edges(crowd):
    fingerprints = sorted(row.fingerprint for row in crowd.collect())
    expected_edges = [
        (b, a)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 4
    ]
    edges_df = simhash.find_near_duplicate_edges(
        crowd, len(fingerprints), SimHashSettings(part_size=2, max_parts=2)
    )
    assert sorted(
        zip(*compute_spanning_edges(*np.array(edges_df.collect()).T))
    ) == sorted(expected_edges)
    assert len(expected_edges) == 320


def test_bucket_size_is_bounded(crowd):
    single_bucket_masks = F.array(F.lit(0).cast("long"))
    settings = SimHashSettings(part_size=8, max_parts=2)
    buckets = simhash.assign_bounded_buckets(
        crowd, single_bucket_masks, settings
    ).groupBy("mask", "block_bits")
    assert buckets.count().agg(F.max("count")).first()[0] <= 16


def test_bucket_with_too_few_unmasked_bits_is_not_split(spark):
    fingerprints_df = spark.range(16).toDF("fingerprint")
    masks = F.array(F.lit(~15).cast("long"))
    buckets_df = simhash.assign_bounded_buckets(
        fingerprints_df, masks, SimHashSettings(part_size=2, max_parts=1)
    )
    assert collect_sorted_rows(buckets_df.select("parts")) == [(8,)] * 16


def test_long_shuffled_chain_forms_one_component(spark):
    nodes = random.Random(0).sample(range(-40, 40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [
        (101, 100)
    ] * 2
    components_df = find_connected_components(
        local_table(spark, edges, "high long, low long")
    )
    assert dict(components_df.collect()) == dict.fromkeys(nodes, min(nodes)) | {
        100: 100,
        101: 100,
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(simhash.find_near_duplicate_groups(documents(spark, [])))
        == []
    )
