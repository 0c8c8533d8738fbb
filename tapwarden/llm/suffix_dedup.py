"""Exact substring deduplication: remove passages found in earlier documents (Lee et al., 2022)."""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapwarden.llm.documents import (
    KEY,
    join_findings,
    evaluate_once,
    doc_id,
    document_key,
    text_or_empty,
)
from tapwarden.llm.suffix_arrays import IndexLayout
from tapwarden.llm.suffix_index import SuffixIndex, plan_layout
from tapwarden.session import materialize_with_metrics, new_run_folder, count_task_slots

_DOCUMENT_KEYS = ["doc_id", "version"]


@dataclass(frozen=True)
class SuffixDedupSettings:
    """Deduplication settings. Only ``match_bytes`` affects the result; the rest tune partitioning.

    The corpus is indexed in ``batches``, which are shuffled one at a time. Each task loads one
    shard, containing the suffixes of about ``shard_bytes`` of text. A new index is sized for
    ``capacity_bytes`` or the input documents, whichever is larger.
    """

    match_bytes: int = 50
    anchor_bytes: int = 20
    batches: int = 4
    shard_bytes: int = 4 * 2**20
    capacity_bytes: int = 0


def dedup_passages(
    docs: DataFrame,
    settings: SuffixDedupSettings = SuffixDedupSettings(),
    index_folder: str | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    A UTF-8 byte is removed if it is part of a substring of length ``match_bytes`` that also occurs
    in a document with a smaller id. Spans are maximal ranges from ``start`` to ``end`` (exclusive).
    A span boundary can split a multi-byte character, so ``kept`` is binary.

    If ``index_folder`` is set, documents are also deduplicated against those indexed by previous
    calls, and are added to that index. Their ids must be greater than all previously indexed ids.

    Null text is treated as empty. Rows that share an id are not deduplicated against each other.
    Rows with a null id are left intact and excluded from matching. Other columns are ignored, and
    empty input returns no rows.
    """
    docs = docs.select(doc_id(), text_or_empty())
    joined_df = join_findings(
        docs, _find_duplicate_spans(docs, settings, index_folder), "found"
    )
    spans = F.coalesce(F.col("found.spans"), F.array())
    return joined_df.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        evaluate_once(
            F.col("text").cast("binary"), lambda text: _remove_spans(text, spans)
        ).alias("kept"),
    )


def _find_duplicate_spans(
    docs: DataFrame, settings: SuffixDedupSettings, folder: str | None
) -> DataFrame:
    spark = docs.sparkSession
    docs = docs.where(F.col("doc_id").isNotNull())
    versions, metrics = _assign_versions(docs, settings.batches)
    nonzero_versions = versions.where(F.col("version") > 0).select(KEY, "version")
    texts = join_findings(docs, nonzero_versions, "found").select(
        "doc_id",
        F.coalesce(F.col("found.version"), F.lit(0)).alias("version"),
        F.col("text").cast("binary"),
    )

    index = SuffixIndex(spark, folder or new_run_folder(spark, "suffixes"))
    if index.layout is None:
        capacity_bytes = max(metrics["bytes"] or 0, settings.capacity_bytes)
        num_shards = max(
            math.ceil(capacity_bytes / settings.shard_bytes),
            2 * count_task_slots(spark),
        )
        layout = IndexLayout(settings.match_bytes, settings.anchor_bytes, num_shards)
        index.layout = plan_layout(texts, layout)
    elif index.layout.match_bytes != settings.match_bytes:
        raise ValueError(f"the index finds matches of {index.layout.match_bytes} bytes")
    elif metrics["ends"] and metrics["first"] <= index.last_doc_id:
        raise ValueError(f"the index already holds the ids up to {index.last_doc_id}")

    match_dfs = []
    first_id = metrics["first"] or 0
    batch_end_ids = sorted(set(metrics["ends"] or [0]))
    for last_id in batch_end_ids:
        batch_df = texts.where(F.col("doc_id").between(first_id, last_id))
        should_index = last_id < batch_end_ids[-1] or (folder and metrics["ends"])
        match_dfs.append(index.add(batch_df) if should_index else index.scan(batch_df))
        first_id = last_id + 1
    if folder and metrics["ends"]:
        index.commit(batch_end_ids[-1])
    spans = _merge_overlapping_spans(reduce(DataFrame.union, match_dfs))
    return spans.join(versions, _DOCUMENT_KEYS).select(KEY, "spans")


def _assign_versions(docs: DataFrame, num_batches: int) -> tuple[DataFrame, dict]:
    """Assign a 0-based version to each distinct text per id, and compute the batch boundaries."""
    doc_sizes = docs.select(
        document_key(), "doc_id", F.octet_length("text").alias("bytes")
    )
    version = F.row_number().over(Window.partitionBy("doc_id").orderBy(KEY)) - 1
    split_ids = [
        F.percentile_approx("doc_id", i / num_batches) for i in range(1, num_batches)
    ]
    return materialize_with_metrics(
        doc_sizes.distinct().withColumn("version", version),
        bytes=F.sum("bytes"),
        first=F.min("doc_id"),
        ends=F.array_compact(
            F.array(
                *(F.least(split_id, F.max("doc_id")) for split_id in split_ids),
                F.max("doc_id"),
            )
        ),
    )


def _merge_overlapping_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches into maximal spans for each document version."""
    doc_window = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_span_start = F.col("covered").isNull() | (F.col("start") > F.col("covered"))
    span_start = F.when(is_span_start, F.struct("start", "covered"))
    span_starts_df = (
        matches.withColumn("covered", prev_max_end)
        .groupBy(*_DOCUMENT_KEYS)
        .agg(
            F.sort_array(F.collect_list(span_start)).alias("at"),
            F.max("end").alias("last_end"),
        )
    )

    def build_spans(span_starts: Column) -> Column:
        def build_span(span_start: Column, index: Column) -> Column:
            end = F.coalesce(
                F.get(span_starts, index + 1)["covered"], F.col("last_end")
            )
            return F.struct(span_start["start"].alias("start"), end.alias("end"))

        return F.transform(span_starts, build_span)

    return span_starts_df.select(
        *_DOCUMENT_KEYS, evaluate_once(F.col("at"), build_spans).alias("spans")
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the spans, cast to strings as ``array_join`` requires."""
    gaps = F.zip_with(
        F.array_prepend(spans["end"], F.lit(0).cast("long")),
        F.array_append(spans["start"], F.length(text).cast("long")),
        lambda start, end: text.substr(
            (start + 1).cast("int"), (end - start).cast("int")
        ),
    )
    return F.array_join(gaps.cast("array<string>"), "").cast("binary")
