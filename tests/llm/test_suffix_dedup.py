"""Tests for passage deduplication against a brute-force sliding-window reference."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tapwarden.llm import queries, suffix_arrays, suffix_index
from tapwarden.llm.suffix_dedup import SuffixDedupSettings, dedup_passages
from tapwarden.llm.suffix_index import SuffixIndex
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    get_physical_plan,
    generate_text,
    sha256,
)


def _brute_force_dedup(rows, window_size: int = 50) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for pos in range(len(text) - window_size + 1):
            first_doc_by_window.setdefault(text[pos : pos + window_size], doc_id)
    results = []
    for doc_id, text in texts:
        removed = set()
        for pos in range(len(text) - window_size + 1 if doc_id is not None else 0):
            if first_doc_by_window[text[pos : pos + window_size]] < doc_id:
                removed.update(range(pos, pos + window_size))
        starts = sorted(pos for pos in removed if pos - 1 not in removed)
        ends = sorted(pos + 1 for pos in removed if pos + 1 not in removed)
        deduped = bytes(byte for pos, byte in enumerate(text) if pos not in removed)
        results.append((doc_id, len(text), list(zip(starts, ends)), deduped))
    return sort_rows(results)


def _normalize_results(rows) -> list[tuple]:
    return sort_rows(
        (*row[:2], list(map(tuple, row.spans)), bytes(row.kept)) for row in rows
    )


def _make_overlapping_docs(count: int) -> list[tuple[int, str]]:
    rng = random.Random(count)
    source = generate_text(0, 300)

    def make_fragment() -> str:
        start = rng.randrange(len(source))
        length = rng.choice([20, 45, 49, 50, 51, 200])
        periodic = (rng.choice(["a", "ab", "\x00", "é ", source[:37]]) * 200)[
            : length + 30
        ]
        return rng.choice(
            [source[start : start + length], generate_text(rng.random(), 6), periodic]
        )

    return [
        (doc_id, "".join(make_fragment() for _ in range(rng.randrange(8))))
        for doc_id in range(count)
    ]


def test_removes_exactly_the_windows_seen_in_earlier_docs(spark):
    rows = [*_make_overlapping_docs(150), *EDGE_CASE_ROWS]
    assert _normalize_results(
        dedup_passages(documents(spark, rows)).collect()
    ) == _brute_force_dedup(rows)


def test_query_returns_counts_and_digests(spark, odd_corpus_dir):
    assert collect_sorted_rows(
        queries.repeated_passages(spark, odd_corpus_dir)
    ) == sort_rows(
        (doc_id, size, size - len(deduped), len(spans), sha256(deduped))
        for doc_id, size, spans, deduped in _brute_force_dedup(EDGE_CASE_ROWS)
    )


def test_skewed_anchors_and_chunked_texts_match_brute_force(spark, monkeypatch, folder):
    monkeypatch.setattr(suffix_index, "_SAMPLE_ONE_IN", 2)
    monkeypatch.setattr(suffix_index, "_CROWDED_CONTEXTS", 3)
    monkeypatch.setattr(suffix_arrays, "_STRETCH_BYTES", 150)
    rows = _make_overlapping_docs(80)
    settings = SuffixDedupSettings(match_bytes=24, anchor_bytes=5, batches=2)
    result_df = dedup_passages(documents(spark, rows), settings, folder)
    assert _normalize_results(result_df.collect()) == _brute_force_dedup(rows, 24)
    assert SuffixIndex(spark, folder).layout.crowded


def test_persisted_index_accepts_incremental_batches_and_compacts_levels(spark, folder):
    rows, actual = _make_overlapping_docs(90), []
    for new_rows, num_batches in ((rows[:50], 3), ([], 1), (rows[50:], 2)):
        settings = SuffixDedupSettings(batches=num_batches)
        actual += dedup_passages(documents(spark, new_rows), settings, folder).collect()
    assert _normalize_results(actual) == _brute_force_dedup(rows)

    index = SuffixIndex(spark, folder)
    assert [num_batches for _, num_batches in index.levels] == [4, 1]
    assert len(list(Path(folder).glob("level_*"))) == 4
    docs_df = spark.range(1).select(F.col("id").alias("doc_id"))
    assert get_physical_plan(index._scanned(docs_df, ())).count("Exchange") == 1
    with pytest.raises(ValueError, match="ids up to 89"):
        dedup_passages(documents(spark, rows[80:]), index_folder=folder)


def test_empty_input_returns_no_rows(spark):
    assert dedup_passages(documents(spark, [])).collect() == []
