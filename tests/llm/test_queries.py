"""Tests for the corpus queries and pipeline on the sample tables."""

from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from tapwarden.llm import queries, queries_sql
from tapwarden.sources.tables import read_table
from tests.comparison import assert_matches_sql
from tests.helpers import (
    to_sorted_pandas,
    latest_output_folder,
    collect_sorted_rows,
    read_pandas_table,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows

_EDGE_CASE_IDS = [doc_id for doc_id, _ in EDGE_CASE_ROWS]


@pytest.mark.parametrize(
    ("query", "statement", "beyond_sql"),
    [
        (queries.shared_lines, queries_sql.SHARED_LINES_SQL, []),
        (queries.quality_verdicts, queries_sql.QUALITY_COUNTS_SQL, ["kept", "score"]),
        (queries.license_labels, queries_sql.LICENSE_MENTIONS_SQL, ["labels", "score"]),
    ],
    ids=["lines", "quality", "licenses"],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement, beyond_sql):
    assert_matches_sql(query(spark, data_dir).drop(*beyond_sql), statement, data_dir)


def test_toxicity_holdout_f1_meets_threshold(spark, data_dir):
    scores = to_sorted_pandas(queries.toxicity_scores(spark, data_dir), "doc_id")
    holdout = scores[scores.held_out].join(
        read_pandas_table(data_dir, "labels", "doc_id"), how="inner"
    )
    true_positives = (holdout.predicted * holdout.toxic).sum()
    assert 2 * true_positives / (holdout.predicted.sum() + holdout.toxic.sum()) >= 0.75


def test_pipeline_applies_every_stage(spark, data_dir, tokenizer):
    tokens = to_sorted_pandas(corpus_pipeline.run(spark, data_dir), "doc_id")
    filtered, trimmed, deduped, decontaminated = (
        duckdb.read_parquet(
            f"{latest_output_folder(spark, 'corpus')}/{name}/*.parquet"
        ).df()
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    labels = read_pandas_table(data_dir, "labels", "doc_id")
    benchmark = read_pandas_table(data_dir, "benchmark", "item_id")

    assert (
        list(decontaminated.columns) == read_table(spark, data_dir, "documents").columns
    )
    assert labels.quality.reindex(filtered.doc_id).min() == 1
    assert (
        len(trimmed) == len(filtered) and trimmed.n_chars.sum() < filtered.n_chars.sum()
    )
    assert deduped.text.is_unique and len(decontaminated) < len(deduped) < len(trimmed)
    assert not any(
        item in text for item in benchmark.text for text in decontaminated.text
    )
    assert dict(tokens.text) == dict(zip(decontaminated.doc_id, decontaminated.text))
    assert list(map(list, tokens.token_ids)) == [
        tokenizer.encode(text).ids for text in tokens.text
    ]


@pytest.mark.parametrize(
    ("stage", "kept_ids"),
    [
        (
            corpus_pipeline.keep_good_documents,
            [*[9006] * 3, None, -(2**63), 2**63 - 1, 9009],
        ),
        (corpus_pipeline.remove_boilerplate, _EDGE_CASE_IDS),
        (
            corpus_pipeline.keep_one_of_each_group,
            [9001, 9004, 9005, 9006, 9006, -(2**63), 9009, 9010],
        ),
        (corpus_pipeline.drop_benchmark_leaks, _EDGE_CASE_IDS),
    ],
    ids=["quality", "lines", "near-duplicates", "leaks"],
)
def test_stage_leaves_retained_edge_case_rows_unchanged(
    spark, data_dir, stage, kept_ids
):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    result_df = stage(spark, docs_df, data_dir)
    rows = collect_sorted_rows(result_df)
    assert result_df.columns == docs_df.columns and set(rows) <= set(
        collect_sorted_rows(docs_df)
    )
    assert Counter(row[0] for row in rows) == Counter(kept_ids)


def test_tokenize_encodes_all_edge_case_rows(spark, data_dir, tokenizer):
    encoded = [
        (doc_id, tokenizer.encode(text or "").ids, text or "")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    tokens_df = corpus_pipeline.tokenize(
        spark, documents(spark, EDGE_CASE_ROWS), data_dir
    )
    assert collect_sorted_rows(tokens_df) == sort_rows(
        (doc_id, ids, text, len(ids)) for doc_id, ids, text in encoded
    )


def test_all_stages_handle_empty_input(spark, data_dir):
    docs_df = documents(spark, [])
    results = [stage(spark, docs_df, data_dir) for _, stage in corpus_pipeline.STAGES]
    assert all(df.columns == docs_df.columns for df in results[:-1])
    assert not any(df.collect() for df in results)
