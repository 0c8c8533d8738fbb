"""Tests that physical plans prune scans, avoid shuffling flows and run in the JVM."""

import re

import pytest

from tapwarden import side_table
from tapwarden.operators.cleaning import compute_medians
from tapwarden.queries import (
    cleaning,
    evaluation,
    inputs,
    sampling,
    scoring,
    splits,
    stores,
)


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain_query(query) -> str:
        query(spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def test_counting_alerts_reads_one_column(plan_of):
    plan = plan_of(stores.alerts_by_label)
    assert "ReadSchema: struct<predicted_label:string>" in plan
    assert "partial_count" in plan


def test_metrics_scan_once_with_split_pushdown_and_column_pruning(plan_of):
    plan = plan_of(evaluation.confusion_matrix)
    assert plan.count("ReadSchema") == 1
    assert "EqualTo(split,test)" in plan
    assert "probabilities" not in plan


@pytest.mark.parametrize(
    "query",
    [
        scoring.score_logistic,
        evaluation.enrich_predictions,
        splits.attach_class_weights,
        sampling.stratified_split,
        sampling.sample_per_class,
        cleaning.impute_file_medians,
        cleaning.clip_outliers,
    ],
)
def test_applying_statistics_needs_no_shuffle_window_or_python(plan_of, query):
    assert not re.search(
        r"\) (Exchange|Window|Sort|\w*Python|\w*InArrow)", plan_of(query)
    )


def test_filtering_predictions_does_not_reevaluate_model_udf(spark, data_dir, capsys):
    scoring.score_cnn(spark, data_dir).where(
        "prediction > 0 AND confidence > 0.5"
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_medians_are_broadcast_even_when_brackets_exceed_broadcast_limit(
    spark, data_dir, plan_of, monkeypatch
):
    medians = compute_medians(
        inputs.parsed(spark, data_dir, "source_file"), ["source_file"]
    )
    monkeypatch.setattr(
        side_table, "BROADCAST_LIMIT_BYTES", medians.measured["size_bytes"] // 4
    )
    plan = plan_of(cleaning.impute_file_medians)
    assert "BroadcastHashJoin" in plan and ") Exchange" not in plan
