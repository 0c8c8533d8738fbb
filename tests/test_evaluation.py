"""Tests for evaluation metrics against MLlib's evaluator and hand-computed values."""

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from tapwarden.operators import evaluation
from tapwarden.queries import evaluation as queries
from tapwarden.sources.tables import local_table
from tests.helpers import read_csv_rows, latest_output_folder, collect_sorted_rows


def compute_pair_counts(spark, rows):
    return evaluation.count_confusion_pairs(
        local_table(spark, rows, "label_idx bigint, prediction bigint")
    )


def test_overall_metrics_match_mllib(spark):
    rows = np.random.default_rng(5).integers([5, 4], size=(300, 2)).tolist()
    actual = evaluation.overall_metrics(compute_pair_counts(spark, rows)).first()
    predictions_df = local_table(
        spark, np.array(rows, float), "label double, prediction double"
    )
    metric_names = ("accuracy", "weightedPrecision", "weightedRecall", "f1")
    evaluators = [
        MulticlassClassificationEvaluator(metricName=name) for name in metric_names
    ]
    assert actual[1:] == pytest.approx(
        [evaluator.evaluate(predictions_df) for evaluator in evaluators]
    )


def test_handles_unseen_unknown_and_null_labels(spark, three_classes):
    pair_counts_df = compute_pair_counts(
        spark, [(0, 0), (0, 1), (1, 1), (7, 1), (None, 0)]
    )
    assert collect_sorted_rows(
        evaluation.class_metrics(pair_counts_df, three_classes)
    ) == [
        (0, "Benign", 1, 0, 1, 2, 2, 1, 1 / 2, 2 / 3),
        (1, "DoS", 1, 2, 0, 1, 1, 1 / 3, 1, 1 / 2),
        (2, "Probe", 0, 0, 0, 4, 0, 0, 0, 0),
    ]
    assert collect_sorted_rows(
        evaluation.find_top_misclassifications(pair_counts_df, three_classes)
    ) == [
        (0, "Benign", 2, 1 / 2, "Benign", 1),
        (1, "DoS", 1, 1, "DoS", 1),
        (2, "Probe", 0, 0, None, 0),
    ]


def test_empty_input_returns_zero_metrics(spark, three_classes):
    metrics_df = evaluation.class_metrics(compute_pair_counts(spark, []), three_classes)
    assert collect_sorted_rows(evaluation.headline_metrics(metrics_df)) == [
        (0, 0, 0, 0)
    ]


def test_class_contributions_sum_to_accuracy_gap(spark, three_classes):
    stream_counts_df = compute_pair_counts(
        spark, [(0, 0), (1, 0), (1, 0), (1, 1), (None, 1)]
    )
    batch_counts_df = compute_pair_counts(
        spark, [(0, 0), (0, 0), (0, 1), (1, 1), (2, 2)]
    )
    contributions = evaluation.explain_accuracy_gap(
        stream_counts_df, batch_counts_df, three_classes
    ).collect()
    assert sum(
        row.mix_points + row.recall_points for row in contributions
    ) == pytest.approx(80 - 50)


def test_writes_ordered_classification_report_per_model(spark, data_dir):
    queries.classification_report(spark, data_dir)
    for model in ("lr", "cnn", "lstm"):
        rows = read_csv_rows(
            latest_output_folder(spark, "classification-report") / f"model_name={model}"
        )
        assert [int(row["row_no"]) for row in rows] == list(range(len(rows)))
        assert [row["row_name"] for row in rows[-3:]] == [
            "accuracy",
            "macro avg",
            "weighted avg",
        ]
