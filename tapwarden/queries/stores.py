"""Queries over the detector's output tables, ``stored_predictions`` and ``stored_alerts``."""

from pyspark.sql import DataFrame, SparkSession

from tapwarden.operators import detections, evaluation
from tapwarden.operators.labels import ClassDictionary
from tapwarden.schema import WRITE_KEYS
from tapwarden.session import resolve_output_folder
from tapwarden.side_table import SideTable
from tapwarden.sources.stores import (
    ParquetStore,
    get_earliest_writes,
    get_latest_writes,
)
from tapwarden.sources.tables import read_table


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_predictions")


def _read_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_alerts")


def _read_logistic_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = read_table(spark, data_dir, "holdout_scores")
    return scores.where("model_name = 'lr' AND split = 'test'")


def alerts_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank attack types by alert count."""
    return detections.alerts_by_label(_read_alerts(spark, data_dir))


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, attack, benign and high-priority flows per batch write."""
    summary = detections.summarize_traffic(_predictions(spark, data_dir), *WRITE_KEYS)
    return summary.select(*WRITE_KEYS, "flows", "attacks", "benign", "high_priority")


def batch_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy over the labelled flows in each batch write."""
    summary = detections.summarize_traffic(_predictions(spark, data_dir), *WRITE_KEYS)
    return summary.select(*WRITE_KEYS, "labelled", "correct_flows", "accuracy_pct")


def batch_attack_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank predicted attack classes by count within each batch write."""
    attacks = detections.filter_alerts(_predictions(spark, data_dir))
    ranked_df = detections.alerts_by_label(attacks, WRITE_KEYS)
    return ranked_df.withColumnsRenamed(
        {"alerts": "attacks", "alert_rank": "attack_rank"}
    )


def reconcile_alert_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile alert and predicted attack counts per batch to find missing or duplicate alerts."""
    return detections.reconcile_alerts(
        _predictions(spark, data_dir), _read_alerts(spark, data_dir)
    )


def verify_stored_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store row counts, accuracy and the gap to the logistic model's test accuracy."""
    totals = detections.count_results(
        _predictions(spark, data_dir), _read_alerts(spark, data_dir)
    )
    test_scores = _read_logistic_test_scores(spark, data_dir)
    return detections.add_accuracy_gap(
        totals, "correct_predictions", "predictions", test_scores
    )


def accuracy_gap_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the gap between stored-run and test accuracy into class mix and recall effects."""
    live_counts = evaluation.count_confusion_pairs(_predictions(spark, data_dir))
    test_counts = evaluation.count_confusion_pairs(
        _read_logistic_test_scores(spark, data_dir)
    )
    return evaluation.explain_accuracy_gap(
        live_counts, test_counts, ClassDictionary.load(spark, data_dir)
    )


def upsert_replayed_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each batch's earliest write, upsert its replays and return the resulting table."""
    predictions = _predictions(spark, data_dir)
    earliest_writes = SideTable.of(get_earliest_writes(predictions))
    store = ParquetStore(resolve_output_folder(spark, "predictions", output))
    store.upsert_writes(earliest_writes.attach(predictions, WRITE_KEYS, "semi"))
    store.upsert_writes(earliest_writes.attach(predictions, WRITE_KEYS, "anti"))
    return store.read(spark, predictions.schema)


def rebuild_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected alert store contents: the attacks in each batch's latest write."""
    predictions = _predictions(spark, data_dir)
    latest_df = SideTable.of(get_latest_writes(predictions)).attach(
        predictions, WRITE_KEYS, "semi"
    )
    return detections.filter_alerts(latest_df).select(*predictions.columns)
