"""Enrich predictions with labels and flags, and summarize and reconcile stored detections."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapwarden.functions.ratios import percent
from tapwarden.operators.labels import ClassDictionary
from tapwarden.schema import BENIGN_CLASS, FLOOD_CLASSES


def flag_detections(
    predictions: DataFrame,
    benign_class: int | None = BENIGN_CLASS,
    high_priority_classes: Sequence[int] = FLOOD_CLASSES,
) -> DataFrame:
    """Add the ``correct`` (null if unlabelled), ``is_attack`` and ``is_high_priority`` flags."""
    prediction = F.col("prediction")
    return predictions.withColumns(
        {
            "correct": prediction == F.col("label_idx"),
            "is_attack": prediction.isNotNull()
            & ~prediction.eqNullSafe(F.lit(benign_class)),
            "is_high_priority": prediction.isin(*high_priority_classes),
        }
    )


def enrich_predictions(predictions: DataFrame, classes: ClassDictionary) -> DataFrame:
    """Add ``predicted_label``, ``true_label`` and the flags from ``flag_detections``."""
    label_columns = {
        "predicted_label": classes.name_of(F.col("prediction")),
        "true_label": classes.name_of(F.col("label_idx")),
    }
    return flag_detections(
        predictions.withColumns(label_columns), classes.benign, classes.high_priority
    )


def filter_alerts(detections: DataFrame) -> DataFrame:
    """Return the detections flagged as attacks."""
    return detections.where("is_attack")


def summarize_traffic(detections: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute flow counts by category and accuracy on labelled flows for each group."""
    is_labelled = F.col("label_idx").isNotNull()
    labelled_count = F.count_if(is_labelled)
    correct_count = F.count_if(is_labelled & F.col("correct"))
    return detections.groupBy(*keys).agg(
        F.count("*").alias("flows"),
        F.count_if("is_attack").alias("attacks"),
        (F.count("*") - F.count_if("is_attack")).alias("benign"),
        F.count_if("is_high_priority").alias("high_priority"),
        labelled_count.alias("labelled"),
        correct_count.alias("correct_flows"),
        percent(correct_count, labelled_count).alias("accuracy_pct"),
    )


def alerts_by_label(alerts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``alerts`` per predicted class and assign ``alert_rank`` by descending count.

    Each window partition contains at most one row per detector class.
    """
    rank_window = Window.partitionBy(*by).orderBy(F.desc("alerts"), "predicted_label")
    counts = alerts.groupBy(*by, "predicted_label").agg(F.count("*").alias("alerts"))
    return counts.withColumn("alert_rank", F.row_number().over(rank_window))


def reconcile_alerts(predictions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Reconcile alert counts with attack prediction counts for every batch in either store."""
    expected_counts = predictions.groupBy("batch_id").agg(
        F.count_if("is_attack").alias("attack_predictions")
    )
    actual_counts = alerts.groupBy("batch_id").agg(F.count("*").alias("alerts"))
    difference = F.col("alerts") - F.col("attack_predictions")
    status = (
        F.when(difference < 0, "alerts_missing")
        .when(difference > 0, "alerts_surplus")
        .otherwise("match")
    )
    joined = expected_counts.join(actual_counts, "batch_id", "full").fillna(0)
    return joined.withColumns({"difference": difference, "status": status})


def find_mismatched_batches(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the ``batch_id`` of each batch whose documents differ between two stores.

    Batches are compared by row count and a 64-bit checksum to avoid shuffling documents.
    """

    def compute_checksums(documents: DataFrame, output_col: str) -> DataFrame:
        checksum = F.struct(F.count("*"), F.bit_xor(F.xxhash64(*left.columns)))
        return documents.groupBy("batch_id").agg(checksum.alias(output_col))

    joined = compute_checksums(left, "left").join(
        compute_checksums(right, "right"), "batch_id", "full"
    )
    return joined.where(~F.col("left").eqNullSafe(F.col("right"))).select("batch_id")


def add_accuracy_gap(
    totals: DataFrame, correct_col: str, total_col: str, batch_scores: DataFrame
) -> DataFrame:
    """Add stream accuracy, batch accuracy and their percentage-point gap to the stream totals.

    Stream accuracy is ``correct_col`` divided by ``total_col``, so unlabelled flows count as
    incorrect. Batch accuracy excludes them.
    """
    correct_count = F.count_if(F.col("prediction") == F.col("label_idx"))
    batch_accuracy = batch_scores.agg(
        percent(correct_count, F.count("label_idx"))
    ).scalar()
    return totals.withColumns(
        {
            "stream_accuracy_pct": percent(F.col(correct_col), F.col(total_col)),
            "batch_accuracy_pct": batch_accuracy,
        }
    ).withColumn(
        "gap_points", F.col("batch_accuracy_pct") - F.col("stream_accuracy_pct")
    )


def count_results(predictions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return a single row with counts of stored predictions, correct predictions and alerts."""
    counts = predictions.agg(
        F.count("*").alias("predictions"),
        F.count_if("correct").alias("correct_predictions"),
    )
    return counts.withColumn("alerts", alerts.agg(F.count("*")).scalar())
