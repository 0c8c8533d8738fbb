"""Running aggregates over a message stream.

There is no watermark by default, so late messages are always counted. The state is still small:
one row per class, per class pair, or per five-second window.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapwarden.models.classifier import Classifier
from tapwarden.operators import detections, evaluation
from tapwarden.operators.labels import ClassDictionary
from tapwarden.streaming.detector import score_messages, score_or_reject
from tapwarden.streaming.messages import decode_messages, get_rejected_messages
from tapwarden.streaming.sinks import AppendTable, TotalsTable


def quarantine(
    messages: DataFrame, features: Sequence[str], folder: str
) -> AppendTable:
    """Build a table of messages that cannot be scored on ``features``, with rejection reasons."""
    return AppendTable(
        get_rejected_messages(decode_messages(messages, features), features), folder
    )


def traffic_windows(
    detections_df: DataFrame,
    folder: str,
    duration: str = "5 seconds",
    lateness: str | None = None,
) -> TotalsTable:
    """Aggregate enriched detections into flow counts, attacks and accuracy per event-time window.

    For long-running queries, set ``lateness`` to a watermark delay such as ``1 day``. Older windows
    are then finalized and evicted from state, but remain in the table.
    """
    if lateness is not None:
        detections_df = detections_df.withWatermark("sent_at", lateness)
    window_start = F.col("window.start").alias("window_start")
    totals = detections.summarize_traffic(
        detections_df, F.window("sent_at", duration)
    ).select(
        window_start,
        "flows",
        "benign",
        "attacks",
        "high_priority",
        "labelled",
        "accuracy_pct",
    )
    return TotalsTable(totals, ["window_start"], folder)


def alert_totals(
    messages: DataFrame, model: Classifier, classes: ClassDictionary, folder: str
) -> TotalsTable:
    """Track the alert count and the first and last event time for each attack class."""
    alerts = detections.filter_alerts(
        detections.enrich_predictions(score_messages(messages, model), classes)
    )
    totals = alerts.groupBy("predicted_label").agg(
        F.count("*").alias("alerts"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
        F.bool_or("is_high_priority").alias("is_high_priority"),
    )
    return TotalsTable(totals, ["predicted_label"], folder)


def class_pair_totals(
    messages: DataFrame, model: Classifier, classes: ClassDictionary, folder: str
) -> TotalsTable:
    """Track the confusion matrix counts from which all per-class metrics are derived."""
    scored = evaluation.merge_unknown_labels(score_messages(messages, model), classes)
    return TotalsTable(
        evaluation.count_confusion_pairs(scored), ["label_idx", "prediction"], folder
    )


def accuracy_totals(messages: DataFrame, model: Classifier, folder: str) -> TotalsTable:
    """Track the overall ``messages``, ``scored`` and ``correct`` counts in a single row."""
    totals = score_or_reject(messages, model).agg(
        F.count("*").alias("messages"),
        F.count("prediction").alias("scored"),
        F.count_if(F.col("prediction") == F.col("label_idx")).alias("correct"),
    )
    return TotalsTable(totals, [], folder)
