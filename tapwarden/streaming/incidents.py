"""Sessionize alerts into incidents so that an analyst sees one row per attack.

The stream aggregates the first timestamp, last timestamp and alert count per attack type, port and
time slice. The slice length equals the maximum session gap, so a slice never spans two incidents.
A flood therefore produces one row per minute, not per alert, and a late alert updates a single row.
Adjacent slices are merged at read time, so merging incidents leaves no stale rows.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapwarden.models.classifier import Classifier
from tapwarden.operators.detections import enrich_predictions, filter_alerts
from tapwarden.operators.labels import ClassDictionary
from tapwarden.streaming.messages import decode_messages
from tapwarden.streaming.sinks import TotalsTable

_INCIDENT_KEYS = ["predicted_label", "dst_port"]


def incident_table(
    messages: DataFrame,
    model: Classifier,
    classes: ClassDictionary,
    folder: str,
    max_gap_seconds: int = 60,
) -> TotalsTable:
    """Sessionize alerts by attack type and port, splitting on gaps over ``max_gap_seconds``."""
    num_features = len(model.scaling.features)
    decoded = decode_messages(
        messages, [*model.scaling.features, "dst_port"]
    ).withColumns(
        {
            "dst_port": F.get("features", num_features),
            "features": F.slice("features", 1, num_features),
        }
    )
    alerts = filter_alerts(
        enrich_predictions(model.score(decoded.drop("payload")), classes)
    )
    slice_no = F.floor(F.unix_seconds("sent_at") / max_gap_seconds).alias("slice_no")
    slices = alerts.groupBy(*_INCIDENT_KEYS, slice_no).agg(
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
        F.count("*").alias("alerts"),
        F.bool_or("is_high_priority").alias("is_high_priority"),
    )
    sessionize = partial(_sessionize_slices, max_gap_seconds=max_gap_seconds)
    return TotalsTable(slices, [*_INCIDENT_KEYS, "slice_no"], folder, sessionize)


def _sessionize_slices(slices: DataFrame, max_gap_seconds: int) -> DataFrame:
    window_spec = Window.partitionBy(*_INCIDENT_KEYS).orderBy("slice_no")
    gap = F.unix_micros("first_sent_at") - F.unix_micros(
        F.lag("last_sent_at").over(window_spec)
    )
    return (
        slices.withColumn("opens", gap > max_gap_seconds * 1_000_000)
        .withColumn("incident_no", F.count_if("opens").over(window_spec))
        .groupBy(*_INCIDENT_KEYS, "incident_no")
        .agg(
            F.min("first_sent_at").alias("first_sent_at"),
            F.max("last_sent_at").alias("last_sent_at"),
            F.sum("alerts").alias("alerts"),
            F.bool_or("is_high_priority").alias("is_high_priority"),
        )
        .drop("incident_no")
    )
