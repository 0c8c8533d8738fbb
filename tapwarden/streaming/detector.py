"""Streaming detector that scores flow messages, stores predictions and raises attack alerts."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapwarden.models.classifier import Classifier
from tapwarden.operators.detections import (
    enrich_predictions,
    filter_alerts,
    summarize_traffic,
)
from tapwarden.operators.labels import ClassDictionary
from tapwarden.settings import CATCH_UP_SETTINGS, StreamSettings
from tapwarden.sources import files
from tapwarden.sources.stores import Store
from tapwarden.sources.topics import Topic
from tapwarden.streaming.messages import decode_messages
from tapwarden.streaming.sinks import start_query

log = logging.getLogger(__name__)

# Document schema shared by the predictions store and the alerts store.
DOCUMENT_COLUMNS = {
    "message_id": "bigint",
    "batch_id": "bigint",
    "detection_time": "string",
    "predicted_label": "string",
    "prediction": "double",
    "true_label": "string",
    "label_idx": "bigint",
    "label_name": "string",
    "correct": "boolean",
    "is_attack": "boolean",
    "is_high_priority": "boolean",
}
DOCUMENT_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in DOCUMENT_COLUMNS.items()
)

_DETECTION_TIME_FORMAT = "%Y-%m-%d %H:%M:%S"


def score_or_reject(messages: DataFrame, model: Classifier) -> DataFrame:
    """Decode and score all messages, leaving ``prediction`` null where a feature is missing."""
    return model.score(
        decode_messages(messages, model.scaling.features).drop("payload")
    )


def score_messages(messages: DataFrame, model: Classifier) -> DataFrame:
    """Decode and score the messages that have all of the model's features."""
    return score_or_reject(messages, model).where(F.col("prediction").isNotNull())


@dataclass(frozen=True)
class BatchReport:
    """Metrics for one micro-batch. ``accuracy_pct`` covers only scored messages with a label."""

    batch_id: int
    scored: int
    rejected: int
    high_priority: int
    attacks_by_label: dict[str, int]
    accuracy_pct: float | None

    @classmethod
    def of(cls, detections: DataFrame, batch_id: int) -> "BatchReport":
        """Build the report from a single aggregation with one row per predicted class."""
        rows = summarize_traffic(detections, "prediction", "predicted_label").collect()
        scored = [row for row in rows if row.prediction is not None]
        scored.sort(key=lambda row: (-row.flows, row.predicted_label))
        labelled_count = sum(row.labelled for row in scored)
        correct_count = sum(row.correct_flows for row in scored)
        return cls(
            batch_id,
            scored=sum(row.flows for row in scored),
            rejected=sum(row.flows for row in rows if row.prediction is None),
            high_priority=sum(row.high_priority for row in scored),
            attacks_by_label={
                row.predicted_label: row.attacks for row in scored if row.attacks
            },
            accuracy_pct=(
                100 * correct_count / labelled_count if labelled_count else None
            ),
        )


def log_batch(report: BatchReport) -> None:
    """Log a batch report."""
    log.info("%s", report)


@dataclass(frozen=True)
class Detector:
    """Scores a message stream and writes the results to the predictions and alerts stores."""

    model: Classifier
    classes: ClassDictionary
    predictions: Store
    alerts: Store
    on_batch: Callable[[BatchReport], None] = log_batch

    def start(
        self,
        spark: SparkSession,
        topic: Topic,
        checkpoint: str,
        settings: StreamSettings = StreamSettings(),
    ) -> StreamingQuery:
        """Start the detection query, resuming from the checkpoint if one exists."""
        marker_path = f"{checkpoint}/started"
        if not files.exists(spark, marker_path):
            if settings.from_latest:
                _skip_backlog(spark, topic, checkpoint)
            files.write_text(spark, marker_path, "")
        scored = score_or_reject(topic.stream(spark, settings.intake_limit), self.model)
        results = scored.select("message_id", "label_idx", "label_name", "prediction")
        detections = enrich_predictions(results, self.classes)
        return start_query(
            detections.writeStream.foreachBatch(self.store), checkpoint, settings
        )

    def store(self, detections: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to both stores and report its metrics.

        A failed write fails the batch. Spark then replays it, overwriting any partial output.
        """
        now = datetime.now(timezone.utc).strftime(_DETECTION_TIME_FORMAT)
        documents = (
            detections.where(F.col("prediction").isNotNull())
            .withColumns({"batch_id": F.lit(batch_id), "detection_time": F.lit(now)})
            .select(
                *[F.col(name).cast(dtype) for name, dtype in DOCUMENT_COLUMNS.items()]
            )
        )
        detections.persist()
        try:
            report = BatchReport.of(detections, batch_id)
            if report.scored:
                self.predictions.replace_batch(documents, batch_id)
            if report.attacks_by_label:
                self.alerts.replace_batch(filter_alerts(documents), batch_id)
        finally:
            detections.unpersist()
        self.on_batch(report)


def _skip_backlog(spark: SparkSession, topic: Topic, checkpoint: str) -> None:
    """Advance the checkpoint to the latest offsets by committing batches without reading them."""
    noop_writer = topic.stream(spark).writeStream.foreachBatch(
        lambda messages, batch_id: None
    )
    start_query(noop_writer, checkpoint, CATCH_UP_SETTINGS).awaitTermination()
