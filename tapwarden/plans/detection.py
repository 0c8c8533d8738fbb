"""Jobs that run a saved detector on a topic, replayed flows or historical captures."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapwarden.models.classifier import Classifier
from tapwarden.models.loading import load_model
from tapwarden.operators import cleaning
from tapwarden.operators.detections import (
    find_mismatched_batches,
    enrich_predictions,
    filter_alerts,
)
from tapwarden.operators.features import with_features
from tapwarden.operators.labels import ClassDictionary
from tapwarden.session import materialize, spread
from tapwarden.settings import CATCH_UP_SETTINGS, StreamSettings
from tapwarden.sources.stores import MongoStore, ParquetStore, Store
from tapwarden.sources.topics import FolderTopic, Topic
from tapwarden.streaming.detector import DOCUMENT_SCHEMA, Detector
from tapwarden.streaming.publisher import publish_flows


@dataclass(frozen=True)
class DetectorFolder:
    """A detector's checkpoint and its prediction and alert stores.

    Stores are Parquet tables next to the checkpoint, or MongoDB collections if ``mongo_uri`` is set.
    """

    spark: SparkSession
    path: str
    mongo_uri: str | None = None

    def detector(self, model_folder: str, model_name: str = "lr") -> Detector:
        """Load a saved model and class dictionary into a detector that writes to these stores."""
        return Detector(
            load_model(self.spark, model_folder, model_name),
            ClassDictionary.load(self.spark, model_folder),
            self._store("predictions"),
            self._store("alerts"),
        )

    def start(
        self,
        detector: Detector,
        topic: Topic,
        settings: StreamSettings = StreamSettings(),
    ) -> StreamingQuery:
        """Start the detector's streaming query using this folder's checkpoint."""
        return detector.start(self.spark, topic, f"{self.path}/checkpoint", settings)

    def predictions(self) -> DataFrame:
        """Read the stored predictions, one document per scored message."""
        return self._store("predictions").read(self.spark, DOCUMENT_SCHEMA)

    def alerts(self) -> DataFrame:
        """Read the stored alerts, one document per message classified as an attack."""
        return self._store("alerts").read(self.spark, DOCUMENT_SCHEMA)

    def check_alerts(self) -> None:
        """Raise an error unless the alerts exactly match the stored attack predictions."""
        mismatched_batches = find_mismatched_batches(
            filter_alerts(self.predictions()), self.alerts()
        )
        if count := mismatched_batches.count():
            raise RuntimeError(
                f"alerts and attack predictions differ in {count} batches"
            )

    def _store(self, name: str) -> Store:
        if self.mongo_uri is not None:
            return MongoStore(self.mongo_uri, name)
        return ParquetStore(f"{self.path}/{name}")


def replay_flows(flows: DataFrame, detector: Detector, folder: DetectorFolder) -> None:
    """Publish flows to a topic in the folder and run the detector until all are consumed."""
    topic = FolderTopic.for_backlog(f"{folder.path}/topic")
    publish_flows(spread(flows), detector.classes, topic)
    folder.start(detector, topic, CATCH_UP_SETTINGS).awaitTermination()


def compare_with_batch(
    flows: DataFrame, model: Classifier, folder: DetectorFolder
) -> DataFrame:
    """Join each replayed flow's batch prediction with its stored streaming prediction."""
    flow_id = F.col("message_id").alias("flow_id")
    batch_df = model.score(with_features(flows, model.scaling.features)).select(
        "flow_id", "label_idx", F.col("prediction").alias("batch_prediction")
    )
    streamed_df = folder.predictions().select(
        flow_id, "prediction", "predicted_label", "correct"
    )
    alerts_df = folder.alerts().select(flow_id, "is_attack")
    return (
        batch_df.join(streamed_df.hint("merge"), "flow_id", "left")
        .join(alerts_df.hint("merge"), "flow_id", "left")
        .select(
            "flow_id",
            "label_idx",
            F.col("prediction").cast("bigint").alias("stream_prediction"),
            "batch_prediction",
            "predicted_label",
            "correct",
            F.col("is_attack").isNotNull().alias("alerted"),
        )
    )


def backfill_alerts(
    raw_df: DataFrame, model: Classifier, classes: ClassDictionary
) -> DataFrame:
    """Count the predicted attacks in each raw capture and how many match the true label.

    Unlabelled flows are also scored. Missing features are imputed with the exact per-file median.
    """
    flows = cleaning.parse_measures(
        spread(cleaning.drop_header_rows(raw_df)), model.scaling.features
    )
    label_idx = classes.index_of(F.col("label")).alias("label_idx")
    parsed = materialize(flows.select("source_file", label_idx, "measures"))
    scored = model.score(
        cleaning.impute_medians(parsed).withColumnRenamed("measures", "features")
    )
    return (
        filter_alerts(enrich_predictions(scored, classes))
        .groupBy("source_file", "predicted_label")
        .agg(
            F.count("*").alias("alerts"),
            F.count_if("correct").alias("confirmed"),
            F.bool_or("is_high_priority").alias("is_high_priority"),
        )
    )
