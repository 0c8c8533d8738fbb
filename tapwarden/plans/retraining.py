"""Retrain the logistic detector on labelled traffic and promote the new model if it scores higher."""

import json
import logging
import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapwarden.models.logistic import LinearModel, fit_logistic
from tapwarden.models.training_set import TrainingSet
from tapwarden.operators import evaluation
from tapwarden.operators.features import assemble_features
from tapwarden.operators.labels import ClassDictionary
from tapwarden.session import materialize_with_metrics, run_concurrently
from tapwarden.sources import files
from tapwarden.streaming.messages import decode_messages, is_scorable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelRegistry:
    """A model store with one folder per version and a serving record naming the served version.

    Versions are immutable, and the record is written atomically and references only complete
    versions. A job interrupted at any point therefore leaves one complete model being served.
    """

    spark: SparkSession
    path: str

    def folder(self, version: str) -> str:
        """Return the path of a version's model folder."""
        return f"{self.path}/versions/{version}"

    def add(self, model: LinearModel, classes: ClassDictionary) -> str:
        """Save a model as a new version, without serving it."""
        version = uuid.uuid4().hex
        model.save(self.spark, self.folder(version))
        classes.save(self.spark, self.folder(version))
        return version

    def serve(self, version: str, **metadata: object) -> None:
        """Set the served version, recording ``metadata`` that explains the decision."""
        record = json.dumps({"served": version, **metadata}, indent=2)
        files.write_next_version(self.spark, self.path, "served", record)

    def record(self) -> dict | None:
        """Return the latest serving record, or ``None`` if no version has been served."""
        return json.loads(
            files.read_latest_version(self.spark, self.path, "served") or "null"
        )

    def load(self, role: str = "served") -> LinearModel:
        """Load the ``served``, ``current`` or ``candidate`` model from the serving record."""
        return LinearModel.load(self.spark, self.folder(self.record()[role]))


def retrain_and_promote(
    splits: DataFrame, messages: DataFrame, registry: ModelRegistry
) -> dict:
    """Fit a candidate on the train split and labelled messages, and return the new serving record.

    The candidate is promoted only if its weighted F1 on the validation split is strictly higher
    than the served model's.
    """
    spark = splits.sparkSession
    current_version = registry.record()["served"]
    current = registry.load()
    classes = ClassDictionary.load(spark, registry.folder(current_version))
    features = current.scaling.features
    feedback, message_counts = _extract_feedback_flows(
        decode_messages(messages, features), classes
    )
    flows = assemble_features(splits, features)
    train = flows.where("split = 'train'").drop("split").unionByName(feedback)
    training_set = TrainingSet.build(train, features, classes)
    candidate = fit_logistic(training_set).model

    def compute_weighted_f1(model: LinearModel) -> float:
        pairs = evaluation.count_confusion_pairs(
            model.score(flows.where("split = 'val'"))
        )
        return evaluation.overall_metrics(pairs).first().weighted_f1

    eval_steps = [
        partial(compute_weighted_f1, current),
        partial(compute_weighted_f1, candidate),
    ]
    current_f1, candidate_f1, candidate_version = run_concurrently(
        spark, [*eval_steps, partial(registry.add, candidate, classes)]
    )
    registry.serve(
        candidate_version if candidate_f1 > current_f1 else current_version,
        current=current_version,
        candidate=candidate_version,
        promoted=candidate_f1 > current_f1,
        val_weighted_f1={"current": current_f1, "candidate": candidate_f1},
        training_rows=training_set.train_flows,
        messages=message_counts,
    )
    log.info("%s", record := registry.record())
    return record


def _extract_feedback_flows(
    decoded: DataFrame, classes: ClassDictionary
) -> tuple[DataFrame, dict]:
    """Return scorable messages with a known class as training flows, plus used/skipped counts."""
    is_usable = (is_scorable() & classes.contains(F.col("label_idx"))).eqNullSafe(True)
    flow_id = F.xxhash64(F.lit("feedback"), "message_id").alias("flow_id")
    flows, counts = materialize_with_metrics(
        decoded.select(flow_id, "label_idx", "features", is_usable.alias("is_usable")),
        used=F.count_if("is_usable"),
        left_out=F.count_if(~F.col("is_usable")),
    )
    return flows.where("is_usable").drop("is_usable"), counts
