"""The classifier interface used by jobs, and the softmax output step shared by all models."""

from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapwarden.functions.arrays import array_of, double, quoted
from tapwarden.models.scaling import Scaling


class Classifier(Protocol):
    """A model that scores both batch and streaming DataFrames."""

    @property
    def scaling(self) -> Scaling:
        """The model's ordered input features and their scaling parameters."""

    def score(self, flows: DataFrame) -> DataFrame:
        """Add ``probabilities``, ``prediction`` and ``confidence`` from the ``features`` array.

        All three are null for a flow with a missing feature.
        """

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model's tables to ``folder``."""


def with_softmax(
    flows: DataFrame, class_scores: Column, num_classes: int, scale: float = 1.0
) -> DataFrame:
    """Add prediction columns from an array of per-class scores, which are multiplied by ``scale``.

    ``probabilities`` is the softmax of the scaled scores, ``prediction`` is the highest-scoring
    class (the lowest index on ties), and ``confidence`` is that class's probability.
    """
    classes = range(num_classes)
    exp_scores = array_of(
        f"exp((get(scores, {index}) - top) * {double(scale)})" for index in classes
    )
    probabilities = array_of(f"get(odds, {index}) / all_odds" for index in classes)
    return (
        flows.withColumn("scores", class_scores)
        # The generator blocks predicate pushdown, which would evaluate the model again.
        .withColumn("scores", F.explode(F.array("scores")))
        .withColumn("top", F.array_max("scores"))
        .withColumn("odds", exp_scores)
        .withColumn(
            "all_odds", F.expr("aggregate(odds, 0D, (total, each) -> total + each)")
        )
        .select(
            *map(quoted, flows.columns),
            F.when(F.col("top").isNotNull(), probabilities).alias("probabilities"),
            (F.array_position("scores", F.col("top")) - 1).alias("prediction"),
            (1 / F.col("all_odds")).alias("confidence"),
        )
    )
