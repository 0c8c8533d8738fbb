"""Feature standardization (centering and scaling) for model inputs."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapwarden.functions.arrays import array_of, double
from tapwarden.sources.tables import (
    collect_bounded,
    local_table,
    read_table,
    write_table,
)

MAX_FEATURES = 10_000

_TABLE_NAME = "feature_scaling"
_SCHEMA = "feature string, slot int, center double, spread double"


@dataclass(frozen=True)
class Scaling:
    """Standardizes each feature as ``(features[slot] - centers[slot]) / spreads[slot]``."""

    features: tuple[str, ...]
    centers: tuple[float, ...]
    spreads: tuple[float, ...]

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str], population: bool = False
    ) -> "Scaling":
        """Compute the mean and sample standard deviation of each ``features`` slot in one pass.

        A feature that is constant in the training data scales to 0 for every flow. With
        ``population``, the population standard deviation is used instead, and constant features
        are centered but not scaled.
        """
        summarizer = Summarizer.metrics("count", "mean", "variance", "min", "max")
        # Group by a constant so that empty input returns no rows instead of raising an error.
        stats = (
            train_df.groupBy(F.lit(True))
            .agg(summarizer.summary(array_to_vector("features")))
            .first()
        )
        centers = np.zeros(len(features))
        spreads = np.full(len(features), 1.0 if population else np.inf)
        if stats is not None:
            count, *vectors = stats[-1]
            mean, variance, mins, maxs = (vector.toArray() for vector in vectors)
            std = np.sqrt(variance * ((count - 1) / count if population else 1))
            is_scalable = (mins < maxs) & (std > 0) & np.isfinite(std)
            centers = np.where(is_scalable, mean, mins)
            spreads = np.where(is_scalable, std, spreads)
        return cls(tuple(features), tuple(centers.tolist()), tuple(spreads.tolist()))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Scaling":
        """Load the scaling parameters from a model directory."""
        scaling_df = read_table(spark, model_dir, _TABLE_NAME, _SCHEMA)
        rows = sorted(
            collect_bounded(scaling_df, MAX_FEATURES, "features"),
            key=lambda row: row.slot,
        )
        return cls(
            *(
                tuple(row[name] for row in rows)
                for name in ("feature", "center", "spread")
            )
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the feature order and scaling parameters to a model directory."""
        rows = zip(self.features, range(len(self.features)), self.centers, self.spreads)
        write_table(local_table(spark, list(rows), _SCHEMA), model_dir, _TABLE_NAME)

    def input_sql(self, slot: int, unit: float = 1.0) -> str:
        """Return SQL for the standardized value of ``features[slot]``, divided by ``unit``."""
        value_sql = f"get(features, {slot}) * {double(1 / unit)}"
        return f"({value_sql} - {double(self.centers[slot] / unit)}) / {double(self.spreads[slot])}"

    def inputs(self) -> Column:
        """Return the standardized ``features`` array as a column."""
        # Adding zero normalizes the -0.0 that an infinite spread can produce to 0.0.
        scaled_exprs = (
            f"{self.input_sql(slot)} + 0D" for slot in range(len(self.features))
        )
        return array_of(scaled_exprs).cast("array<double>")
