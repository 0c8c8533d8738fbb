"""Parquet persistence and scoring for trained neural networks."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapwarden.models.classifier import with_softmax
from tapwarden.models.networks.kernels import (
    Architecture,
    Convolutional,
    Recurrent,
    Weights,
)
from tapwarden.models.networks.tasks import Scorer
from tapwarden.models.scaling import Scaling
from tapwarden.sources.tables import local_table, read_table, write_table

ARCHITECTURES: dict[str, Architecture] = {"cnn": Convolutional(), "lstm": Recurrent()}

# One row per tensor, named <network>/<layer>/<param> and flattened in row-major order.
_TABLE_NAME = "network_weights"
_SCHEMA = "tensor_name string, dims array<int>, weights array<float>"


@dataclass(frozen=True, eq=False)
class Network:
    """A trained network. Its size (a few MB) depends on the architecture, not on data volume."""

    architecture: Architecture
    scaling: Scaling
    weights: Weights

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str, name: str) -> "Network":
        """Load the ``cnn`` or ``lstm`` from a model directory. Tensor shapes set the layer sizes."""
        weights_df = read_table(spark, model_dir, _TABLE_NAME, _SCHEMA)
        prefix = f"{name}/"
        tensors = weights_df.where(F.col("tensor_name").startswith(prefix)).toArrow()
        if not tensors.num_rows:
            raise ValueError(f"{model_dir} holds no {name} tensors")
        weights = {
            tensor_name.as_py()
            .removeprefix(prefix): np.array(values.values)
            .reshape(dims.as_py())
            for tensor_name, dims, values in zip(*tensors.columns)
        }
        return cls(ARCHITECTURES[name], Scaling.load(spark, model_dir), weights)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the scaling parameters and weights to a model directory."""
        rows = [
            (f"{self.architecture.name}/{name}", tensor.shape, tensor.ravel())
            for name, tensor in self.weights.items()
        ]
        write_table(local_table(spark, rows, _SCHEMA), model_dir, _TABLE_NAME)
        self.scaling.save(spark, model_dir)

    def score(self, flows_df: DataFrame) -> DataFrame:
        """Add the ``probabilities``, ``prediction`` and ``confidence`` columns.

        Scoring uses double precision so that a flow's result does not depend on its batch.
        """
        scorer = Scorer(
            self.architecture, self.weights, self.scaling.centers, self.scaling.spreads
        )
        scores = F.arrow_udf(scorer.class_scores, "array<double>")("features")
        return with_softmax(flows_df, scores, len(self.weights["out/bias"]))
