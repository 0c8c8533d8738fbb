"""Multinomial logistic regression detector, trained with MLlib and persisted as plain tables."""

import time
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapwarden.functions.arrays import array_of, literal_array, double
from tapwarden.models.classifier import with_softmax
from tapwarden.models.scaling import Scaling
from tapwarden.models.training_set import TrainingSet, repartition_for_training
from tapwarden.operators.labels import MAX_CLASSES
from tapwarden.session import materialize, run_concurrently
from tapwarden.settings import LogisticSettings
from tapwarden.sources.tables import (
    collect_bounded,
    local_table,
    read_table,
    write_table,
)

_TABLE_NAME = "linear_model"
_SCHEMA = "label_idx bigint, intercept double, coefficients array<double>"

_MIN_ROWS_PER_TASK = 30_000

# Intercept for a class with no training rows, which forces its probability to 0.
_ABSENT_CLASS_INTERCEPT = -1e308

# Score terms are divided by this factor before summing, so even the largest double cannot overflow.
# It is a power of two, so the scaling loses no precision.
_SCORE_UNIT = 2.0**512


@dataclass(frozen=True, eq=False)
class LinearModel:
    """Linear classifier with class scores ``intercepts + coefficients @ scaled_inputs``."""

    scaling: Scaling
    intercepts: np.ndarray
    coefficients: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LinearModel":
        """Load the scaling parameters and coefficients from a model directory."""
        model_df = read_table(spark, model_dir, _TABLE_NAME, _SCHEMA)
        rows = sorted(collect_bounded(model_df, MAX_CLASSES, "classes"))
        return cls(
            Scaling.load(spark, model_dir),
            np.array([row.intercept for row in rows]),
            np.array([row.coefficients for row in rows]),
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the scaling parameters and coefficients to a model directory."""
        rows = zip(count(), self.intercepts.tolist(), self.coefficients.tolist())
        write_table(local_table(spark, list(rows), _SCHEMA), model_dir, _TABLE_NAME)
        self.scaling.save(spark, model_dir)

    def score(self, flows_df: DataFrame) -> DataFrame:
        """Add the ``probabilities``, ``prediction`` and ``confidence`` columns.

        The model is expressed as column arithmetic so Spark can compile it. Missing features are
        checked once up front, which avoids a null check in every term of the sums.
        """
        inputs = {
            f"input_{slot}": F.expr(
                f"coalesce({self.scaling.input_sql(slot, _SCORE_UNIT)}, 0D)"
            )
            for slot in range(len(self.scaling.features))
        }

        def build_score_sql(intercept: float, coefs: np.ndarray) -> str:
            terms = [
                f"{double(weight)} * {name}"
                for weight, name in zip(coefs, inputs)
                if weight
            ]
            return " + ".join([double(intercept / _SCORE_UNIT), *terms])

        is_complete = F.forall(
            "features", lambda value: value.isNotNull() & ~F.isnan(value)
        )
        scores = F.when(
            is_complete,
            array_of(map(build_score_sql, self.intercepts, self.coefficients)),
        )
        scored_df = with_softmax(
            flows_df.withColumns(inputs), scores, len(self.intercepts), _SCORE_UNIT
        )
        return scored_df.drop(*inputs)


@dataclass(frozen=True)
class LogisticFit:
    """A fitted model and its objective history, including the initial value."""

    model: LinearModel
    settings: LogisticSettings
    objectives: tuple[float, ...]
    seconds: float

    @property
    def converged(self) -> bool:
        """Whether training stopped before reaching ``max_iter``."""
        return len(self.objectives) < self.settings.max_iter

    def history(self, spark: SparkSession) -> DataFrame:
        """Return one row per objective value, with the initial and final values and ``converged``."""
        summary = (self.objectives[0], self.objectives[-1], self.converged)
        return local_table(
            spark,
            [
                (step, objective, *summary)
                for step, objective in enumerate(self.objectives, 1)
            ],
            "step_no int, objective double, initial_objective double, final_objective double,"
            " converged boolean",
        )


def fit_logistic(
    training: TrainingSet, settings: LogisticSettings = LogisticSettings()
) -> LogisticFit:
    """Fit a single class-weighted logistic regression model."""
    return fit_logistic_grid(training, [settings])[0]


def fit_logistic_grid(
    training: TrainingSet, grid: Sequence[LogisticSettings]
) -> list[LogisticFit]:
    """Fit one model per grid point concurrently, sharing one materialized copy of the data.

    Classes with no training rows are excluded because they have no finite optimum to converge to.
    """
    present = sorted(training.class_rows)
    train_df = repartition_for_training(
        training.rows, training.row_count, "row_key", _MIN_ROWS_PER_TASK
    ).select(
        (
            F.array_position(literal_array(present, "bigint"), F.col("label_idx")) - 1
        ).alias("label"),
        "class_weight",
        array_to_vector("inputs").alias("features"),
    )
    fit = partial(_fit, materialize(train_df), training, present)
    return run_concurrently(
        train_df.sparkSession, [partial(fit, settings) for settings in grid]
    )


def _fit(
    rows: DataFrame,
    training: TrainingSet,
    present: list[int],
    settings: LogisticSettings,
) -> LogisticFit:
    start_time = time.perf_counter()
    intercepts = np.full(len(training.classes), _ABSENT_CLASS_INTERCEPT)
    coefficients = np.zeros((len(training.classes), len(training.scaling.features)))
    if len(present) == 1:
        intercepts[present], objectives = 0.0, [0.0]
    else:
        lr_model = LogisticRegression(
            family="multinomial",
            weightCol="class_weight",
            regParam=settings.reg_param,
            elasticNetParam=settings.elastic_net,
            maxIter=settings.max_iter,
            tol=settings.tolerance,
        ).fit(rows)
        intercepts[present] = lr_model.interceptVector.toArray()
        coefficients[present] = lr_model.coefficientMatrix.toArray()
        objectives = lr_model.summary.objectiveHistory
    model = LinearModel(training.scaling, intercepts, coefficients)
    return LogisticFit(
        model, settings, tuple(objectives), time.perf_counter() - start_time
    )
