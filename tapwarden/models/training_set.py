"""Training data preparation: oversampling, class weighting and feature scaling."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapwarden.functions.arrays import literal_array
from tapwarden.functions.draws import random_key
from tapwarden.models.scaling import Scaling
from tapwarden.operators import sampling
from tapwarden.operators.labels import ClassDictionary
from tapwarden.operators.weighting import class_weight
from tapwarden.session import run_concurrently, choose_partition_count
from tapwarden.settings import BalanceSettings
from tapwarden.sources.tables import collect_bounded

_MAX_ROWS_PER_TASK = 500_000


def repartition_for_training(
    df: DataFrame, row_count: int, key: str, min_rows_per_task: int
) -> DataFrame:
    """Repartition evenly by ``key``, with a deterministic row order, for iterative training.

    Every iteration incurs per-task overhead, so small datasets get few partitions.
    """
    num_partitions = choose_partition_count(
        df.sparkSession, row_count, min_rows_per_task, _MAX_ROWS_PER_TASK
    )
    return df.repartition(num_partitions, key).sortWithinPartitions(key)


@dataclass(frozen=True)
class TrainingSet:
    """The oversampled, class-weighted training split and the statistics fitted on it.

    ``train_flows`` is the flow count before oversampling. ``class_rows`` holds the per-class
    counts after it.
    """

    enlarged: DataFrame
    scaling: Scaling
    classes: ClassDictionary
    train_flows: int
    floor: int
    class_rows: dict[int, int]
    class_weights: dict[int, float]

    @classmethod
    def build(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        classes: ClassDictionary,
        settings: BalanceSettings = BalanceSettings(),
        for_network: bool = False,
    ) -> "TrainingSet":
        """Oversample, weight and scale training flows that have a ``features`` array column.

        Classes with fewer than ``floor`` flows are oversampled. For the logistic model, they gain
        ``floor`` extra rows, weights use the total before oversampling, and scaling uses the sample
        standard deviation. For a network, they are oversampled up to ``floor`` rows, weights use
        the total after oversampling, and scaling uses the population standard deviation. The total,
        floor and weights are all derived from a single per-class count.
        """
        class_sizes = sampling.compute_class_sizes(train_df)
        train_flows = class_sizes.measured["flows"]
        class_size = F.col("class_flows")
        if not train_flows or not features:
            raise ValueError("a detector needs train flows and at least one feature")
        floor = settings.class_floor.of(train_flows)
        if for_network:
            count_copies = sampling.copies_up_to_floor
            target_size = F.lit(floor)
            total = None
        else:
            count_copies = sampling.copies_adding_floor
            target_size = class_size + floor
            total = train_flows
        oversampled_df = sampling.explode_copies(
            count_copies(train_df, floor, settings.seed, class_sizes)
        )
        final_size = F.when(class_size < floor, target_size).otherwise(class_size)
        weights_df = class_sizes.rows.select(
            "label_idx", final_size.alias("flows")
        ).withColumn(
            "class_weight", class_weight(F.col("flows"), classes, settings, total)
        )
        scaling, class_stats = run_concurrently(
            train_df.sparkSession,
            [
                lambda: Scaling.fit(oversampled_df, features, population=for_network),
                lambda: sorted(
                    collect_bounded(weights_df, len(classes), "train classes")
                ),
            ],
        )
        row_key = random_key(settings.seed, "train order", "flow_id", "copy_no").alias(
            "row_key"
        )
        return cls(
            oversampled_df.select(row_key, "label_idx", "features"),
            scaling,
            classes,
            train_flows,
            floor,
            class_rows={row.label_idx: row.flows for row in class_stats},
            class_weights={row.label_idx: row.class_weight for row in class_stats},
        )

    @property
    def rows(self) -> DataFrame:
        """Rows with a random ``row_key``, ``label_idx``, ``class_weight`` and scaled ``inputs``."""
        weights = literal_array(
            self.class_weights.get(index) for index in range(len(self.classes))
        )
        weight = F.get(weights, F.col("label_idx").cast("int")).alias("class_weight")
        inputs = self.scaling.inputs().alias("inputs")
        return self.enlarged.select("row_key", "label_idx", weight, inputs)

    @property
    def row_count(self) -> int:
        """The number of rows after oversampling."""
        return sum(self.class_rows.values())
