"""Train/val/test splitting, sampling, downsampling and oversampling of flows.

All randomness is derived from the unique ``flow_id``, so reruns and task retries are deterministic.
To select exactly k flows from a class, its k-th smallest random key is used as a threshold. This
avoids sorting or shuffling the flows themselves, regardless of class size.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapwarden.functions.draws import random_key, uniform
from tapwarden.functions.ratios import zero_if_null
from tapwarden.operators.numbering import number_rows
from tapwarden.operators.order_statistics import Rank, compute_order_statistics
from tapwarden.schema import BENIGN_LABEL
from tapwarden.settings import BENIGN_TARGET, SEED, RowBudget, SplitFractions
from tapwarden.side_table import SideTable


def _compute_key_thresholds(
    flows: DataFrame, class_column: str, key: Column, ranks: Mapping[str, Rank]
) -> SideTable:
    """Compute each class's size (``class_flows``) and its random keys at the named ranks."""
    stats = compute_order_statistics(flows, F.array(key), ranks, [class_column])
    thresholds = [F.get(name, 0).alias(name) for name in ranks]
    class_size = F.get("value_count", 0).alias("class_flows")
    return stats.select(class_column, class_size, *thresholds)


def random_split(
    fractions: SplitFractions = SplitFractions(), seed: int = SEED
) -> Column:
    """Return a random split name, drawn independently for each flow."""
    random_value = uniform(seed, "split", "flow_id")
    return (
        F.when(random_value < fractions.train, "train")
        .when(random_value < fractions.train + fractions.val, "val")
        .otherwise("test")
    )


def compute_split_quotas(
    flows: Column, fractions: SplitFractions = SplitFractions()
) -> dict[str, Column]:
    """Compute a class's row count per split, rounding half to even. Test gets the remainder."""
    train = F.rint(flows * fractions.train).cast("bigint")
    val = F.least(F.rint(flows * fractions.val).cast("bigint"), flows - train)
    return {"train_quota": train, "val_quota": val, "test_quota": flows - train - val}


@dataclass(frozen=True)
class Stratification:
    """A stratified split by key thresholds, with exact per-label quotas on the fitted flows."""

    key: Column
    thresholds: SideTable

    @classmethod
    def fit(
        cls,
        flows: DataFrame,
        fractions: SplitFractions = SplitFractions(),
        seed: int = SEED,
    ) -> "Stratification":
        """Compute each label's train and validation key thresholds from flow IDs and labels."""
        key = random_key(seed, "stratified split", "flow_id")
        ranks = {
            "last_train": lambda size: compute_split_quotas(size, fractions)[
                "train_quota"
            ],
            "last_val": lambda size: size
            - compute_split_quotas(size, fractions)["test_quota"],
        }
        return cls(key, _compute_key_thresholds(flows, "label", key, ranks))

    def assign(self, flows: DataFrame) -> DataFrame:
        """Add each flow's ``split`` and ``class_flows``, its label's row count at fit time."""
        split = (
            F.when(self.key <= F.col("last_train"), "train")
            .when(self.key <= F.col("last_val"), "val")
            .otherwise("test")
        )
        assigned_df = self.thresholds.attach(flows, ["label"]).withColumn(
            "split", split
        )
        return assigned_df.drop("last_train", "last_val")


def assign_ordered_splits(
    flows: DataFrame,
    order_by: Sequence[str],
    fractions: SplitFractions = SplitFractions(),
) -> DataFrame:
    """Add ``class_flows`` and ``split``, filling each label's exact quotas in ascending order.

    Ties are broken by ``flow_id``. Only the sort keys are sorted, range-partitioned across all
    labels, to find the split boundaries. The boundary keys are then used as thresholds.
    """
    sort_key = F.struct(*order_by, "flow_id")
    row_no = F.col("number")
    keys_df = flows.select("label", sort_key.alias("place"))
    numbered_df = number_rows(keys_df, ["label", "place"], "number")
    class_stats = numbered_df.groupBy("label").agg(
        F.count("*").alias("class_flows"), (F.min(row_no) - 1).alias("before")
    )
    quotas = compute_split_quotas(F.col("class_flows"), fractions)
    is_last_train = row_no == F.col("before") + quotas["train_quota"]
    is_last_val = (
        row_no == F.col("before") + quotas["train_quota"] + quotas["val_quota"]
    )
    thresholds = (
        SideTable.of(class_stats)
        .attach(numbered_df, ["label"], "inner")
        .where(is_last_train | is_last_val | (row_no == F.col("before") + 1))
        .groupBy("label", "class_flows")
        .agg(
            F.max(F.when(is_last_train, F.col("place"))).alias("last_train"),
            F.max(F.when(is_last_val, F.col("place"))).alias("last_val"),
        )
    )
    return Stratification(sort_key, SideTable.of(thresholds)).assign(flows)


@dataclass(frozen=True)
class Thinning:
    """Downsampling of a majority class from ``class_flows`` rows to ``target``."""

    label: str
    class_flows: int
    target: int
    seed: int = SEED

    @classmethod
    def fit(
        cls,
        flows: DataFrame,
        budget: RowBudget = BENIGN_TARGET,
        seed: int = SEED,
        label: str = BENIGN_LABEL,
    ) -> "Thinning":
        """Count the flows in the class and derive its target size from the total row count."""
        total, class_flows = flows.agg(
            F.count("*"), F.count_if(F.col("label") == label)
        ).first()
        return cls(label, class_flows, min(class_flows, budget.of(total)), seed)

    def keep_probability(self) -> Column:
        """Return each flow's sampling probability, which is 1 for all other classes."""
        fraction = self.target / self.class_flows if self.class_flows else 1.0
        return F.when(F.col("label") == self.label, fraction).otherwise(1.0)

    def kept_by_chance(self) -> Column:
        """Return a Bernoulli sampling predicate that keeps about ``target`` flows of the class."""
        return uniform(self.seed, "thin", "flow_id") < self.keep_probability()

    def kept_exactly(self, flows: DataFrame) -> Column:
        """Return a predicate that downsamples the class in ``flows`` to exactly ``target`` rows."""
        if self.target == self.class_flows:
            return F.lit(True)
        key = random_key(self.seed, "cap", "flow_id")
        in_class = F.col("label") == self.label
        ranks = {"last_kept": lambda _: F.lit(self.target)}
        threshold = _compute_key_thresholds(
            flows.where(in_class), "label", key, ranks
        ).rows.first()
        is_sampled = F.lit(False) if self.target == 0 else key <= threshold["last_kept"]
        return F.when(in_class, is_sampled).otherwise(True)


def sample_flows(flows: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Randomly sample exactly ``size`` flows, or return all flows if there are fewer."""
    key = random_key(seed, "sample", "flow_id")
    threshold = compute_order_statistics(
        flows, F.array(key), {"last": lambda _: F.lit(size)}
    ).rows.first()
    return flows.where(key <= next(iter(threshold["last"]), None))


def mark_class_samples(flows: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Flag ``size`` random flows per class as ``sampled``, or all flows of a smaller class.

    ``class_sampled`` holds the number of sampled flows in the class.
    """
    key = random_key(seed, "class sample", "flow_id")
    thresholds = _compute_key_thresholds(
        flows, "label_idx", key, {"last_sampled": lambda _: F.lit(size)}
    )
    return (
        thresholds.attach(flows, ["label_idx"])
        .withColumn("class_sampled", F.least("class_flows", F.lit(size)))
        .withColumn("sampled", F.coalesce(key <= F.col("last_sampled"), F.lit(False)))
        .drop("class_flows", "last_sampled")
    )


def filter_sampled_flows(flagged_df: DataFrame) -> DataFrame:
    """Keep the flows flagged by ``mark_class_samples`` and drop its helper columns."""
    return flagged_df.where("sampled").drop("sampled", "class_sampled")


def compute_class_sizes(flows: DataFrame) -> SideTable:
    """Count ``class_flows`` per ``label_idx`` and record the total as the ``flows`` metric."""
    sizes = flows.groupBy("label_idx").agg(F.count("*").alias("class_flows"))
    return SideTable.of(sizes, flows=zero_if_null(F.sum("class_flows")))


def _compute_oversample_counts(
    flows: DataFrame, sizes: SideTable, floor: int, num_draws: Column, seed: int
) -> DataFrame:
    """Sample ``num_draws`` flows with replacement from each class smaller than ``floor``.

    IDs are collected only for those classes, so each list has fewer than ``floor`` elements.
    """
    class_size = F.col("class_flows")
    flows_with_sizes = sizes.attach(flows, ["label_idx"], "inner")

    def sample_id(draw_no: Column) -> Column:
        index = F.pmod(random_key(seed, "oversample", "label_idx", draw_no), class_size)
        return F.get("ids", index.cast("int"))

    sampled_ids = F.transform(F.sequence(F.lit(1), num_draws), sample_id)
    extra_copies = (
        flows_with_sizes.where(class_size < floor)
        .groupBy("label_idx", "class_flows")
        .agg(F.sort_array(F.collect_list("flow_id")).alias("ids"))
        .select(F.explode(sampled_ids).alias("flow_id"))
        .groupBy("flow_id")
        .agg(F.count("*").alias("copies"))
    )
    flows_with_copies = SideTable.of(extra_copies).attach(flows_with_sizes, ["flow_id"])
    return flows_with_copies.withColumn("copies", zero_if_null("copies") + 1)


def copies_adding_floor(
    flows: DataFrame, floor: int, seed: int = SEED, sizes: SideTable | None = None
) -> DataFrame:
    """Add ``class_flows`` and ``copies``. Classes smaller than ``floor`` gain ``floor`` extra rows.

    Pass the result of ``compute_class_sizes`` as ``sizes`` to avoid an extra scan.
    """
    return _compute_oversample_counts(
        flows, sizes or compute_class_sizes(flows), floor, F.lit(floor), seed
    )


def copies_up_to_floor(
    flows: DataFrame, floor: int, seed: int = SEED, sizes: SideTable | None = None
) -> DataFrame:
    """Like ``copies_adding_floor``, but oversample smaller classes to exactly ``floor`` rows."""
    shortfall = floor - F.col("class_flows")
    return _compute_oversample_counts(
        flows, sizes or compute_class_sizes(flows), floor, shortfall, seed
    )


def explode_copies(flows: DataFrame) -> DataFrame:
    """Explode each flow into ``copies`` rows, numbered by ``copy_no``."""
    copy_no = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return flows.withColumn("copy_no", copy_no).drop("copies", "class_flows")


def shuffle_flows(flows: DataFrame, seed: int = SEED) -> DataFrame:
    """Put the flows in random order and number them from 1 in ``shuffle_no``."""
    return number_rows(flows, [random_key(seed, "shuffle", "flow_id")], "shuffle_no")
