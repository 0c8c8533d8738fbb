"""Queries that split, sample, downsample and oversample flows.

Most write the resulting flows with all columns and return the sampling outcome for each input flow.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapwarden.operators import distributions, sampling
from tapwarden.plans import preparation
from tapwarden.plans.artifacts import write_class_distribution
from tapwarden.queries import inputs
from tapwarden.session import resolve_output_folder
from tapwarden.settings import CLASS_FLOOR, CLASS_SAMPLE
from tapwarden.side_table import SideTable
from tapwarden.sources.stages import write_splits, write_stage
from tapwarden.sources.tables import read_table


def split_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each class's train, validation and test row counts for a stratified split."""
    class_sizes = distributions.count_flows(inputs.labelled(spark, data_dir), "label")
    return class_sizes.withColumns(sampling.compute_split_quotas(F.col("flows")))


def random_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Randomly split the labelled flows 70/15/15, assigning each flow independently."""
    flows = inputs.labelled(spark, data_dir).withColumn(
        "split", sampling.random_split()
    )
    splits = write_splits(flows, resolve_output_folder(spark, "splits", output))
    return splits.select("flow_id", "label", "split")


def stratified_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the labelled flows so that every class meets its 70/15/15 quotas exactly."""
    flows = inputs.labelled(spark, data_dir)
    splits = sampling.Stratification.fit(flows).assign(flows)
    write_splits(
        splits.drop("class_flows"), resolve_output_folder(spark, "splits", output)
    )
    return splits.select("flow_id", "label", "class_flows", "split")


def split_by_time(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split each class 70/15/15 chronologically so that models are evaluated on later flows."""
    output = resolve_output_folder(spark, "timed-splits", output)
    splits = preparation.write_ordered_splits(
        read_table(spark, data_dir, "raw_flows"), output
    )
    return splits.select("flow_id", "label", "timestamp_unix", "class_flows", "split")


def downsample_benign(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Downsample benign flows to approximately the target count, keeping all attacks."""
    flows = inputs.labelled(spark, data_dir)
    downsampler = sampling.Thinning.fit(flows)
    is_sampled = downsampler.kept_by_chance()
    write_stage(
        flows.where(is_sampled), resolve_output_folder(spark, "balanced", output)
    )
    probability = downsampler.keep_probability()
    return flows.select(
        "flow_id",
        "label",
        probability.alias("keep_probability"),
        is_sampled.alias("kept"),
    )


def cap_benign(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Downsample benign flows to exactly the target count, keeping all attacks."""
    flows = inputs.labelled(spark, data_dir)
    output = resolve_output_folder(spark, "balanced", output)
    is_sampled = sampling.Thinning.fit(flows).kept_exactly(flows)
    balanced = write_stage(flows.where(is_sampled), f"{output}/flows")
    distribution = distributions.class_distribution(balanced)
    write_class_distribution(distribution, f"{output}/class_distribution")
    class_sizes = SideTable.of(
        distribution.select("label", F.col("flows").alias("class_kept"))
    )
    with_class_sizes = class_sizes.attach(flows, ["label"])
    return with_class_sizes.select(
        "flow_id", "label", "class_kept", is_sampled.alias("kept")
    )


def class_balance_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare class counts and percentages before and after downsampling benign flows."""
    flows = inputs.labelled(spark, data_dir)
    is_sampled = sampling.Thinning.fit(flows).kept_exactly(flows)
    return distributions.class_shares_before_and_after(flows, is_sampled)


def sample_per_class(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Draw an equal-sized sample from each class of the train split."""
    train = inputs.split(spark, data_dir, "train")
    with_sample_flags = sampling.mark_class_samples(
        train, CLASS_SAMPLE.of(train.count())
    )
    write_stage(
        sampling.filter_sampled_flows(with_sample_flags),
        resolve_output_folder(spark, "class-sample", output),
    )
    return with_sample_flags.select("flow_id", "label_idx", "class_sampled", "sampled")


def oversample_additive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Oversample each minority train class, adding as many copies as the minimum class size."""
    train = inputs.split(spark, data_dir, "train")
    class_sizes = sampling.compute_class_sizes(train)
    min_size = CLASS_FLOOR.of(class_sizes.measured["flows"])
    class_size = F.col("class_flows")
    with_copy_counts = sampling.copies_adding_floor(train, min_size, sizes=class_sizes)
    write_stage(
        sampling.explode_copies(with_copy_counts),
        resolve_output_folder(spark, "enlarged", output),
    )
    expected_extra = F.when(class_size < min_size, min_size / class_size).otherwise(0.0)
    return with_copy_counts.select(
        "flow_id", "label_idx", expected_extra.alias("expected_extra"), "copies"
    )


def oversample_to_floor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Randomly oversample each minority train class to exactly the minimum class size."""
    train = inputs.split(spark, data_dir, "train")
    class_sizes = sampling.compute_class_sizes(train)
    min_size = CLASS_FLOOR.of(class_sizes.measured["flows"])
    with_copy_counts = sampling.copies_up_to_floor(train, min_size, sizes=class_sizes)
    write_stage(
        sampling.explode_copies(with_copy_counts),
        resolve_output_folder(spark, "enlarged", output),
    )
    class_rows = F.greatest("class_flows", F.lit(min_size))
    return with_copy_counts.select(
        "flow_id", "label_idx", class_rows.alias("class_rows"), "copies"
    )


def shuffle_train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each train flow a position in a random permutation."""
    train = inputs.split(spark, data_dir, "train")
    return sampling.shuffle_flows(train.select("flow_id", "label_idx"))
