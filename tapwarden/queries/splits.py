"""Queries for class balance checks and class weights on ``flow_splits``."""

from pyspark.sql import DataFrame, SparkSession

from tapwarden.operators import distributions, weighting
from tapwarden.operators.labels import ClassDictionary
from tapwarden.queries import inputs
from tapwarden.session import resolve_output_folder
from tapwarden.sources.reports import write_report
from tapwarden.sources.tables import read_table


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and percentage of the train, validation and test splits."""
    return distributions.split_sizes(read_table(spark, data_dir, "flow_splits"))


def split_class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution within each split."""
    flows = read_table(spark, data_dir, "flow_splits")
    return distributions.class_distribution_by_split(
        flows, ClassDictionary.load(spark, data_dir)
    )


def split_distribution(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return per-split counts for each class and write them to a CSV report."""
    distribution = distributions.split_distribution(
        read_table(spark, data_dir, "flow_splits")
    )
    write_report(
        distribution,
        resolve_output_folder(spark, "split-distribution", output),
        ["class_rank"],
    )
    return distribution


def split_distribution_common(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-split counts for the classes present in all three splits."""
    return distributions.get_classes_in_all_splits(
        read_table(spark, data_dir, "flow_splits")
    )


def missing_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classes missing from each split. An empty result means the check passed."""
    return distributions.missing_classes(read_table(spark, data_dir, "flow_splits"))


def top_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent classes with their per-split counts."""
    return distributions.get_top_classes(read_table(spark, data_dir, "flow_splits"))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's training weight before and after oversampling minority classes."""
    train_df = inputs.split(spark, data_dir, "train")
    classes = ClassDictionary.load(spark, data_dir)
    return weighting.weights_with_and_without_filling(train_df, classes)


def attach_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join class weights computed on the train split to every flow."""
    flows = read_table(spark, data_dir, "flow_splits")
    classes = ClassDictionary.load(spark, data_dir)
    weights = weighting.class_weights(flows.where("split = 'train'"), classes)
    weighted_df = weighting.attach_weights(flows, weights)
    return weighted_df.select("flow_id", "split", "label_idx", "class_weight")
