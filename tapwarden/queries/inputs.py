"""Shared loaders that read query inputs from a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapwarden.operators.cleaning import filter_labelled_flows, parse_measures
from tapwarden.operators.labels import ClassDictionary
from tapwarden.plans.training import TrainingData
from tapwarden.session import new_run_folder, spread
from tapwarden.sources.landing import restore_files
from tapwarden.sources.tables import read_table, table_path
from tapwarden.sources.topics import FolderTopic


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled raw flows, leaving their values as unparsed strings."""
    return filter_labelled_flows(read_table(spark, data_dir, "raw_flows"))


def parsed(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the given columns of the labelled flows, plus ``measures`` parsed as numbers."""
    return parse_measures(spread(labelled(spark, data_dir))).select(
        *columns, "measures"
    )


def split(spark: SparkSession, data_dir: str, split_name: str) -> DataFrame:
    """Read the prepared flows for the given split."""
    return read_table(spark, data_dir, "flow_splits").where(
        F.col("split") == split_name
    )


def load_training_data(spark: SparkSession, data_dir: str) -> TrainingData:
    """Load the prepared flows, top-ranked features and class dictionary."""
    return TrainingData.of(
        read_table(spark, data_dir, "flow_splits"),
        read_table(spark, data_dir, "feature_ranking"),
        ClassDictionary.load(spark, data_dir),
    )


def create_landing_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the files archived in ``capture_lines`` to a new folder and return its path."""
    lines = read_table(spark, data_dir, "capture_lines")
    return restore_files(lines, new_run_folder(spark, "landing"))


def message_topic(data_dir: str) -> FolderTopic:
    """Return a topic backed by the ``flow_messages`` table."""
    return FolderTopic(table_path(data_dir, "flow_messages"))
