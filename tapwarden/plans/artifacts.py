"""Artifacts that a preparation job writes alongside its splits as inputs for training."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapwarden.functions.arrays import literal_array
from tapwarden.operators.labels import ClassDictionary
from tapwarden.sources.reports import read_lines, read_report, write_lines, write_report
from tapwarden.sources.tables import local_table


@dataclass(frozen=True)
class PreparedFolder:
    """The output directory layout of a preparation job."""

    path: str

    @property
    def splits(self) -> str:
        """Path to the train, validation and test splits."""
        return f"{self.path}/splits"

    @property
    def label_mapping(self) -> str:
        """Path to the label mapping CSV."""
        return f"{self.path}/label_mapping"

    @property
    def feature_ranking(self) -> str:
        """Path to the CSV of features ranked by importance."""
        return f"{self.path}/feature_ranking"

    def report(self, name: str) -> str:
        """Return the path to the named human-readable report."""
        return f"{self.path}/reports/{name}"

    def classes(self, spark: SparkSession) -> ClassDictionary:
        """Load the class dictionary, with flood attacks marked as high priority."""
        mapping = read_label_mapping(spark, self.label_mapping)
        return ClassDictionary.from_mapping(mapping).with_floods_by_name()


def write_class_distribution(distribution: DataFrame, path: str) -> None:
    """Write a class distribution as a single CSV, largest class first."""
    write_report(distribution, path, ["class_rank"], decimals=3)


def write_label_mapping(mapping: DataFrame, path: str) -> None:
    """Write a label mapping as a single CSV of ``label_idx`` and ``label_name``."""
    write_report(mapping.select("label_idx", "label_name"), path, ["label_idx"])


def read_label_mapping(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_label_mapping``, restoring empty names that CSV reads as null."""
    return read_report(spark, path, "label_idx bigint, label_name string").fillna("")


def write_label_lines(mapping: DataFrame, path: str) -> None:
    """Write a label mapping as ``index: label`` lines."""
    write_lines(
        mapping, path, F.concat("label_idx", F.lit(": "), "label_name"), "label_idx"
    )


def read_label_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a label mapping written by ``write_label_lines``."""
    parts = F.split("line", ": ", 2)
    return read_lines(spark, path).select(
        parts[0].cast("bigint").alias("label_idx"), parts[1].alias("label_name")
    )


def write_column_list(spark: SparkSession, names: Sequence[str], path: str) -> None:
    """Write column names, one per line."""
    names_df = local_table(spark, list(enumerate(names)), "position int, name string")
    write_lines(names_df, path, F.col("name"), "position")


def read_column_list(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> list[str]:
    """Return the ``columns`` that appear in a list written by ``write_column_list``."""
    is_known_column = F.array_contains(literal_array(columns, "string"), F.col("line"))
    saved_names = {
        row.line for row in read_lines(spark, path).where(is_known_column).collect()
    }
    return [name for name in columns if name in saved_names]
