"""Intermediate Parquet datasets that persist flows between the steps of a job."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapwarden.schema import SPLITS
from tapwarden.sources import files
from tapwarden.sources.tables import empty_table

# Dictionary-encoding all measures would triple write time and reduce size by only an eighth.
_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": False,
    "parquet.enable.dictionary#label": True,
    "parquet.enable.dictionary#source_file": True,
}


def _build_overwrite_writer(df: DataFrame, mode: str) -> DataFrameWriter:
    return df.write.mode("overwrite").options(
        partitionOverwriteMode=mode, **_PARQUET_OPTIONS
    )


def write_stage(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite an entire dataset and read it back."""
    _build_overwrite_writer(df, "static").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_column: str) -> None:
    """Overwrite only the partitions that have rows in ``df``."""
    _build_overwrite_writer(df, "dynamic").partitionBy(partition_column).parquet(path)


def read_stage(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the ``schema`` columns by name, or return an empty DataFrame if ``path`` is missing."""
    if not files.exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path)


def union_flows(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def write_splits(flows: DataFrame, folder: str) -> DataFrame:
    """Write flows partitioned by ``split`` in one pass and read them back."""
    return write_stage(flows, folder, partition_by=["split"])


def read_splits(
    spark: SparkSession, folder: str, schema: StructType | None = None
) -> DataFrame:
    """Read flows from all split folders, deriving ``split`` from the folder name.

    Folders may be named like ``train`` or ``split=train``. They are scanned recursively, and each
    file is read once. Pass a ``schema`` to allow reading an empty dataset.
    """
    candidates = [
        (name, f"{folder}/{prefix}{name}")
        for name in SPLITS
        for prefix in ("", "split=")
    ]
    reader = spark.read.option("recursiveFileLookup", True)
    if schema is not None:
        reader = reader.schema(schema)
    split_dfs = [
        reader.parquet(path).withColumn("split", F.lit(name))
        for name, path in candidates
        if files.exists(spark, path)
    ]
    if split_dfs:
        return union_flows(*split_dfs)
    if schema is None:
        raise FileNotFoundError(f"{folder} has no train, val or test folder")
    return empty_table(spark, schema).withColumn("split", F.lit(None).cast("string"))


class StageFolder:
    """Checkpoints a job's stages so that a rerun resumes after the last completed stage.

    A completed stage is marked with the ``fingerprint`` of the job's input and settings, so output
    from a different input is never reused. Rebuilding a stage also rebuilds all later stages.
    """

    def __init__(self, spark: SparkSession, folder: str, fingerprint: str):
        self._spark = spark
        self._folder = folder
        self._fingerprint = fingerprint
        self.rebuilt: list[str] = []

    def path(self, name: str) -> str:
        """Return the path of a stage."""
        return f"{self._folder}/{name}"

    def ensure(self, name: str, build: Callable[[str], object]) -> str:
        """Return a stage's path, first calling ``build`` to overwrite it if incomplete or stale."""
        path = self.path(name)
        marker = f"{path}/_FINISHED"
        if self.rebuilt or not self._is_current(marker):
            build(path)
            files.write_text(self._spark, marker, self._fingerprint)
            self.rebuilt.append(name)
        return path

    def dataset(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read a stage stored as a single Parquet dataset, building it first if needed."""
        return self._spark.read.parquet(
            self.ensure(name, lambda path: write_stage(build(), path))
        )

    def _is_current(self, marker: str) -> bool:
        spark = self._spark
        return (
            files.exists(spark, marker)
            and files.read_text(spark, marker) == self._fingerprint
        )
