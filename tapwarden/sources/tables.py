"""Helpers for named Parquet tables in a folder and small in-memory tables."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from tapwarden.session import tune_session


def table_path(folder: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of Parquet files."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a table after tuning the session for wide schemas."""
    return tune_session(spark).read.load(table_path(folder, name), "parquet", schema)


def write_table(df: DataFrame, folder: str, name: str) -> None:
    """Write a small table, such as a model component, as a single Parquet file."""
    writer = (
        df.coalesce(1)
        .write.mode("overwrite")
        .option("parquet.enable.dictionary", False)
    )
    writer.parquet(table_path(folder, name))


def to_struct_type(schema: StructType | str) -> StructType:
    """Return the schema as a StructType, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return local_table(spark, [], to_struct_type(schema).toDDL())


def local_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so its plan needs no Python workers."""
    struct_type = to_struct_type(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a DataFrame to the driver, raising ValueError if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} {description}")
    return rows
