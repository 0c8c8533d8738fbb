"""Read and write small, human-readable reports as CSV, line-delimited text or JSON."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapwarden.sources import files

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Percent-encodings for characters that would corrupt an entry in a line-delimited file.
_LINE_ESCAPES = (("%", "%25"), ("\n", "%0A"), ("\r", "%0D"))


def round_doubles(df: DataFrame, decimals: int) -> DataFrame:
    """Round all double columns to ``decimals`` places."""
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns({name: F.round(name, decimals) for name in double_columns})


def write_report(
    df: DataFrame,
    path: str,
    order_by: Sequence[Column | str],
    decimals: int | None = None,
    file_per: Sequence[str] = (),
) -> None:
    """Overwrite ``path`` with an aggregated table as CSV with a header row.

    Writes a single file, or one file per partition if ``file_per`` columns are given.
    """
    sorted_df = df.repartition(1).sortWithinPartitions(*file_per, *order_by)
    if decimals is not None:
        sorted_df = round_doubles(sorted_df, decimals)
    sorted_df.write.mode("overwrite").partitionBy(*file_per).options(
        **_CSV_OPTIONS
    ).csv(path)


def read_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV report, failing if the header or any value does not match ``schema``."""
    strict_options = {"multiLine": True, "enforceSchema": False, "mode": "FAILFAST"}
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **strict_options).csv(path)


def write_lines(df: DataFrame, path: str, line: Column, order_by: str) -> None:
    """Overwrite ``path`` with a single text file containing one line per row."""
    for character, escape in _LINE_ESCAPES:
        line = F.replace(line, F.lit(character), F.lit(escape))
    sorted_df = df.repartition(1).sortWithinPartitions(order_by)
    sorted_df.select(line).write.mode("overwrite").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read and unescape the output of ``write_lines`` into a ``line`` column."""
    line = F.col("value")
    for character, escape in reversed(_LINE_ESCAPES):
        line = F.replace(line, F.lit(escape), F.lit(character))
    return spark.read.text(path).select(line.alias("line"))


def write_record(spark: SparkSession, record: dict, path: str) -> None:
    """Overwrite ``path`` with one nested JSON record."""
    files.write_text(
        spark, path, json.dumps(record, indent=2, ensure_ascii=False) + "\n"
    )


def read_record(spark: SparkSession, path: str) -> dict:
    """Read a JSON record written by ``write_record``."""
    return json.loads(files.read_text(spark, path))
