"""Data quality checks for capture file lines (``file_path``, ``line_no``, ``line_text``)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapwarden.functions.arrays import literal_array
from tapwarden.functions.cells import CELL_TYPES, infer_cell_type_index, is_blank
from tapwarden.functions.ratios import zero_if_null
from tapwarden.side_table import SideTable


def _split_header_and_data_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the header lines and data lines of top-level CSV files, ignoring subdirectories."""
    path = F.col("file_path")
    csv_lines = lines.where(path.endswith(".csv") & ~path.contains("/"))
    headers = csv_lines.where("line_no = 1").select(
        path, F.col("line_text").alias("header")
    )
    return headers, csv_lines.where("line_no > 1")


def header_drift(lines: DataFrame) -> DataFrame:
    """Detect schema drift by comparing each file's header with that of the first file by name."""
    headers, _ = _split_header_and_data_lines(lines)
    reference_header = headers.agg(F.min_by("header", "file_path")).scalar()
    actual = F.split("header", ",")
    expected = F.split("target", ",")
    return headers.withColumn("target", reference_header).select(
        "file_path",
        F.size(actual).alias("column_count"),
        F.array_join(F.array_except(expected, actual), ",").alias("missing_columns"),
        F.array_join(F.array_except(actual, expected), ",").alias("extra_columns"),
        (
            F.array_intersect(actual, expected) == F.array_intersect(expected, actual)
        ).alias("same_order"),
        (F.col("header") == F.col("target")).alias("conforms"),
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return lines a permissive reader would skip, pad, truncate or misread, with a ``reason``."""
    headers, data_lines = _split_header_and_data_lines(lines)
    text = F.col("line_text")
    cell_count = F.col("cell_count")
    expected_count = F.col("expected_cells")
    header_lookup = SideTable.of(
        headers.withColumn("expected_cells", F.size(F.split("header", ",")))
    )
    comma_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(",")))
    reason = (
        F.when(is_blank(text), "blank")
        .when(text == F.col("header"), "repeated_header")
        .when(cell_count < expected_count, "too_few_cells")
        .when(cell_count > expected_count, "too_many_cells")
    )
    return (
        header_lookup.attach(
            data_lines.withColumn("cell_count", comma_count + 1), ["file_path"], "inner"
        )
        .select(
            "file_path",
            "line_no",
            reason.alias("reason"),
            cell_count,
            expected_count,
            text,
        )
        .where(F.col("reason").isNotNull())
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Count non-empty cells per file and column, and infer the narrowest type that fits them."""
    headers, data_lines = _split_header_and_data_lines(lines)
    column_names = F.posexplode(F.split("header", ",")).alias("position", "column_name")
    cells = F.posexplode(F.split("line_text", ",")).alias("position", "cell")
    column_stats = (
        data_lines.where(~is_blank(F.col("line_text")))
        .select("file_path", cells)
        .where(F.col("cell") != "")
        .groupBy("file_path", "position")
        .agg(
            F.count("*").alias("cells"),
            F.max(infer_cell_type_index(F.col("cell"))).alias("type_no"),
        )
    )
    return (
        headers.select("file_path", column_names)
        .join(column_stats, ["file_path", "position"], "left")
        .select(
            "file_path",
            "column_name",
            (F.col("position") + 1).alias("column_no"),
            zero_if_null("cells").alias("filled_cells"),
            F.get(literal_array(CELL_TYPES, "string"), zero_if_null("type_no")).alias(
                "inferred_type"
            ),
        )
    )
