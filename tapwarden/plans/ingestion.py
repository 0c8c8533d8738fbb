"""Ingest a landing folder of CSV captures into one typed Parquet dataset per file, and merge them."""

from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tapwarden.functions.arrays import literal_array, count_nulls
from tapwarden.functions.cells import parse_numbers
from tapwarden.functions.ratios import zero_if_null
from tapwarden.operators.cleaning import (
    impute_medians,
    is_header_row,
    trim_labels,
    unpack_measures,
)
from tapwarden.schema import MEASURES
from tapwarden.session import (
    materialize,
    materialize_with_metrics,
    new_run_folder,
    run_concurrently,
    choose_partition_count,
)
from tapwarden.side_table import SideTable
from tapwarden.sources import captures, files
from tapwarden.sources.stages import (
    read_stage,
    replace_partitions,
    union_flows,
    write_stage,
)

STANDARD_SCHEMA = "flow_id bigint, flow_time string, label string, " + ", ".join(
    f"{name} double" for name in MEASURES
)

# Minimum and maximum rows per file in the merged dataset.
_ROWS_PER_MERGED_FILE = (25_000, 500_000)


def _numeric_columns() -> Column:
    """Return each header column's ``name`` and ``position``, except time and label, sorted by name.

    Columns other than the standard measures are prefixed, so a capture's own ``Flow ID`` does not
    collide with ``flow_id``. If two header names normalize to the same column name, the later one
    is also prefixed with its position.
    """

    def describe_column(name: Column, position: Column) -> Column:
        is_duplicate = F.array_position("columns", name) <= position
        output_name = (
            F.when(
                is_duplicate, F.concat(F.lit("repeated_"), position, F.lit("_"), name)
            )
            .when(F.array_contains(literal_array(MEASURES, "string"), name), name)
            .when(~name.isin(*captures.TEXT_COLUMNS), F.concat(F.lit("extra_"), name))
        )
        return F.struct(output_name.alias("name"), position.alias("position"))

    column_structs = F.transform("columns", describe_column)
    return F.sort_array(
        F.filter(column_structs, lambda column: column["name"].isNotNull())
    )


def _detect_file_layouts(headers: DataFrame) -> DataFrame:
    """Return one row per file. Files with the same columns, in any order, share a ``layout``."""
    header_label = F.get(
        F.split("header", ","), captures.column_positions(["label"])[0]
    )
    return headers.withColumn("numeric", _numeric_columns()).select(
        "file_path",
        F.regexp_replace("file_path", r"\.csv\z", "").alias("file_stem"),
        F.size("columns").alias("column_count"),
        F.trim(header_label).alias("header_label"),
        captures.column_positions(captures.TEXT_COLUMNS).alias("text_positions"),
        F.col("numeric.position").alias("measure_positions"),
        F.col("numeric.name").alias("names"),
        F.xxhash64("numeric.name").alias("layout"),
    )


def _parse_lines(folder: captures.CaptureFolder, layouts: DataFrame) -> DataFrame:
    """Return all data lines with parsed measures and the ``is_header`` and ``is_flow`` flags."""
    cells = trim_labels(folder.cells(layouts.drop("names", "column_count")))
    label = F.col("label")
    is_header = is_header_row() | (label == F.col("header_label"))
    return cells.select(
        "flow_id",
        "file_stem",
        "layout",
        "flow_time",
        label,
        parse_numbers(F.col("measures")).alias("measures"),
        (label.isNotNull() & is_header).alias("is_header"),
        (label.isNotNull() & ~is_header).alias("is_flow"),
    )


def _count_lines(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_stem").agg(
        F.count("*").alias("data_lines"),
        F.count_if("is_header").alias("header_rows"),
        F.count_if("is_flow").alias("flows"),
        F.sum(F.when(F.col("is_flow"), count_nulls("measures"))).alias("missing_cells"),
    )


def _overwrite_layout_partitions(flows: DataFrame, target: str, layout: Row) -> None:
    """Overwrite only the partitions of the files with this layout."""
    unpacked = unpack_measures(
        flows.where(F.col("layout") == layout.layout), layout.names
    )
    replace_partitions(unpacked.drop("layout"), target, "file_stem")


def _clear_stale_partitions(target: str, stems_without_flows: DataFrame) -> None:
    """Clear the previously ingested partitions of files that now contain no flows.

    Dynamic partition overwrite only replaces partitions that receive a row, so each one gets a
    placeholder row with a null ``flow_id``.
    """
    existing = read_ingested(stems_without_flows.sparkSession, target)
    stale = stems_without_flows.join(
        existing.select("file_stem").distinct(), "file_stem"
    )
    replace_partitions(
        materialize(union_flows(existing.limit(0), stale)), target, "file_stem"
    )


def land_raw_flows(spark: SparkSession, landing: str, target: str) -> DataFrame:
    """Write all capture data lines to a raw flows table, keeping every cell as a string."""
    lines = captures.read_captures(spark, landing).withColumnRenamed(
        "file_path", "source_file"
    )
    flows = lines.select("flow_id", "source_file", "flow_time", "label", "measures")
    return write_stage(unpack_measures(flows), target)


def ingest_captures(
    spark: SparkSession,
    landing: str,
    target: str,
    fill: bool = True,
    rank_error: float = 0.001,
) -> DataFrame:
    """Write the labelled flows of each capture file to ``<target>/file_stem=<stem>``.

    Each partition keeps its source file's columns. With ``fill``, missing numbers are imputed with
    the column's per-file median. Each file's partition is fully overwritten, and partitions of files
    absent from the folder are untouched, so redeliveries and reruns never lose or duplicate flows.

    Returns one row per file with counts of columns, lines, header rows, written rows and missing
    cells.
    """
    folder = captures.CaptureFolder.read(spark, landing)
    layouts = materialize(_detect_file_layouts(folder.headers))
    lines = write_stage(
        _parse_lines(folder, layouts), new_run_folder(spark, "parsed"), ["layout"]
    )
    flows = lines.where("is_flow").drop("is_header", "is_flow")

    def count_lines_and_clear_stale() -> DataFrame:
        file_counts = layouts.join(_count_lines(lines), "file_stem", "left").fillna(0)
        file_counts, metrics = materialize_with_metrics(
            file_counts, empty=F.count_if(F.col("flows") == 0)
        )
        if metrics["empty"] and files.exists(spark, target):
            _clear_stale_partitions(
                target, file_counts.where("flows = 0").select("file_stem")
            )
        return file_counts

    def impute_missing() -> DataFrame:
        return impute_medians(flows, ["file_stem"], rank_error) if fill else flows

    counts, imputed = run_concurrently(
        spark, [count_lines_and_clear_stale, impute_missing]
    )
    write_layout = partial(
        _overwrite_layout_partitions, imputed.drop("filled_cells"), target
    )
    distinct_layouts = layouts.select("layout", "names").distinct().toLocalIterator()
    run_concurrently(
        spark, (partial(write_layout, layout) for layout in distinct_layouts)
    )

    written_counts = read_ingested(spark, target).groupBy("file_stem").count()
    return counts.join(written_counts, "file_stem", "left").select(
        "file_stem",
        "column_count",
        "data_lines",
        "header_rows",
        zero_if_null("count").alias("rows_written"),
        F.col("missing_cells").alias("cells_filled" if fill else "cells_missing"),
    )


def read_ingested(spark: SparkSession, folder: str) -> DataFrame:
    """Read all flows with ``file_stem`` and the standard schema. Columns a file lacks are null."""
    stored = read_stage(spark, folder, f"{STANDARD_SCHEMA}, file_stem string")
    return stored.where(F.col("flow_id").isNotNull()).fillna({"file_stem": ""})


def merge_ingested(report: DataFrame, source: str, target: str) -> DataFrame:
    """Compact the partitions listed in an ingestion report into one dataset of a few large files.

    Returns the dataset read back from ``target``, with ``source_file``. Raises ``RuntimeError`` if
    its row count does not match the report.
    """
    ingested_files = SideTable.of(report.select("file_stem", "rows_written"))
    expected_rows = ingested_files.rows.agg(
        zero_if_null(F.sum("rows_written"))
    ).first()[0]
    flows = (
        ingested_files.attach(
            read_ingested(report.sparkSession, source), ["file_stem"], "semi"
        )
        .withColumn("source_file", F.concat("file_stem", F.lit(".csv")))
        .drop("file_stem")
    )
    file_count = choose_partition_count(
        report.sparkSession, expected_rows, *_ROWS_PER_MERGED_FILE
    )
    merged = write_stage(flows.coalesce(file_count), target)
    if (actual_rows := merged.count()) != expected_rows:
        raise RuntimeError(
            f"merged {actual_rows} rows, but the files' datasets have {expected_rows}"
        )
    return merged
