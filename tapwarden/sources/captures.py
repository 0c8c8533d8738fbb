"""Read a landing folder of CSV capture files whose headers vary between files.

Spark's CSV reader maps every file to a single header by position, which silently misaligns columns
under schema drift. Instead, this module scans the files once as text, in input splits. Each line is
assigned its line number within its file and joined to the column positions of that file's header.

Every ``*.csv`` file directly in the folder is a capture, even if its name has special characters.
"""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapwarden.functions.arrays import literal_array
from tapwarden.functions.cells import is_blank
from tapwarden.schema import MEASURES
from tapwarden.session import new_run_folder
from tapwarden.side_table import SideTable
from tapwarden.sources import files
from tapwarden.sources.stages import write_stage
from tapwarden.sources.tables import empty_table, local_table

TEXT_COLUMNS = ("flow_time", "label")

_INPUT_SPLIT_KEYS = ["file_key", "split_start"]
_SCAN_SCHEMA = "file_key string, split_start bigint, read_no bigint, line_text string"

# Spark's file sources skip names that start with a dot or an underscore, and fail on colons.
_UNSUPPORTED_NAME_PATTERN = re.compile(r"\A[._]|[:\\]")


def list_capture_files(spark: SparkSession, folder: str) -> list[files.FileEntry]:
    """List the capture files, sorted by name, without opening them."""
    entries = files.list_entries(spark, folder)
    return [entry for entry in entries if entry.is_file and entry.name.endswith(".csv")]


def list_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_path``, 1-based ``file_no`` and ``size_bytes`` of each capture file."""
    numbered_entries = enumerate(list_capture_files(spark, folder), 1)
    rows = [
        (entry.name, file_no, entry.size_bytes) for file_no, entry in numbered_entries
    ]
    return local_table(spark, rows, "file_path string, file_no int, size_bytes bigint")


@dataclass(frozen=True)
class CaptureFolder:
    """A snapshot of a landing folder's contents at read time.

    ``lines`` has ``file_path``, a 1-based ``line_no`` and ``line_text``. ``headers`` has one row
    per file, with its ``header`` line (empty for an empty file) and the ``columns`` parsed from it.
    """

    lines: DataFrame
    headers: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "CaptureFolder":
        """Read a folder, numbering lines from cumulative split counts to avoid shuffling them."""
        scan, file_names = _scan_lines(spark, folder)
        staged = write_stage(scan, new_run_folder(spark, "capture-lines"))
        running_total = F.sum("lines").over(
            Window.partitionBy("file_key").orderBy("split_start")
        )
        counts = staged.groupBy(*_INPUT_SPLIT_KEYS).agg(
            F.count("*").alias("lines"), F.max("read_no").alias("last_read")
        )
        offsets = counts.select(
            *_INPUT_SPLIT_KEYS, (running_total - F.col("last_read")).alias("shift")
        )
        splits = SideTable.of(offsets.join(file_names, "file_key"))
        line_no = (F.col("read_no") + F.col("shift")).alias("line_no")
        lines = splits.attach(staged, _INPUT_SPLIT_KEYS, "inner")
        is_header = (F.col("split_start") == 0) & (line_no == 1)
        first_lines = lines.where(is_header).select(
            "file_path", F.col("line_text").alias("header")
        )
        headers = (
            file_names.drop("file_key")
            .join(first_lines, "file_path", "left")
            .fillna("")
        )
        return cls(
            lines.select("file_path", line_no, "line_text"),
            headers.withColumn("columns", _normalize_column_names(F.col("header"))),
        )

    def cells(self, layouts: DataFrame) -> DataFrame:
        """Parse each non-blank line after the header, joined to its file's row in ``layouts``.

        ``flow_time``, ``label`` and ``measures`` are the strings at the layout's ``text_positions``
        and ``measure_positions``. Empty or missing cells are null, and extra cells are ignored.
        ``flow_id`` is a hash of only the file name and line number.
        """

        def get_cell(position: Column) -> Column:
            cell = F.get("cells", position)
            return F.when(cell != "", cell)

        data_lines = self.lines.where(
            (F.col("line_no") > 1) & ~is_blank(F.col("line_text"))
        )
        text_cols = {
            name: get_cell(F.get("text_positions", i))
            for i, name in enumerate(TEXT_COLUMNS)
        }
        return (
            SideTable.of(layouts)
            .attach(data_lines, ["file_path"], "inner")
            .withColumn("flow_id", F.xxhash64("file_path", "line_no"))
            .withColumn("cells", F.split("line_text", ","))
            .withColumns(
                {**text_cols, "measures": F.transform("measure_positions", get_cell)}
            )
            .drop(
                "line_no", "line_text", "cells", "text_positions", "measure_positions"
            )
        )


def column_positions(names: Sequence[str]) -> Column:
    """Return the 0-based index of each name's first occurrence in ``columns``, or -1 if missing."""
    name_array = literal_array(names, "string")
    return F.transform(
        name_array, lambda name: F.array_position("columns", name).cast("int") - 1
    )


def read_captures(
    spark: SparkSession, folder: str, names: Sequence[str] = MEASURES
) -> DataFrame:
    """Read each line after a file's header as a row of strings, including repeated headers.

    Columns missing from a file are null, and columns that were not requested are dropped.
    """
    captures = CaptureFolder.read(spark, folder)
    layouts = captures.headers.select(
        "file_path",
        column_positions(TEXT_COLUMNS).alias("text_positions"),
        column_positions(names).alias("measure_positions"),
    )
    return captures.cells(layouts)


def _scan_lines(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Return all lines in scan order, and a lookup table from ``file_key`` to ``file_path``.

    Files with names that Spark does not support are read through a ViewFs alias.
    """
    root = files.qualify_path(spark, folder)
    view = f"captures-{uuid.uuid4().hex}"
    paths, file_names, options = [], [], {}
    for index, entry in enumerate(list_capture_files(spark, folder)):
        key = entry.name
        path = files.escape_glob(f"{root}/{entry.name}")
        if _UNSUPPORTED_NAME_PATTERN.search(entry.name):
            key, path = str(index), f"viewfs://{view}/{index}"
            options |= files.viewfs_link_options(
                spark, view, key, f"{root}/{entry.name}"
            )
        paths.append(path)
        file_names.append((key, entry.name))

    scan = empty_table(spark, _SCAN_SCHEMA)
    if paths:
        escaped_name = F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
        scan = spark.read.load(paths, "text", **options).select(
            F.url_decode(escaped_name).alias("file_key"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("read_no"),
            F.col("value").alias("line_text"),
        )
    return scan, local_table(spark, file_names, "file_key string, file_path string")


def _normalize_column_names(header: Column) -> Column:
    """Split a header into normalized column names, e.g. ``Flow Pkts/s`` to ``flow_pkts_s``."""
    names = F.split(F.translate(F.lower(header), " /", "__"), ",")
    return F.transform(
        names, lambda name: F.when(name == "timestamp", "flow_time").otherwise(name)
    )
