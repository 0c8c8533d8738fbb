"""Data quality audit of a landing directory before ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapwarden.functions.cells import CELL_TYPES
from tapwarden.operators import capture_checks
from tapwarden.session import run_concurrently
from tapwarden.sources.captures import CaptureFolder
from tapwarden.sources.stages import write_stage

AUDIT_REPORTS = {
    "column_types": capture_checks.infer_column_types,
    "header_drift": capture_checks.header_drift,
    "malformed_lines": capture_checks.malformed_lines,
}

_FAULT_COUNT_COLUMNS = {
    "blank": "blank_lines",
    "repeated_header": "repeated_headers",
    "too_few_cells": "short_lines",
    "too_many_cells": "long_lines",
}


def audit_captures(spark: SparkSession, landing_dir: str, output_dir: str) -> DataFrame:
    """Overwrite the ``AUDIT_REPORTS`` as Parquet in ``output_dir`` and return a per-file summary.

    Empty files have zero counts and nulls in the header-derived columns.
    """
    captures = CaptureFolder.read(spark, landing_dir)

    def make_report_task(name: str):
        return lambda: write_stage(
            AUDIT_REPORTS[name](captures.lines), f"{output_dir}/{name}"
        )

    types_df, drift_df, malformed_df = run_concurrently(
        spark, map(make_report_task, AUDIT_REPORTS)
    )
    by_type = {
        f"{dtype}_columns": F.col("inferred_type") == dtype for dtype in CELL_TYPES
    }
    by_reason = {
        name: F.col("reason") == reason for reason, name in _FAULT_COUNT_COLUMNS.items()
    }
    file_stats = [
        captures.lines.groupBy("file_path").agg(F.count("*").alias("line_count")),
        drift_df.select("file_path", "missing_columns", "extra_columns", "conforms"),
        types_df.groupBy("file_path").agg(
            *(
                F.count_if(condition).cast("int").alias(name)
                for name, condition in by_type.items()
            )
        ),
        malformed_df.groupBy("file_path").agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in by_reason.items()
            ),
            F.min("line_no").alias("first_fault_line"),
            F.max("line_no").alias("last_fault_line"),
        ),
    ]
    summary_df = captures.headers.select("file_path")
    for stats_df in file_stats:
        summary_df = summary_df.join(stats_df, "file_path", "left")
    return summary_df.fillna(0, ["line_count", *by_type, *by_reason])
