"""Queries over ``capture_lines``, the archived lines of a landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapwarden.operators import capture_checks
from tapwarden.operators.cleaning import pack_measures
from tapwarden.operators.distributions import count_flows
from tapwarden.plans import staged_preparation
from tapwarden.plans.audit import audit_captures
from tapwarden.plans.ingestion import ingest_captures, land_raw_flows, merge_ingested
from tapwarden.plans.saved_preparation import SavedPreparation, prepare_with_saved
from tapwarden.queries import inputs
from tapwarden.session import resolve_output_folder, spread
from tapwarden.sources.captures import list_captures, read_captures
from tapwarden.sources.tables import read_table


def list_capture_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landing folder's capture files with their sizes, numbered in name order."""
    listing = list_captures(spark, inputs.create_landing_folder(spark, data_dir))
    return listing.withColumn("size_mb", F.col("size_bytes") / 2**20)


def read_capture_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every capture data line as string cells, using each file's own header."""
    return read_captures(spark, inputs.create_landing_folder(spark, data_dir)).drop(
        "flow_id"
    )


def land_capture_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the captures to a raw flows table, and count its rows by file and raw label."""
    landing = inputs.create_landing_folder(spark, data_dir)
    target = resolve_output_folder(spark, "raw-flows", output)
    return count_flows(land_raw_flows(spark, landing, target), "source_file", "label")


def infer_capture_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each capture's column types. Numeric columns with invalid values show up as strings."""
    lines = spread(read_table(spark, data_dir, "capture_lines"), "line_id")
    return capture_checks.infer_column_types(lines)


def capture_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each capture's header differs from the first file's."""
    return capture_checks.header_drift(read_table(spark, data_dir, "capture_lines"))


def malformed_capture_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blank, repeated-header, short and long lines that a permissive read would hide."""
    return capture_checks.malformed_lines(read_table(spark, data_dir, "capture_lines"))


def ingest_capture_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a cleaned, imputed dataset per capture, and return the ingestion report."""
    landing = inputs.create_landing_folder(spark, data_dir)
    return ingest_captures(
        spark, landing, resolve_output_folder(spark, "by-file", output)
    )


def merge_capture_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge captures with header drift into one standard-schema dataset, without imputation."""
    landing = inputs.create_landing_folder(spark, data_dir)
    output = resolve_output_folder(spark, "merge", output)
    report = ingest_captures(spark, landing, f"{output}/by_file", fill=False)
    merged = merge_ingested(report, f"{output}/by_file", f"{output}/merged")
    return pack_measures(merged).select(
        F.col("source_file").alias("file_path"), "flow_time", "label", "measures"
    )


def prepare_capture_folder(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run staged preparation on the landing folder, and return row and measure counts per stage."""
    landing = inputs.create_landing_folder(spark, data_dir)
    output = resolve_output_folder(spark, "prepared", output)
    return staged_preparation.prepare_capture_folder(spark, landing, output).overview()


def audit_capture_folder(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Audit the landed files' column types, headers and lines, and return a per-file summary."""
    output = resolve_output_folder(spark, "audit", output)
    return audit_captures(spark, inputs.create_landing_folder(spark, data_dir), output)


def apply_saved_preparation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a preparation on ``raw_flows``, save it, and apply it to the landing folder."""
    output = resolve_output_folder(spark, "saved-preparation", output)
    SavedPreparation.learn(read_table(spark, data_dir, "raw_flows")).save(spark, output)
    flows = prepare_with_saved(
        spark, output, inputs.create_landing_folder(spark, data_dir), output
    )
    return flows.select(
        "file_path",
        "flow_time",
        "label",
        "label_idx",
        "filled_cells",
        "clipped_cells",
        "measures",
    )
