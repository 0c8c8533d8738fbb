"""Queries that run individual cleaning steps or full split preparation on ``raw_flows``."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapwarden.functions.arrays import count_nulls, columns_to_array
from tapwarden.operators import cleaning
from tapwarden.plans import artifacts, preparation
from tapwarden.queries import inputs
from tapwarden.schema import MEASURES, measure_columns
from tapwarden.session import materialize, resolve_output_folder
from tapwarden.sources.stages import write_stage
from tapwarden.sources.tables import read_table

log = logging.getLogger(__name__)

_ID_COLUMNS = ("flow_id", "source_file", "label")


def clean_flow_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled flows with each measure as a finite number or null, plus a null count."""
    return inputs.parsed(spark, data_dir, *_ID_COLUMNS, "flow_time").select(
        *_ID_COLUMNS,
        "flow_time",
        count_nulls("measures").alias("missing_cells"),
        "measures",
    )


def impute_file_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing measure with its exact per-file median."""
    flows = materialize(inputs.parsed(spark, data_dir, *_ID_COLUMNS))
    return cleaning.impute_medians(flows).select(
        *_ID_COLUMNS, "filled_cells", "measures"
    )


def impute_global_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing measure with its interpolated median across all captures."""
    flows = materialize(inputs.parsed(spark, data_dir, *_ID_COLUMNS))
    imputed = cleaning.impute_medians(flows, by=(), interpolate=True)
    return imputed.select(*_ID_COLUMNS, "filled_cells", "measures")


def drop_zero_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Drop measures that are always zero or null, and write the flows and dropped column names."""
    output = resolve_output_folder(spark, "clean", output)
    zero_measures = cleaning.find_all_zero_text_measures(
        inputs.labelled(spark, data_dir)
    )
    artifacts.write_column_list(spark, zero_measures, f"{output}/dropped_measures")
    dropped = artifacts.read_column_list(spark, f"{output}/dropped_measures", MEASURES)
    flows = inputs.parsed(spark, data_dir, *_ID_COLUMNS, "flow_time")
    stored = write_stage(
        cleaning.unpack_measures(flows, without=dropped), f"{output}/flows"
    )
    return stored.select(
        "flow_id",
        "label",
        columns_to_array(measure_columns(stored)).alias("kept_values"),
        F.lit(",".join(dropped)).alias("dropped_measures"),
    )


def clip_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip each measure to plus or minus its exact 99.5th percentile."""
    flows = materialize(inputs.parsed(spark, data_dir, *_ID_COLUMNS))
    clipped = cleaning.clip_measures(flows, cleaning.compute_outlier_caps(flows))
    return clipped.select(*_ID_COLUMNS, "clipped_cells", "measures")


def add_epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each labelled flow's start time in epoch seconds, or null if it cannot be parsed."""
    flows = inputs.labelled(spark, data_dir).select("flow_id", "label", "flow_time")
    log.info("%d flows have an unreadable time", cleaning.count_unreadable_times(flows))
    return cleaning.add_epoch_seconds(flows)


def numeric_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert labelled flows' timestamps to a numeric feature, dropping rows that fail to parse."""
    flows = cleaning.convert_time_to_epoch(inputs.labelled(spark, data_dir))
    return flows.where(F.col("epoch_seconds").isNotNull()).select(
        *_ID_COLUMNS, "epoch_seconds"
    )


def prepare_training_splits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write clipped, downsampled random splits, and return each flow with its split assignment."""
    raw = read_table(spark, data_dir, "raw_flows")
    output = resolve_output_folder(spark, "prepared", output)
    return preparation.prepare_training_splits(raw, output).flows.drop("flow_time")


def prepare_stratified_splits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write stratified splits with exact downsampling, and return each flow with its assignment."""
    raw = read_table(spark, data_dir, "raw_flows")
    output = resolve_output_folder(spark, "prepared", output)
    return preparation.prepare_stratified_splits(raw, output).flows
