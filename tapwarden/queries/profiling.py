"""Queries that profile ``raw_flows``: data quality, measure statistics and class distribution."""

from pyspark.sql import DataFrame, SparkSession

from tapwarden.functions.arrays import columns_to_array
from tapwarden.operators import cleaning, distributions, profiling
from tapwarden.operators.sampling import Thinning
from tapwarden.plans.artifacts import write_class_distribution
from tapwarden.queries import inputs
from tapwarden.schema import MEASURES
from tapwarden.session import (
    materialize,
    resolve_output_folder,
    run_concurrently,
    spread,
)
from tapwarden.settings import PreparationSettings
from tapwarden.sources.tables import read_table

_RANK_ERROR = PreparationSettings().rank_error


def preview_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw rows of each capture file."""
    measures = columns_to_array(MEASURES, "string").alias("measures")
    first_rows = profiling.get_first_rows(read_table(spark, data_dir, "raw_flows"))
    return first_rows.select(
        "flow_id", "source_file", "row_no", "flow_time", "label", measures
    )


def header_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count header rows repeated in the data, per file and in total."""
    return profiling.count_header_rows(read_table(spark, data_dir, "raw_flows"))


def missing_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, non-finite and unparseable values in each column."""
    return profiling.count_missing_cells(spread(inputs.labelled(spark, data_dir)))


def column_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range of each measure and flag all-zero columns."""
    return profiling.compute_column_ranges(inputs.parsed(spark, data_dir))


def column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quantiles per measure to choose and audit imputation values and outlier caps."""
    quantiles = {"p01": 0.01, "p50": 0.5, "p99": 0.99, "p995": 0.995}
    return profiling.compute_column_quantiles(
        materialize(inputs.parsed(spark, data_dir)), quantiles
    )


def approx_file_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate medians for imputation, per measure and capture file."""
    flows = materialize(inputs.parsed(spark, data_dir, "source_file"))
    return profiling.compute_imputation_values(flows, rank_error=_RANK_ERROR)


def approx_clip_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's outlier cap and count the values it would clip."""
    flows = materialize(inputs.parsed(spark, data_dir))
    return profiling.compute_clipping_stats(
        flows, cleaning.compute_outlier_caps(flows, rank_error=_RANK_ERROR)
    )


def stage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns remaining after type casting, cleaning and class balancing."""
    raw = read_table(spark, data_dir, "raw_flows")
    labelled = cleaning.filter_labelled_flows(raw)
    all_zero_columns, is_sampled = run_concurrently(
        spark,
        [
            lambda: cleaning.find_all_zero_text_measures(labelled),
            lambda: Thinning.fit(labelled).kept_exactly(labelled),
        ],
    )
    typed = cleaning.unpack_measures(cleaning.parse_measures(labelled))
    clean = typed.drop(*all_zero_columns)
    stages = {
        "raw": raw,
        "typed": typed,
        "clean": clean,
        "balanced": clean.where(is_sampled),
    }
    return profiling.profile_stages(stages)


def class_distribution(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the flow count and percentage per class, and write a CSV report."""
    distribution = distributions.class_distribution(inputs.labelled(spark, data_dir))
    write_class_distribution(
        distribution, resolve_output_folder(spark, "class-distribution", output)
    )
    return distribution


def class_distribution_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of each capture file."""
    return distributions.class_distribution_by_file(inputs.labelled(spark, data_dir))


def distinct_raw_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw labels and their counts, including invalid labels."""
    return distributions.count_label_variants(read_table(spark, data_dir, "raw_flows"))
