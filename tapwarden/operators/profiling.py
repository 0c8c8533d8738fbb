"""Data profiling for raw and parsed flows. Each profile shares its scans across all measures."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tapwarden.functions.arrays import literal_array, columns_to_array
from tapwarden.functions.cells import (
    epoch_seconds,
    parse_numbers,
    is_non_finite_literal,
)
from tapwarden.functions.ratios import zero_if_null
from tapwarden.operators.cleaning import is_header_row, compute_medians
from tapwarden.operators.order_statistics import compute_order_statistics, quantile_rank
from tapwarden.schema import MEASURES
from tapwarden.side_table import SideTable
from tapwarden.sources.stages import union_flows
from tapwarden.sources.tables import local_table

TOTAL = "TOTAL"


def get_first_rows(
    flows: DataFrame, limit: int = 5, by: str = "source_file"
) -> DataFrame:
    """Return the ``limit`` flows with the lowest IDs in each group, numbered by ``row_no``.

    Only IDs are ranked, and each task emits at most ``limit`` of them per group.
    """
    row_no = F.row_number().over(Window.partitionBy(by).orderBy("flow_id"))
    first_ids = flows.select("flow_id", row_no.alias("row_no")).where(
        F.col("row_no") <= limit
    )
    return SideTable.of(first_ids).attach(flows, ["flow_id"], "inner")


def count_header_rows(raw_df: DataFrame) -> DataFrame:
    """Count repeated headers as ``header_rows`` for each affected file, plus a total row."""
    headers = raw_df.where(is_header_row())
    file_counts = headers.groupBy("source_file").agg(F.count("*").alias("header_rows"))
    return file_counts.union(
        file_counts.agg(F.lit(TOTAL), zero_if_null(F.sum("header_rows")))
    )


def count_missing_cells(flows: DataFrame, names: Sequence[str] = MEASURES) -> DataFrame:
    """Count missing cells by cause for each measure, all measures combined, and ``flow_time``."""
    columns = [*names, "flow_time"]
    time_value = epoch_seconds(F.col("flow_time")).cast("double")
    values = F.concat(
        parse_numbers(columns_to_array(names, "string")), F.array(time_value)
    )

    slot = F.col("slot")
    cell = F.get("cells", F.col("slot"))
    is_measure = slot < len(names)
    name = F.get(literal_array(columns, "string"), slot)
    group_keys = F.when(is_measure, F.array(name, F.lit(TOTAL))).otherwise(
        F.array(name)
    )
    counts = (
        flows.select(
            columns_to_array(columns, "string").alias("cells"), values.alias("values")
        )
        .select("cells", F.posexplode_outer("values").alias("slot", "value"))
        .where(F.col("value").isNull())
        .select("slot", cell.alias("cell"), F.explode(group_keys).alias("column_name"))
        .groupBy("column_name")
        .agg(
            F.count_if(F.col("cell").isNull()).alias("null_cells"),
            F.count_if(is_measure & is_non_finite_literal(F.col("cell"))).alias(
                "non_finite_cells"
            ),
            F.count("*").alias("missing_cells"),
        )
    )
    rows = [(column,) for column in [*columns, TOTAL]]
    unparseable_count = (
        F.col("missing_cells") - F.col("null_cells") - F.col("non_finite_cells")
    )
    return (
        local_table(flows.sparkSession, rows, "column_name string")
        .join(counts, "column_name", "left")
        .fillna(0)
        .select(
            "column_name",
            "null_cells",
            "non_finite_cells",
            unparseable_count.alias("unreadable_cells"),
            "missing_cells",
        )
    )


def _aggregate_measures(
    flows: DataFrame, names: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate over ``slot`` and ``value``, returning one row per measure even for empty input."""
    cells = flows.select(F.posexplode_outer("measures").alias("slot", "value"))
    stats_df = cells.groupBy("slot").agg(
        F.count("value").alias("value_count"), *aggregates
    )
    slots = local_table(
        flows.sparkSession, list(enumerate(names)), "slot int, measure_name string"
    )
    return slots.join(stats_df, "slot", "left").fillna({"value_count": 0})


def compute_column_ranges(
    flows: DataFrame, names: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute each measure's count, min, max, max absolute value and ``all_zero`` flag."""
    min_max = F.min("value").alias("min_value"), F.max("value").alias("max_value")
    return (
        _aggregate_measures(flows, names, *min_max)
        .withColumn("max_abs", F.greatest(F.abs("min_value"), F.abs("max_value")))
        .withColumn("all_zero", zero_if_null("max_abs") == 0)
        .drop("slot")
    )


def compute_clipping_stats(
    flows: DataFrame, caps: Sequence[float | None], names: Sequence[str] = MEASURES
) -> DataFrame:
    """Report each measure's ``cap``, whether it applies, and the outlier count on each side."""
    value = F.col("value")
    cap = F.get(literal_array(caps), F.col("slot"))
    above_count = F.count_if((cap > 0) & (value > cap)).alias("above")
    below_count = F.count_if((cap > 0) & (value < -cap)).alias("below")
    return _aggregate_measures(flows, names, above_count, below_count).select(
        "measure_name",
        "value_count",
        cap.alias("cap"),
        (zero_if_null(cap) > 0).alias("is_clipped"),
        zero_if_null("above").alias("values_above"),
        zero_if_null("below").alias("values_below"),
    )


def _explode_measure_stats(
    stats_df: DataFrame, names: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Explode the statistics arrays into one row per group and measure."""
    array_columns = [name for name in stats_df.columns if name not in by]
    named_df = stats_df.withColumn("measure_name", literal_array(names, "string"))
    exploded_df = named_df.select(
        *by, F.inline(F.arrays_zip("measure_name", *array_columns))
    )
    return exploded_df.fillna({"value_count": 0, "missing_count": 0})


def compute_column_quantiles(
    flows: DataFrame,
    quantiles: Mapping[str, float],
    names: Sequence[str] = MEASURES,
    by: Sequence[str] = (),
    rank_error: float = 0.0,
) -> DataFrame:
    """Compute one column per named quantile for each group and measure, without interpolation."""
    ranks = {name: quantile_rank(quantile) for name, quantile in quantiles.items()}
    stats = compute_order_statistics(flows, F.col("measures"), ranks, by, rank_error)
    return _explode_measure_stats(stats.rows, names, by).drop("missing_count")


def compute_imputation_values(
    flows: DataFrame,
    names: Sequence[str] = MEASURES,
    by: Sequence[str] = ("source_file",),
    rank_error: float = 0.0,
) -> DataFrame:
    """Compute the ``median_value`` for imputation and the cell counts, per group and measure."""
    medians = compute_medians(flows, by, rank_error).rows
    return _explode_measure_stats(
        medians.withColumnRenamed("medians", "median_value"), names, by
    )


def profile_stages(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Report each stage's row count, rows lost since the prior stage and column counts by type."""

    def profile_stage(stage_no: int, name: str, stage_df: DataFrame) -> DataFrame:
        types = [
            field.dataType for field in stage_df.drop("flow_id", "source_file").schema
        ]
        return stage_df.agg(
            F.lit(name).alias("stage"),
            F.lit(stage_no).alias("stage_no"),
            F.count("*").alias("row_count"),
            F.lit(sum(isinstance(dtype, StringType) for dtype in types)).alias(
                "text_columns"
            ),
            F.lit(sum(isinstance(dtype, NumericType) for dtype in types)).alias(
                "numeric_columns"
            ),
        )

    profiles = union_flows(
        *[profile_stage(i, *stage) for i, stage in enumerate(stages.items(), 1)]
    )
    rows_lost = F.lag("row_count").over(Window.orderBy("stage_no")) - F.col("row_count")
    return profiles.withColumn("rows_lost", zero_if_null(rows_lost)).select(
        "stage", "stage_no", "row_count", "rows_lost", "text_columns", "numeric_columns"
    )
