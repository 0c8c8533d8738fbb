"""Clean raw string-typed flows into labelled rows of finite numeric values."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapwarden.functions.arrays import (
    array_of,
    literal_array,
    count_nulls,
    count_where,
    columns_to_array,
    quoted,
    array_to_column_exprs,
)
from tapwarden.functions.cells import epoch_seconds, parse_numbers
from tapwarden.operators.order_statistics import (
    compute_order_statistics,
    quantile_rank,
    upper_median_rank,
)
from tapwarden.schema import FLOW_TIME_FORMAT, HEADER_LABEL, MEASURES
from tapwarden.side_table import SideTable

_SAMPLE_FLOW_COUNT = 200


def trim_labels(flows: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces from labels, preserving case, tabs and spelling."""
    return flows.withColumn("label", F.trim(F.col("label").cast("string")))


def is_header_row() -> Column:
    """Return a predicate matching header rows repeated within a capture's data."""
    return F.trim("label").eqNullSafe(HEADER_LABEL)


def drop_header_rows(raw_flows: DataFrame) -> DataFrame:
    """Drop repeated header rows and trim labels. Unlabelled flows are kept."""
    return trim_labels(raw_flows.where(~is_header_row()))


def filter_labelled_flows(raw_flows: DataFrame) -> DataFrame:
    """Drop repeated header rows and flows with a null label, then trim labels."""
    return drop_header_rows(raw_flows.where(F.col("label").isNotNull()))


def parse_measures(flows: DataFrame, names: Sequence[str] = MEASURES) -> DataFrame:
    """Replace string columns with a ``measures`` array, nulling anything but finite decimals."""
    return flows.withColumn(
        "measures", parse_numbers(columns_to_array(names, "string"))
    ).drop(*names)


def pack_measures(flows: DataFrame, names: Sequence[str] = MEASURES) -> DataFrame:
    """Replace numeric columns with a single ``measures`` array."""
    return flows.withColumn("measures", columns_to_array(names)).drop(*names)


def unpack_measures(
    flows: DataFrame, names: Sequence[str] = MEASURES, without: Iterable[str] = ()
) -> DataFrame:
    """Expand ``measures`` into one column per name, excluding those in ``without``."""
    other_columns = [quoted(name) for name in flows.columns if name != "measures"]
    return flows.selectExpr(
        *other_columns, *array_to_column_exprs("measures", names, without)
    )


def compute_medians(
    flows: DataFrame,
    by: Sequence[str] = (),
    rank_error: float = 0.0,
    interpolate: bool = False,
) -> SideTable:
    """Compute per-measure ``medians``, ``value_count`` and ``missing_count`` arrays by group.

    For an even number of values, the median is the lower middle value or, with ``interpolate``,
    the mean of the two middle values. It defaults to 0 when a measure has no values.
    """
    ranks = {"lower": quantile_rank(0.5)}
    nullable_medians = F.col("lower")
    if interpolate:
        ranks["upper"] = upper_median_rank
        nullable_medians = F.zip_with(
            "lower", "upper", lambda lower, upper: lower / 2 + upper / 2
        )
    statistics = compute_order_statistics(
        flows, F.col("measures"), ranks, by, rank_error
    )
    medians = F.transform(
        nullable_medians, lambda median: F.coalesce(median, F.lit(0.0))
    )
    return statistics.select(
        *by, "value_count", "missing_count", medians.alias("medians")
    )


def impute_medians(
    flows: DataFrame,
    by: Sequence[str] = ("source_file",),
    rank_error: float = 0.0,
    interpolate: bool = False,
) -> DataFrame:
    """Impute missing measures with their group's medians, and count them in ``filled_cells``.

    The input is scanned several times, so parsed flows should be materialized first.
    """
    medians = compute_medians(flows, by, rank_error, interpolate).select(*by, "medians")
    imputed = F.zip_with(
        "measures", "medians", lambda value, median: F.coalesce(value, median)
    )
    return (
        medians.attach(flows, by)
        .withColumns({"filled_cells": count_nulls("measures"), "measures": imputed})
        .drop("medians")
    )


def find_all_zero_measures(
    flows: DataFrame, names: Sequence[str] = MEASURES
) -> list[str]:
    """Return the measures that are zero or null in every flow and therefore uninformative."""
    if not names:
        return []
    nonzero_flags = array_of(
        f"bool_or(get(measures, {slot}) != 0)" for slot in range(len(names))
    )
    return [
        name
        for name, has_nonzero in zip(names, flows.agg(nonzero_flags).first()[0])
        if not has_nonzero
    ]


def find_all_zero_text_measures(
    flows: DataFrame, names: Sequence[str] = MEASURES
) -> list[str]:
    """Apply ``find_all_zero_measures`` to flows that still have one string column per measure.

    A single non-zero value rules a measure out, so a small sample eliminates most candidates.
    Only the remaining columns are read and parsed in the full scan.
    """
    sample_rows = (
        parse_measures(flows, names).select("measures").take(_SAMPLE_FLOW_COUNT)
    )
    candidates = [
        name
        for slot, name in enumerate(names)
        if not any(row[0][slot] for row in sample_rows)
    ]
    return find_all_zero_measures(parse_measures(flows, candidates), candidates)


def compute_outlier_caps(
    flows: DataFrame, quantile: float = 0.995, rank_error: float = 0.0
) -> list[float | None]:
    """Return the given quantile of each measure's signed values, or None if it has no values."""
    ranks = {"caps": quantile_rank(quantile)}
    return compute_order_statistics(
        flows, F.col("measures"), ranks, (), rank_error
    ).rows.first()["caps"]


def clip_measures(flows: DataFrame, caps: Sequence[float | None]) -> DataFrame:
    """Clip each measure to ``[-cap, cap]`` and count the clipped values in ``clipped_cells``.

    Non-positive caps are ignored because they would collapse the measure's range.
    """
    limits = literal_array(cap if cap is not None and cap > 0 else None for cap in caps)

    def is_outlier(value: Column, slot: Column) -> Column:
        return F.abs(value) > F.get(limits, slot)

    def clip(value: Column, limit: Column) -> Column:
        return F.when(F.abs(value) > limit, F.signum(value) * limit).otherwise(value)

    return flows.withColumns(
        {
            "clipped_cells": count_where("measures", is_outlier),
            "measures": F.zip_with("measures", limits, clip),
        }
    )


def add_epoch_seconds(
    flows: DataFrame, time_format: str = FLOW_TIME_FORMAT
) -> DataFrame:
    """Add ``timestamp_unix``, which is null where ``flow_time`` cannot be parsed."""
    return flows.withColumn(
        "timestamp_unix", epoch_seconds(F.col("flow_time"), time_format)
    )


def count_unreadable_times(
    flows: DataFrame, time_format: str = FLOW_TIME_FORMAT
) -> int:
    """Count flows whose ``flow_time`` is null or not a valid timestamp in ``time_format``."""
    return flows.where(epoch_seconds(F.col("flow_time"), time_format).isNull()).count()


def convert_time_to_epoch(
    flows: DataFrame, time_format: str = FLOW_TIME_FORMAT
) -> DataFrame:
    """Replace ``flow_time`` with the double column ``epoch_seconds``, null where parsing fails."""
    seconds = epoch_seconds(F.col("flow_time"), time_format).cast("double")
    return flows.withColumn("epoch_seconds", seconds).drop("flow_time")
