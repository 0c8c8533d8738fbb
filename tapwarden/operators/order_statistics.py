"""Distributed order statistics (k-th smallest values) across many columns and groups.

Spark's exact percentile holds all values of a group in one task. This module instead builds a
histogram per group and column, then locates the bucket containing each target rank: its *bracket*.
Each later pass counts only the values in unresolved brackets, until every bracket holds one
distinct value or is within the error tolerance. Millions of values take two passes, billions three.

Only bounded-size histograms are shuffled, regardless of group size. The result is independent of
row order and partitioning, even with a nonzero error tolerance.
"""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapwarden.functions.ratios import zero_if_null
from tapwarden.operators import histograms
from tapwarden.session import count_scan_partitions
from tapwarden.side_table import SideTable

Rank = Callable[[Column], Column]
"""Maps a value count to a 1-based target rank."""

# Bucket counts for the initial histogram over all values and for refining a single bracket.
COARSE_BUCKETS = 4_096
FINE_BUCKETS = 65_536

# Above this many input partitions, merge histograms in two stages to spread hot keys across tasks.
MERGE_FAN_IN = 512

_BRACKET_KEYS = ("target", "slot", "value_count", "missing_count", "rank")


def quantile_rank(quantile: float) -> Rank:
    """Return a rank function that computes ``ceil(quantile * n)`` using exact arithmetic."""
    ratio = Fraction(str(quantile))

    def compute_rank(count: Column) -> Column:
        scaled = count.cast("decimal(19, 0)") * ratio.numerator + (
            ratio.denominator - 1
        )
        return F.greatest(
            F.call_function("div", scaled, F.lit(ratio.denominator)), F.lit(1)
        )

    return compute_rank


def upper_median_rank(count: Column) -> Column:
    """Return the rank of the median, using the upper median for an even count."""
    return F.shiftright(count, 1) + 1


def compute_order_statistics(
    df: DataFrame,
    values: Column,
    ranks: Mapping[str, Rank],
    by: Sequence[str] = (),
    rank_error: float = 0.0,
) -> SideTable:
    """Find the values at the given ranks, per group and per index of the ``values`` array.

    Returns one row per group with arrays aligned to ``values``: ``value_count``, ``missing_count``
    and one per name in ``ranks``. Nulls are ignored, and a rank below 1 yields null. Each result is
    an observed value at most ``rank_error * value_count`` positions from the target rank.

    Arrays within a group must have the same length and contain either bigints, or finite doubles
    and nulls. Group keys must not be null. Every pass scans ``df``, so it should be materialized.
    """
    values_df = df.select(*by, values.alias("values"))
    two_stage_merge = count_scan_partitions(values_df) > MERGE_FAN_IN
    targets_df = _add_target_ranks(
        _compute_histograms(values_df, by, COARSE_BUCKETS, two_stage_merge),
        list(ranks.values()),
    )
    brackets = _find_rank_brackets(targets_df, by, rank_error)
    while True:
        bracket_list = F.collect_list(F.struct(*_BRACKET_KEYS, "low", "high"))
        table = SideTable.of(
            brackets.groupBy(*by).agg(F.sort_array(bracket_list).alias("brackets")),
            unfinished=F.count_if(F.exists("brackets", _is_unresolved)),
        )
        if not table.measured["unfinished"]:
            return table.select(*by, *_build_result_columns(list(ranks)))
        candidates_df = _filter_to_unresolved_brackets(values_df, table, by)
        refined_df = _compute_histograms(
            candidates_df, [*by, *_BRACKET_KEYS], FINE_BUCKETS, two_stage_merge
        )
        resolved = F.inline(
            F.filter("brackets", lambda bracket: ~_is_unresolved(bracket))
        )
        brackets = table.rows.select(*by, resolved).unionByName(
            _find_rank_brackets(refined_df, by, rank_error)
        )


def _compute_histograms(
    rows: DataFrame, keys: Sequence[str], num_buckets: int, two_stage_merge: bool
) -> DataFrame:
    """Compute one histogram per group key and ``position`` in the ``values`` array."""
    array_type = rows.schema["values"].dataType.simpleString()
    histogram_ddl = f"shift int, nulls bigint, lows {array_type}, highs {array_type}, ends array<bigint>"
    histogram_fields = StructType.fromDDL(f"position int, {histogram_ddl}")
    schema = StructType([*(rows.schema[key] for key in keys), *histogram_fields])
    count_fn, merge_fn = (
        partial(fn, to_arrow_schema(schema), num_buckets)
        for fn in (histograms.count_values, histograms.merge_neighbours)
    )

    def merge_histograms(partials: DataFrame, *salt: Column) -> DataFrame:
        shuffled = partials.repartition(*keys, "position", *salt)
        return shuffled.sortWithinPartitions(*keys, "position").mapInArrow(
            merge_fn, schema
        )

    # Sort first: Spark's sort can spill, whereas Python would hold one histogram per group seen.
    partials = (rows.sortWithinPartitions(*keys) if keys else rows).mapInArrow(
        count_fn, schema
    )
    if two_stage_merge:
        partials = merge_histograms(
            partials, F.floor(F.spark_partition_id() / MERGE_FAN_IN)
        )
    return merge_histograms(partials)


def _add_target_ranks(histograms_df: DataFrame, ranks: Sequence[Rank]) -> DataFrame:
    """Explode each histogram into one row per ``target``, with that target's ``rank``."""
    count = F.col("value_count")
    target_ranks = F.array(
        *[F.least(rank(count).cast("bigint"), count) for rank in ranks]
    )
    return (
        histograms_df.withColumnsRenamed({"position": "slot", "nulls": "missing_count"})
        .withColumn("value_count", zero_if_null(F.array_max("ends")))
        .select("*", F.posexplode(target_ranks).alias("target", "rank"))
    )


def _find_rank_brackets(
    histograms_df: DataFrame, by: Sequence[str], rank_error: float
) -> DataFrame:
    """Find the bucket containing each ``rank`` and make the rank relative to that bucket.

    A bracket resolves to its minimum or maximum if that value is within the error tolerance.
    """
    rank, bucket = F.col("rank"), F.col("bucket")
    offset = zero_if_null(F.get("ends", bucket - 1))
    tolerance = F.col("value_count") * rank_error
    low = F.get("lows", bucket)
    high = F.get("highs", bucket)
    low_error = rank - offset - 1
    high_error = F.get("ends", bucket) - rank
    resolved_value = F.when(low_error <= tolerance, low).when(
        high_error <= tolerance, high
    )
    bucket_index = F.size(F.filter("ends", lambda end: end < rank))
    return histograms_df.withColumn("bucket", F.when(rank > 0, bucket_index)).select(
        *by,
        *_BRACKET_KEYS[:-1],
        (rank - offset).alias("rank"),
        F.coalesce(resolved_value, low).alias("low"),
        F.coalesce(resolved_value, high).alias("high"),
    )


def _is_unresolved(bracket: Column) -> Column:
    return ~bracket["low"].eqNullSafe(bracket["high"])


def _filter_to_unresolved_brackets(
    rows: DataFrame, table: SideTable, by: Sequence[str]
) -> DataFrame:
    value = F.get("values", F.col("slot"))
    return (
        table.where(F.exists("brackets", _is_unresolved))
        .select(*by, F.filter("brackets", _is_unresolved).alias("brackets"))
        .attach(rows, by, "inner")
        .select(*by, "values", F.inline_outer("brackets"))
        .where(value.between(F.col("low"), F.col("high")))
        .select(*by, *_BRACKET_KEYS, F.array(value).alias("values"))
    )


def _build_result_columns(names: Sequence[str]) -> list[Column]:
    def get_brackets(target: int) -> Column:
        return F.filter("brackets", lambda bracket: bracket["target"] == target)

    counts = [
        get_brackets(0)[name].alias(name) for name in ("value_count", "missing_count")
    ]
    return counts + [get_brackets(i)["low"].alias(name) for i, name in enumerate(names)]
