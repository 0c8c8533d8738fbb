"""Global row numbering without collecting all rows into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapwarden.functions.arrays import literal_array
from tapwarden.session import materialize, materialize_with_metrics

MAX_ROWS_IN_ONE_TASK = 100_000

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], name: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers beginning at ``start``. The ordering must have no ties.

    Rows are range-partitioned, sorted and numbered within each partition. Only the partition sizes
    are collected to the driver, to compute each partition's offset.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(name, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(name, _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=start
    )
    row_index = F.col(name).bitwiseAND(2**_ROW_BITS - 1)
    return sorted_df.withColumn(
        name, F.get(literal_array(offsets, "bigint"), partition_id) + row_index
    )


def number_groups(
    groups: DataFrame, order_by: Sequence[Column | str], name: str, start: int = 1
) -> DataFrame:
    """Number per-label or per-file rows like ``number_rows``, using one task for small inputs."""
    materialized_df, metrics = materialize_with_metrics(groups, rows=F.count("*"))
    if metrics["rows"] > MAX_ROWS_IN_ONE_TASK:
        return number_rows(materialized_df, order_by, name, start)
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return materialized_df.coalesce(1).withColumn(name, row_number + (start - 1))
