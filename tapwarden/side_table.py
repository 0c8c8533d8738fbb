"""Lookup tables for joining fitted statistics, e.g. per-file medians or class weights, to flows."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapwarden.functions.ratios import zero_if_null
from tapwarden.session import materialize_with_metrics

BROADCAST_LIMIT_BYTES = 128 * 2**20


@dataclass(frozen=True)
class SideTable:
    """A materialized lookup table with a size estimate, for joining to a much larger table.

    A filtered or projected table inherits its parent's size as an upper bound and is re-measured
    if that bound exceeds the broadcast threshold.
    """

    rows: DataFrame
    measured: dict[str, Any]
    is_part: bool = False

    @classmethod
    def of(cls, table: DataFrame, **aggregates: Column) -> "SideTable":
        """Materialize a table, computing ``size_bytes`` and any aggregates in the same pass."""
        size_bytes = zero_if_null(F.sum(F.octet_length(F.to_json(F.struct("*")))))
        return cls(
            *materialize_with_metrics(table, size_bytes=size_bytes, **aggregates)
        )

    def select(self, *columns: Column | str) -> "SideTable":
        """Return a projection, which must be no larger than this table."""
        return SideTable(self.rows.select(*columns), self.measured, is_part=True)

    def where(self, condition: Column) -> "SideTable":
        """Filter this table to the rows matching ``condition``."""
        return SideTable(self.rows.where(condition), self.measured, is_part=True)

    def attach(
        self,
        flows: DataFrame,
        join_keys: Sequence[str],
        how: str = "left",
        limit_bytes: int | None = None,
    ) -> DataFrame:
        """Join this table to the flows.

        Tables up to ``limit_bytes`` (default ``BROADCAST_LIMIT_BYTES``) are broadcast to avoid
        shuffling the flows. Larger tables use a sort-merge join, with adaptive query execution
        splitting skewed partitions. Without join keys, the table must have a single row, whose
        values are added to every flow.
        """
        if not join_keys:
            scalar_columns = {
                name: self.rows.select(name).scalar() for name in self.rows.columns
            }
            return flows.withColumns(scalar_columns)
        limit_bytes = BROADCAST_LIMIT_BYTES if limit_bytes is None else limit_bytes
        can_broadcast = self.measured["size_bytes"] <= limit_bytes
        if self.is_part and not can_broadcast:
            return SideTable.of(self.rows).attach(flows, join_keys, how, limit_bytes)
        return flows.join(
            self.rows.hint("broadcast" if can_broadcast else "merge"),
            list(join_keys),
            how,
        )
