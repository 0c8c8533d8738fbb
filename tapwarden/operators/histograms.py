"""Mergeable, bounded-size histograms built from Arrow batches inside Spark tasks.

Values share a bucket if their 64-bit representations differ only in the lowest ``shift`` bits,
where ``shift`` is the smallest value that satisfies the bucket limit. Low-cardinality data is
therefore counted exactly, and a merged histogram does not depend on how the input was partitioned.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Serialize this module with the task closure so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target size of each chunk of rows or histograms that a task buffers in memory.
CHUNK_BYTES = 4 * 2**20

# Approximate Python object overhead per histogram, regardless of bucket count.
_HISTOGRAM_OVERHEAD_BYTES = 1_024

T = TypeVar("T")


class Histogram(NamedTuple):
    """Buckets in ascending order, each with a minimum, a maximum and a cumulative count."""

    shift: int
    nulls: int
    lows: np.ndarray
    highs: np.ndarray
    ends: np.ndarray

    @property
    def nbytes(self) -> int:
        """Approximate memory usage in bytes."""
        return (
            self.lows.nbytes
            + self.highs.nbytes
            + self.ends.nbytes
            + _HISTOGRAM_OVERHEAD_BYTES
        )

    def detached(self) -> "Histogram":
        """Return a copy that owns its arrays, so the source Arrow batch can be freed."""
        return self._replace(
            lows=self.lows.copy(), highs=self.highs.copy(), ends=self.ends.copy()
        )

    def coarsened(self, max_buckets: int) -> "Histogram":
        """Merge buckets that share a bit prefix, increasing ``shift`` to fit ``max_buckets``."""
        if not len(self.lows):
            return self
        bits = self.lows.view(np.uint64)
        shift = self.shift
        bit_diffs = bits[1:] ^ bits[:-1]
        if len(bit_diffs) >= max_buckets:
            max_merged_diff = np.partition(bit_diffs, -max_buckets)[-max_buckets]
            shift = max(shift, int(max_merged_diff).bit_length())
        last_indices = np.flatnonzero(bit_diffs >> np.uint64(shift))
        first_indices = np.append(0, last_indices + 1)
        highs = np.maximum.reduceat(self.highs, first_indices)
        ends = self.ends[np.append(last_indices, -1)]
        return Histogram(shift, self.nulls, self.lows[first_indices], highs, ends)


def _merge_and_coarsen(parts: Sequence[Histogram], max_buckets: int) -> Histogram:
    shifts, nulls, lows, highs, ends = zip(*parts)
    lows = np.concatenate(lows)
    highs = np.concatenate(highs)
    counts = np.concatenate(
        [deltas for cumsum in ends for deltas in (cumsum[:1], cumsum[1:] - cumsum[:-1])]
    )
    # Each partial histogram is already sorted, so a stable sort only has to merge them.
    order = np.argsort(lows, kind="stable")
    merged = Histogram(
        max(shifts), sum(nulls), lows[order], highs[order], counts[order].cumsum()
    )
    return merged.coarsened(max_buckets)


def _chunk_by_size(
    items: Iterable[T], size_bytes: Callable[[T], int]
) -> Iterator[list[T]]:
    buffer, buffered_bytes = [], 0
    for item in items:
        buffer.append(item)
        buffered_bytes += size_bytes(item)
        if buffered_bytes >= CHUNK_BYTES:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def _iter_groups(chunk: pa.Table) -> Iterator[tuple[tuple, pa.ListArray]]:
    """Yield ``(key, values)`` for each group of consecutive rows with the same key."""
    keys = chunk.drop_columns("values")
    values = chunk["values"].combine_chunks()
    if not keys.num_columns:
        yield (), values
        return
    indexed = keys.append_column("row", pa.array(np.arange(len(values))))
    grouped = indexed.group_by(keys.column_names, use_threads=False)
    row_ranges = grouped.aggregate([("row", "min"), ("row", "count")]).sort_by(
        "row_min"
    )
    for *key, start, length in _iter_tuples(
        row_ranges, [*keys.column_names, "row_min", "row_count"]
    ):
        yield tuple(key), values.slice(start, length)


def _iter_tuples(
    rows: pa.Table | pa.RecordBatch, column_names: Sequence[str]
) -> Iterator[tuple]:
    return zip(*(rows[name].to_pylist() for name in column_names))


def _build_slot_histograms(
    list_array: pa.ListArray, max_buckets: int
) -> Iterator[Histogram]:
    matrix = (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )
    for column in matrix.T:
        # Adding zero normalizes -0.0 to 0.0, as their bit patterns differ. Nulls arrive as NaN.
        values = column + 0
        valid_values = values[~np.isnan(values)]
        distinct, counts = np.unique(valid_values, return_counts=True)
        histogram = Histogram(
            0, len(values) - len(valid_values), distinct, distinct, counts.cumsum()
        )
        yield (
            histogram.coarsened(max_buckets)
            if len(distinct) > max_buckets
            else histogram
        )


def _deserialize_histograms(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, Histogram]]:
    for batch in batches:
        *keys, shift, nulls, lows, highs, ends = batch.schema.names
        scalars = [batch[name].to_pylist() for name in (shift, nulls)]
        arrays = [
            [row.values.to_numpy() for row in batch[name]]
            for name in (lows, highs, ends)
        ]
        yield from zip(_iter_tuples(batch, keys), map(Histogram, *scalars, *arrays))


def _keyed_histogram_nbytes(keyed: tuple[tuple, Histogram]) -> int:
    return keyed[1].nbytes


def _to_record_batches(
    keyed: Iterable[tuple[tuple, Histogram]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for chunk in _chunk_by_size(keyed, _keyed_histogram_nbytes):
        rows = [(*key, *histogram) for key, histogram in chunk]
        yield pa.record_batch([list(column) for column in zip(*rows)], schema)


def count_values(
    schema: pa.Schema, max_buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build one histogram row per group key and position in the ``values`` array.

    Input rows must be sorted by key. Only one chunk of rows and one group's histograms are held
    in memory at a time.
    """

    def build_group_histograms(
        group: Iterator[tuple[tuple, pa.ListArray]],
    ) -> list[Histogram]:
        parts = (
            _build_slot_histograms(list_array, max_buckets) for _, list_array in group
        )
        merged = list(next(parts))
        for part in parts:
            for position, histogram in enumerate(part):
                merged[position] = _merge_and_coarsen(
                    [merged[position], histogram], max_buckets
                )
        return merged

    chunks = map(pa.Table.from_batches, _chunk_by_size(batches, attrgetter("nbytes")))
    groups = groupby(chain.from_iterable(map(_iter_groups, chunks)), itemgetter(0))
    keyed_histograms = (
        ((*key, position), histogram)
        for key, group in groups
        for position, histogram in enumerate(build_group_histograms(group))
    )
    return _to_record_batches(keyed_histograms, schema)


def merge_neighbours(
    schema: pa.Schema, max_buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive histograms that share the same group key and position."""

    def merge_group(group: Iterator[tuple[tuple, Histogram]]) -> Histogram:
        merged = next(group)[1].detached()
        for chunk in _chunk_by_size(group, _keyed_histogram_nbytes):
            merged = _merge_and_coarsen(
                [merged, *(histogram for _, histogram in chunk)], max_buckets
            )
        return merged

    groups = groupby(_deserialize_histograms(batches), itemgetter(0))
    return _to_record_batches(
        ((key, merge_group(group)) for key, group in groups), schema
    )
