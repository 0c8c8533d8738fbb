"""Helpers for operators that process Arrow batches on executors."""

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

SLICE_SIZE = 2**20


class _PickleByValue:
    """Unpickles as the wrapped value. A plain broadcast would pickle its class by reference."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size. Each worker loads it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def split_ranges_by_size(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges of total size up to ``max_size``, or of one oversized item."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        stop = int(
            np.searchsorted(ends, ends[start] - sizes[start] + max_size, "right")
        )
        stop = max(stop, start + 1)
        yield start, stop
        start = stop


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Slice batches by a column's byte length or list length to bound per-task memory usage."""
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        for start, stop in split_ranges_by_size(length_fn(values).to_numpy(), max_size):
            yield batch.slice(start, stop - start)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a string."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def hash_ngrams(symbols: np.ndarray, n: int) -> np.ndarray:
    """Compute a 32-bit hash of each n-gram by repeatedly doubling the window size."""
    hashes, window_size = symbols.astype(np.uint32), 1
    while window_size < n:
        step = min(window_size, n - window_size)
        mixed = hashes[:-step] * np.uint32(0x9E3779B1)
        mixed ^= mixed >> 15
        mixed += hashes[step:]
        hashes, window_size = mixed, window_size + step
    return hashes * np.uint32(0x85EBCA6B)
