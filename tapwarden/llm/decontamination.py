"""Detect benchmark contamination in a corpus using approximate substring matching.

By the q-gram lemma, a window of w characters that aligns with at most k edits preserves at least
w + 1 - q(k + 1) of its q-grams, on k + 1 adjacent diagonals (Rasmussen et al., 2006). Shared
q-grams are therefore counted in overlapping diagonal bands, and only bands that reach this bound
are aligned. The filter has no false negatives. The benchmark is broadcast in size-limited blocks,
and the corpus is scanned once per block, without a shuffle.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tapwarden.llm.batches import (
    split_ranges_by_size,
    concatenated_ranges,
    hash_ngrams,
    lengths_to_offsets,
    share,
    slice_batches,
)
from tapwarden.llm.documents import (
    KEY,
    join_findings,
    doc_id,
    document_key,
    unique_column_name,
    text_or_empty,
)
from tapwarden.llm.folding import fold

_HITS_AT_ONCE = 2**20
_BANDS_PER_BATCH = 2**14
_PREFILTER_BITS = 22
_MATCH_COLUMNS = ("item_id", "edits", "start", "end")


@dataclass(frozen=True)
class LeakSettings:
    """Settings for benchmark leak detection.

    Items are split into sliding windows ``stride`` characters apart, and any matching window counts
    as a leak, so every passage of ``window + stride`` characters is detected. ``error_rate`` is the
    fraction of a window's characters that may differ. Items shorter than ``window`` form a single
    window; items shorter than ``min_chars`` are skipped as too common to indicate contamination.
    All lengths refer to normalized text.
    """

    window: int = 64
    stride: int = 16
    error_rate: float = 0.08
    q: int = 8
    min_chars: int = 24

    def __post_init__(self):
        if self.required_grams(np.arange(self.min_chars, self.window + 1)).min() < 1:
            raise ValueError(
                "so many edits can destroy all q-grams; lower q or the error rate"
            )

    def edit_budget(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for each window length."""
        return np.floor(lengths * self.error_rate).astype(np.int64)

    def required_grams(self, lengths: np.ndarray) -> np.ndarray:
        """Return the q-gram lemma's lower bound on shared q-grams for each window length."""
        return lengths + 1 - self.q * (self.edit_budget(lengths) + 1)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and a ``leaks`` array for each input row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. ``leaks`` has one entry per matched
    item: its ``item_id``, the minimum ``edits`` across its windows, and the ``start`` and ``end``
    of the span covering its matches, as character offsets into the original text.

    Null and empty texts never match, on either side. Duplicate items count once, and null ids are
    passed through. Other columns are ignored. An empty benchmark flags no documents, and an empty
    corpus returns no rows.
    """
    texts = docs.select(doc_id(), text_or_empty())
    return join_findings(
        texts, _find_leaks_by_document(texts, benchmark, settings), "found"
    ).select(
        "doc_id",
        F.col("found").isNotNull().alias("contaminated"),
        F.coalesce(F.col("found.leaks"), F.array()).alias("leaks"),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop the rows that ``find_leaks`` flags as contaminated, preserving all columns."""
    findings_col = unique_column_name(docs, "found")
    annotated = join_findings(
        docs, _find_leaks_by_document(docs, benchmark, settings), findings_col
    )
    return annotated.where(F.col(findings_col).isNull()).drop(findings_col)


def _find_leaks_by_document(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings
) -> DataFrame:
    texts = docs.select(document_key(), text_or_empty())
    block_matches = (
        _find_benchmark_matches(texts, WindowIndex(items, settings))
        for items in item_blocks(benchmark)
    )
    item_matches = (
        reduce(DataFrame.union, block_matches)
        .groupBy(KEY, "item_id")
        .agg(F.min("edits"), F.min("start"), F.max("end"))
        .toDF(KEY, *_MATCH_COLUMNS)
    )
    leaks = F.sort_array(F.collect_list(F.struct(*_MATCH_COLUMNS)))
    return item_matches.groupBy(KEY).agg(leaks.alias("leaks"))


def item_blocks(benchmark: DataFrame, block_chars: int = 2**20) -> Iterator[list[Row]]:
    """Yield the distinct items in one or more blocks of at most ``block_chars`` characters.

    An item that exceeds the limit gets its own block.
    """
    items = benchmark.select(F.col("item_id").cast("long"), text_or_empty())
    total_chars = items.agg(F.sum(F.length("text"))).first()[0] or 1
    block, size = [], 0
    for item in (
        items.distinct()
        .repartition(math.ceil(total_chars / block_chars))
        .toLocalIterator()
    ):
        if block and size + len(item.text) > block_chars:
            yield block
            block, size = [], 0
        block.append(item)
        size += len(item.text) + 1
    yield block


def _find_benchmark_matches(texts: DataFrame, index: "WindowIndex") -> DataFrame:
    broadcast_index = share(texts.sparkSession, index)

    def search_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for matches in broadcast_index.value.search(batch["text"].to_pylist()):
                row_indices, *columns = (
                    pa.array(values, pa.int64()) for values in zip(*matches)
                )
                yield pa.record_batch(
                    [batch[KEY].take(row_indices), *columns], [KEY, *_MATCH_COLUMNS]
                )

    match_columns = (F.lit(None).cast("long").alias(name) for name in _MATCH_COLUMNS)
    return texts.mapInArrow(search_batches, texts.select(KEY, *match_columns).schema)


class WindowIndex:
    """Inverted index from q-grams to their windows and offsets, for a block of benchmark items."""

    def __init__(self, items: Sequence[tuple[int | None, str]], settings: LeakSettings):
        self._settings = settings
        self._item_ids = []
        windows = []
        for (item_id, _), normalized in zip(items, fold([text for _, text in items])):
            points = normalized.points[:-1]
            if len(points) >= settings.min_chars:
                last_start = max(len(points) - settings.window, 0)
                for start in [*range(0, last_start, settings.stride), last_start]:
                    windows.append(points[start : start + settings.window])
                    self._item_ids.append(item_id)

        self._lengths = np.array([len(window) for window in windows], np.int64)
        self._patterns = np.zeros((len(windows), settings.window), np.uint32)
        for row, window in zip(self._patterns, windows):
            row[: len(window)] = window
        # Bands are two steps wide and start at every step, so any k + 1 adjacent diagonals fall
        # within a single band.
        self._step = int(settings.edit_budget(np.int64(settings.window))) + 1

        window_starts = np.arange(len(windows)) * settings.window
        gram_positions = concatenated_ranges(
            window_starts, self._lengths - settings.q + 1
        )
        hashes = hash_ngrams(self._patterns.ravel(), settings.q)[gram_positions]
        self._cells = gram_positions[np.argsort(hashes)].astype(np.uint32)
        self._grams, counts = np.unique(hashes, return_counts=True)
        self._offsets = lengths_to_offsets(counts)
        self._sieve = np.zeros(2**_PREFILTER_BITS, bool)
        self._sieve[self._grams >> (32 - _PREFILTER_BITS)] = True

    def search(self, texts: Sequence[str]) -> Iterator[list[tuple]]:
        """Yield non-empty lists with one (text index, item id, edits, start, end) per matching band."""
        normalized = fold(texts)
        padding = np.zeros(self._settings.window + 2 * self._step, np.uint32)
        joined = np.concatenate(
            [padding, *(part for text in normalized for part in (text.points, padding))]
        )
        text_starts = lengths_to_offsets(
            [len(text.points) + len(padding) for text in normalized]
        ) + len(padding)

        def locate_match(window_id: int, edits: int, end: int) -> tuple:
            length = self._lengths[window_id]
            row = np.searchsorted(text_starts, end - length // 2, "right") - 1
            bounds = np.array([end - length, end - 1]) - text_starts[row]
            first, last = normalized[row].origins.take(bounds, mode="clip")
            return row, self._item_ids[window_id], edits, first, last + 1

        for window_ids, diagonals in self._promising_bands(joined):
            edits, ends = self._align(joined, window_ids, diagonals)
            is_match = edits <= self._settings.edit_budget(self._lengths[window_ids])
            if is_match.any():
                yield list(
                    map(
                        locate_match,
                        window_ids[is_match],
                        edits[is_match],
                        ends[is_match],
                    )
                )

    def _promising_bands(
        self, text: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the window ids and first diagonals of the bands that pass the q-gram filter."""
        hashes = hash_ngrams(text, self._settings.q)
        n_windows = len(self._lengths)
        positions = np.flatnonzero(self._sieve.take(hashes >> (32 - _PREFILTER_BITS)))
        gram_ids = np.searchsorted(self._grams, hashes[positions])
        is_shared = self._grams.take(gram_ids, mode="clip") == hashes[positions]
        positions = positions[is_shared]
        gram_ids = gram_ids[is_shared]
        counts = self._offsets[gram_ids + 1] - self._offsets[gram_ids]

        for start, stop in split_ranges_by_size(counts, _HITS_AT_ONCE):
            stop = np.searchsorted(
                positions, positions[stop - 1] + self._settings.window + self._step
            )
            postings = concatenated_ranges(
                self._offsets[gram_ids[start:stop]], counts[start:stop]
            )
            window_ids, offsets = np.divmod(
                self._cells[postings], self._settings.window
            )
            diagonals = np.repeat(positions[start:stop], counts[start:stop]) - offsets
            bands = diagonals // self._step * n_windows + window_ids
            bands, hits = np.unique(
                np.concatenate([bands, bands - n_windows]), return_counts=True
            )
            bands = bands[
                hits >= self._settings.required_grams(self._lengths)[bands % n_windows]
            ]
            for batch_start in range(0, len(bands), _BANDS_PER_BATCH):
                steps, window_ids = np.divmod(
                    bands[batch_start : batch_start + _BANDS_PER_BATCH], n_windows
                )
                yield window_ids, steps * self._step

    def _align(
        self, text: np.ndarray, window_ids: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's banded edit distance and the end offset of its best alignment."""
        band_offsets = np.arange(2 * self._step)[:, None]
        lengths = self._lengths[window_ids]
        costs = np.zeros((len(band_offsets), len(window_ids)), np.int64)
        for row, symbols in enumerate(self._patterns[window_ids].T):
            next_costs = costs + (text[diagonals + row + band_offsets] != symbols)
            next_costs[:-1] = np.minimum(next_costs[:-1], costs[1:] + 1)
            next_costs = np.minimum.accumulate(next_costs - band_offsets) + band_offsets
            costs = np.where(row < lengths, next_costs, costs)
        return costs.min(axis=0), diagonals + costs.argmin(axis=0) + lengths
