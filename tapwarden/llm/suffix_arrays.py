"""Sparse suffix arrays, as tasks build, scan and merge them.

Each window of ``match_bytes`` picks an anchor, its minimizer (Roberts et al., 2004), by its own
bytes alone. Equal windows therefore pick suffixes that begin alike, and only those suffixes, about
one in eighteen, need sorting. An entry carries the bytes of the windows that picked it, so matches
are verified byte for byte without going back to the documents.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from tapwarden.llm.batches import (
    split_ranges_by_size,
    concatenated_ranges,
    hash_ngrams,
    lengths_to_offsets,
    find_run_starts,
    slice_batches,
)

# Tasks pass on two kinds of rows: a ``piece`` of a shard's ``entries``, or a matched span.
ROW_SCHEMA = "shard int, piece int, entries binary, doc_id long, version int, start long, end long"
SPAN_COLUMNS = ("doc_id", "version", "start", "end")
_ARROW_ROW_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "piece": pa.int32(),
        "entries": pa.binary(),
        "doc_id": pa.int64(),
    }
    | {"version": pa.int32(), "start": pa.int64(), "end": pa.int64()}
)

_STRETCH_BYTES = 2**20
_ENTRIES_PER_PIECE = 4096
_SYNCMER_BYTES = 3


@dataclass(frozen=True)
class IndexLayout:
    """How suffixes are sampled and dealt to shards. All levels of an index share one layout.

    A shard holds the suffixes that begin with certain anchors. ``crowded`` lists the hashes of
    anchors that stand in too many contexts for one shard; their windows are dealt out one by one.
    """

    match_bytes: int
    anchor_bytes: int
    shards: int = 1
    crowded: Sequence[int] = ()

    def __post_init__(self):
        if not 0 <= self.reach < 255 or self.anchor_bytes < 1:
            raise ValueError("a match must be 0 to 254 bytes longer than its anchor")

    @property
    def reach(self) -> int:
        """How far before its anchor a window can start."""
        return self.match_bytes - self.anchor_bytes

    @property
    def width(self) -> int:
        """The most bytes that the windows of one anchor cover."""
        return self.reach + self.match_bytes

    @property
    def entry(self) -> np.dtype:
        """A suffix and the bytes ``before`` it, both blanked where its windows end.

        The first of its ``windows`` starts ``lead`` bytes before the suffix, at byte ``start`` of
        the document. Overlapping repeats in that document stretch each match by ``tail`` bytes.
        """
        content = [("before", "u1", (self.reach,)), ("suffix", f"S{self.match_bytes}")]
        extent = [("lead", "u1"), ("windows", "u1")]
        place = [
            ("doc_id", "<i8"),
            ("version", "<i4"),
            ("start", "<i4"),
            ("tail", "<i4"),
        ]
        return np.dtype(content + extent + place)


def deal_suffixes(
    batches: Iterable[pa.RecordBatch], layout: IndexLayout
) -> Iterator[pa.RecordBatch]:
    """Turn texts into entries by shard. Copies that meet here become spans at once instead."""
    for entries, routes in _sample_batches(batches, layout):
        kinds, is_copy = _group_duplicate_rows(
            _view_content_bytes(entries), entries["doc_id"]
        )
        yield _merge_adjacent_spans(entries[is_copy], layout)

        kept = np.flatnonzero(~is_copy)
        kept = _collapse_repeats(
            entries, kept[np.argsort(kinds[kept], kind="stable")], kinds, layout
        )
        shards = (routes[kept] * np.uint64(0x9E3779B97F4A7C15) >> 32) % layout.shards
        order = np.argsort(shards)
        cuts = find_run_starts(shards[order])
        yield _build_piece_batch(entries.take(kept[order]), cuts, shards[order][cuts])


def anchor_contexts(
    batches: Iterable[pa.RecordBatch], layout: IndexLayout
) -> Iterator[pa.RecordBatch]:
    """The hash of each sampled suffix's ``anchor``, and the ``context`` in which it stands."""
    for entries, routes in _sample_batches(batches, layout):
        contexts = _to_binary_array(_view_content_bytes(entries)).cast(pa.binary())
        yield pa.record_batch({"anchor": routes.astype(np.int64), "context": contexts})


def scan_shard(
    rows: pa.Table, layout: IndexLayout, merged_levels: Sequence[int]
) -> pa.Table:
    """Sort a shard's new entries (``level`` 0), and scan them against each other and older levels.

    Gives the matched spans, and the suffix array that results from merging ``merged_levels``.
    """
    shard = rows["shard"][0].as_py()
    levels = _read_levels(rows, layout)
    batch = levels.pop(0, np.empty(0, layout.entry))
    _, is_copy = _group_duplicate_rows(_view_content_bytes(batch), batch["doc_id"])
    copies = batch[is_copy]
    batch = _sort_by_suffix(batch[~is_copy])

    hits, matched = _merge_scan(batch, levels.values(), layout)
    first = matched.argmax(axis=1)
    last = layout.reach - matched[:, ::-1].argmax(axis=1)
    found = [
        *rows.filter(rows["entries"].is_null())
        .select(_ARROW_ROW_SCHEMA.names)
        .to_batches(),
        _build_span_batch(
            _build_spans(copies, 0, copies["windows"] - 1, layout), shard
        ),
        _build_span_batch(_build_spans(batch.take(hits), first, last, layout), shard),
    ]
    if merged_levels:
        # An entry whose windows all stand in smaller documents adds nothing to the index.
        levels[0] = np.delete(
            batch, hits[matched.sum(axis=1) == batch["windows"][hits]]
        )
        runs = [levels[level] for level in merged_levels if level in levels]
        merged = _sort_by_suffix(np.concatenate(runs))
        cuts = range(0, len(merged), _ENTRIES_PER_PIECE)
        pieces = [
            _compress_entries(merged[cut : cut + _ENTRIES_PER_PIECE], layout)
            for cut in cuts
        ]
        found.append(
            _build_record_batch(
                {"piece": pa.array(cuts), "entries": pa.array(pieces)}, shard
            )
        )
    return pa.Table.from_batches(found)


def _merge_scan(
    batch: np.ndarray, levels: Iterable[np.ndarray], layout: IndexLayout
) -> tuple[np.ndarray, np.ndarray]:
    """The places in a suffix array that have a long match, and which of their windows match.

    Only suffixes that begin like their neighbour, or like one of a level, are compared in full.
    """
    anchors = _get_anchors(batch, layout)
    firsts = find_run_starts(anchors)
    anchors, sizes = anchors[firsts], np.diff(firsts, append=len(batch))
    has_partner, partners = sizes > 1, []
    for level in levels:
        # Both sides are sorted, so each search goes on from where the last one ended.
        known = _get_anchors(level, layout)
        lows, highs = (
            np.searchsorted(known, anchors, side) for side in ("left", "right")
        )
        has_partner |= highs > lows
        partners.append(level.take(concatenated_ranges(lows, highs - lows)))
    suspects = np.flatnonzero(np.repeat(has_partner, sizes))
    compared = np.concatenate([batch.take(suspects), *partners])
    matched = _find_matched_windows(compared, layout)[: len(suspects)]
    is_hit = matched.any(axis=1)
    return suspects[is_hit], matched[is_hit]


def _sample_batches(
    batches: Iterable[pa.RecordBatch], layout: IndexLayout
) -> Iterator[tuple]:
    """Entries in text order with their routing hashes. Long texts go in overlapping stretches."""
    crowded = pa.array(layout.crowded, pa.uint32())
    overlap = layout.match_bytes - 1
    for batch in slice_batches(batches):
        stretches = [
            (
                row["doc_id"],
                row["version"],
                at,
                row["text"][at : at + _STRETCH_BYTES + overlap],
            )
            for row in batch.to_pylist()
            for at in range(0, len(row["text"]) - overlap, _STRETCH_BYTES)
        ]
        sizes = np.array([len(stretch[-1]) for stretch in stretches])
        for start, stop in split_ranges_by_size(sizes, _STRETCH_BYTES):
            yield _sample_chunks(stretches[start:stop], crowded, layout)


def _sample_chunks(
    stretches: list[tuple], crowded: pa.Array, layout: IndexLayout
) -> tuple:
    doc_ids, versions, origins, texts = zip(*stretches)
    text = np.frombuffer(b"".join(texts), np.uint8)
    offsets = lengths_to_offsets(list(map(len, texts)))
    windows = concatenated_ranges(
        offsets[:-1], np.diff(offsets) - layout.match_bytes + 1
    )
    hashes = hash_ngrams(text, layout.anchor_bytes)
    anchors = _find_minimizers(text, hashes, layout)[windows]
    routes = hashes[anchors]
    is_alone = np.zeros(len(windows), bool)
    if len(crowded):
        is_alone = pc.is_in(routes, crowded).to_numpy(zero_copy_only=False)
        anchors[is_alone] = windows[is_alone]
        routes[is_alone] = hash_ngrams(text, layout.match_bytes)[windows[is_alone]]

    firsts = find_run_starts(anchors, is_alone)
    starts, anchors = windows[firsts], anchors[firsts]
    owners = np.searchsorted(offsets, starts, "right") - 1
    entries = np.zeros(len(firsts), layout.entry)
    entries["lead"], entries["windows"] = anchors - starts, np.diff(
        firsts, append=len(windows)
    )
    entries["doc_id"], entries["version"] = np.take(doc_ids, owners), np.take(
        versions, owners
    )
    entries["start"] = starts - offsets[owners] + np.take(origins, owners)

    around = sliding_window_view(np.pad(text, layout.reach), layout.width)[anchors]
    _view_as_bytes(entries)[:, : layout.width] = around * _coverage_mask(
        entries, layout
    )
    return entries, routes[firsts]


def _coverage_mask(entries: np.ndarray, layout: IndexLayout) -> np.ndarray:
    """Which of each entry's bytes lie in its windows."""
    is_before = np.tri(layout.width + 1, layout.width, -1, bool)
    low = layout.reach - entries["lead"].astype(np.int64)
    return is_before[low + entries["windows"] + layout.match_bytes - 1] ^ is_before[low]


def _find_minimizers(
    text: np.ndarray, hashes: np.ndarray, layout: IndexLayout
) -> np.ndarray:
    """Where each window has the anchor with the smallest hash, and the first one on a tie.

    Anchors whose own smallest few bytes lie in their middle go first. They stand further apart
    than random ones, so a sixth fewer are picked (Groot Koerkamp et al., 2025).
    """
    short = min(_SYNCMER_BYTES, layout.anchor_bytes)
    inner = hash_ngrams(text, short)
    count = layout.anchor_bytes - short + 1
    is_off_centre = _sliding_minimum(inner, count) != inner[count // 2 :][: len(hashes)]
    keys = ((hashes >> 1) | is_off_centre * np.uint32(2**31)).astype(np.int64)
    keys <<= 31
    keys |= np.arange(len(keys))
    return _sliding_minimum(keys, layout.reach + 1) & (2**31 - 1)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _collapse_repeats(
    entries: np.ndarray, order: np.ndarray, kinds: np.ndarray, layout: IndexLayout
) -> np.ndarray:
    """Let the first of equal, overlapping entries stand for all, so periodic text stays small."""
    starts = entries["start"][order]
    steps = np.diff(starts, prepend=0)
    chains = np.cumsum((steps < 0) | (steps > layout.match_bytes))
    firsts = find_run_starts(
        kinds[order], entries["doc_id"][order], entries["version"][order], chains
    )
    entries["tail"][order[firsts]] = (
        np.maximum.reduceat(starts, firsts) - starts[firsts]
    )
    return order[firsts]


def _find_matched_windows(entries: np.ndarray, layout: IndexLayout) -> np.ndarray:
    """For each window of each entry, whether one of a smaller document has the same bytes."""
    matched = np.zeros((len(entries), layout.reach + 1), bool)
    anchors = _get_anchors(entries, layout)
    order = np.argsort(anchors, kind="stable")
    cuts = np.append(find_run_starts(anchors[order]), len(order))
    every_window = sliding_window_view(
        _view_content_bytes(entries), layout.match_bytes, axis=1
    )
    for start, stop in split_ranges_by_size(np.diff(cuts), 2**12):
        some = order[cuts[start] : cuts[stop]]
        counts = entries["windows"][some]
        owners = np.repeat(some, counts)
        numbers = concatenated_ranges(np.zeros_like(some), counts)
        windows = every_window[owners, layout.reach - entries["lead"][owners] + numbers]
        _, matched[owners, numbers] = _group_duplicate_rows(
            windows, entries["doc_id"][owners]
        )
    return matched


def _group_duplicate_rows(
    rows: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """A number for each kind of equal rows, and whether a smaller document has the same row."""
    kinds = pc.dictionary_encode(_to_binary_array(rows)).indices.to_numpy()
    earliest = np.full(len(rows), np.iinfo(np.int64).max)
    doc_ids = np.ascontiguousarray(doc_ids)
    np.minimum.at(earliest, kinds, doc_ids)
    return kinds, earliest[kinds] < doc_ids


def _to_binary_array(rows: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(rows.ravel())]
    return pa.Array.from_buffers(pa.binary(rows.shape[1]), len(rows), buffers)


def _view_as_bytes(entries: np.ndarray) -> np.ndarray:
    return entries.view(np.uint8).reshape(-1, entries.itemsize)


def _view_content_bytes(entries: np.ndarray) -> np.ndarray:
    """A view of the bytes that say which windows an entry holds, without where it stands."""
    return _view_as_bytes(entries)[:, : entries.dtype.fields["doc_id"][1]]


def _get_anchors(entries: np.ndarray, layout: IndexLayout) -> np.ndarray:
    return entries["suffix"].astype(f"S{layout.anchor_bytes}")


def _sort_by_suffix(entries: np.ndarray) -> np.ndarray:
    """Sort by suffix. The stable sort finds sorted runs, and so merges levels in linear time."""
    return entries.take(np.argsort(entries["suffix"], kind="stable"))


def _read_levels(rows: pa.Table, layout: IndexLayout) -> dict[int, np.ndarray]:
    held = rows.select(["level", "piece", "entries"]).filter(rows["entries"].is_valid())
    pieces: dict[int, list] = {}
    for level, _, piece in sorted(zip(*held.to_pydict().values())):
        pieces.setdefault(level, []).append(
            _decompress_entries(piece, layout) if level else piece
        )
    return {
        level: np.frombuffer(b"".join(each), layout.entry)
        for level, each in pieces.items()
    }


def _compress_entries(entries: np.ndarray, layout: IndexLayout) -> bytes:
    """A compressed piece of a level: its size, its numbers by column, its text without blanks."""
    text, numbers = np.hsplit(_view_as_bytes(entries), [layout.width])
    parts = np.int32(len(entries)), numbers.T, text[_coverage_mask(entries, layout)]
    return zstandard.compress(b"".join(part.tobytes() for part in parts))


def _decompress_entries(piece: bytes, layout: IndexLayout) -> np.ndarray:
    size, rest = np.split(np.frombuffer(zstandard.decompress(piece), np.uint8), [4])
    entries = np.zeros(size.view(np.int32)[0], layout.entry)
    text, numbers = np.hsplit(_view_as_bytes(entries), [layout.width])
    numbers[:] = rest[: numbers.size].reshape(-1, len(entries)).T
    text[_coverage_mask(entries, layout)] = rest[numbers.size :]
    return _view_as_bytes(entries)


def _build_spans(
    entries: np.ndarray, first: np.ndarray | int, last: np.ndarray, layout: IndexLayout
) -> dict:
    """The bytes from each entry's window ``first`` to the end of its window ``last``."""
    starts = entries["start"].astype(np.int64)
    ends = starts + last + layout.match_bytes + entries["tail"]
    return dict(
        zip(SPAN_COLUMNS, (entries["doc_id"], entries["version"], starts + first, ends))
    )


def _merge_adjacent_spans(copies: np.ndarray, layout: IndexLayout) -> pa.RecordBatch:
    """Rows for entries in text order that match whole. Those that follow each other are one row."""
    spans = _build_spans(copies, 0, copies["windows"] - 1, layout)
    shifts = spans["start"] - lengths_to_offsets(copies["windows"])[:-1]
    firsts = find_run_starts(spans["doc_id"], spans["version"], shifts)
    joined = {name: values[firsts] for name, values in spans.items()}
    joined["end"] = np.maximum.reduceat(spans["end"], firsts)
    return _build_span_batch(joined, joined["doc_id"] % layout.shards)


def _build_span_batch(spans: dict, shards: np.ndarray | int) -> pa.RecordBatch:
    return _build_record_batch(
        {name: pa.array(np.array(values)) for name, values in spans.items()}, shards
    )


def _build_piece_batch(
    entries: np.ndarray, cuts: np.ndarray, shards: np.ndarray
) -> pa.RecordBatch:
    offsets = np.append(cuts, len(entries)) * entries.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(entries.view(np.uint8))]
    packed = pa.Array.from_buffers(pa.large_binary(), len(cuts), buffers)
    return _build_record_batch(
        {"piece": pa.array(np.arange(len(cuts))), "entries": packed}, shards
    )


def _build_record_batch(
    columns: dict[str, pa.Array], shards: np.ndarray | int
) -> pa.RecordBatch:
    count = len(next(iter(columns.values())))
    columns = columns | {"shard": pa.array(np.full(count, shards))}
    arrays = [
        columns.get(field.name, pa.nulls(count)).cast(field.type)
        for field in _ARROW_ROW_SCHEMA
    ]
    return pa.record_batch(arrays, schema=_ARROW_ROW_SCHEMA)
