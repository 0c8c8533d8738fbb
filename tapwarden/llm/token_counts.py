"""Incremental token counts, updated after edits without re-encoding whole documents.

Each document has a segment tree whose leaves are short runs of pre-tokens. Node ``n`` stores the
character and token counts of its subtree, its children are ``2n`` and ``2n + 1``, and node 1 is the
root. Edited leaves are located by the character sums. Only those leaves, and any whose boundaries
could shift, are re-encoded, and their ancestors are then updated. No shuffle is required.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapwarden.llm.batches import share, slice_batches
from tapwarden.llm.bpe import Encoder
from tapwarden.llm.documents import doc_id, text_or_empty
from tapwarden.llm.vocabulary import Vocabulary

Edit = tuple[int, int, str]

EDITS_TYPE = "array<struct<start: long, end: long, replacement: string>>"
TOKEN_COUNTS_SCHEMA = (
    "doc_id long, text string, n_tokens long, n_edits long, n_tokens_added long,"
    " n_chars_encoded long, char_sums array<int>, token_sums array<int>"
)

_PRETOKENS_PER_LEAF = 16
_CHARS, _TOKENS = 0, 1


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one ``TOKEN_COUNTS_SCHEMA`` row per input row. Persist them for incremental updates.

    ``n_tokens`` is the length of the encoded text. ``n_edits``, ``n_tokens_added`` and
    ``n_chars_encoded`` describe the latest edits, and the two arrays store the segment tree. Null or
    empty text has no tokens. Null and duplicate ids are passed through. Other columns are ignored,
    and empty input returns no rows.
    """
    shared_encoder = share(docs.sparkSession, Encoder(vocabulary))

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            texts = batch["text"].to_pylist()
            trees = (
                SegmentTree.over(_build_leaves(sizes))
                for sizes in _measure_pretokens(texts, shared_encoder.value)
            )
            yield _to_record_batch(
                batch["doc_id"], list(map(_CountedDocument, texts, trees))
            )

    return docs.select(doc_id(), text_or_empty()).mapInArrow(
        count_batches, TOKEN_COUNTS_SCHEMA
    )


def apply_edits(
    counts_df: DataFrame, vocabulary: Vocabulary, edits_col: str = "edits"
) -> DataFrame:
    """Apply the edits in an ``EDITS_TYPE`` column and return updated ``TOKEN_COUNTS_SCHEMA`` rows.

    Each edit replaces the characters from ``start`` to ``end`` (exclusive) of the original text.
    Edits are applied by position, with ties in input order. Offsets are clipped to the text bounds
    and to the end of the previous edit. A null list, edit or start is a no-op; a null end is an
    insertion, and a null replacement is a deletion.
    """

    def parse_edits(batch: pa.RecordBatch, _: list[str]) -> Iterator[list[Edit]]:
        for raw_edits in batch["edits"].to_pylist():
            valid_edits = (
                edit for edit in raw_edits or () if edit and edit["start"] is not None
            )
            yield [
                (edit["start"], edit["end"] or 0, edit["replacement"] or "")
                for edit in valid_edits
            ]

    return _edit_documents(
        counts_df,
        vocabulary,
        parse_edits,
        F.col(edits_col).cast(EDITS_TYPE).alias("edits"),
    )


def replace_all(
    counts_df: DataFrame, vocabulary: Vocabulary, pattern: str, replacement: str
) -> DataFrame:
    """Replace Python regex matches with a literal and return updated ``TOKEN_COUNTS_SCHEMA`` rows."""
    regex = re.compile(pattern)

    def build_match_edits(_: pa.RecordBatch, texts: list[str]) -> Iterator[list[Edit]]:
        for text in texts:
            yield [(*match.span(), replacement) for match in regex.finditer(text)]

    return _edit_documents(counts_df, vocabulary, build_match_edits)


class SegmentTree:
    """A segment tree of character and token counts, stored as two rows. Unused leaves are zero."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums
        self.capacity = sums.shape[1] // 2

    @classmethod
    def over(cls, leaves: np.ndarray) -> "SegmentTree":
        """Build the smallest tree that fits the given leaves."""
        capacity = 1 << max(leaves.shape[1] - 1, 0).bit_length()
        tree = cls(np.zeros((2, 2 * capacity), np.int32))
        tree.assign(0, leaves)
        return tree

    @property
    def tokens(self) -> int:
        """The total token count of the text."""
        return int(self.sums[_TOKENS, 1])

    def assign(self, first_leaf: int, leaves: np.ndarray) -> None:
        """Overwrite the leaves starting at ``first_leaf`` and update their ancestors."""
        low = self.capacity + first_leaf
        high = self.capacity + first_leaf + leaves.shape[1]
        self.sums[:, low:high] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            children = self.sums[:, 2 * low : 2 * high]
            self.sums[:, low:high] = children[:, ::2] + children[:, 1::2]

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return the index and start and end offsets of the leaf at or nearest to ``position``."""
        char_sums, node, start = self.sums[_CHARS], 1, 0
        position = max(min(position, int(char_sums[1]) - 1), 0)
        while node < self.capacity:
            node *= 2
            if position >= start + char_sums[node]:
                start = start + int(char_sums[node])
                node = node + 1
        return node - self.capacity, start, start + int(char_sums[node])

    def replaced(self, updates: list[tuple[int, int, np.ndarray]]) -> "SegmentTree":
        """Replace the pre-tokens of leaf ranges in place, or build a new tree if any overflows."""
        if all(
            sizes.shape[1] <= 4 * _PRETOKENS_PER_LEAF * (high - low)
            for low, high, sizes in updates
        ):
            for low, high, sizes in updates:
                self.assign(low, _build_leaves(sizes, high - low))
            return self
        old_leaves = self.sums[:, self.capacity :]
        parts = []
        prev_high = 0
        for low, high, sizes in updates:
            parts += [old_leaves[:, prev_high:low], _build_leaves(sizes)]
            prev_high = high
        leaves = np.hstack([*parts, old_leaves[:, prev_high:]])
        return SegmentTree.over(leaves[:, leaves[_CHARS] > 0])


@dataclass(frozen=True)
class _CountedDocument:
    text: str
    tree: SegmentTree
    n_edits: int = 0
    n_tokens_added: int = 0
    n_chars_encoded: int = 0


@dataclass
class _EditRegion:
    """A leaf range from ``low`` to ``high`` (exclusive), with its character offsets and edits."""

    low: int
    high: int
    start: int
    end: int
    edits: list[Edit]


def _edit_documents(
    counts_df: DataFrame, vocabulary: Vocabulary, get_edits: Callable, *extra_cols
) -> DataFrame:
    shared_encoder = share(counts_df.sparkSession, Encoder(vocabulary))

    def edit_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            texts = batch["text"].to_pylist()
            trees = (
                SegmentTree(
                    np.stack(
                        [char_sums.values.to_numpy(), token_sums.values.to_numpy()]
                    )
                )
                for char_sums, token_sums in zip(
                    batch["char_sums"], batch["token_sums"]
                )
            )
            rows = zip(texts, trees, get_edits(batch, texts))
            yield _to_record_batch(
                batch["doc_id"],
                [_edit_and_recount(*row, shared_encoder.value) for row in rows],
            )

    input_df = counts_df.select(
        "doc_id", "text", "char_sums", "token_sums", *extra_cols
    )
    return input_df.mapInArrow(edit_batches, TOKEN_COUNTS_SCHEMA)


def _edit_and_recount(
    text: str, tree: SegmentTree, edits: list[Edit], encoder: Encoder
) -> _CountedDocument:
    if not edits:
        return _CountedDocument(text, tree)
    edits = list(_clip_edits(edits, len(text)))
    context_chars = encoder.splitter.reach
    regions = _find_affected_regions(tree, edits, context_chars)
    edited_texts = [
        _splice_text(text, region.start, region.end, region.edits) for region in regions
    ]
    # Append lookahead, since the end of a region's last pre-token depends on the text after it.
    padded_texts = [
        edited + text[region.end : region.end + context_chars]
        for edited, region in zip(edited_texts, regions)
    ]
    updates = [
        (region.low, region.high, sizes[:, np.cumsum(sizes[_CHARS]) <= len(edited)])
        for region, edited, sizes in zip(
            regions, edited_texts, _measure_pretokens(padded_texts, encoder)
        )
    ]
    tokens_before, tree, text = (
        tree.tokens,
        tree.replaced(updates),
        _splice_text(text, 0, len(text), edits),
    )
    return _CountedDocument(
        text, tree, len(edits), tree.tokens - tokens_before, sum(map(len, padded_texts))
    )


def _clip_edits(edits: list[Edit], length: int) -> Iterator[Edit]:
    cursor = 0
    for start, end, replacement in sorted(edits, key=lambda edit: edit[0]):
        start = min(max(start, cursor), length)
        cursor = min(max(end, start), length)
        yield start, cursor, replacement


def _find_affected_regions(
    tree: SegmentTree, edits: list[Edit], context_chars: int
) -> list[_EditRegion]:
    regions: list[_EditRegion] = []
    for edit in edits:
        first_leaf, start, _ = tree.locate(edit[0] - context_chars)
        last_leaf, _, end = tree.locate(edit[1] + context_chars)
        if regions and first_leaf < regions[-1].high:
            regions[-1].high, regions[-1].end = last_leaf + 1, end
            regions[-1].edits.append(edit)
        else:
            regions.append(_EditRegion(first_leaf, last_leaf + 1, start, end, [edit]))
    return regions


def _splice_text(text: str, start: int, end: int, edits: list[Edit]) -> str:
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += [text[start:edit_start], replacement]
        start = edit_end
    return "".join([*parts, text[start:end]])


def _measure_pretokens(texts: list[str], encoder: Encoder) -> list[np.ndarray]:
    """Return a two-row array per text with the character and token counts of its pre-tokens."""
    pretokens = encoder.splitter.split(texts)
    token_counts = encoder.encode_pieces(pretokens.pieces).value_lengths().to_numpy()
    return np.split(
        np.stack([pretokens.lengths, token_counts]),
        pretokens.text_offsets[1:-1],
        axis=1,
    )


def _build_leaves(sizes: np.ndarray, num_leaves: int | None = None) -> np.ndarray:
    """Distribute pre-tokens evenly across ``num_leaves`` leaves, by default the fewest needed."""
    num_leaves = num_leaves or max(-(-sizes.shape[1] // _PRETOKENS_PER_LEAF), 1)
    prefix_sums = np.zeros((2, sizes.shape[1] + 1), np.int64)
    np.cumsum(sizes, axis=1, out=prefix_sums[:, 1:])
    return np.diff(
        prefix_sums[:, np.arange(num_leaves + 1) * sizes.shape[1] // num_leaves]
    )


def _to_record_batch(doc_ids: pa.Array, docs: list[_CountedDocument]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "text": [doc.text for doc in docs],
            "n_tokens": [doc.tree.tokens for doc in docs],
            "n_edits": [doc.n_edits for doc in docs],
            "n_tokens_added": [doc.n_tokens_added for doc in docs],
            "n_chars_encoded": [doc.n_chars_encoded for doc in docs],
            "char_sums": [doc.tree.sums[_CHARS] for doc in docs],
            "token_sums": [doc.tree.sums[_TOKENS] for doc in docs],
        }
    )
