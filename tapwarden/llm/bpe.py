"""Byte-pair encoding with backtracking, and decoding with an offset table.

A token sequence is the BPE encoding of its bytes if and only if each adjacent pair is the BPE
encoding of that pair's bytes (Berglund and van der Merwe, 2023). The encoder therefore takes the
longest token at each position and falls back to shorter ones while the pair is incompatible. Failed
positions are never revisited, so encoding runs in linear time. Neither direction needs a shuffle.
"""

from array import array
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapwarden.llm.batches import lengths_to_offsets, share, slice_batches
from tapwarden.llm.documents import doc_id, text_or_empty
from tapwarden.llm.pretokens import PreTokenSplitter
from tapwarden.llm.vocabulary import Vocabulary

_DECODED_SCHEMA = "doc_id long, token_ids array<int>, text string"

# Per-worker cache size limits for pre-tokens and token pairs.
_MAX_CACHED_PRETOKENS = 340_000
_MAX_CACHED_PAIRS = 170_000


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode the full text of each input row, returning ``doc_id`` and ``token_ids``.

    No special tokens are added, but any that appear in the text are mapped to their ids. Null or
    empty text produces no tokens. Document ids are passed through, even if null or duplicated.
    Other columns are ignored, and empty input produces no rows.
    """
    encoder_bc = share(docs.sparkSession, Encoder(vocabulary))

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            token_ids = encoder_bc.value.encode(batch["text"].to_pylist())
            yield pa.record_batch({"doc_id": batch["doc_id"], "token_ids": token_ids})

    text_df = docs.select(doc_id(), text_or_empty())
    return text_df.mapInArrow(encode_batches, "doc_id long, token_ids array<int>")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and the decoded ``text`` for each row.

    Special tokens are kept in the text. Null lists are treated as empty, null or unknown token ids
    are skipped, and invalid UTF-8 is replaced with U+FFFD. Other columns are ignored.
    """
    decoder_bc = share(encoded.sparkSession, Decoder(vocabulary))

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "token_ids"):
            yield batch.append_column(
                "text", decoder_bc.value.decode(batch["token_ids"])
            )

    token_ids = (
        F.coalesce(F.col("token_ids"), F.array()).cast("array<int>").alias("token_ids")
    )
    tokens_df = encoded.select(doc_id(), token_ids)
    return tokens_df.mapInArrow(decode_batches, _DECODED_SCHEMA)


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and then decode documents, using one Python worker per task instead of two."""
    codec_bc = share(docs.sparkSession, (Encoder(vocabulary), Decoder(vocabulary)))

    def round_trip_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            encoder, decoder = codec_bc.value
            token_ids = encoder.encode(batch["text"].to_pylist())
            encoded = pa.record_batch(
                {"doc_id": batch["doc_id"], "token_ids": token_ids}
            )
            yield encoded.append_column("text", decoder.decode(token_ids))

    return docs.select(doc_id(), text_or_empty()).mapInArrow(
        round_trip_batches, _DECODED_SCHEMA
    )


class TokenPairCache(dict):
    """Cache of whether two tokens can be adjacent in BPE output, keyed by ``left << 32 | right``.

    Entries are computed lazily on first lookup.
    """

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._origins = {
            merged_id: (rank, *pair) for rank, (*pair, merged_id) in enumerate(merges)
        }

    def __missing__(self, pair_key: int) -> bool:
        if len(self) >= _MAX_CACHED_PAIRS:
            self.clear()
        self[pair_key] = is_compatible = self._stays_apart(*divmod(pair_key, 2**32))
        return is_compatible

    def _stays_apart(self, left: int, right: int) -> bool:
        """Check that no merge across the token boundary applies first, undoing merges by rank."""
        rank_limit = len(self._ranks)
        byte_origin = (-1, None, None)
        while self._ranks.get((left, right), rank_limit) >= rank_limit:
            left_rank, _, left_suffix = self._origins.get(left, byte_origin)
            right_rank, right_prefix, _ = self._origins.get(right, byte_origin)
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so the cross-boundary merge wins a tie.
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False


class Encoder:
    """Executor-side BPE encoder."""

    def __init__(self, vocabulary: Vocabulary):
        self.splitter = PreTokenSplitter(vocabulary.specials)
        self._specials = {
            name.encode(): token for name, token in vocabulary.specials.items()
        }
        self._compatible = TokenPairCache(vocabulary.merges)
        self._lengths = [len(token_bytes) for token_bytes in vocabulary.tokens]
        self._memo: dict[bytes, bytes] = {}

        merged_ids = {merged_id for _, _, merged_id in vocabulary.merges}
        ids = {
            token_bytes: token
            for token, token_bytes in enumerate(vocabulary.tokens)
            if len(token_bytes) == 1 or token in merged_ids
        }
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._shorter: list[int | None] = [None] * len(vocabulary.tokens)
        for token_bytes, token in ids.items():
            self._automaton.add_word(token_bytes.decode("latin-1"), token)
            prefixes = (
                token_bytes[:length] for length in range(len(token_bytes) - 1, 0, -1)
            )
            self._shorter[token] = next(
                (ids[prefix] for prefix in prefixes if prefix in ids), None
            )
        self._automaton.make_automaton()

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the token ids for each text."""
        split = self.splitter.split(texts)
        encoded = self.encode_pieces(split.pieces)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(split.text_offsets), encoded.values
        )

    def encode_pieces(self, pretokens: pa.Array) -> pa.ListArray:
        """Return the token ids for each pre-token, encoding each distinct value only once."""
        dict_array = pc.dictionary_encode(pretokens)
        cache_get = self._memo.get
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False)
        packed = [
            cache_get(pretoken) or self._remember(pretoken) for pretoken in distinct
        ]
        token_ids = np.frombuffer(b"".join(packed), np.int32)
        offsets = lengths_to_offsets(list(map(len, packed))) // token_ids.itemsize
        return pa.ListArray.from_arrays(offsets.astype(np.int32), token_ids).take(
            dict_array.indices
        )

    def _remember(self, pretoken: bytes) -> bytes:
        if len(self._memo) >= _MAX_CACHED_PRETOKENS:
            self._memo.clear()
        ids = (
            [self._specials[pretoken]]
            if pretoken in self._specials
            else self._backtrack(pretoken)
        )
        packed = array("i", ids).tobytes()
        if len(pretoken) <= 64:
            self._memo[pretoken] = packed
        return packed

    def _backtrack(self, pretoken: bytes) -> list[int]:
        lengths = self._lengths
        next_prefix = self._shorter
        compatible = self._compatible
        longest_match: list[int | None] = [None] * (len(pretoken) + 1)
        for end_index, token in self._automaton.iter(pretoken.decode("latin-1")):
            longest_match[end_index + 1 - lengths[token]] = token

        tokens = []
        failed_positions = set()
        position = 0
        token = longest_match[0]
        while position < len(pretoken):
            if token is None:
                failed_positions.add(position)
                position -= lengths[tokens[-1]]
                token = next_prefix[tokens.pop()]
            elif position + lengths[token] in failed_positions or (
                tokens and not compatible[tokens[-1] << 32 | token]
            ):
                token = next_prefix[token]
            else:
                tokens.append(token)
                position += lengths[token]
                token = longest_match[position]
        return tokens


class Decoder:
    """Executor-side BPE decoder backed by a single buffer of token bytes and an offset table."""

    def __init__(self, vocabulary: Vocabulary):
        self._unknown = len(vocabulary.tokens)
        offsets = lengths_to_offsets([*map(len, vocabulary.tokens), 0])
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(b"".join(vocabulary.tokens)),
        ]
        self._table = pa.Array.from_buffers(
            pa.large_binary(), self._unknown + 1, buffers
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to a string."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        tokens = self._table.take(
            np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
        )
        offsets = lengths_to_offsets(token_ids.value_lengths().to_numpy())
        tokens_by_text = pa.LargeListArray.from_arrays(offsets, tokens)
        joined = pc.binary_join(
            tokens_by_text, pa.scalar(b"", pa.large_binary())
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())
