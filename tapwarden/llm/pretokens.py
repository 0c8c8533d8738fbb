"""Split texts into pre-tokens, the units within which byte-level BPE applies merges.

A pre-token is a run of letters, of digits or of other symbols, with an optional leading space; an
English contraction such as ``'ll``; a run of whitespace; or a special token.
"""

import re
import sys
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from tokenizers import pre_tokenizers

from tapwarden.llm.batches import code_points, lengths_to_offsets

_UNKNOWN, _LETTER, _DIGIT, _SIGN, _BLANK = range(5)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _DIGIT: "1", _SIGN: "!"}
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")

# Length of the longest contraction plus the preceding character.
_RULE_CONTEXT_CHARS = 4


@dataclass(frozen=True)
class PreTokens:
    """A batch's pre-tokens in order, their lengths in characters, and each text's start index."""

    pieces: pa.Array
    lengths: np.ndarray
    text_offsets: np.ndarray


class PreTokenSplitter:
    """Finds pre-token boundaries. Each depends on ``reach`` characters of context on either side."""

    def __init__(self, special_tokens: Iterable[str]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._kinds = np.zeros(sys.maxunicode + 1, np.uint8)
        self.reach = _RULE_CONTEXT_CHARS + max(map(len, longest_first), default=0)

    def split(self, texts: Sequence[str]) -> PreTokens:
        """Pre-tokenize each text independently, in a single pass over the batch."""
        joined = "".join(texts)
        text_starts = lengths_to_offsets([len(text) for text in texts])
        special_spans = [
            (start + match.start(), start + match.end())
            for text, start in zip(texts, text_starts)
            for match in self._special.finditer(text)
        ]
        boundaries = self._cuts(joined, text_starts, special_spans)
        encoded = joined.encode()
        is_char_start = np.frombuffer(encoded + b" ", np.uint8) & 0xC0 != 0x80
        buffers = [
            None,
            pa.py_buffer(np.flatnonzero(is_char_start)[boundaries]),
            pa.py_buffer(encoded),
        ]
        pretokens = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        return PreTokens(
            pretokens, np.diff(boundaries), np.searchsorted(boundaries, text_starts)
        )

    def _cuts(
        self, text: str, text_starts: np.ndarray, special_spans: list[tuple]
    ) -> np.ndarray:
        points = code_points(text)
        char_classes = self._kinds_of(points)
        is_hard_boundary = np.zeros(len(text) + 1, bool)
        is_hard_boundary[text_starts] = True
        is_hard_boundary[np.array(special_spans, np.int64)] = True

        is_boundary = is_hard_boundary.copy()
        is_whitespace = char_classes == _BLANK
        is_boundary[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
            points[:-1] != ord(" ")
        )
        is_boundary[:-2] |= (
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1:-1]
        )
        for match in _CONTRACTION.finditer(text):
            start, end = match.span()
            if is_boundary[start] and not (
                is_hard_boundary[start + 1] or is_hard_boundary[end - 1]
            ):
                is_boundary[start + 1], is_boundary[end] = False, True
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
        return np.flatnonzero(is_boundary)

    def _kinds_of(self, points: np.ndarray) -> np.ndarray:
        char_classes = self._kinds.take(points)
        if char_classes.all():
            return char_classes
        for point in np.unique(points[char_classes == _UNKNOWN]):
            self._kinds[point] = _classify_char(chr(point))
        return self._kinds.take(points)


def _classify_char(character: str) -> int:
    """Classify a character using ``tokenizers``, whose Unicode version may differ from Python's."""
    pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    for char_class, example in _CHAR_CLASS_EXAMPLES.items():
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _BLANK
