"""Normalize text so that matching ignores case, punctuation and whitespace differences."""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tapwarden.llm.batches import code_points, lengths_to_offsets

SPACE = ord(" ")


@dataclass(frozen=True)
class NormalizedText:
    """A text's lowercased words, each followed by a space, with each character's original offset."""

    points: np.ndarray
    origins: np.ndarray

    def __str__(self) -> str:
        return self.points.tobytes().decode("utf-32-le")


def fold(texts: Sequence[str]) -> list[NormalizedText]:
    """Normalize texts in a single pass. A word is a run of letters, digits and combining marks."""
    points = code_points(" ".join([*texts, ""]))
    lookup = np.zeros(points.max(initial=0) + 1, np.uint32)
    lookup[points] = 1
    unique_points = np.flatnonzero(lookup)
    lookup[unique_points] = [_normalize_char(chr(point)) for point in unique_points]
    normalized = lookup.take(points)

    keep_mask = normalized != SPACE
    keep_mask[1:] |= normalized[:-1] != SPACE
    source_offsets = np.flatnonzero(keep_mask)
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    collapsed = normalized.take(source_offsets)
    boundaries = np.searchsorted(source_offsets, text_starts)
    return [
        NormalizedText(collapsed[start:end], source_offsets[start:end] - text_start)
        for start, end, text_start in zip(boundaries, boundaries[1:], text_starts)
    ]


def _normalize_char(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LNM"
        else SPACE
    )
