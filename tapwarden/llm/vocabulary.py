"""The tokens and merges of a byte-level BPE tokenizer."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

DEFAULT_FILE = "byte_bpe_50k.json"

# Bytes that vocabulary files store as the Latin-1 character with the same code point.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by id, merges as (left, right, merged) in rank order, and special tokens."""

    tokens: tuple[bytes, ...]
    merges: tuple[tuple[int, int, int], ...]
    specials: dict[str, int]

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a ``tokenizer.json``, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

        Truncation and padding are ignored. Raises ``ValueError`` unless it is plain byte-level BPE.
        """
        config_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        )
        config = json.loads(config_path.read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{config_path} is not a plain byte-level BPE tokenizer")

        token_to_id = config["model"]["vocab"]
        byte_map = _build_unprintable_byte_map()
        special_tokens = {
            added["content"]: added["id"] for added in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: token.encode() for token, token_id in special_tokens.items()
        }
        for token, token_id in token_to_id.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = token.translate(byte_map).encode("latin-1")
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = tuple(
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in pairs
        )
        return cls(
            tuple(id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)),
            merges,
            special_tokens,
        )

    def words(self, min_letters: int = 4) -> frozenset[str]:
        """Return the lowercased words that have their own token, for use as a dictionary."""
        candidates = (token[1:] for token in self.tokens if token.startswith(b" "))
        return frozenset(
            word.decode().lower()
            for word in candidates
            if word.isalpha() and len(word) >= min_letters
        )


def _build_unprintable_byte_map() -> dict[int, int]:
    """Map placeholder code points, starting at 256, to the unprintable bytes they represent."""
    unprintable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
    return {256 + i: byte for i, byte in enumerate(unprintable)}


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            added[flag]
            for added in config["added_tokens"]
            for flag in unsupported_flags
        )
    )
