"""Tests for BPE encoding, decoding and token counting against the tokenizers library."""

import os
import random

import pytest

from tapwarden.llm import bpe, queries, token_counts
from tapwarden.llm.vocabulary import Vocabulary
from tapwarden.sources.tables import local_table
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    get_physical_plan,
    generate_text,
    sha256,
)

_TEXT_FRAGMENTS = [
    *" \n\t\r'sStdm!.-0a=é漢🙂\x1c\x85\xa0᠎　́",
    *(
        "  ",
        "'re",
        "'ve",
        "'ll",
        "l",
        "e",
        "aaaa",
        "====",
        "123",
        " the",
        "<|endoftext|>",
        "<|end",
    ),
]


def _random_text(rng: random.Random, max_fragments: int) -> str:
    return "".join(rng.choices(_TEXT_FRAGMENTS, k=rng.randrange(max_fragments + 1)))


def _encode_token_ids(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoding_edge_cases_matches_reference_tokenizer(
    encoder, tokenizer, vocabulary
):
    rng = random.Random(1)
    code_points = [*range(0xD800), *range(0xE000, 0x33500)]
    token_strings = [
        token.decode(errors="ignore").strip() for token in vocabulary.tokens
    ]
    texts = [
        *(_random_text(rng, 12) for _ in range(4000)),
        *("".join(map(chr, rng.choices(code_points, k=5))) + "a1" for _ in range(1000)),
        *("".join(rng.choices(token_strings, k=4)) for _ in range(4000)),
        *(char * length for char in "a-=. 0" for length in range(1, 140)),
    ]
    assert encoder.encode(texts).to_pylist() == [
        _encode_token_ids(tokenizer, text) for text in texts
    ]


def test_encode_decode_round_trips_without_shuffle(spark, vocabulary, tokenizer):
    decoded_df = bpe.decode(
        bpe.encode(documents(spark, EDGE_CASE_ROWS), vocabulary), vocabulary
    )
    expected = [
        (doc_id, _encode_token_ids(tokenizer, text), text or "")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert collect_sorted_rows(decoded_df) == sort_rows(expected)
    assert "Exchange" not in get_physical_plan(decoded_df)


def test_queries_return_counts_and_digests(spark, odd_corpus_dir, tokenizer):
    encoded = [
        (doc_id, _encode_token_ids(tokenizer, text), text or "")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = sort_rows(
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, ids, text in encoded
    )
    assert (
        collect_sorted_rows(queries.bpe_round_trip(spark, odd_corpus_dir)) == expected
    )
    unedited = [(doc_id, count, 0, count, 0) for doc_id, count, _, _ in expected]
    assert (
        collect_sorted_rows(queries.tokens_after_masking(spark, odd_corpus_dir))
        == unedited
    )


def test_decoding_invalid_token_ids_matches_reference_tokenizer(
    spark, vocabulary, tokenizer
):
    rng = random.Random(2)
    id_lists = [
        [rng.randrange(400) for _ in range(6)] + [50256, 99_999] for _ in range(100)
    ]
    rows = [*enumerate(id_lists), (100, None), (101, [None, -1, 64])]
    decoded_df = bpe.decode(
        local_table(spark, rows, "doc_id long, token_ids array<long>"), vocabulary
    )
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists
    ] + ["", "a"]
    assert [row.text for row in sorted(decoded_df.collect())] == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_replace_all_updates_token_counts_incrementally(spark, vocabulary, tokenizer):
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"{generate_text(1, 5000)} 4711 {generate_text(2, 5000)}"),
    ]
    counts_df = token_counts.count_tokens(documents(spark, rows), vocabulary)
    edited_df = token_counts.replace_all(
        counts_df, vocabulary, "4711|^x$", "it's <none>"
    ).cache()

    def make_expected_row(doc_id, text):
        new_text = (
            "it's <none>"
            if text == "x"
            else (text or "").replace("4711", "it's <none>")
        )
        old_count = len(_encode_token_ids(tokenizer, text))
        new_count = len(_encode_token_ids(tokenizer, new_text))
        return doc_id, new_text, new_count, new_count - old_count

    actual_df = edited_df.select("doc_id", "text", "n_tokens", "n_tokens_added")
    assert collect_sorted_rows(actual_df) == sort_rows(
        make_expected_row(*row) for row in rows
    )
    assert 0 < edited_df.where("doc_id = 1").first().n_chars_encoded < 300


def test_persisted_count_trees_stay_exact_after_repeated_edits(
    spark, vocabulary, tokenizer, tmp_path
):
    rng = random.Random(3)
    texts = [_random_text(rng, 300) for _ in range(300)]
    counts_df = token_counts.count_tokens(
        documents(spark, list(enumerate(texts))), vocabulary
    )
    for step in range(3):
        edit_rows = []
        for doc_id, text in enumerate(texts):
            offsets = sorted(
                rng.randrange(len(text) + 1) for _ in range(2 * rng.randrange(4))
            )
            doc_edits = [
                (
                    start,
                    rng.choice([start, min(start + 1, end), end]),
                    _random_text(rng, max_fragments),
                )
                for start, end, max_fragments in zip(
                    offsets[::2], offsets[1::2], (2, 0, 400)
                )
            ]
            for start, end, replacement in reversed(doc_edits):
                text = text[:start] + replacement + text[end:]
            edit_rows.append((doc_id, doc_edits))
            texts[doc_id] = text
        edits_df = spark.createDataFrame(
            edit_rows, f"doc_id long, edits {token_counts.EDITS_TYPE}"
        )
        edited_df = token_counts.apply_edits(
            counts_df.join(edits_df, "doc_id"), vocabulary
        )
        edited_df.write.parquet(f"{tmp_path}/{step}")
        counts_df = spark.read.parquet(f"{tmp_path}/{step}")
        actual = sorted(
            map(tuple, counts_df.select("doc_id", "text", "n_tokens").collect())
        )
        assert actual == [
            (i, text, len(_encode_token_ids(tokenizer, text)))
            for i, text in enumerate(texts)
        ]


def test_null_overlapping_and_out_of_range_edits_are_clipped(
    spark, vocabulary, tokenizer
):
    edits = [
        (4, 99, "C"),
        (-5, None, "A"),
        (2, 5, None),
        None,
        (None, 3, "?"),
        (2, 2, "B"),
    ]
    edits_df = spark.createDataFrame(
        [(1, edits)], f"doc_id long, edits {token_counts.EDITS_TYPE}"
    )
    counts_df = token_counts.count_tokens(
        documents(spark, [(1, "abcdefg"), (2, "ab")]), vocabulary
    )
    edited_df = token_counts.apply_edits(
        counts_df.join(edits_df, "doc_id", "left"), vocabulary
    )
    expected = [("AabBC", len(_encode_token_ids(tokenizer, "AabBC")), 4), ("ab", 1, 0)]
    assert (
        collect_sorted_rows(edited_df.select("text", "n_tokens", "n_edits")) == expected
    )


def test_empty_input_returns_no_rows(spark, vocabulary):
    empty_df = documents(spark, [])
    assert not bpe.decode(bpe.encode(empty_df, vocabulary), vocabulary).collect()
    counts_df = token_counts.count_tokens(empty_df, vocabulary)
    assert not token_counts.replace_all(counts_df, vocabulary, "a", "b").collect()
