"""Tests for benchmark leak detection, checked against brute-force edit distance alignment."""

import random
from functools import partial

import numpy as np
import pytest

from tapwarden.llm import decontamination
from tapwarden.llm.decontamination import (
    LeakSettings,
    WindowIndex,
    decontaminate,
    find_leaks,
)
from tapwarden.sources.tables import local_table
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text

_BENCHMARK_ITEMS = [(i, generate_text(500 + i, 40)) for i in range(4)]
_EDGE_CASE_ITEMS = [
    (7, None),
    (8, ""),
    (9, "ba de"),
    _BENCHMARK_ITEMS[0],
    (None, "only thirty characters of text"),
]


def _make_benchmark_df(spark, items):
    return local_table(spark, items, "item_id long, text string")


def _min_edit_distance(window: str, text: str) -> int:
    chars = np.array(list(text))
    positions = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in window:
        next_costs = costs + 1
        next_costs[1:] = np.minimum(next_costs[1:], costs[:-1] + (chars != char))
        costs = np.minimum.accumulate(next_costs - positions) + positions
    return costs.min()


def _add_typos(text: str, num_edits: int, rng: random.Random) -> str:
    """Apply random character deletions, substitutions and insertions to the text."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "y" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize("hits_at_once", [7, 2**20])
def test_search_finds_all_matches_within_edit_budget(monkeypatch, hits_at_once):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(0)
    items = ["".join(rng.choices("abc", k=length)) for length in (25, 40, 64)]
    texts = [_add_typos(items[i % 3], i % 10, rng).center(i, "c") for i in range(150)]
    expected = {
        (row_idx, item_id): edits
        for row_idx, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (edits := _min_edit_distance(item, text)) <= int(0.08 * len(item))
    }
    matches = sum(WindowIndex(list(enumerate(items)), LeakSettings()).search(texts), [])
    assert {match[:2]: match[2] for match in sorted(matches, reverse=True)} == expected
    assert 50 < len(expected) < 120


def test_finds_obfuscated_and_partial_leaks_across_blocks(spark, monkeypatch):
    small_item_blocks = partial(decontamination.item_blocks, block_chars=400)
    monkeypatch.setattr(decontamination, "item_blocks", small_item_blocks)
    prefix = generate_text(1) + " "
    texts = dict(_BENCHMARK_ITEMS)
    rows = [
        (0, f"{prefix}{texts[0]} {generate_text(2)}"),
        (
            1,
            prefix + texts[1].replace("b", "B").replace("é", "É").replace(" ", "!!\n "),
        ),
        (2, prefix + _add_typos(texts[2], 8, random.Random(1))),
        (3, f"{generate_text(3, 20_000)} {texts[3][50:135]}"),
        (4, "Only thirty characters of text."),
        (5, prefix + texts[3][50:95]),
        *EDGE_CASE_ROWS,
    ]
    result = find_leaks(
        documents(spark, rows),
        _make_benchmark_df(spark, _BENCHMARK_ITEMS + _EDGE_CASE_ITEMS),
    ).collect()
    leaks_by_doc = {row.doc_id: row.leaks for row in result if row.contaminated}
    assert len(result) == len(rows)
    assert {
        doc_id: [leak.item_id for leak in leaks]
        for doc_id, leaks in leaks_by_doc.items()
    } == {
        **{i: [i] for i in range(4)},
        4: [None],
    }
    first_leak = leaks_by_doc[0][0]
    assert (
        first_leak.edits == 0
        and rows[0][1][first_leak.start : first_leak.end] == texts[0]
    )


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (9006, _BENCHMARK_ITEMS[0][1]),
            (None, _BENCHMARK_ITEMS[1][1]),
        ],
    )
    clean_docs = decontaminate(docs, _make_benchmark_df(spark, _BENCHMARK_ITEMS))
    assert clean_docs.columns == docs.columns
    assert sort_rows(clean_docs.select("doc_id", "text").collect()) == sort_rows(
        EDGE_CASE_ROWS
    )


def test_empty_corpus_or_benchmark_has_no_leaks(spark):
    assert (
        find_leaks(
            documents(spark, []), _make_benchmark_df(spark, _BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert decontaminate(
        documents(spark, EDGE_CASE_ROWS), _make_benchmark_df(spark, [])
    ).count() == len(EDGE_CASE_ROWS)


def test_rejects_error_rate_too_high_for_qgram_lemma():
    with pytest.raises(ValueError, match="q-grams"):
        LeakSettings(error_rate=0.2)
