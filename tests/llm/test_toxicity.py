"""Tests for maximal-scoring segments against brute force, and the model on holdout documents."""

import random

import numpy as np
import pytest

from tapwarden.llm.toxicity import ToxicityModel, find_maximal_segments
from tapwarden.sources.tables import local_table
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

# Synthetic insults, most of which share a stem.
_INSULTS = [
    "yack",
    "quux",
    *(f"xylph{suffix}" for suffix in ("a", "or", "ing", "ed", "ish")),
]
_LABEL_SCHEMA = "doc_id long, toxic int"


def _brute_force_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    spans = [
        (first, last)
        for first in range(len(scores))
        for last in range(first, len(scores))
    ]
    candidates = [
        (sum(scores[first : last + 1]), first - last, first, last)
        for first, last in spans
    ]
    total, _, first, last = max(candidates, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    right_segments = _brute_force_segments(scores[last + 1 :], offset + last + 1)
    return [
        *_brute_force_segments(scores[:first], offset),
        (offset + first, offset + last, total),
        *right_segments,
    ]


def _make_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_text(seed).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(_INSULTS))
    return " ".join(words)


def _make_corpus(doc_ids: range) -> list[tuple[int, str]]:
    return [(i, generate_text(i) if i % 8 else _make_toxic_text(i)) for i in doc_ids]


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    near_duplicates = [
        (1000 + i, f"harmless {_make_toxic_text(0)} copy number {i}") for i in range(60)
    ]
    labels = [
        (i, int(i % 8 == 0 or i >= 1000)) for i in [*range(400), *range(1000, 1060)]
    ]
    labels += [(0, 1), (9001, 0), (9002, None), (None, 1)]
    docs_df = documents(
        spark, _make_corpus(range(400)) + near_duplicates + EDGE_CASE_ROWS
    )
    return ToxicityModel.fit(docs_df, local_table(spark, labels, _LABEL_SCHEMA))


def test_maximal_segments_match_brute_force():
    rng = random.Random(0)
    for _ in range(1500):
        scores = [rng.randint(-5, 4) for _ in range(rng.randrange(16))]
        assert find_maximal_segments(np.array(scores, float)) == _brute_force_segments(
            scores
        )


def test_classifies_holdout_documents(spark, model):
    rows = _make_corpus(range(400, 640)) + EDGE_CASE_ROWS
    scored = model.score(documents(spark, rows)).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert sorted(row.doc_id for row in scored if row.predicted) == list(
        range(400, 640, 8)
    )
    assert "harmless" not in model.lexicon.words


def test_locates_all_toxic_passages_in_long_text(spark, model):
    passages = ["YACK, you xylphest quux", "xylpha… yack xylphing"]
    text = " ".join(
        [generate_text(1, 9000), passages[0], generate_text(2, 9000), passages[1]]
    )
    (row,) = model.score(documents(spark, [(1, text)])).collect()
    assert [text[span.start : span.end] for span in row.passages] == passages
    assert row.predicted == 1


def test_model_fit_without_labels_predicts_non_toxic(spark):
    docs_df = documents(spark, _make_corpus(range(16)))
    empty_df = documents(spark, [])
    empty_model = ToxicityModel.fit(empty_df, local_table(spark, [], _LABEL_SCHEMA))
    assert {row.predicted for row in empty_model.score(docs_df).collect()} == {0}
    assert empty_model.score(empty_df).collect() == []
