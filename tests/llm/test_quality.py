"""Tests for base quality rule thresholds and likelihood-ratio filtering of unlabelled documents."""

import pytest

from tapwarden.llm.quality import QualityModel
from tapwarden.sources.tables import local_table
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    get_physical_plan,
    generate_text,
)

# Synthetic low-quality text: all caps, symbol-heavy words and navigation menus.
_TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", "### "),
    lambda text: text.replace(" ", " | "),
]
_CORPUS = [
    (i, generate_text(i) if i < 240 else _TEXT_CORRUPTIONS[i % 3](generate_text(i)))
    for i in range(285)
]


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    rows = [*((i, 1) for i in range(80)), (0, 1), (241, 0), (242, None), (None, 1)]
    labels = local_table(spark, rows, "doc_id long, quality int")
    return QualityModel.from_labels(documents(spark, _CORPUS), labels)


def test_keeps_unlabelled_prose_and_rejects_low_quality_text(spark, model):
    results = model.assess(documents(spark, _CORPUS))
    assert sorted(row.doc_id for row in results.collect() if row.kept) == list(
        range(240)
    )
    assert not any(
        node in get_physical_plan(results) for node in ("Python", "Arrow", "Exchange")
    )


def test_base_rules_at_boundary_values(spark, model):
    def make_unique_words(count: int, prefix: str = "w") -> str:
        return " ".join(f"{prefix}{i}" for i in range(count))

    expected_by_text = {
        None: (0, 0, 0, 0, 0, True),
        "a a a": (3, 3, 0, 0, 0, True),
        "a a a a": (4, 4, 0, 0, 4, True),
        "🙂#\xa0<\n \n \n🙂#\xa0<\n🙂#\xa0< ": (3, 12, 6, 1, 0, True),
        make_unique_words(49): (49, 137, 0, 0, 0, True),
        make_unique_words(50): (50, 140, 0, 0, 0, False),
        f"{make_unique_words(13)} {make_unique_words(26, 'v')} {make_unique_words(13)}": (
            52,
            126,
            0,
            0,
            26,
            False,
        ),
        f"{make_unique_words(13)} {make_unique_words(25, 'v')} {make_unique_words(13)}": (
            51,
            123,
            0,
            0,
            26,
            True,
        ),
    }
    results = sorted(
        model.assess(documents(spark, list(enumerate(expected_by_text)))).collect()
    )
    assert [row[1:7] for row in results] == list(expected_by_text.values())


def test_filter_returns_rows_marked_as_kept(spark, model):
    docs = documents(spark, _CORPUS[230:250] + EDGE_CASE_ROWS)
    filtered_docs = model.keep(docs)
    assert filtered_docs.columns == docs.columns
    expected = model.assess(docs).where("kept")
    assert collect_sorted_rows(filtered_docs.select("doc_id")) == collect_sorted_rows(
        expected.select("doc_id")
    )


def test_applies_only_base_rules_without_trusted_texts(spark):
    low_quality_docs = documents(spark, _CORPUS[240:])
    empty_docs = documents(spark, [])
    rules_only_model = QualityModel.fit(empty_docs, low_quality_docs)
    assert rules_only_model.keep(low_quality_docs).count() == 45
    assert collect_sorted_rows(rules_only_model.assess(empty_docs)) == []
