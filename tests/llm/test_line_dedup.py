"""Tests for boilerplate detection and line-level deduplication."""

from tapwarden.llm.line_dedup import dedup_lines, remove_shared_lines
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows

_SHARED = "é" + "s" * 39
_SHORT = "é" * 39
_RARE = "r" * 40


def test_keeps_boilerplate_only_in_largest_document(spark):
    boilerplate_rows = [
        (i, f"{_SHORT}\n\t{'é' + 'S' * 39} \r\n{i}") for i in range(1, 4)
    ]
    cases = [
        *((row, [1], f"{_SHORT}\n{row[0]}") for row in boilerplate_rows),
        ((4, f"{_SHARED}\n{_SHORT}\n{_SHARED}\n"), [0, 2], f"{_SHORT}\n"),
        ((4, f"other\n{_SHARED}"), [1], "other"),
        ((None, _SHARED), [0], ""),
    ]
    unchanged_rows = [
        (5, f"{_SHARED}\n{_SHARED}\n{_SHORT}"),
        (0, _SHARED.upper()),
        *((i // 2, f"{_RARE}\n{_RARE}") for i in range(20, 28)),
        *EDGE_CASE_ROWS,
    ]
    cases += [(row, [], row[1]) for row in unchanged_rows]
    docs = documents(spark, [row for row, _, _ in cases])
    assert collect_sorted_rows(dedup_lines(docs)) == sort_rows(
        (doc_id, (text or "").count("\n") + 1, dropped_lines, expected_text or "")
        for (doc_id, text), dropped_lines, expected_text in cases
    )
    deduped_docs = remove_shared_lines(docs)
    assert deduped_docs.columns == docs.columns
    assert collect_sorted_rows(deduped_docs.select("doc_id", "text")) == sort_rows(
        (c[0][0], c[2]) for c in cases
    )


def test_reassembles_document_with_many_lines(spark):
    rows = [(0, f"{_SHARED}\nx\n" * 50_000), *((i, _SHARED) for i in range(1, 5))]
    assert (
        dedup_lines(documents(spark, rows)).where("doc_id = 0").first().text
        == "x\n" * 50_000
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(dedup_lines(documents(spark, []))) == []
