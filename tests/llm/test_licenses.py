"""Tests for license notice detection, including near misses that must not match."""

import pytest

from tapwarden.llm.license_templates import TEMPLATES, LicenseTemplate
from tapwarden.llm.licenses import LicenseSettings, scan_licenses
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

_BSD_NOTICE = next(
    template.notice for template in TEMPLATES if "binary forms" in template.notice
)

# License notices modified for testing.
_CASES = {
    "reworded": _BSD_NOTICE.upper().replace(" WITH OR ", "\n * EITHER WITH OR ELSE "),
    "cut": _BSD_NOTICE.removeprefix("Redistribution and use in source and "),
    "phrase missing": _BSD_NOTICE.replace(
        "permitted provided", "permitted only provided"
    ),
    "scattered": _BSD_NOTICE.replace(", are ", f" {generate_text(1)} "),
    "mentions": "CC-BY, mit_license; Apache Licenses and the MIT\nLICENSE, cc byé",
}


@pytest.fixture(scope="module")
def found(spark) -> list:
    notices = enumerate(
        f"{generate_text(1)}\n{template.notice}.\n{generate_text(2)}"
        for template in TEMPLATES
    )
    rows = [
        *notices,
        *enumerate(_CASES.values(), 1000),
        (1004, _CASES["mentions"]),
        *EDGE_CASE_ROWS,
    ]
    result = scan_licenses(documents(spark, rows)).collect()
    assert len(result) == len(rows)
    return result


def test_detects_every_template_with_full_score(found):
    by_id = {row.doc_id: row for row in found}
    for doc_id, template in enumerate(TEMPLATES):
        assert (
            template.label in by_id[doc_id].labels.split(",")
            and by_id[doc_id].score == 1.0
        )


def test_key_phrases_must_be_intact_and_close_together(found):
    by_id = {row.doc_id: row for row in found}
    assert [by_id[doc_id].labels for doc_id in range(1000, 1004)] == [
        "bsd",
        "bsd",
        "",
        "",
    ]
    assert 0 == by_id[1002].score < by_id[1001].score < by_id[1000].score == 1


def test_counts_base_phrases_for_each_duplicate_row(found):
    expected = (1004, 12, 3, 0, 8, "cc-by,mit", "cc-by,mit")
    assert [row[:7] for row in found if row.doc_id == 1004] == [expected] * 2


def test_texts_without_a_notice_get_no_label(found):
    edge_case_results = {row[2:] for row in found if row.doc_id in dict(EDGE_CASE_ROWS)}
    assert edge_case_results == {(0, None, None, "", "", 0.0)}


def test_handles_empty_input_and_rejects_invalid_templates(spark):
    empty_docs = documents(spark, [])
    assert scan_licenses(empty_docs).collect() == []
    with pytest.raises(ValueError, match="lacks its key phrase"):
        scan_licenses(
            empty_docs,
            LicenseSettings((LicenseTemplate("own", "use it freely", ("at will",)),)),
        )
