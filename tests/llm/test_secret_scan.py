"""Tests for secret candidate detection and the random forest filter. All credentials are fake."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tapwarden.llm.secret_scan import SecretFilter, SecretSettings, find_candidates
from tapwarden.sources.tables import local_table
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

_DICTIONARY = frozenset({"your", "token", "here", "change", "this", "value"})

# The first two templates are secrets. The rest are false positives, ruled out by the
# context, file path, dictionary and character transition features respectively.
_SNIPPET_TEMPLATES = [
    ("app/settings.py", 'api_key = "{digest}"'),
    ("app/settings.py", "password: {digest:.14}"),
    ("app/settings.py", 'commit = "{digest}"'),
    ("tests/fixtures.py", 'api_key = "{digest}"'),
    ("app/settings.py", 'api_key = "your_token_here_{no}"'),
    ("app/settings.py", "order {no:016}"),
]


def _make_snippets_df(spark, doc_ids: range):
    rows = []
    for doc_id in doc_ids:
        path, template = _SNIPPET_TEMPLATES[doc_id % len(_SNIPPET_TEMPLATES)]
        snippet = template.format(
            digest=hashlib.sha1(str(doc_id).encode()).hexdigest(), no=doc_id
        )
        rows.append(
            (
                doc_id,
                path,
                f"{generate_text(doc_id, 9)} {snippet} {generate_text(-doc_id, 9)}",
            )
        )
    return local_table(spark, rows, "doc_id long, file string, text string")


@pytest.fixture(scope="module")
def labelled(spark):
    candidates_df = find_candidates(_make_snippets_df(spark, range(300)), "file")
    return candidates_df.withColumn(
        "is_secret", F.when(F.col("doc_id") > 0, F.col("doc_id") % 6 < 2)
    )


def test_finds_each_candidate_once_with_correct_offsets(spark):
    values = ["hunter2!x", "s3cr3t-pw", "QUJD\nREVG\n", "AAAA1111bbbb2222cccc"]
    text = (
        f"é passWord := '{values[0]}' db://me:{values[1]}@host.invalid colour = crimson "
        f"-----BEGIN RSA PRIVATE KEY-----\n{values[2]}-----END token={values[3]} "
        "incomprehensibilities"
    )
    candidates = sorted(
        find_candidates(documents(spark, [(1, text), *EDGE_CASE_ROWS])).collect()
    )
    assert (
        [row.value for row in candidates]
        == [text[row.start : row.end] for row in candidates]
        == values
    )


def test_random_forest_rejects_holdout_false_positives(spark, labelled):
    model = SecretFilter.fit(labelled, _DICTIONARY, SecretSettings(trees=15))
    predictions = model.scan(
        _make_snippets_df(spark, range(300, 420)), "file"
    ).collect()
    assert {row.doc_id: row.is_secret for row in predictions} == {
        n: n % 6 < 2 for n in range(300, 420)
    }

    edge_case_df = documents(
        spark, [*EDGE_CASE_ROWS, *[(None, "key=" * 5000 + "0123456789")] * 2]
    )
    assert model.scan(edge_case_df.withColumn("file", F.lit(None)), "file").count() == 2
    assert collect_sorted_rows(model.scan(documents(spark, []))) == []


def test_flags_all_candidates_when_training_data_lacks_a_class(spark, labelled):
    for train_df in (labelled.where("NOT is_secret"), labelled.limit(0)):
        predictions_df = SecretFilter.fit(train_df, _DICTIONARY).scan(
            _make_snippets_df(spark, range(6))
        )
        assert (
            collect_sorted_rows(predictions_df.select("probability", "is_secret"))
            == [(1.0, True)] * 6
        )
