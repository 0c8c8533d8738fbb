"""Detect license notices using a positional index of their rarest words.

A template's postings are its key phrase words plus its words with the highest inverse document
frequency (IDF) in the corpus. Each occurrence of an indexed word in a document votes for the
template start position it implies. A phrase matches when all its words vote for the same position,
and a template matches when all its key phrases match at nearby positions. Only the votes are
shuffled.
"""

import json
import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapwarden.llm.documents import (
    KEY,
    evaluate_once,
    document_key,
    lower_ascii,
    text_or_empty,
    extract_words,
)
from tapwarden.llm.license_templates import BASE_PHRASES, TEMPLATES, LicenseTemplate
from tapwarden.session import materialize

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Each template's postings must fit in a long bitmask, and all postings are broadcast.
_MAX_TEMPLATE_POSTINGS = 63
_MAX_POSTINGS = 100_000

_POSTINGS_SCHEMA = "word string, anchor string, template int, offset int, bit long"
_RULES_SCHEMA = "template int, label string, is_base boolean, phrases array<long>, weights array<double>"


@dataclass(frozen=True)
class LicenseSettings:
    """Settings for license detection.

    ``rare_words`` is the number of rare words indexed per template, and ``slack`` is how far, in
    words, parts of a template may shift from their expected positions.
    """

    templates: tuple[LicenseTemplate, ...] = TEMPLATES
    rare_words: int = 8
    slack: int = 4


def scan_licenses(
    docs: DataFrame, settings: LicenseSettings = LicenseSettings()
) -> DataFrame:
    """Scan for license notices and return one row per input row, with ``doc_id`` and:

    * ``n_words``: the word count. Words are runs of digits, letters and non-ASCII characters, with
      A-Z lowercased.
    * ``n_base``, ``first_word``, ``last_word``: the number of positions where a base phrase starts,
      and the first and last of those positions (zero-based, null if there are none).
    * ``base_labels`` and ``labels``: sorted, comma-separated labels of the matching base phrases,
      and of all matching base phrases and templates, respectively.
    * ``score``: the highest fraction of IDF weight found for any matching template. A base phrase
      without a surrounding notice scores 0.5, and no match scores 0.

    Null or empty texts have no words and empty labels. Ids are passed through, including nulls and
    duplicates. Other columns are ignored, and empty input returns no rows.
    """
    base_templates = [
        LicenseTemplate(label, phrase, (phrase,))
        for phrase, label in BASE_PHRASES.items()
    ]
    templates = [*base_templates, *settings.templates]
    idf = _compute_idf(
        docs, {word for template in templates for word in _words(template.notice)}
    )
    indexed = [
        _IndexedTemplate(template, idf, settings.rare_words) for template in templates
    ]
    postings = [
        row for i, template in enumerate(indexed) for row in template.postings(i)
    ]
    rules = [
        template.rule(i, i < len(base_templates)) for i, template in enumerate(indexed)
    ]
    if len(postings) > _MAX_POSTINGS:
        raise ValueError(f"expected at most {_MAX_POSTINGS} postings")

    anchors = {template.anchor for template in indexed}
    doc_hits = materialize(_locate(docs, anchors, {row["word"] for row in postings}))
    matches = _score_template_matches(
        _compute_alignment_votes(
            doc_hits, _create_literal_df(docs.sparkSession, postings, _POSTINGS_SCHEMA)
        ),
        _create_literal_df(docs.sparkSession, rules, _RULES_SCHEMA),
        settings.slack,
    )
    return doc_hits.join(_summarize_matches(matches), KEY, "left").select(
        F.col(KEY)["doc_id"].alias("doc_id"),
        "n_words",
        F.coalesce(F.array_size("places"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        F.concat_ws(",", F.sort_array("base_labels")).alias("base_labels"),
        F.concat_ws(",", F.sort_array("labels")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


class _IndexedTemplate:
    """A template's indexed word offsets. ``anchor`` is the rarest word required for a match."""

    def __init__(
        self, template: LicenseTemplate, idf: dict[str, float], n_rare_words: int
    ):
        self._label = template.label
        self._words = _words(template.notice)
        self._phrases = [
            self._offsets_of(_words(phrase)) for phrase in template.key_phrases
        ]
        self._idf = [idf[word] for word in self._words]
        offsets_by_idf = sorted(
            range(len(self._words)), key=lambda offset: -self._idf[offset]
        )
        required_offsets = {offset for phrase in self._phrases for offset in phrase}
        self._offsets = sorted(required_offsets.union(offsets_by_idf[:n_rare_words]))
        if not required_offsets or len(self._offsets) > _MAX_TEMPLATE_POSTINGS:
            raise ValueError(
                f"{self._label} needs a key phrase, and at most 63 indexed words"
            )
        self.anchor = next(
            self._words[offset]
            for offset in offsets_by_idf
            if offset in required_offsets
        )

    def postings(self, template_id: int) -> Iterator[dict]:
        common_fields = {"template": template_id, "anchor": self.anchor}
        for bit_index, offset in enumerate(self._offsets):
            yield common_fields | {
                "word": self._words[offset],
                "offset": offset,
                "bit": 2**bit_index,
            }

    def rule(self, template_id: int, is_base: bool) -> dict:
        total_weight = sum(self._idf[offset] for offset in self._offsets) * (
            2 if is_base else 1
        )
        return {
            "template": template_id,
            "label": self._label,
            "is_base": is_base,
            "phrases": [
                sum(2 ** self._offsets.index(offset) for offset in phrase)
                for phrase in self._phrases
            ],
            "weights": [self._idf[offset] / total_weight for offset in self._offsets],
        }

    def _offsets_of(self, phrase: list[str]) -> range:
        for start in range(len(self._words)):
            if self._words[start : start + len(phrase)] == phrase:
                return range(start, start + len(phrase))
        raise ValueError(
            f"the notice of {self._label} lacks its key phrase {' '.join(phrase)!r}"
        )


def _words(text: str) -> list[str]:
    return re.findall(_WORD, text.encode().lower().decode())


def _extract_document_words() -> Column:
    return extract_words(lower_ascii(text_or_empty()), _WORD)


def _compute_idf(docs: DataFrame, vocabulary: set[str]) -> dict[str, float]:
    """Compute the smoothed IDF of each vocabulary word.

    An empty-string sentinel is added to every document to get the total document count.
    """
    vocab_words = F.filter(
        _extract_document_words(), lambda word: word.isin(sorted(vocabulary))
    )
    distinct_words = F.explode(F.array_append(F.array_distinct(vocab_words), "")).alias(
        "word"
    )
    doc_freqs = dict(docs.select(distinct_words).groupBy("word").count().collect())
    n_docs = doc_freqs.get("", 0)
    return {
        word: math.log((n_docs + 2) / (doc_freqs.get(word, 0) + 1))
        for word in vocabulary
    }


def _locate(docs: DataFrame, anchors: set[str], indexed_words: set[str]) -> DataFrame:
    """Return each row's key, ``n_words``, ``anchors`` and ``hits``.

    ``hits`` lists the indexed words and their positions, and is null if the row has no anchors.
    """

    def summarize_words(words: Column) -> Column:
        word_positions = F.transform(
            words, lambda word, pos: F.struct(word.alias("word"), pos.alias("at"))
        )
        hits = F.filter(
            word_positions, lambda entry: entry["word"].isin(sorted(indexed_words))
        )
        return evaluate_once(
            F.array_distinct(F.filter(words, lambda word: word.isin(sorted(anchors)))),
            lambda matched_anchors: F.struct(
                F.size(words).cast("long").alias("n_words"),
                matched_anchors.alias("anchors"),
                F.when(F.size(matched_anchors) > 0, hits).alias("hits"),
            ),
        )

    return docs.select(
        document_key(),
        F.inline(F.array(evaluate_once(_extract_document_words(), summarize_words))),
    )


def _compute_alignment_votes(doc_hits: DataFrame, postings: DataFrame) -> DataFrame:
    """Build a bitmask of matched postings (``found``) per document, template and ``start``."""
    return (
        doc_hits.select(KEY, "anchors", F.inline("hits"))
        .join(F.broadcast(postings), "word")
        .where(F.array_contains("anchors", F.col("anchor")))
        .groupBy(KEY, "template", (F.col("at") - F.col("offset")).alias("start"))
        .agg(F.bit_or("bit").alias("found"))
    )


def _score_template_matches(
    votes: DataFrame, rules: DataFrame, slack: int
) -> DataFrame:
    """Group nearby start positions into bands and score those where all key phrases fully match."""
    found_mask = F.col("found")
    band = F.floor(F.col("start") / max(slack, 1))
    matched_phrases = F.filter(
        "phrases", lambda phrase_mask: found_mask.bitwiseAND(phrase_mask) == phrase_mask
    )
    weights = F.transform(
        "weights", lambda weight, bit_index: weight * F.getbit(found_mask, bit_index)
    )
    return (
        votes.join(F.broadcast(rules), "template")
        .withColumn("whole", matched_phrases)
        .withColumn("band", F.explode(F.array(band - 1, band)))
        .groupBy(KEY, "template", "band")
        .agg(
            F.bit_or(found_mask).alias("found"),
            F.array_distinct(F.flatten(F.collect_list("whole"))).alias("whole"),
            F.collect_list(F.when(F.size("whole") > 0, F.col("start"))).alias("starts"),
        )
        .join(F.broadcast(rules), "template")
        .where(F.size("whole") == F.size(F.array_distinct("phrases")))
        .withColumn(
            "score",
            F.round(F.aggregate(weights, F.lit(0.0), lambda acc, x: acc + x), 6),
        )
    )


def _summarize_matches(matches: DataFrame) -> DataFrame:
    is_base = F.col("is_base")
    base_starts = F.flatten(F.collect_list(F.when(is_base, F.col("starts"))))
    return matches.groupBy(KEY).agg(
        F.array_distinct(base_starts).alias("places"),
        F.collect_set(F.when(is_base, F.col("label"))).alias("base_labels"),
        F.collect_set("label").alias("labels"),
        F.max("score").alias("score"),
    )


def _create_literal_df(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
