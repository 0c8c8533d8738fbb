"""Quality filtering based on repetition counts and similarity to trusted texts.

Similarity is the log-likelihood ratio of a text's hashed n-grams under two multinomials, one
fitted on trusted texts and one on the raw corpus (Xie et al., 2023), divided by the number of
n-grams. Fitting shuffles a fixed number of counts per task, and scoring requires no shuffle.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapwarden.llm.documents import (
    WORD,
    evaluate_once,
    doc_id,
    get_labelled_texts,
    unique_column_name,
    text_or_empty,
    extract_words,
)

_SYMBOL = r"[#*$%&|<>]"
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualitySettings:
    """Base rule thresholds, the number of hash buckets and the minimum score.

    ``smoothing`` is added to every bucket of both multinomials, so n-grams that are rare in both
    barely affect the score. Ordinary prose then scores near 0, well above ``min_score``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    buckets: int = 2**16
    smoothing: float = 5.0
    min_score: float = -0.5


@dataclass(frozen=True)
class QualityModel:
    """Hashed n-gram model storing each bucket's log ratio of trusted to raw probability."""

    log_ratios: tuple[float, ...]
    settings: QualitySettings

    @classmethod
    def fit(
        cls,
        trusted: DataFrame,
        raw: DataFrame,
        settings: QualitySettings = QualitySettings(),
    ) -> "QualityModel":
        """Fit on the n-gram counts of both DataFrames' ``text`` columns, including duplicate rows.

        If either has no words, every log ratio is 0 and only the base rules can reject a document.
        """
        counts = [
            _count_ngram_buckets(texts, settings.buckets) for texts in (trusted, raw)
        ]
        totals = [sum(bucket_counts) for bucket_counts in counts]
        # Scale both to the smaller total so that smoothing affects them equally.
        trusted_counts, raw_counts = (
            [
                count * min(totals) / max(total, 1) + settings.smoothing
                for count in bucket_counts
            ]
            for bucket_counts, total in zip(counts, totals)
        )
        log_ratios = (
            round(math.log(n_trusted / n_raw), 4)
            for n_trusted, n_raw in zip(trusted_counts, raw_counts)
        )
        return cls(tuple(log_ratios), settings)

    @classmethod
    def from_labels(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: QualitySettings = QualitySettings(),
    ) -> "QualityModel":
        """Fit on a corpus, using documents with ``quality`` 1 in ``labels`` as the trusted set."""
        trusted = get_labelled_texts(
            docs, labels.where(F.col("quality") == 1), "quality"
        )
        return cls.fit(trusted, docs, settings)

    def assess(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, quality metrics, filter flags and ``score`` for each input row.

        * ``n_words`` and ``word_chars``: the number of words, split on ASCII whitespace, and their
          total length in code points.
        * ``n_symbols``: the number of characters from ``#*$%&|<>``.
        * ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
        * ``n_repeat_words``: the number of words covered by a trigram that occurs more than once.
        * ``base_failed``: whether the text has too few words or too many repeated words.
        * ``kept``: not ``base_failed``, and ``score`` is greater than or equal to the threshold.

        Null or empty texts have no words, score 0 and fail. Ids are passed through, including nulls
        and duplicates. Other columns are ignored, and empty input returns no rows.
        """
        text = text_or_empty()

        def compute_metrics(words: Column) -> Column:
            counts = {
                "n_words": F.size(words),
                "word_chars": F.length(F.array_join(words, "")),
                "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
                "n_dup_lines": _count_duplicate_lines(text),
                "n_repeat_words": _count_repeated_words(words),
            }
            count_columns = [
                count.cast("long").alias(name) for name, count in counts.items()
            ]
            return F.struct(*count_columns, self._score(words).alias("score"))

        metrics = docs.select(
            doc_id(),
            F.inline(F.transform(F.array(extract_words(text)), compute_metrics)),
        )
        base_failed = self._fails_base(F.col("n_words"), F.col("n_repeat_words"))
        passed = ~base_failed & (F.col("score") >= self.settings.min_score)
        flags = [base_failed.alias("base_failed"), passed.alias("kept")]
        return metrics.select(*metrics.columns[:-1], *flags, "score")

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that ``assess`` marks as ``kept``, preserving all columns."""

        def passes_filters(words: Column) -> Column:
            base_failed = self._fails_base(F.size(words), _count_repeated_words(words))
            return ~base_failed & (self._score(words) >= self.settings.min_score)

        # Using explode prevents this expensive filter from being pushed down below a repartition.
        passed = F.transform(F.array(extract_words(text_or_empty())), passes_filters)
        flag_col = unique_column_name(docs, "kept")
        return (
            docs.withColumn(flag_col, F.explode(passed))
            .where(F.col(flag_col))
            .drop(flag_col)
        )

    def _fails_base(self, n_words: Column, n_repeat_words: Column) -> Column:
        repeat_limit = self.settings.max_repeat_percent * n_words.cast("long")
        return (n_words < self.settings.min_words) | (
            100 * n_repeat_words.cast("long") > repeat_limit
        )

    def _score(self, words: Column) -> Column:
        # The optimizer constant-folds this into a single array literal.
        lookup = F.split(F.lit(",".join(map(str, self.log_ratios))), ",").cast(
            "array<double>"
        )

        def sum_word_scores(log_ratios: Column) -> Column:
            def score_word(word: Column, position: Column) -> Column:
                buckets = _buckets(
                    word, F.get(words, position + 1), self.settings.buckets
                )
                return reduce(add, (log_ratios[bucket] for bucket in buckets)) / len(
                    buckets
                )

            return F.aggregate(
                F.transform(words, score_word), F.lit(0.0), lambda acc, x: acc + x
            )

        return evaluate_once(lookup, sum_word_scores) / F.greatest(
            F.size(words), F.lit(1)
        )


def _buckets(word: Column, next_word: Column, n_buckets: int) -> list[Column]:
    """Return the hash buckets of a word, the bigram it starts, and its two-character suffix.

    Suffixes capture markup and all-caps or exclamatory text even when the full words are too rare
    to be informative.
    """
    ngrams = [(word,), (word, next_word), (F.substring(word, -2, 2),)]
    return [
        F.pmod(F.hash(F.lit(kind), *ngram), F.lit(n_buckets))
        for kind, ngram in enumerate(ngrams)
    ]


def _count_ngram_buckets(texts: DataFrame, n_buckets: int) -> list[int]:
    words = texts.select(extract_words(text_or_empty()).alias("word"))
    shifted = words.withColumn("following", F.slice("word", 2, F.size("word")))
    bigrams = shifted.select(F.inline(F.arrays_zip("word", "following")))
    buckets = F.array(*_buckets(F.col("word"), F.col("following"), n_buckets))
    counts = dict(
        bigrams.select(F.explode(buckets).alias("bucket"))
        .groupBy("bucket")
        .count()
        .collect()
    )
    return [counts.get(bucket, 0) for bucket in range(n_buckets)]


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return evaluate_once(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _filter_items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items whose key occurs more than once. Items must sort by that key first."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(F.get(sorted_items, i - 1)))
            | (key(item) == key(F.get(sorted_items, i + 1))),
        )

    return evaluate_once(F.sort_array(items), filter_adjacent_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram.

    N-grams are sorted by hash, which is cheap, and only those with equal hashes are compared.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def pack_hash_and_start(_: Column, start: Column) -> Column:
        return F.shiftleft(F.hash(*get_ngram(start)).cast("long"), 32) + start

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - _WINDOW_WORDS + 1, F.lit(0))
    )
    candidates = _filter_items_with_duplicate_keys(
        F.transform(start_words, pack_hash_and_start),
        lambda packed: F.shiftright(packed, 32),
    )
    duplicates = _filter_items_with_duplicate_keys(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
    )
    covered_positions = F.transform(
        duplicates["start"], lambda start: F.sequence(start, start + _WINDOW_WORDS - 1)
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))
