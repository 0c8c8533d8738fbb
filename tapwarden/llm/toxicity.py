"""Detect toxic passages and score documents by how unlikely those passages are in clean text.

Each word is scored by its log-odds between toxic and clean documents, with Dirichlet priors (Monroe
et al., 2008). A linear-time scan finds all maximal scoring segments (Ruzzo and Tompa, 1999). In n
clean words, the number of segments scoring at least x is approximately Poisson with mean
K n exp(-l x), so the maximum follows an extreme value distribution (Karlin and Altschul, 1990).
This gives each passage a p-value adjusted for document length. Scoring requires no shuffle.
"""

import math
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tapwarden.llm.batches import share, slice_batches
from tapwarden.llm.documents import doc_id, get_labelled_texts, text_or_empty
from tapwarden.llm.folding import SPACE, NormalizedText, fold
from tapwarden.session import materialize, materialize_with_metrics, count_task_slots

_SEGMENTS_SCHEMA = (
    "n_words long, segments array<struct<start: long, end: long, log_odds: double>>"
)
_ARROW_SEGMENTS_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "log_odds": pa.float64()})
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for training and scoring.

    Training uses at most ``max_documents`` distinct texts per label and keeps at most ``max_terms``
    words and stems. Priors add ``prior_strength`` pseudocounts: a stem's prior is the corpus odds,
    and a word's is halfway between the corpus odds and its stem's. A term enters the lexicon if its
    odds ratio exceeds ``min_odds_ratio`` with a log-likelihood ratio of at least ``min_evidence``
    nats; below ``full_evidence``, its log-odds are shrunk proportionally. All other words get a
    default score of at most ``-min_drift``. ``significance`` is the maximum p-value of a passage.
    """

    max_documents: int = 10_000
    max_terms: int = 50_000
    stem_chars: int = 5
    prior_strength: float = 4.0
    min_odds_ratio: float = 3.0
    min_evidence: float = 3.0
    full_evidence: float = 8.0
    min_drift: float = 0.01
    folds: int = 4
    significance: float = 0.05
    threshold: float = 0.3


@dataclass(frozen=True)
class Lexicon:
    """Log-odds for selected words and stems, with a default for out-of-vocabulary words."""

    words: dict[str, float]
    stems: dict[str, float]
    ordinary: float
    stem_chars: int

    def log_odds(self, words: pa.Array) -> np.ndarray:
        """Return each word's log-odds, falling back to its stem and then to the default."""

        def lookup_scores(terms: pa.Array, term_scores: dict[str, float]) -> pa.Array:
            indices = pc.index_in(terms, pa.array(term_scores.keys(), pa.string()))
            return pa.array(term_scores.values(), pa.float64()).take(indices)

        stem_scores = lookup_scores(
            pc.utf8_slice_codeunits(words, 0, self.stem_chars), self.stems
        )
        return pc.coalesce(
            lookup_scores(words, self.words), stem_scores, self.ordinary
        ).to_numpy()


@dataclass(frozen=True)
class ExtremeValues:
    """Karlin-Altschul parameters: segments per clean word (K) and the score decay rate (l)."""

    rate: float
    decay: float

    @classmethod
    def fit(cls, clean_df: DataFrame) -> "ExtremeValues":
        """Fit on segments of clean texts, smoothed with one pseudo-segment of 1 nat in 1,000 words."""
        doc_log_odds = F.aggregate(
            "segments.log_odds", F.lit(0.0), lambda acc, x: acc + x
        )
        totals = clean_df.agg(
            F.sum("n_words"), F.sum(F.size("segments")), F.sum(doc_log_odds)
        ).first()
        num_words, num_segments, total_log_odds = (value or 0 for value in totals)
        return cls(
            (num_segments + 1) / (num_words + 1000),
            (num_segments + 1) / (total_log_odds + 1),
        )

    def judge(self, segmented_df: DataFrame, significance: float) -> DataFrame:
        """Add the significant ``passages`` and ``evidence``, the sum of their -log(E-value).

        If no segment is significant, the evidence is the best segment's -log(p-value).
        """

        def neg_log_e_value(segment: Column) -> Column:
            return self.decay * segment["log_odds"] - F.log(
                self.rate * F.col("n_words")
            )

        def with_p_value(segment: Column) -> Column:
            return segment.withField(
                "p_value", -F.expm1(-F.exp(-neg_log_e_value(segment)))
            )

        segments = F.transform("segments", with_p_value)
        passages = F.filter(
            segments, lambda segment: segment["p_value"] <= significance
        )
        passage_evidence = F.aggregate(
            "passages", F.lit(0.0), lambda acc, x: acc + neg_log_e_value(x)
        )
        evidence = F.greatest(
            passage_evidence, -F.log(F.array_min(segments["p_value"]))
        )
        return segmented_df.withColumn("passages", passages).withColumn(
            "evidence", evidence
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the null distribution of its segment scores, and a logistic calibration."""

    lexicon: Lexicon
    extremes: ExtremeValues
    intercept: float
    slope: float
    settings: ToxicitySettings

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> "ToxicityModel":
        """Train on the documents whose ``toxic`` is 0 or 1 in ``labels``; null labels are ignored.

        Exact duplicates count once, as does a word in the same context across near-duplicates.
        Calibration uses out-of-fold scores. If either class is missing, the lexicon is empty and
        every document scores roughly the toxic base rate, or 0.01 if there are no labels.
        """
        sample_df = _sample_training_texts(
            get_labelled_texts(docs, labels, "toxic"), settings
        )
        *fold_lexicons, lexicon = _fit_fold_lexicons(
            _extract_word_occurrences(sample_df), settings
        )
        segmented_df = materialize(_segment_texts(sample_df, fold_lexicons))
        null_distribution = ExtremeValues.fit(segmented_df.where(F.col("label") == 0))
        evidence_df = null_distribution.judge(segmented_df, settings.significance)
        histogram = (
            evidence_df.groupBy(F.round("evidence", 1), "label").count().collect()
        )
        return cls(
            lexicon,
            null_distribution,
            *_fit_logistic_calibration(sorted(histogram)),
            settings,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1), ``predicted`` and ``passages`` for each input row.

        The score depends only on the text. Each passage has ``start`` and ``end`` character offsets,
        ``log_odds`` and ``p_value``. Null or empty text has no passages and is scored like any other
        text without them. The threshold is inclusive. Null and duplicate ids are passed through.
        Other columns are ignored, and empty input returns no rows.
        """
        texts = docs.select(doc_id(), text_or_empty(), F.lit(0).alias("fold"))
        evidence_df = self.extremes.judge(
            _segment_texts(texts, [self.lexicon]), self.settings.significance
        )
        score = 1 / (1 + F.exp(-self.intercept - self.slope * F.col("evidence")))
        predicted = (score >= self.settings.threshold).cast("int").alias("predicted")
        return evidence_df.select("doc_id", score.alias("score"), predicted, "passages")


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return (first index, last index, sum) for every maximal scoring segment, in linear time."""
    prefix_sums = np.cumsum(scores)
    positive_indices = np.flatnonzero(scores > 0)
    boundary_sums = zip(
        (prefix_sums - scores)[positive_indices].tolist(),
        prefix_sums[positive_indices].tolist(),
    )
    # Each candidate segment links to the nearest earlier one that starts at a lower prefix sum.
    stack: list[tuple[int, int, float, float, int]] = []
    for last, (left_sum, right_sum) in zip(positive_indices.tolist(), boundary_sums):
        first, link = last, len(stack) - 1
        while link >= 0:
            prev_first, _, prev_left_sum, prev_right_sum, prev_link = stack[link]
            if prev_left_sum < left_sum:
                if prev_right_sum >= right_sum:
                    break
                first, left_sum = prev_first, prev_left_sum
                del stack[link:]
            link = prev_link
        stack.append((first, last, left_sum, right_sum, link))
    return [
        (first, last, right_sum - left_sum)
        for first, last, left_sum, right_sum, _ in stack
    ]


def _sample_training_texts(
    labelled_df: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Sample the distinct texts with the smallest hashes per label and assign them to folds."""
    hashed_df = labelled_df.withColumn("draw", F.xxhash64("text"))
    distinct_hashes = materialize(hashed_df.select("label", "draw").distinct())
    is_sampled = F.lit(False)
    for has_label in (F.col("label") == 0, F.col("label") == 1):
        smallest_hashes = (
            distinct_hashes.where(has_label)
            .orderBy("draw")
            .limit(settings.max_documents)
        )
        is_sampled |= has_label & (
            F.col("draw") <= smallest_hashes.agg(F.max("draw")).first()[0]
        )
    sample_df = (
        hashed_df.where(is_sampled)
        .distinct()
        .repartition(2 * count_task_slots(labelled_df.sparkSession))
    )
    fold_id = F.pmod("draw", F.lit(settings.folds)).cast("int").alias("fold")
    return materialize(sample_df.select("label", "text", fold_id))


def _extract_word_occurrences(sample_df: DataFrame) -> DataFrame:
    """Return each text's distinct words with ``label`` and ``fold``, deduplicated by context."""

    def extract_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            row_indices, words, context_hashes = [], [], []
            for row_index, normalized_text in enumerate(
                fold(batch["text"].to_pylist())
            ):
                tokens = str(normalized_text).encode().split()
                for word, position in dict(zip(tokens, range(len(tokens)))).items():
                    row_indices.append(row_index)
                    words.append(word)
                    context_hashes.append(
                        zlib.crc32(
                            b" ".join(tokens[max(position - 2, 0) : position + 3])
                        )
                    )
            output = batch.select(["label", "fold"]).take(
                pa.array(row_indices, pa.int64())
            )
            output = output.append_column("word", pa.array(words, pa.string()))
            yield output.append_column("context", pa.array(context_hashes, pa.int64()))

    occurrences = sample_df.mapInArrow(
        extract_words, "label int, fold int, word string, context long"
    )
    return occurrences.groupBy("word", "context", "label").agg(
        F.min("fold").alias("fold")
    )


def _fit_fold_lexicons(
    occurrences: DataFrame, settings: ToxicitySettings
) -> list[Lexicon]:
    """Fit one lexicon per held-out fold, followed by a final lexicon on all folds."""
    fold_ids = range(settings.folds + 1)
    count_exprs = {
        f"{class_name}_{fold_id}": F.count_if(
            (F.col("label") == label) & (F.col("fold") != fold_id)
        )
        for fold_id in fold_ids
        for label, class_name in enumerate(("clean", "toxic"))
    }
    word_counts, totals = materialize_with_metrics(
        occurrences.groupBy("word").agg(
            *(expr.alias(name) for name, expr in count_exprs.items())
        ),
        **{name: F.sum(name) for name in count_exprs},
    )
    by_stem = word_counts.groupBy(
        F.substring("word", 1, settings.stem_chars).alias("word")
    )
    stem_counts = by_stem.agg(*(F.sum(name).alias(name) for name in count_exprs))
    term_counts = stem_counts.selectExpr("*", "true AS is_stem").union(
        word_counts.selectExpr("*", "false")
    )

    class_totals = [
        [
            (totals[f"{class_name}_{fold_id}"] or 0) + 1
            for class_name in ("toxic", "clean")
        ]
        for fold_id in fold_ids
    ]
    evidence_exprs = {
        f"evidence_{fold_id}": _log_likelihood_ratio(
            fold_id, *class_totals[fold_id], settings
        )
        for fold_id in fold_ids
    }
    max_evidence = F.greatest(*evidence_exprs)
    selected_terms = term_counts.withColumns(evidence_exprs).where(
        max_evidence >= settings.min_evidence
    )
    rows = (
        selected_terms.orderBy(max_evidence.desc(), "word", "is_stem")
        .limit(settings.max_terms)
        .collect()
    )
    return [
        _build_lexicon(rows, fold_id, *class_totals[fold_id], settings)
        for fold_id in fold_ids
    ]


def _log_likelihood_ratio(
    fold_id: int, total_toxic: int, total_clean: int, settings: ToxicitySettings
) -> Column:
    """Return the log-likelihood ratio of a term's toxic rate against the minimum for selection."""
    toxic = F.col(f"toxic_{fold_id}")
    clean = F.col(f"clean_{fold_id}")
    min_rate = 1 / (1 + total_clean / (settings.min_odds_ratio * total_toxic))

    def llr_term(count: Column, expected_rate: float) -> Column:
        return F.when(
            count > 0, count * F.log(count / (toxic + clean) / expected_rate)
        ).otherwise(0.0)

    return F.when(
        toxic > min_rate * (toxic + clean),
        llr_term(toxic, min_rate) + llr_term(clean, 1 - min_rate),
    )


def _build_lexicon(
    rows: Sequence[Row],
    fold_id: int,
    total_toxic: int,
    total_clean: int,
    settings: ToxicitySettings,
) -> Lexicon:
    base_log_odds = math.log(total_toxic / total_clean)

    def estimate_log_odds(row: Row, prior: float, stem_evidence: float) -> float:
        toxic = row[f"toxic_{fold_id}"] + settings.prior_strength / (
            1 + math.exp(-base_log_odds - prior)
        )
        clean = row[f"clean_{fold_id}"] + settings.prior_strength / (
            1 + math.exp(base_log_odds + prior)
        )
        weight = min(
            max(row[f"evidence_{fold_id}"], stem_evidence) / settings.full_evidence, 1
        )
        return weight * (math.log(toxic / clean) - base_log_odds)

    selected_terms = [
        row
        for row in rows
        if (row[f"evidence_{fold_id}"] or 0) >= settings.min_evidence
    ]
    stem_scores = {
        row.word: estimate_log_odds(row, 0, 0) for row in selected_terms if row.is_stem
    }
    stem_priors = {
        row.word: (stem_scores[row.word] / 2, row[f"evidence_{fold_id}"])
        for row in selected_terms
        if row.is_stem
    }
    word_scores = {
        row.word: estimate_log_odds(
            row, *stem_priors.get(row.word[: settings.stem_chars], (0, 0))
        )
        for row in selected_terms
        if not row.is_stem
    }
    disjoint_terms = [
        row
        for row in selected_terms
        if row.is_stem or row.word[: settings.stem_chars] not in stem_scores
    ]
    remaining_toxic = total_toxic - sum(
        row[f"toxic_{fold_id}"] for row in disjoint_terms
    )
    remaining_clean = total_clean - sum(
        row[f"clean_{fold_id}"] for row in disjoint_terms
    )
    default_score = min(
        math.log(remaining_toxic / remaining_clean) - base_log_odds, -settings.min_drift
    )
    return Lexicon(word_scores, stem_scores, default_score, settings.stem_chars)


def _segment_texts(texts: DataFrame, lexicons: Sequence[Lexicon]) -> DataFrame:
    """Replace ``text`` and ``fold`` with ``n_words`` and ``segments``, using each fold's lexicon."""
    shared_lexicons = share(texts.sparkSession, lexicons)

    def segment_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for fold_id in batch["fold"].unique().to_pylist():
                rows = batch.filter(pc.equal(batch["fold"], fold_id))
                normalized_texts = fold(rows["text"].to_pylist())
                # Normalized text has a trailing space, so the last element of each split is empty.
                words = pc.split_pattern(
                    pa.array(map(str, normalized_texts), pa.string()), " "
                )
                log_odds = shared_lexicons.value[fold_id].log_odds(words.flatten())
                scores = [
                    doc_scores[:-1]
                    for doc_scores in np.split(log_odds, words.offsets.to_numpy()[1:-1])
                ]
                segments = pa.array(
                    map(_locate_segments, normalized_texts, scores),
                    _ARROW_SEGMENTS_TYPE,
                )
                rows = rows.drop_columns(["text", "fold"])
                rows = rows.append_column(
                    "n_words", pa.array(map(len, scores), pa.int64())
                )
                yield rows.append_column("segments", segments)

    return texts.mapInArrow(
        segment_batches,
        f"{texts.drop('text', 'fold').schema.toDDL()}, {_SEGMENTS_SCHEMA}",
    )


def _locate_segments(
    text: NormalizedText, scores: np.ndarray
) -> list[tuple[int, int, float]]:
    if scores.max(initial=0) <= 0:
        return []
    space_indices = np.flatnonzero(text.points == SPACE)
    starts = text.origins[np.append(0, space_indices[:-1] + 1)]
    ends = text.origins[space_indices]
    return [
        (starts[first], ends[last], total)
        for first, last, total in find_maximal_segments(scores)
    ]


def _fit_logistic_calibration(
    histogram: Sequence[tuple[float, int, int]],
) -> tuple[float, float]:
    """Fit the intercept and slope on (evidence, label, count) rows, with a weak Gaussian prior."""
    evidence, labels, counts = np.array(histogram, float).reshape(-1, 3).T
    features = np.stack([np.ones_like(evidence), evidence])
    prior_mean = np.array([-4.6, 0.5])
    prior_precision = np.array([0.05, 1.0])

    def loss(weights: np.ndarray) -> float:
        logits = weights @ features
        log_loss = counts @ (np.logaddexp(0, logits) - labels * logits)
        return log_loss + prior_precision @ (weights - prior_mean) ** 2 / 2

    weights = prior_mean
    for _ in range(50):
        probs = np.exp(-np.logaddexp(0, -weights @ features))
        gradient = features @ (counts * (probs - labels)) + prior_precision * (
            weights - prior_mean
        )
        hessian = (features * counts * probs * (1 - probs)) @ features.T + np.diag(
            prior_precision
        )
        step = np.linalg.solve(hessian, gradient)
        weights = min(
            (weights - step / 2**halvings for halvings in range(20)), key=loss
        )
    return float(weights[0]), max(float(weights[1]), 0.0)
