"""Detect credentials in text, using a random forest to filter out false positives.

High-recall regexes extract candidates: values assigned to secret-like variable names, passwords in
URLs, private key blocks, and any long opaque string. A random forest trained on labelled findings
then separates secrets from checksums, identifiers and placeholders. Scanning requires no shuffle.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizer, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapwarden.llm.batches import share, slice_batches
from tapwarden.llm.documents import doc_id, lower_ascii, text_or_empty, extract_words
from tapwarden.session import materialize, materialize_with_metrics, new_run_folder

FINDINGS_SCHEMA = "doc_id long, path string, start long, end long, value string, before string, after string"
_EVIDENCE_COLUMNS = ("path", "value", "before", "after")
_CONTEXT_CHARS = 48

_ASSIGNMENT = re.compile(r"""[:=](?=[=>]?[ \t]{0,4}["'`]?([^\s"'`,;]{6}))""")
_VALUE = re.compile(r"""[^\s"'`,;]+""")
_SECRET_KEYWORD = "key|token|secret|pass|pwd|credential|auth|bearer"
_SECRET_VARIABLE_NAME = re.compile(
    rf"""(?:{_SECRET_KEYWORD})\w*["']?\s*$""", re.IGNORECASE
)
_URL_PASSWORD = re.compile(r"://[^\s:/@]+:([^\s/@]+)@")
_PRIVATE_KEY_BLOCK = re.compile(
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*([\w+/=][\w+/=\s]*)", re.ASCII
)
_OPAQUE_TOKEN = re.compile(r"[A-Za-z0-9_+/-]{16,}={0,2}")
_DIGIT_OR_CAMEL_CASE = re.compile(r"[0-9]|[a-z][A-Z]")

# Lowercase, uppercase, digits and everything else.
_CHARACTER_CLASSES = 4
_WORD_LENGTHS = range(4, 17)


@dataclass(frozen=True)
class SecretSettings:
    """Classifier settings. Training uses at most ``max_examples`` findings per label.

    Features include ``neighbours`` words on each side of a candidate. The vocabularies for each
    side and for paths are limited to the ``context_words`` most frequent words. A candidate is
    classified as a secret if its probability is at least ``threshold``.
    """

    max_examples: int = 5_000
    neighbours: int = 3
    context_words: int = 48
    trees: int = 40
    depth: int = 10
    threshold: float = 0.5
    seed: int = 42


def find_candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Return each candidate's character offsets, value and context as ``FINDINGS_SCHEMA`` rows.

    ``path`` names the column holding the document's source path; null paths become empty strings.
    When candidates overlap, the earliest is kept, with ties going to the longest. Null or empty
    text yields no candidates, and duplicate rows yield duplicate candidates. Null ids are
    preserved. Other columns are ignored, and empty input returns no rows.
    """

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            texts = enumerate(batch["text"].to_pylist())
            candidates = [
                (i, *candidate)
                for i, text in texts
                for candidate in _extract_candidates(text)
            ]
            if candidates:
                row_indices, *columns = map(pa.array, zip(*candidates))
                doc_columns = [
                    batch["doc_id"].take(row_indices),
                    batch["path"].take(row_indices),
                ]
                names = ["doc_id", "path", "start", "end", "value", "before", "after"]
                yield pa.record_batch([*doc_columns, *columns], names)

    path_col = (_string_or_empty(path) if path else F.lit("")).alias("path")
    return docs.select(doc_id(), path_col, text_or_empty()).mapInArrow(
        scan_batches, FINDINGS_SCHEMA
    )


@dataclass(frozen=True)
class SecretFilter:
    """A fitted random forest (None unless both labels were present) and its word dictionary."""

    forest: PipelineModel | None
    dictionary: frozenset[str]
    settings: SecretSettings

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        dictionary: frozenset[str],
        settings: SecretSettings = SecretSettings(),
    ) -> "SecretFilter":
        """Train on findings with a boolean ``is_secret``. ``dictionary`` holds lowercase words.

        Findings are deduplicated, and those with a null label are ignored. False positives cannot
        be identified without both labels, so in that case every candidate gets a probability of 1.
        """
        label = F.col("is_secret").cast("double").alias("label")
        deduped = materialize(
            labelled.select(*map(_string_or_empty, _EVIDENCE_COLUMNS), label).distinct()
        )
        sample_key = F.xxhash64(*_EVIDENCE_COLUMNS, F.lit(settings.seed))
        negatives, positives = (
            deduped.where(F.col("label") == value)
            .orderBy(sample_key)
            .limit(settings.max_examples)
            for value in (0, 1)
        )
        # Bagging is seeded per partition, so use the same partitioning and order on every cluster.
        sample = (
            negatives.union(positives)
            .repartition(4)
            .sortWithinPartitions(sample_key, "label")
        )
        examples, metrics = materialize_with_metrics(
            _featurize(sample, dictionary, settings),
            mixed=F.max("label") > F.min("label"),
        )
        return cls(
            _fit_forest(examples, settings) if metrics["mixed"] else None,
            dictionary,
            settings,
        )

    def judge(self, findings: DataFrame) -> DataFrame:
        """Score ``FINDINGS_SCHEMA`` rows, adding the secret ``probability`` and ``is_secret``."""
        findings = findings.select(
            "doc_id", "start", "end", *map(_string_or_empty, _EVIDENCE_COLUMNS)
        )
        scored, probability = findings, F.lit(1.0)
        if self.forest is not None:
            scored = self.forest.transform(
                _featurize(findings, self.dictionary, self.settings)
            )
            probability = vector_to_array("probability")[1]
        is_secret = (probability >= self.settings.threshold).alias("is_secret")
        return scored.select(
            *findings.columns, probability.alias("probability"), is_secret
        )

    def scan(self, docs: DataFrame, path: str | None = None) -> DataFrame:
        """Extract candidates with ``find_candidates`` and score all of them."""
        return self.judge(find_candidates(docs, path))


def _string_or_empty(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)


def _extract_candidates(text: str) -> Iterator[tuple[int, int, str, str, str]]:
    spans = [
        match.span()
        for match in _OPAQUE_TOKEN.finditer(text)
        if _DIGIT_OR_CAMEL_CASE.search(match[0])
    ]
    for pattern in (_URL_PASSWORD, _PRIVATE_KEY_BLOCK):
        spans += [match.span(1) for match in pattern.finditer(text)]
    spans += _find_assigned_value_spans(text)
    last_end = 0
    for start, end in sorted(spans, key=lambda span: (span[0], -span[1])):
        if start >= last_end:
            last_end = end
            after = text[end : end + _CONTEXT_CHARS]
            yield start, end, text[start:end], _get_context_before(text, start), after


def _find_assigned_value_spans(text: str) -> Iterator[tuple[int, int]]:
    last_end = 0
    for match in _ASSIGNMENT.finditer(text):
        if match.start() >= last_end and _SECRET_VARIABLE_NAME.search(
            _get_context_before(text, match.start())
        ):
            last_end = _VALUE.match(text, match.start(1)).end()
            yield match.start(1), last_end


def _get_context_before(text: str, position: int) -> str:
    return text[max(position - _CONTEXT_CHARS, 0) : position]


def _featurize(
    findings: DataFrame, dictionary: frozenset[str], settings: SecretSettings
) -> DataFrame:
    shared_dictionary = share(findings.sparkSession, dictionary)

    def add_shape_features(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "value"):
            shapes = [
                _compute_shape_features(value, shared_dictionary.value)
                for value in batch["value"].to_pylist()
            ]
            yield batch.append_column("shape", pa.array(shapes, pa.list_(pa.float64())))

    def tokenize(name: str) -> Column:
        return extract_words(
            lower_ascii(F.regexp_replace(name, "(?<=[a-z])(?=[A-Z])", " ")), "[a-z]+"
        )

    word_columns = {
        "path_words": tokenize("path"),
        "before_words": F.slice(F.reverse(tokenize("before")), 1, settings.neighbours),
        "after_words": F.slice(tokenize("after"), 1, settings.neighbours),
    }
    # Append an empty token so that no CountVectorizer vocabulary is empty.
    word_columns = {
        name: F.array_append(words, "") for name, words in word_columns.items()
    }
    with_shape = findings.mapInArrow(
        add_shape_features, f"{findings.schema.toDDL()}, shape array<double>"
    )
    follows_keyword = F.exists(
        word_columns["before_words"], lambda word: word.rlike(_SECRET_KEYWORD)
    )
    return with_shape.withColumns(
        word_columns | {"shape": array_to_vector("shape"), "announced": follows_keyword}
    )


def _compute_shape_features(value: str, dictionary: frozenset[str]) -> list[float]:
    """Return length, entropy, dictionary coverage and character-class transition rates."""
    length = max(len(value), 1)
    lowered = value.lower()
    entropy = -sum(
        count / length * math.log2(count / length) for count in Counter(value).values()
    )
    covered = {
        position
        for start in range(len(lowered))
        for size in _WORD_LENGTHS
        if start + size <= len(lowered) and lowered[start : start + size] in dictionary
        for position in range(start, start + size)
    }
    classes = (
        0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3
        for c in value
    )
    transitions = Counter(
        prev * _CHARACTER_CLASSES + curr for prev, curr in pairwise(classes)
    )
    rates = [transitions[pair] / length for pair in range(_CHARACTER_CLASSES**2)]
    return [len(value), entropy, len(covered) / length, *rates]


def _fit_forest(examples: DataFrame, settings: SecretSettings) -> PipelineModel:
    vectorizers = [
        CountVectorizer(
            inputCol=f"{name}_words",
            outputCol=f"{name}_bag",
            vocabSize=settings.context_words,
            binary=True,
        )
        for name in ("path", "before", "after")
    ]
    input_cols = [
        "shape",
        "announced",
        *(vectorizer.getOutputCol() for vectorizer in vectorizers),
    ]
    forest = RandomForestClassifier(
        numTrees=settings.trees,
        maxDepth=settings.depth,
        featureSubsetStrategy="onethird",
        seed=settings.seed,
    )
    size_hint = VectorSizeHint(
        inputCol="shape", size=len(_compute_shape_features("", frozenset()))
    )
    assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
    *feature_stages, model = (
        Pipeline(stages=[*vectorizers, size_hint, assembler, forest])
        .fit(examples)
        .stages
    )
    # A newly fitted model references its SparkSession, which cannot be serialized to tasks.
    # Saving and reloading the model drops that reference.
    path = new_run_folder(examples.sparkSession, "secret-forest")
    model.save(path)
    return PipelineModel([*feature_stages, type(model).load(path)])
