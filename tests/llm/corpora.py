"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import hashlib
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapwarden.sources.tables import local_table

Rows = list[tuple[int | None, str | None]]

# Names that operators use for output and intermediate columns.
COLLIDING_COLUMN_NAMES = (
    *(
        "document_key",
        "found",
        "Found_",
        "found_key",
        "fingerprint",
        "score",
        "kept",
        "words",
    ),
    *("n_words", "position", "label", "version", "token_ids", "start", "a.b"),
)

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu ché ßo".split()
_WORDS = [
    a + b + c
    for a in _SYLLABLES
    for b in ["", *_SYLLABLES]
    for c in ("", "n", "r", "st")
]


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate synthetic text with a Zipf-like word frequency distribution."""
    weights = [1 / rank for rank in range(5, len(_WORDS) + 5)]
    return " ".join(random.Random(seed).choices(_WORDS, weights, k=num_words))


EDGE_CASE_ROWS: Rows = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\x0b\x0c "),
    (9004, "x"),
    (9005, "İß 漢字 🙂\x00\x1c\x85\xa0  K K <|endoftext|> it's"),
    (9006, generate_text(9006)),
    (9006, generate_text(9006)),
    (9006, generate_text(9007)),
    (None, generate_text(9006)),
    (None, None),
    (-(2**63), generate_text(9008)),
    (2**63 - 1, generate_text(9008)),
    (9009, generate_text(9009, 30_000)),
    (9010, "a" * 20_000),
]


def documents(spark: SparkSession, rows: Rows) -> DataFrame:
    """Build a multi-partition DataFrame of the rows, plus columns that expose name collisions."""
    df = local_table(spark, rows, "doc_id long, text string")
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in COLLIDING_COLUMN_NAMES)
    )


def sort_rows(rows) -> list[tuple]:
    """Sort rows in the same order as ``tests.helpers.collect_sorted_rows``."""
    return sorted(map(tuple, rows), key=repr)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def sha256(content: str | bytes) -> str:
    """Return the SHA-256 hex digest, matching the digests in query output."""
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()
