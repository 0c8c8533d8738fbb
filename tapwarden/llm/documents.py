"""Column expressions for documents, and helpers for joining findings back to their documents."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapwarden.session import count_task_slots
from tapwarden.side_table import SideTable
from tapwarden.sources import files
from tapwarden.sources.tables import read_table

KEY = "document_key"
WHITESPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

# Lower than the limit for flows, because executors hold full texts alongside the broadcast table.
BROADCAST_LIMIT_BYTES = 32 * 2**20

# Smaller inputs do not justify many tasks, and larger ones already have enough row groups to split.
_REPARTITION_BYTES_RANGE = range(4 * 2**20, 256 * 2**20)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``documents`` table from a folder.

    Mid-sized inputs with few files are repartitioned across all task slots.
    """
    docs = read_table(spark, folder, "documents")
    n_slots = count_task_slots(spark)
    paths = docs.inputFiles()
    if len(paths) > n_slots / 2:
        return docs
    total_bytes = sum(files.size_of(spark, unquote(path)) for path in paths)
    return (
        docs.repartition(n_slots) if total_bytes in _REPARTITION_BYTES_RANGE else docs
    )


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def document_key() -> Column:
    """Build a join key that only duplicate rows share, even when ids are null or not unique.

    Keys sort by id, with nulls last.
    """
    is_id_null = F.col("doc_id").isNull()
    text_hash = F.xxhash64(text_or_empty())
    return F.struct(
        is_id_null.alias("lacks_id"), doc_id(), text_hash.alias("text_hash")
    ).alias(KEY)


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def extract_words(text: Column, pattern: str = WORD) -> Column:
    """Extract all words from a text, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an array expression referenced inside a lambda for each element.
    """
    return F.transform(F.array(value), func)[0]


def unique_column_name(docs: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name


def join_findings(docs: DataFrame, findings: DataFrame, output_col: str) -> DataFrame:
    """Left join ``findings`` onto the documents as a struct column, null for unmatched rows.

    ``findings`` must have at most one row per ``KEY``. Its size is measured, and if it is small
    enough to broadcast, no text is shuffled.
    """
    join_key = unique_column_name(docs, f"{output_col}_key")
    side_table = SideTable.of(
        findings.select(
            F.col(KEY).alias(join_key), _pack_non_key_columns(findings, output_col)
        )
    )
    keyed_docs = docs.withColumn(join_key, document_key())
    return side_table.attach(
        keyed_docs, [join_key], limit_bytes=BROADCAST_LIMIT_BYTES
    ).drop(join_key)


def _pack_non_key_columns(findings: DataFrame, output_col: str) -> Column:
    return F.struct(*(column for column in findings.columns if column != KEY)).alias(
        output_col
    )


def get_labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``text`` and ``label`` for documents whose id is labelled 0 or 1 in ``label_col``.

    If an id has conflicting labels, 1 takes precedence.
    """
    doc_labels = labels.select(doc_id(), F.col(label_col).cast("int").alias("label"))
    labels_by_id = doc_labels.where(F.col("label").isin(0, 1)).groupBy("doc_id")
    side_table = SideTable.of(labels_by_id.agg(F.max("label").alias("label")))
    texts = docs.select(doc_id(), text_or_empty())
    return side_table.attach(texts, ["doc_id"], "inner", BROADCAST_LIMIT_BYTES).drop(
        "doc_id"
    )
