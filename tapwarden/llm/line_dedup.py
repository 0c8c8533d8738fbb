"""Remove boilerplate by deduplicating lines that appear in many documents.

Only line hashes and positions are shuffled. Documents are counted per hash with partial
aggregation, so a line that appears in every document does not cause skew.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapwarden.llm.documents import (
    KEY,
    WHITESPACE,
    join_findings,
    evaluate_once,
    doc_id,
    document_key,
    lower_ascii,
    unique_column_name,
    text_or_empty,
)
from tapwarden.session import materialize


@dataclass(frozen=True)
class LineDedupSettings:
    """Thresholds for line deduplication.

    A line is boilerplate if, after normalization, it has at least ``min_chars`` characters and
    appears in at least ``min_documents`` documents.
    """

    min_chars: int = 40
    min_documents: int = 5


def dedup_lines(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Deduplicate boilerplate lines across documents.

    Returns ``doc_id``, ``n_lines``, ``dropped_lines`` (zero-based positions) and the remaining
    ``text``.

    Texts are split on line feeds; a null or empty text is a single empty line. Lines are compared
    after trimming whitespace and lowercasing A-Z. A boilerplate line is kept only in the document
    with the largest ``doc_id`` that contains it, where all its occurrences are retained. Rows with
    the same id count as one document. Rows with a null id are not counted, but their boilerplate is
    still removed. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(doc_id(), text_or_empty())
    dropped_positions = F.coalesce(
        F.col("found.positions"), F.array().cast("array<int>")
    )
    return join_findings(
        texts, _find_dropped_positions(texts, settings), "found"
    ).select(
        "doc_id",
        F.size(_split_lines()).cast("long").alias("n_lines"),
        dropped_positions.alias("dropped_lines"),
        _rebuild_text(F.col("found.positions")).alias("text"),
    )


def remove_shared_lines(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Clean ``text`` as in ``dedup_lines``, preserving all rows and columns. Nulls stay null."""
    findings_col = unique_column_name(docs, "found")
    annotated = join_findings(
        docs, _find_dropped_positions(docs, settings), findings_col
    )
    return annotated.withColumn(
        "text", _rebuild_text(F.col(findings_col)["positions"])
    ).drop(findings_col)


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the position and hash of each normalized line with at least ``min_chars`` characters.

    The hash is SHA-256 truncated to 128 bits.
    """
    lines = docs.select(document_key(), _split_lines().alias("lines"))
    exploded = lines.select(KEY, F.posexplode("lines").alias("position", "line"))
    stripped = F.btrim("line", F.lit(WHITESPACE))
    line_hash = F.unhex(F.substring(F.sha2(lower_ascii(stripped), 256), 1, 32))
    eligible_lines = exploded.where(F.length(stripped) >= min_chars)
    return eligible_lines.select(KEY, "position", line_hash.alias("line_hash"))


def _find_dropped_positions(docs: DataFrame, settings: LineDedupSettings) -> DataFrame:
    lines = materialize(_hash_lines(docs, settings.min_chars))
    line_doc_id = F.col(KEY)["doc_id"]
    boilerplate = (
        lines.groupBy("line_hash")
        .agg(
            F.count_distinct(line_doc_id).alias("documents"),
            F.max(line_doc_id).alias("keeper"),
        )
        .where(F.col("documents") >= settings.min_documents)
    )
    # Materialize first: AQE only splits a skewed partition if no aggregate feeds the join.
    boilerplate_lines = lines.join(materialize(boilerplate), "line_hash")
    dropped_lines = boilerplate_lines.where(~line_doc_id.eqNullSafe(F.col("keeper")))
    return dropped_lines.groupBy(KEY).agg(
        F.sort_array(F.collect_set("position")).alias("positions")
    )


def _rebuild_text(dropped_positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_positions
        )
        return F.array_join(
            F.transform(positions, lambda position: lines[position]), "\n"
        )

    return F.when(dropped_positions.isNull(), F.col("text")).otherwise(
        evaluate_once(_split_lines(), join_remaining_lines)
    )
