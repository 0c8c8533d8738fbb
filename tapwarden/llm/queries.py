"""Corpus queries over a directory with ``documents``, ``labels`` and ``benchmark`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapwarden.llm import (
    bpe,
    decontamination,
    licenses,
    line_dedup,
    simhash,
    suffix_dedup,
    token_counts,
)
from tapwarden.llm.documents import read_documents
from tapwarden.llm.quality import QualityModel
from tapwarden.llm.toxicity import ToxicityModel
from tapwarden.llm.vocabulary import Vocabulary
from tapwarden.sources.tables import read_table


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    decoded = bpe.round_trip(read_documents(spark, sf_dir), Vocabulary.load())
    token_ids_csv = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(token_ids_csv, 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_documents(spark, sf_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def shared_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop boilerplate and return each document's total and dropped line counts and text hash."""
    return line_dedup.dedup_lines(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_lines",
        F.size("dropped_lines").cast("long").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return quality metrics and verdicts, using documents labelled good as the reference set."""
    docs = read_documents(spark, sf_dir)
    return QualityModel.from_labels(docs, read_table(spark, sf_dir, "labels")).assess(
        docs
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched item and match position."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontamination.find_leaks(read_documents(spark, sf_dir), benchmark)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier ones, and a hash of the remainder."""
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return suffix_dedup.dedup_passages(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def tokens_after_masking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's tokens before and after masking numbers of three or more digits."""
    vocabulary = Vocabulary.load()
    counted = token_counts.count_tokens(read_documents(spark, sf_dir), vocabulary)
    masked = token_counts.replace_all(
        counted, vocabulary, "[0-9][0-9][0-9]+", "<number>"
    )
    return masked.select(
        "doc_id",
        (F.col("n_tokens") - F.col("n_tokens_added")).alias("n_tokens"),
        "n_edits",
        F.col("n_tokens").alias("n_tokens_masked"),
        F.col("n_chars_encoded").alias("n_chars_reencoded"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, holding out 25% of the labels."""
    docs = read_documents(spark, sf_dir)
    labels = read_table(spark, sf_dir, "labels")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    scores = ToxicityModel.fit(docs, labels.where(~held_out)).score(docs)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "passages"
    )


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses that each document mentions or declares."""
    return licenses.scan_licenses(read_documents(spark, sf_dir))
