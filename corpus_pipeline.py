"""Pipeline that turns raw documents into token ids for training.

Each stage takes a session, the output of the previous stage, and the table directory. All but the
last return the columns of ``documents``. Null and empty texts fail the quality rules; later stages
treat both as empty. Near-deduplication keeps one copy of duplicate rows. Extra columns are passed
through regardless of their names, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapwarden.llm import bpe, decontamination, line_dedup, simhash
from tapwarden.llm.documents import read_documents
from tapwarden.llm.quality import QualityModel
from tapwarden.llm.vocabulary import Vocabulary
from tapwarden.session import new_run_folder
from tapwarden.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short, too repetitive, or unlike those labelled as good."""
    return QualityModel.from_labels(docs, read_table(spark, sf_dir, "labels")).keep(
        docs
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents, keeping all rows and updating ``n_chars``."""
    cleaned = line_dedup.remove_shared_lines(docs)
    if "n_chars" not in cleaned.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each cluster."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, the decoded ``text`` and ``n_tokens`` for each document."""
    decoded = bpe.round_trip(docs, Vocabulary.load())
    return decoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding_and_decoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared storage."""
    docs = read_documents(spark, sf_dir)
    run_dir = new_run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{name}")
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs
