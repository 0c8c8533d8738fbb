"""Staged pipeline that builds splits and a feature ranking from a landing folder of CSV captures.

Every stage is written to storage, so it can be inspected and an interrupted job can resume.
"""

import hashlib
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapwarden.functions.ratios import zero_if_null
from tapwarden.models.forest import rank_features, write_ranking
from tapwarden.operators import cleaning
from tapwarden.operators.distributions import class_distribution
from tapwarden.operators.labels import encode_labels, index_labels
from tapwarden.operators.sampling import Thinning, random_split
from tapwarden.plans.artifacts import (
    PreparedFolder,
    write_class_distribution,
    write_label_mapping,
)
from tapwarden.plans.ingestion import ingest_captures, merge_ingested
from tapwarden.schema import SPLITS, feature_columns, measure_columns
from tapwarden.session import spread
from tapwarden.settings import ForestSettings, PreparationSettings
from tapwarden.sources import files
from tapwarden.sources.captures import list_capture_files
from tapwarden.sources.reports import read_record, write_record
from tapwarden.sources.stages import StageFolder, read_splits, union_flows, write_splits

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagedPreparationResult:
    """The stages and splits read back from storage, and the names of the stages this run wrote."""

    datasets: dict[str, DataFrame]
    rebuilt: list[str]

    def overview(self) -> DataFrame:
        """Return the ``row_count`` and ``measure_count`` of each dataset."""

        def summarize(name: str, dataset: DataFrame) -> DataFrame:
            return dataset.agg(
                F.lit(name).alias("stage"),
                F.count("*").alias("row_count"),
                F.lit(len(measure_columns(dataset))).alias("measure_count"),
            )

        return union_flows(*[summarize(*item) for item in self.datasets.items()])


def _fingerprint(spark: SparkSession, landing: str, *settings: object) -> str:
    """Hash the landing path, the settings and each capture's name, size and modification time."""
    inputs = (
        files.qualify_path(spark, landing),
        list_capture_files(spark, landing),
        settings,
    )
    return hashlib.sha256(repr(inputs).encode()).hexdigest()


def _drop_all_zero_measures(flows: DataFrame) -> DataFrame:
    return flows.drop(*cleaning.find_all_zero_measures(cleaning.pack_measures(flows)))


def _clip_outliers(flows: DataFrame, settings: PreparationSettings) -> DataFrame:
    measure_names = measure_columns(flows)
    packed = cleaning.pack_measures(flows, measure_names)
    caps = cleaning.compute_outlier_caps(
        packed, settings.clip_quantile, settings.rank_error
    )
    clipped = cleaning.clip_measures(packed, caps).drop("clipped_cells")
    return cleaning.unpack_measures(clipped, measure_names)


def _downsample_benign(
    flows: DataFrame, settings: PreparationSettings, folder: PreparedFolder
) -> DataFrame:
    write_class_distribution(
        class_distribution(flows), folder.report("class_distribution")
    )
    return flows.where(
        Thinning.fit(flows, settings.benign_target, settings.seed).kept_by_chance()
    )


def _index_labels(flows: DataFrame, folder: PreparedFolder) -> DataFrame:
    mapping = index_labels(flows)
    write_label_mapping(mapping, folder.label_mapping)
    return encode_labels(flows, mapping)


def _add_timestamps(
    flows: DataFrame, ingestion_report: DataFrame, folder: PreparedFolder
) -> DataFrame:
    summary = {
        "header_rows": ingestion_report.agg(zero_if_null(F.sum("header_rows"))).first()[
            0
        ],
        "unreadable_times": cleaning.count_unreadable_times(flows),
    }
    log.info("%s", summary)
    write_record(flows.sparkSession, summary, folder.report("summary.json"))
    return cleaning.add_epoch_seconds(flows)


def rank_train_features(
    splits: DataFrame, folder: PreparedFolder, forest: ForestSettings = ForestSettings()
) -> None:
    """Rank all feature columns on the train split, and write the ranking.

    Updates the folder's summary with the counts of flows used and skipped for a missing feature.
    """
    spark = splits.sparkSession
    summary_path = folder.report("summary.json")
    ranking = rank_features(
        splits.where("split = 'train'"), feature_columns(splits), forest
    )
    counts = {
        "ranked_flows": ranking.fitted_rows,
        "flows_lacking_a_feature": ranking.skipped_rows,
    }
    write_record(spark, read_record(spark, summary_path) | counts, summary_path)
    write_ranking(ranking.table(spark), folder.feature_ranking)


def prepare_capture_folder(
    spark: SparkSession,
    landing: str,
    output: str,
    settings: PreparationSettings = PreparationSettings(),
    forest: ForestSettings = ForestSettings(),
) -> StagedPreparationResult:
    """Ingest, merge, clean, clip, balance, encode, timestamp and split captures, then rank features.

    A rerun with the same captures and settings resumes after the last completed stage.
    """
    folder = PreparedFolder(output)
    stages = StageFolder(spark, output, _fingerprint(spark, landing, settings, forest))
    by_file_path = stages.path("by_file")

    ingestion_report = stages.dataset(
        "ingested",
        lambda: ingest_captures(
            spark, landing, by_file_path, rank_error=settings.rank_error
        ),
    )
    merged = spark.read.parquet(
        stages.ensure(
            "merged", lambda path: merge_ingested(ingestion_report, by_file_path, path)
        )
    )
    cleaned = stages.dataset("clean", lambda: spread(_drop_all_zero_measures(merged)))
    clipped = stages.dataset("clipped", lambda: _clip_outliers(cleaned, settings))
    balanced = stages.dataset(
        "balanced", lambda: _downsample_benign(clipped, settings, folder)
    )
    encoded = stages.dataset("encoded", lambda: _index_labels(balanced, folder))
    timestamped = stages.dataset(
        "timed", lambda: _add_timestamps(encoded, ingestion_report, folder)
    )

    split = random_split(settings.fractions, settings.seed)
    stages.ensure(
        "splits",
        lambda path: write_splits(timestamped.withColumn("split", split), path),
    )
    splits = read_splits(spark, folder.splits, timestamped.schema)
    stages.ensure(
        "feature_ranking", lambda _: rank_train_features(splits, folder, forest)
    )

    datasets = {
        "merged": merged,
        "clean": cleaned,
        "clipped": clipped,
        "balanced": balanced,
        "encoded": encoded,
        "timed": timestamped,
    }
    datasets |= {name: splits.where(F.col("split") == name) for name in SPLITS}
    return StagedPreparationResult(datasets, stages.rebuilt)
