"""Prepare train, validation and test splits from raw flows, using a random or stratified split.

Both variants parse the cells once. Sampling and split assignment depend only on ids, labels and
timestamps, so they scan just those columns while the measure statistics are computed concurrently.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapwarden.functions.arrays import literal_array
from tapwarden.operators import cleaning, distributions
from tapwarden.operators.labels import encode_labels, index_labels
from tapwarden.operators.sampling import (
    Stratification,
    Thinning,
    assign_ordered_splits,
    random_split,
)
from tapwarden.plans import artifacts
from tapwarden.plans.artifacts import PreparedFolder
from tapwarden.schema import MEASURES
from tapwarden.session import materialize, run_concurrently, spread
from tapwarden.settings import PreparationSettings, SplitFractions
from tapwarden.sources.reports import write_record, write_report
from tapwarden.sources.stages import write_splits

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PreparationResult:
    """The written ``splits``, plus all labelled ``flows`` with their split assignments.

    In ``flows``, ``split`` is null for excluded flows, and dropped measures are null in ``measures``.
    """

    flows: DataFrame
    splits: DataFrame


def _write_retained_flows(
    flows: DataFrame, dropped: list[str], folder: PreparedFolder
) -> PreparationResult:
    retained = cleaning.unpack_measures(
        flows.where(F.col("split").isNotNull()), MEASURES, dropped
    )
    keep_mask = literal_array((name not in dropped for name in MEASURES), "boolean")
    masked = F.zip_with(keep_mask, "measures", lambda keep, value: F.when(keep, value))
    return PreparationResult(
        flows.withColumn("measures", masked), write_splits(retained, folder.splits)
    )


def prepare_training_splits(
    raw: DataFrame, output: str, settings: PreparationSettings = PreparationSettings()
) -> PreparationResult:
    """Impute, clip, downsample, encode and randomly split raw flows.

    Missing measures are imputed with per-file medians, all-zero measures are dropped, and outliers
    are clipped. The benign class is downsampled to approximately its target size, and classes are
    indexed by frequency after downsampling.
    """
    spark = raw.sparkSession
    folder = PreparedFolder(output)
    labelled = cleaning.filter_labelled_flows(raw)

    def clean_measures() -> tuple[DataFrame, list[str], list[float | None]]:
        parsed = materialize(cleaning.parse_measures(spread(labelled)))
        imputed = cleaning.impute_medians(parsed, rank_error=settings.rank_error)
        caps = cleaning.compute_outlier_caps(
            imputed, settings.clip_quantile, settings.rank_error
        )
        return (
            cleaning.clip_measures(imputed, caps),
            cleaning.find_all_zero_measures(parsed),
            caps,
        )

    def balance_classes() -> tuple[Column, DataFrame]:
        is_sampled = Thinning.fit(
            labelled, settings.benign_target, settings.seed
        ).kept_by_chance()
        distribution = distributions.class_distribution(labelled.where(is_sampled))
        mapping = distribution.select(
            (F.col("class_rank").cast("bigint") - 1).alias("label_idx"),
            F.col("label").alias("label_name"),
        )
        artifacts.write_class_distribution(
            distribution, folder.report("class_distribution")
        )
        artifacts.write_label_mapping(mapping, folder.label_mapping)
        return is_sampled, mapping

    (clipped, dropped, caps), (is_sampled, mapping), unreadable_times = (
        run_concurrently(
            spark,
            [
                clean_measures,
                balance_classes,
                lambda: cleaning.count_unreadable_times(labelled),
            ],
        )
    )
    summary = {
        "dropped_measures": dropped,
        "caps": dict(zip(MEASURES, caps)),
        "unreadable_times": unreadable_times,
    }
    log.info("%s", summary)
    write_record(spark, summary, folder.report("summary.json"))

    split = F.when(is_sampled, random_split(settings.fractions, settings.seed)).alias(
        "split"
    )
    flows = cleaning.add_epoch_seconds(encode_labels(clipped, mapping)).select(
        "flow_id",
        "flow_time",
        "label",
        "label_idx",
        split,
        "timestamp_unix",
        "measures",
    )
    return _write_retained_flows(flows, dropped, folder)


def prepare_stratified_splits(
    raw: DataFrame, output: str, settings: PreparationSettings = PreparationSettings()
) -> PreparationResult:
    """Impute, downsample, encode and stratify raw flows, with exact counts throughout.

    Missing measures are imputed with interpolated per-file medians, all-zero measures are dropped,
    and nothing is clipped. The benign class is downsampled to exactly its target size, then flows
    without a parseable timestamp are dropped. Classes are indexed alphabetically, and each class
    meets its split quotas.
    """
    spark = raw.sparkSession
    folder = PreparedFolder(output)
    labelled = cleaning.convert_time_to_epoch(cleaning.filter_labelled_flows(raw))

    def clean_measures() -> tuple[DataFrame, list[str]]:
        parsed = materialize(cleaning.parse_measures(spread(labelled)))
        dropped = cleaning.find_all_zero_measures(parsed)
        artifacts.write_column_list(spark, dropped, folder.report("dropped_measures"))
        return cleaning.impute_medians(parsed, interpolate=True), dropped

    def balance_classes() -> tuple[Column, Stratification]:
        sampler = Thinning.fit(labelled, settings.benign_target, settings.seed)
        is_sampled = sampler.kept_exactly(labelled)
        distribution = distributions.class_distribution(labelled.where(is_sampled))
        artifacts.write_class_distribution(
            distribution, folder.report("class_distribution_balanced")
        )
        is_retained = is_sampled & F.col("epoch_seconds").isNotNull()
        return is_retained, Stratification.fit(
            labelled.where(is_retained), settings.fractions, settings.seed
        )

    def index_classes() -> DataFrame:
        distribution = distributions.class_distribution(labelled)
        artifacts.write_class_distribution(
            distribution, folder.report("class_distribution")
        )
        mapping = index_labels(distribution, alphabetical=True)
        artifacts.write_label_lines(mapping, folder.report("label_list"))
        artifacts.write_label_mapping(mapping, folder.label_mapping)
        return mapping

    (imputed, dropped), (is_retained, strata), mapping = run_concurrently(
        spark, [clean_measures, balance_classes, index_classes]
    )
    split = F.when(is_retained, F.col("split")).alias("split")
    flows = strata.assign(encode_labels(imputed, mapping)).select(
        "flow_id", "label", "label_idx", split, "epoch_seconds", "measures"
    )
    result = _write_retained_flows(flows, dropped, folder)
    split_distribution = distributions.split_distribution(result.splits)
    write_report(
        split_distribution, folder.report("split_distribution"), ["class_rank"]
    )
    missing_classes = distributions.missing_classes(result.splits)
    write_report(missing_classes, folder.report("missing_classes"), ["split", "label"])
    return result


def write_ordered_splits(
    raw: DataFrame,
    output: str,
    order_by: Sequence[str] = ("timestamp_unix",),
    fractions: SplitFractions = SplitFractions(),
) -> DataFrame:
    """Split each class by quota in ``order_by`` order, and write the splits.

    Only labelled flows with a parseable timestamp are included. Returns them with
    ``timestamp_unix``, ``class_flows`` and ``split``.
    """
    spark = raw.sparkSession
    folder = PreparedFolder(output)
    labelled = cleaning.filter_labelled_flows(raw)
    timestamped = cleaning.add_epoch_seconds(labelled).where(
        F.col("timestamp_unix").isNotNull()
    )
    assigned = assign_ordered_splits(timestamped, order_by, fractions)
    missing_classes = distributions.missing_classes(
        write_splits(assigned.drop("class_flows"), folder.splits)
    )
    write_report(missing_classes, folder.report("missing_classes"), ["split", "label"])
    summary = {"unreadable_times": cleaning.count_unreadable_times(labelled)}
    log.info("%s", summary)
    write_record(spark, summary, folder.report("summary.json"))
    return assigned
