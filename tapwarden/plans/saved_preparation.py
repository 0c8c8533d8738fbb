"""Fit preprocessing parameters once, save them, and apply them unchanged to new captures."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapwarden.functions.arrays import literal_array, count_where
from tapwarden.functions.cells import parse_numbers
from tapwarden.operators import cleaning
from tapwarden.operators.distributions import count_flows
from tapwarden.operators.labels import MAX_CLASSES, ClassDictionary, index_labels
from tapwarden.operators.order_statistics import compute_order_statistics, quantile_rank
from tapwarden.schema import MEASURES
from tapwarden.session import materialize, run_concurrently, spread
from tapwarden.settings import PreparationSettings
from tapwarden.sources import files
from tapwarden.sources.captures import read_captures
from tapwarden.sources.reports import write_report
from tapwarden.sources.stages import write_stage
from tapwarden.sources.tables import collect_bounded

_RECORD_NAME = "preparation"


@dataclass(frozen=True)
class SavedPreparation:
    """Dropped measures, a fill value and cap per retained measure, and labels in index order."""

    dropped: list[str]
    fills: dict[str, float]
    caps: dict[str, float]
    labels: list[str]

    @classmethod
    def learn(
        cls, raw: DataFrame, clip_quantile: float = PreparationSettings.clip_quantile
    ) -> "SavedPreparation":
        """Fit on exact statistics of the labelled flows, after per-file median imputation."""
        labelled = cleaning.filter_labelled_flows(raw)
        ranks = {
            "lows": lambda _: F.lit(1),
            "highs": lambda count: count,
            "fills": quantile_rank(0.5),
            "caps": quantile_rank(clip_quantile),
        }

        def compute_stats() -> list[dict]:
            parsed = cleaning.parse_measures(spread(labelled)).select(
                "source_file", "measures"
            )
            imputed = cleaning.impute_medians(materialize(parsed))
            stats = compute_order_statistics(
                imputed, F.col("measures"), ranks
            ).rows.first()
            return [dict(zip(MEASURES, stats[name])) for name in ranks]

        def collect_labels() -> list[str]:
            mapping = collect_bounded(index_labels(labelled), MAX_CLASSES, "labels")
            return [row.label_name for row in sorted(mapping)]

        (mins, maxes, *quantiles), labels = run_concurrently(
            raw.sparkSession, [compute_stats, collect_labels]
        )
        retained = [name for name in MEASURES if mins.get(name) or maxes.get(name)]
        fill_values, caps = (
            {name: quantile[name] for name in retained} for quantile in quantiles
        )
        return cls(
            [name for name in MEASURES if name not in retained],
            fill_values,
            caps,
            labels,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SavedPreparation":
        """Load the latest preparation saved in ``folder``."""
        record = files.read_latest_version(spark, folder, _RECORD_NAME)
        if record is None:
            raise FileNotFoundError(f"{folder} holds no saved preparation")
        return cls(**json.loads(record))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Atomically save this preparation as the latest version in ``folder``."""
        files.write_next_version(
            spark, folder, _RECORD_NAME, json.dumps(vars(self), indent=2)
        )

    def apply(self, flows: DataFrame) -> DataFrame:
        """Impute, clip and encode each flow independently. Unseen labels share the next free index."""
        fill_values = literal_array(map(self.fills.get, MEASURES))
        imputed = F.zip_with(
            "measures",
            fill_values,
            lambda value, fill: F.when(fill.isNotNull(), F.coalesce(value, fill)),
        )
        imputed_count = count_where(
            "measures", lambda value, i: value.isNull() & fill_values[i].isNotNull()
        )
        known_idx = ClassDictionary(tuple(self.labels)).index_of(F.col("label"))
        label_idx = F.coalesce(known_idx, F.lit(len(self.labels)))
        columns = {
            "label_idx": label_idx,
            "filled_cells": imputed_count,
            "measures": imputed,
        }
        return cleaning.clip_measures(
            flows.withColumns(columns), list(map(self.caps.get, MEASURES))
        )


def prepare_with_saved(
    spark: SparkSession, preparation_path: str, landing: str, output: str
) -> DataFrame:
    """Apply a saved preparation to a landing folder without refitting, and return the flows.

    Also writes the prepared ``flows`` and an ``unseen_labels`` report under ``output``.
    """
    preparation = SavedPreparation.load(spark, preparation_path)
    labelled = cleaning.filter_labelled_flows(read_captures(spark, landing))
    flows = preparation.apply(
        labelled.withColumn("measures", parse_numbers(F.col("measures")))
    )
    unpacked = cleaning.unpack_measures(flows, MEASURES, preparation.dropped)
    stored = write_stage(
        unpacked.drop("filled_cells", "clipped_cells"), f"{output}/flows"
    )
    unseen_counts = count_flows(
        stored.where(F.col("label_idx") == len(preparation.labels)), "label"
    )
    write_report(unseen_counts, f"{output}/unseen_labels", ["label"])
    return flows
