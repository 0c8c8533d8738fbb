"""Select model features from an importance ranking and assemble a feature array per flow."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapwarden.functions.arrays import columns_to_array, quoted
from tapwarden.schema import LEAKY_FEATURES

log = logging.getLogger(__name__)

TOP_FEATURE_COUNT = 30


def get_top_features(
    ranking: DataFrame, available_columns: Sequence[str], top_n: int = TOP_FEATURE_COUNT
) -> DataFrame:
    """Return the ``top_n`` features by importance, with ``feature_rank``, ``status`` and ``slot``.

    The status is ``leaky``, ``absent`` (not in ``available_columns``) or ``used``. Only used
    features get a slot in the model input; skipped features are not replaced by lower-ranked ones.
    """
    sort_keys = [F.desc("importance"), F.col("feature")]
    rank_window = Window.orderBy(*sort_keys)
    feature = F.col("feature")
    is_used = F.col("status") == "used"
    status = (
        F.when(feature.isin(*LEAKY_FEATURES), "leaky")
        .when(feature.isin(*available_columns), "used")
        .otherwise("absent")
    )
    return (
        ranking.select("feature", "importance")
        .orderBy(*sort_keys)
        .limit(top_n)
        .withColumns(
            {"feature_rank": F.row_number().over(rank_window), "status": status}
        )
        .withColumn(
            "slot",
            F.when(is_used, F.count_if(is_used).over(rank_window) - 1).cast("int"),
        )
    )


@dataclass(frozen=True)
class FeatureSelection:
    """A model's selected features in rank order, and the top-ranked features that were skipped."""

    used: tuple[str, ...]
    skipped: tuple[str, ...] = ()


def select_features(
    ranking: DataFrame, available_columns: Sequence[str], top_n: int = TOP_FEATURE_COUNT
) -> FeatureSelection:
    """Select model features using ``get_top_features`` and log any that are skipped."""
    rows = (
        get_top_features(ranking, available_columns, top_n)
        .orderBy("feature_rank")
        .collect()
    )
    skipped = {row.feature: row.status for row in rows if row.status != "used"}
    if skipped:
        log.info("skipped ranked features: %s", skipped)
    used = tuple(row.feature for row in rows if row.status == "used")
    return FeatureSelection(used, tuple(skipped))


def with_features(flows: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Select each flow's ID, split and label index, with ``feature_cols`` as a ``features`` array."""
    return flows.select(
        "flow_id",
        "split",
        "label_idx",
        columns_to_array(feature_cols).alias("features"),
    )


def assemble_features(flows: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Drop flows with any null or NaN feature, then apply ``with_features``."""
    return with_features(
        flows.dropna(subset=[quoted(name) for name in feature_cols]), feature_cols
    )
