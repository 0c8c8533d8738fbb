"""Measure feature drift on the stream relative to the training distribution."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapwarden.functions.arrays import literal_array, count_where, columns_to_array
from tapwarden.operators.order_statistics import compute_order_statistics, quantile_rank
from tapwarden.sources.reports import read_record, write_record
from tapwarden.streaming.messages import decode_messages, is_scorable
from tapwarden.streaming.sinks import TotalsTable

MAX_BINS = 10


@dataclass(frozen=True)
class Baseline:
    """Per-feature histograms of the train split, with the distinct deciles as bin edges."""

    features: list[str]
    cuts: list[list[float]]
    counts: list[list[int]]

    @classmethod
    def fit(cls, train: DataFrame, features: Sequence[str]) -> "Baseline":
        """Bin each feature at its exact deciles. Empty input yields one bin per feature."""
        flows = train.select(columns_to_array(features).alias("features"))
        feature_indices = range(len(features))
        ranks = {f"decile_{i}": quantile_rank(i / MAX_BINS) for i in range(1, MAX_BINS)}
        stats = compute_order_statistics(flows, F.col("features"), ranks).rows.first()
        deciles = [stats[name] for name in ranks if stats[name]]
        bin_edges = [
            sorted({decile[i] for decile in deciles} - {None}) for i in feature_indices
        ]
        count_rows = (
            _bin_features(flows, bin_edges).groupBy("slot", "bin").count().collect()
        )
        bin_counts = {(i, bin_idx): count for i, bin_idx, count in count_rows}
        counts = [
            [bin_counts.get((i, j), 0) for j in range(len(bin_edges[i]) + 1)]
            for i in feature_indices
        ]
        return cls(list(features), bin_edges, counts)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Baseline":
        """Read the baseline from a monitor's folder."""
        return cls(**read_record(spark, f"{folder}/baseline.json"))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the baseline to a monitor's folder."""
        write_record(spark, vars(self), f"{folder}/baseline.json")


def drift_table(
    messages: DataFrame, folder: str, duration: str = "5 minutes"
) -> TotalsTable:
    """Track population stability index (PSI) per feature and window against the saved baseline."""
    baseline = Baseline.load(messages.sparkSession, folder)
    scorable = decode_messages(messages, baseline.features).where(is_scorable())
    bin_counts = F.array(*(F.count_if(F.col("bin") == i) for i in range(MAX_BINS)))
    histograms = (
        _bin_features(scorable.select("sent_at", "features"), baseline.cuts)
        .groupBy(F.window("sent_at", duration), "slot")
        .agg(F.count("*").alias("messages"), bin_counts.alias("by_bin"))
    )

    def compute_psi_term(expected: Column, bin_idx: Column) -> Column:
        observed = _smoothed_proportion(
            F.col("by_bin")[bin_idx], F.col("messages"), F.size(expected_proportions)
        )
        return (observed - expected) * F.log(observed / expected)

    proportions = (
        [_smoothed_proportion(n, sum(counts), len(counts)) for n in counts]
        for counts in baseline.counts
    )
    expected_proportions = literal_array(proportions, "array<double>")[F.col("slot")]
    psi = F.aggregate(
        F.transform(expected_proportions, compute_psi_term),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    drift = histograms.select(
        F.col("window.start").alias("window_start"),
        literal_array(baseline.features, "string")[F.col("slot")].alias("feature"),
        "messages",
        F.size(expected_proportions).alias("bins"),
        psi.alias("stability_index"),
    )
    return TotalsTable(drift, ["window_start", "feature"], folder)


def _bin_features(flows: DataFrame, bin_edges: list[list[float]]) -> DataFrame:
    """Explode ``features`` by index (``slot``) and bin each value by counting edges below it."""
    exploded = flows.select("*", F.posexplode("features").alias("slot", "value"))
    feature_edges = literal_array(bin_edges, "array<double>")[F.col("slot")]
    bin_idx = count_where(feature_edges, lambda edge: edge < F.col("value"))
    return exploded.dropna(subset="value").withColumn("bin", bin_idx)


def _smoothed_proportion(count, total, num_bins):
    """Return a bin's proportion with a 0.5 pseudocount, which keeps PSI finite for empty bins."""
    return (count + 0.5) / (total + 0.5 * num_bins)
