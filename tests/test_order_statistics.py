"""Tests that quantiles and row numbers match a full sort, regardless of skew or partitioning."""

import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tapwarden.operators import histograms, numbering, order_statistics
from tapwarden.operators.order_statistics import quantile_rank
from tapwarden.queries import profiling
from tapwarden.queries.inputs_sql import CELLS_CTE
from tapwarden.sources.tables import local_table, read_table
from tests.comparison import run_sql
from tests.helpers import collect_sorted_rows

QUANTILES = {"lowest": 0.0, "median": 0.5, "cap": 0.995, "highest": 1.0}
RANKS = {name: quantile_rank(quantile) for name, quantile in QUANTILES.items()}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return rows skewed to one group, with heavy-tailed, tied, clustered, extreme and all-null slots."""
    rng = np.random.default_rng(1)

    def generate_values() -> list:
        heavy_tailed = float(rng.standard_cauchy()) if rng.random() < 0.9 else None
        extreme = float(rng.choice([-1.7e308, -0.0, 0.0, 5e-324, 1.7e308]))
        return [heavy_tailed, float(rng.integers(3)), 1e9 + rng.random(), extreme, None]

    return [
        (group, generate_values())
        for group in ["hot"] * 2000 + ["small"] * 4 + ["single"]
    ]


@pytest.fixture
def many_passes(monkeypatch):
    """Shrink the histograms so the test data needs as many passes and merges as billions of rows."""
    monkeypatch.setattr(order_statistics, "COARSE_BUCKETS", 8)
    monkeypatch.setattr(order_statistics, "FINE_BUCKETS", 64)
    monkeypatch.setattr(order_statistics, "MERGE_FAN_IN", 2)
    monkeypatch.setattr(histograms, "CHUNK_BYTES", 1)


def statistics(spark, rows, tasks: int, rank_error: float = 0.0):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 143)
    df = local_table(session, rows, "group string, values array<double>").coalesce(
        tasks
    )
    return order_statistics.compute_order_statistics(
        df, F.col("values"), RANKS, ["group"], rank_error
    )


def get_sorted_values(rows, group: str, slot: int) -> list[float]:
    return sorted(
        row[slot] for key, row in rows if key == group and row[slot] is not None
    )


def is_near_quantile(
    value: float, values: list[float], quantile: float, rank_error: float
) -> bool:
    ranks = np.flatnonzero(np.sort(values) == value) + 1
    return bool(
        (abs(ranks - quantile * len(values)) <= rank_error * len(values) + 1).any()
    )


def test_exact_quantiles_match_full_sort(spark, rows, many_passes):
    results = statistics(spark, rows, tasks=4).rows.collect()
    assert len(results) == 3
    for result in results:
        for slot in range(5):
            values = get_sorted_values(rows, result.group, slot)
            assert result.value_count[slot] == len(values)
            for name, quantile in QUANTILES.items():
                rank = max(1, math.ceil(round(quantile * len(values), 9)))
                assert result[name][slot] == (values[rank - 1] if values else None)


def test_approx_quantiles_are_within_rank_error_and_independent_of_partitioning(
    spark, rows, many_passes
):
    estimates_df = statistics(spark, rows, tasks=4, rank_error=0.02).rows
    hot_key_row = estimates_df.where("group = 'hot'").first()
    for slot in range(4):
        for name, quantile in QUANTILES.items():
            values = get_sorted_values(rows, "hot", slot)
            assert is_near_quantile(hot_key_row[name][slot], values, quantile, 0.02)
    assert collect_sorted_rows(estimates_df) == collect_sorted_rows(
        statistics(spark, rows[::-1], 1, 0.02).rows
    )


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_approx_file_medians_are_within_rank_error(spark, request, tables):
    folder = request.getfixturevalue(tables)
    by_file_sql = f"WITH {CELLS_CTE} SELECT source_file, measure_name, list(value) FROM cells GROUP BY ALL"
    expected = run_sql(by_file_sql, folder).to_pydict().values()
    values_by_key = {(file, name): values for file, name, values in zip(*expected)}
    results = profiling.approx_file_medians(spark, folder).collect()
    assert sorted(row[:2] for row in results) == sorted(values_by_key)
    for row in results:
        values = [value for value in values_by_key[row[:2]] if value is not None]
        assert (row.value_count, row.missing_count) == (
            len(values),
            values_by_key[row[:2]].count(None),
        )
        assert is_near_quantile(row.median_value, values or [0], 0.5, 0.001)


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_approx_clip_caps_and_outlier_counts(spark, request, tables):
    folder = request.getfixturevalue(tables)
    by_measure_sql = (
        f"WITH {CELLS_CTE} SELECT measure_name, list(value) FROM cells GROUP BY ALL"
    )
    values_by_measure = dict(zip(*run_sql(by_measure_sql, folder).to_pydict().values()))
    results = profiling.approx_clip_caps(spark, folder).collect()
    assert sorted(row.measure_name for row in results) == sorted(values_by_measure)
    for row in results:
        values = [
            value for value in values_by_measure[row.measure_name] if value is not None
        ]
        assert row.value_count == len(values)
        assert (
            is_near_quantile(row.cap, values, 0.995, 0.001)
            if values
            else row.cap is None
        )
        assert row.is_clipped == (bool(values) and row.cap > 0)
        assert row.values_above == sum(
            row.is_clipped and value > row.cap for value in values
        )
        assert row.values_below == sum(
            row.is_clipped and value < -row.cap for value in values
        )


@pytest.mark.parametrize("count", [0, 1, 500])
def test_groups_are_numbered_consecutively_across_partitions(spark, monkeypatch, count):
    monkeypatch.setattr(numbering, "MAX_ROWS_IN_ONE_TASK", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbered_df = numbering.number_groups(
        session.range(count), [F.desc("id")], "number", start=0
    )
    assert dict(numbered_df.collect()) == {key: count - 1 - key for key in range(count)}


def test_count_values_uses_bounded_memory_for_many_rows_and_groups():
    rng = np.random.default_rng(2)
    width = 40
    num_groups = 30
    batch_size = 3_000
    element_types = {"lows": pa.float64(), "highs": pa.float64(), "ends": pa.int64()}
    schema = pa.schema(
        dict.fromkeys(["group", "position", "shift", "nulls"], pa.int64())
        | {name: pa.list_(dtype) for name, dtype in element_types.items()}
    )

    def generate_batches():
        for group in sorted(2 * list(range(num_groups))):
            flat_values = rng.random(batch_size * width)
            values = pa.ListArray.from_arrays(
                range(0, len(flat_values) + 1, width), flat_values
            )
            yield pa.record_batch({"group": [group] * batch_size, "values": values})

    tracemalloc.start()
    try:
        histogram_batches = histograms.count_values(
            schema, order_statistics.COARSE_BUCKETS, generate_batches()
        )
        counts = [
            ends[-1].as_py() for batch in histogram_batches for ends in batch["ends"]
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert counts == [2 * batch_size] * (num_groups * width)
    assert peak_bytes < 40 * 2**20


def test_histogram_sized_rows_are_read_in_small_arrow_batches(spark, folder):
    large_rows_df = spark.range(0, 300, 1, 1).selectExpr(
        "sequence(id, id + 12000) AS ends"
    )
    large_rows_df.write.parquet(f"{folder}/large.parquet")

    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    sizes_df = read_table(spark.newSession(), folder, "large").mapInArrow(
        get_batch_sizes, "size bigint"
    )
    assert max(size for (size,) in sizes_df.collect()) < 5 * 2**20


def test_fine_histograms_for_exact_medians_are_emitted_in_small_batches():
    num_groups = 20
    num_buckets = order_statistics.FINE_BUCKETS
    schema = pa.schema(
        dict.fromkeys(["group", "position", "shift", "nulls"], pa.int64())
        | dict.fromkeys(["lows", "highs", "ends"], pa.list_(pa.int64()))
    )
    values = pa.ListArray.from_arrays(range(num_buckets + 1), np.arange(num_buckets))
    input_batches = (
        pa.record_batch({"group": [group] * num_buckets, "values": values})
        for group in range(num_groups)
    )
    histogram_batches = list(
        histograms.count_values(schema, num_buckets, input_batches)
    )
    for batches in (
        histogram_batches,
        list(histograms.merge_neighbours(schema, num_buckets, histogram_batches)),
    ):
        assert [len(lows) for batch in batches for lows in batch["lows"]] == [
            num_buckets
        ] * num_groups
        assert max(batch.nbytes for batch in batches) < 6 * 2**20


def measure_peak_merge_memory(num_groups: int, num_buckets: int) -> int:
    """Return peak Arrow bytes while merging groups that alternate between many partial histograms and one."""
    schema = pa.schema(
        dict.fromkeys(["group", "position", "shift", "nulls"], pa.int64())
        | dict.fromkeys(["lows", "highs", "ends"], pa.list_(pa.int64()))
    )
    values = np.arange(num_buckets)
    baseline_bytes = pa.total_allocated_bytes()
    memory_samples = []
    num_partials = histograms.CHUNK_BYTES // (3 * values.nbytes)

    def generate_batches():
        for group in range(0, num_groups, 2):
            rows = [(group, 0, 0, 0, values, values, values + 1)] * num_partials
            rows.append((group + 1, 0, 0, 0, values[:1], values[:1], values[:1] + 1))
            yield pa.record_batch([list(column) for column in zip(*rows)], schema)
            memory_samples.append(pa.total_allocated_bytes() - baseline_bytes)

    merged_batches = histograms.merge_neighbours(
        schema, num_buckets, generate_batches()
    )
    counts = [ends[-1].as_py() for batch in merged_batches for ends in batch["ends"]]
    assert counts == [num_partials * num_buckets, 1] * (num_groups // 2)
    return max(memory_samples)


def test_small_group_does_not_retain_its_input_batch():
    assert measure_peak_merge_memory(60, order_statistics.COARSE_BUCKETS) < 20 * 2**20


def test_merge_memory_for_short_bracket_histograms_does_not_scale_with_group_count():
    assert measure_peak_merge_memory(60, 500) < 2 * measure_peak_merge_memory(6, 500)
