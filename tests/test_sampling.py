"""Verify that random sampling meets target counts, is unbiased and is independent of input order."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tapwarden.operators import sampling as operators
from tapwarden.queries import sampling
from tapwarden.settings import RowBudget, SplitFractions
from tapwarden.sources.tables import local_table, read_table, table_path
from tests.helpers import (
    read_csv_rows,
    to_sorted_pandas,
    latest_output_folder,
    collect_sorted_rows,
    read_pandas_table,
)

SPLIT_FRACTIONS = {"train": 0.7, "val": 0.15, "test": 0.15}


@pytest.fixture(params=["data_dir", "odd_dir"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def labelled(tables) -> pd.DataFrame:
    flows = read_pandas_table(tables, "raw_flows").dropna(subset="label")
    flows["label"] = flows["label"].str.strip(" ")
    return flows[flows["label"] != "Label"]


@pytest.fixture
def train(tables) -> pd.DataFrame:
    return read_pandas_table(tables, "flow_splits").query("split == 'train'")


def read_output_flows(path) -> pd.DataFrame:
    return pd.read_parquet(path).set_index("flow_id").sort_index()


def get_class_sizes(flows: pd.DataFrame, column: str) -> pd.Series:
    return flows.groupby(column)[column].transform("size")


def assert_unbiased(is_sampled: pd.Series, fraction: float) -> None:
    """Assert that the sampling rate is close to `fraction`, overall and in each half by flow ID."""
    midpoint = len(is_sampled) // 2
    for subset in (is_sampled, is_sampled.iloc[:midpoint], is_sampled.iloc[midpoint:]):
        assert abs(subset.sum() - fraction * len(subset)) <= 2 * math.sqrt(len(subset))


def test_random_split_writes_each_flow_to_one_partition(spark, tables, labelled):
    result = to_sorted_pandas(sampling.random_split(spark, tables))
    assert result["label"].to_dict() == labelled["label"].to_dict()
    for split, fraction in SPLIT_FRACTIONS.items():
        assert_unbiased(result["split"] == split, fraction)
        actual = read_output_flows(
            latest_output_folder(spark, "splits") / f"split={split}"
        )
        expected = labelled[result["split"] == split]
        pd.testing.assert_frame_equal(actual, expected, check_index_type=False)


def test_stratified_split_meets_per_class_quotas(spark, tables, labelled):
    result = to_sorted_pandas(sampling.stratified_split(spark, tables))
    assert (
        result["class_flows"].to_dict() == get_class_sizes(labelled, "label").to_dict()
    )
    for _, splits in result.groupby("label")["split"]:
        assert (splits == "train").sum() == round(0.7 * len(splits))
        assert (splits == "val").sum() == round(0.15 * len(splits))
        assert_unbiased(splits == "train", 0.7)
    assert (
        read_output_flows(latest_output_folder(spark, "splits"))["split"].to_dict()
        == result["split"].to_dict()
    )


def test_split_quotas_round_half_to_even(spark):
    expected = {
        1: (1, 0, 0),
        2: (1, 0, 1),
        10: (7, 2, 1),
        15: (10, 2, 3),
        45: (31, 7, 7),
    }
    class_sizes = local_table(spark, [(size,) for size in expected], "flows bigint")
    quotas = class_sizes.withColumns(
        operators.compute_split_quotas(F.col("flows"))
    ).collect()
    assert {row.flows: row[1:] for row in quotas} == expected


@pytest.mark.parametrize(
    "shares", [(0.7, 0.2, 0.2), (0.5, 0.1, 0.1), (1.2, -0.1, -0.1)]
)
def test_fractions_must_sum_to_one(shares):
    with pytest.raises(ValueError, match="sum to 1"):
        SplitFractions(*shares)


def test_downsampling_drops_only_benign_flows(spark, tables, labelled):
    result = to_sorted_pandas(sampling.downsample_benign(spark, tables))
    is_benign = labelled["label"] == "Benign"
    fraction = math.ceil(len(labelled) / 5) / is_benign.sum()
    assert (
        result["keep_probability"].to_dict()
        == is_benign.map({True: fraction, False: 1}).to_dict()
    )
    assert result["kept"][~is_benign].all()
    assert_unbiased(result["kept"][is_benign], fraction)
    assert list(
        read_output_flows(latest_output_folder(spark, "balanced")).index
    ) == list(result.query("kept").index)


def test_capping_keeps_exact_target_count(spark, tables, labelled):
    result = to_sorted_pandas(sampling.cap_benign(spark, tables))
    expected = labelled["label"].value_counts().to_dict() | {
        "Benign": math.ceil(len(labelled) / 5)
    }
    assert result.groupby("label")["kept"].sum().to_dict() == expected
    assert result["class_kept"].to_dict() == labelled["label"].map(expected).to_dict()
    benign_flows = result.query("label == 'Benign'")
    assert_unbiased(benign_flows["kept"], expected["Benign"] / len(benign_flows))

    output_dir = latest_output_folder(spark, "balanced")
    assert list(read_output_flows(output_dir / "flows").index) == list(
        result.query("kept").index
    )
    report = read_csv_rows(output_dir / "class_distribution")
    assert {row["label"]: int(row["flows"]) for row in report} == expected


@pytest.mark.parametrize("limit, kept", [(0, 2), (1, 3), (3, 5), (100, 5)])
def test_capping_handles_boundary_limits(spark, limit, kept):
    labels = ["Benign", "Bot", "Benign", None, "Benign"]
    flows = local_table(spark, list(enumerate(labels)), "flow_id bigint, label string")
    downsampler = operators.Thinning.fit(flows, RowBudget(limit))
    assert flows.where(downsampler.kept_exactly(flows)).count() == kept


def test_sample_per_class_applies_same_limit_to_each_class(spark, tables, train):
    result = to_sorted_pandas(sampling.sample_per_class(spark, tables))
    expected = get_class_sizes(train, "label_idx").clip(
        upper=math.ceil(len(train) / 25)
    )
    assert result["class_sampled"].to_dict() == expected.to_dict()
    for _, flows in result.groupby("label_idx"):
        assert flows["sampled"].sum() == flows["class_sampled"].iloc[0]
        assert_unbiased(flows["sampled"], flows["sampled"].mean())
    sample = read_output_flows(latest_output_folder(spark, "class-sample"))
    assert sample[train.columns].equals(train[result["sampled"]])


@pytest.mark.parametrize("tables", ["data_dir", "training_dir"], indirect=True)
def test_additive_oversampling_adds_fixed_row_count_to_minority_classes(
    spark, tables, train
):
    result = to_sorted_pandas(sampling.oversample_additive(spark, tables))
    class_sizes = get_class_sizes(train, "label_idx")
    min_size = math.ceil(len(train) / 100)
    assert (class_sizes < min_size).any() and (result["copies"] >= 1).all()
    assert (
        result["expected_extra"].to_dict()
        == ((class_sizes < min_size) * min_size / class_sizes).to_dict()
    )
    oversampled_sizes = result.groupby("label_idx")["copies"].transform("sum")
    assert (
        oversampled_sizes.to_dict()
        == (class_sizes + (class_sizes < min_size) * min_size).to_dict()
    )
    copy_counts = read_output_flows(
        latest_output_folder(spark, "enlarged")
    ).index.value_counts()
    assert copy_counts.to_dict() == result["copies"].to_dict()


@pytest.mark.parametrize("tables", ["data_dir", "training_dir"], indirect=True)
def test_oversamples_minority_classes_to_min_size(spark, tables, train):
    result = to_sorted_pandas(sampling.oversample_to_floor(spark, tables))
    expected = (
        get_class_sizes(train, "label_idx")
        .clip(lower=math.ceil(len(train) / 100))
        .to_dict()
    )
    assert (result["copies"] >= 1).all()
    assert result["class_rows"].to_dict() == expected
    assert result.groupby("label_idx")["copies"].transform("sum").to_dict() == expected
    oversampled_flows = read_output_flows(latest_output_folder(spark, "enlarged"))
    assert oversampled_flows[train.columns].equals(
        train.loc[train.index.repeat(result["copies"])]
    )


def test_oversampling_is_uniform_across_flows(spark):
    flows = spark.range(4).select(
        F.col("id").alias("flow_id"), F.lit(0).alias("label_idx")
    )
    copy_counts = [
        row.copies for row in operators.copies_up_to_floor(flows, 4000).collect()
    ]
    assert copy_counts == pytest.approx([1000] * 4, abs=100)


def test_shuffle_produces_random_permutation(spark, tables, train):
    result = to_sorted_pandas(sampling.shuffle_train_rows(spark, tables))
    assert result["label_idx"].to_dict() == train["label_idx"].to_dict()
    assert sorted(result["shuffle_no"]) == list(range(1, len(train) + 1))
    assert (
        abs(result["shuffle_no"].corr(result.index.to_series().rank()))
        < 4 / len(train) ** 0.5
    )


@pytest.fixture(scope="module")
def reordered_dir(spark, data_dir, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("reordered"))
    for name in ("raw_flows", "flow_splits"):
        df = read_table(spark, data_dir, name).repartition(5)
        df.sortWithinPartitions(F.desc("flow_id")).write.parquet(
            table_path(output_dir, name)
        )
    return output_dir


@pytest.mark.parametrize(
    "query",
    [
        sampling.random_split,
        sampling.stratified_split,
        sampling.downsample_benign,
        sampling.cap_benign,
        sampling.sample_per_class,
        sampling.oversample_additive,
        sampling.oversample_to_floor,
        sampling.shuffle_train_rows,
    ],
)
def test_sampling_is_independent_of_input_order_and_partitioning(
    spark, data_dir, reordered_dir, query
):
    assert collect_sorted_rows(query(spark, reordered_dir)) == collect_sorted_rows(
        query(spark, data_dir)
    )
