"""Tests comparing the data preparation jobs with pandas reference implementations."""

import json
import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tapwarden.plans import staged_preparation
from tapwarden.plans.artifacts import read_label_lines
from tapwarden.queries import captures, cleaning, inputs
from tapwarden.queries.captures_sql import MERGED_CAPTURES_SQL
from tapwarden.queries.cleaning_sql import CLEAN_CELLS_SQL, EPOCH_SECONDS_SQL
from tapwarden.schema import MEASURES, SPLITS
from tapwarden.settings import ForestSettings, PreparationSettings
from tests.comparison import run_sql
from tests.helpers import read_csv_rows, to_sorted_pandas, latest_output_folder


@pytest.fixture(scope="module")
def flows(odd_dir) -> pd.DataFrame:
    """Return labelled flows with epoch seconds and one column per measure (NaN where missing)."""
    cleaned_pdf, timestamps_pdf = (
        run_sql(statement, odd_dir).to_pandas().set_index("flow_id").sort_index()
        for statement in (CLEAN_CELLS_SQL, EPOCH_SECONDS_SQL)
    )
    return cleaned_pdf[["source_file", "label"]].join(
        [timestamps_pdf["timestamp_unix"], expand_measures(cleaned_pdf)]
    )


def expand_measures(flows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame(np.stack(flows["measures"]), flows.index, MEASURES)


def filled(flows: pd.DataFrame, median_func) -> pd.DataFrame:
    """Impute missing measures with per-file medians (or 0), then set all-zero columns to NaN."""
    by_file = flows.groupby("source_file")[list(MEASURES)]
    measures = by_file.transform(
        lambda values: values.fillna(median_func(values))
    ).fillna(0)
    measures.loc[:, (measures == 0).all()] = np.nan
    return measures


def assert_written(result: pd.DataFrame, output_dir: Path) -> None:
    expected_pdf = result.dropna(subset="split")
    written_pdf = (
        pd.read_parquet(output_dir / "splits").set_index("flow_id").sort_index()
    )
    assert written_pdf["split"].to_dict() == expected_pdf["split"].to_dict()
    assert written_pdf.filter(MEASURES).equals(
        expand_measures(expected_pdf).dropna(axis=1)
    )


def test_training_splits_match_reference(spark, odd_dir, flows):
    result = to_sorted_pandas(cleaning.prepare_training_splits(spark, odd_dir))
    output_dir = latest_output_folder(spark, "prepared")

    measures = filled(flows, lambda values: values.quantile(0.5, interpolation="lower"))
    caps = np.sort(measures, axis=0)[math.ceil(0.995 * len(flows)) - 1]
    limits = np.where(caps > 0, caps, np.inf)
    np.testing.assert_array_equal(
        expand_measures(result), measures.to_numpy().clip(-limits, limits)
    )
    assert result["timestamp_unix"].equals(flows["timestamp_unix"])

    assert set(result[result["split"].isna()]["label"]) == {"Benign"}
    label_counts = result.dropna(subset="split")["label"].value_counts()
    labels_by_frequency = sorted(
        label_counts.index, key=lambda label: (-label_counts[label], label)
    )
    assert list(result["label_idx"]) == [
        labels_by_frequency.index(label) for label in flows["label"]
    ]

    assert_written(result, output_dir)
    assert [
        row["label_name"] for row in read_csv_rows(output_dir / "label_mapping")
    ] == labels_by_frequency
    assert [
        row["label"] for row in read_csv_rows(output_dir / "reports/class_distribution")
    ] == labels_by_frequency
    summary = json.loads((output_dir / "reports/summary.json").read_text())
    assert summary["dropped_measures"] == list(measures.columns[measures.isna().all()])
    assert summary["unreadable_times"] == flows["timestamp_unix"].isna().sum()


def test_outliers_in_larger_captures_are_clipped_near_target_quantile(spark, data_dir):
    result = expand_measures(
        to_sorted_pandas(cleaning.prepare_training_splits(spark, data_dir))
    )
    durations = result["flow_duration"]
    assert (durations == durations.max()).mean() == pytest.approx(0.005, abs=0.0016)
    assert durations.min() >= -durations.max()


def test_stratified_splits_match_reference(spark, odd_dir, flows):
    result = to_sorted_pandas(cleaning.prepare_stratified_splits(spark, odd_dir))
    output_dir = latest_output_folder(spark, "prepared")

    measures = filled(flows, lambda values: values.dropna().median())
    np.testing.assert_allclose(expand_measures(result), measures)
    np.testing.assert_array_equal(result["epoch_seconds"], flows["timestamp_unix"])
    labels = sorted(set(flows["label"]))
    assert list(result["label_idx"]) == [
        labels.index(label) for label in flows["label"]
    ]

    is_benign = flows["label"] == "Benign"
    has_timestamp = flows["timestamp_unix"].notna()
    has_split = result["split"].notna()
    assert (
        not has_split[~has_timestamp].any()
        and has_split[has_timestamp & ~is_benign].all()
    )
    assert has_split[is_benign].sum() <= math.ceil(len(flows) / 5)
    missing_classes = set()
    for label, splits in result[has_split].groupby("label")["split"]:
        assert (splits == "train").sum() == round(0.7 * len(splits))
        assert (splits == "val").sum() == round(0.15 * len(splits))
        missing_classes |= {(split, label) for split in set(SPLITS) - set(splits)}

    assert_written(result, output_dir)
    report_rows = read_csv_rows(output_dir / "reports/missing_classes")
    assert {(row["split"], row["label"]) for row in report_rows} == missing_classes
    label_mapping_df = read_label_lines(spark, str(output_dir / "reports/label_list"))
    assert dict(label_mapping_df.collect()) == dict(enumerate(labels))
    (dropped_measures_file,) = (output_dir / "reports/dropped_measures").glob("*.txt")
    assert dropped_measures_file.read_text().split() == list(
        measures.columns[measures.isna().all()]
    )


def test_capture_folder_counts_reconcile_across_stages(spark, odd_dir):
    stages = to_sorted_pandas(captures.prepare_capture_folder(spark, odd_dir), "stage")
    output_dir = latest_output_folder(spark, "prepared")
    row_counts = stages["row_count"]
    merged_pdf = run_sql(MERGED_CAPTURES_SQL, odd_dir).to_pandas()

    assert (
        row_counts["merged"]
        == row_counts["clean"]
        == row_counts["clipped"]
        == len(merged_pdf)
    )
    assert (
        (merged_pdf["label"] != "Benign").sum()
        < row_counts["balanced"]
        < len(merged_pdf)
    )
    assert (
        row_counts["balanced"]
        == row_counts["encoded"]
        == row_counts["timed"]
        == row_counts[list(SPLITS)].sum()
    )
    has_nonzero = (expand_measures(merged_pdf).fillna(0) != 0).any()
    assert set(stages["measure_count"].drop("merged")) == {has_nonzero.sum()}
    ranked_features = {
        row["feature"] for row in read_csv_rows(output_dir / "feature_ranking")
    }
    assert ranked_features == {*has_nonzero.index[has_nonzero], "timestamp_unix"}
    summary = json.loads((output_dir / "reports/summary.json").read_text())
    assert (
        0
        < summary["flows_lacking_a_feature"]
        == row_counts["train"] - summary["ranked_flows"]
    )


def test_interrupted_preparation_resumes_after_last_completed_stage(
    spark, odd_dir, folder, monkeypatch
):
    landing = inputs.create_landing_folder(spark, odd_dir)

    def prepare(seed: int = 1):
        settings = PreparationSettings(seed=seed)
        forest_settings = ForestSettings(trees=2)
        return staged_preparation.prepare_capture_folder(
            spark, landing, folder, settings, forest_settings
        )

    def raise_interrupted(*_args, **_kwargs):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(staged_preparation, "write_label_mapping", raise_interrupted)
        prepare()
    assert prepare().rebuilt == ["encoded", "timed", "splits", "feature_ranking"]
    assert prepare().rebuilt == []

    monkeypatch.setattr(staged_preparation, "ingest_captures", raise_interrupted)
    with pytest.raises(InterruptedError):
        prepare(seed=2)
