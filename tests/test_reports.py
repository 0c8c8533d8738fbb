"""Tests for the reports, artifacts and logs written by queries and CLI commands."""

import json
import logging
from pathlib import Path

import pandas as pd
import pytest

from tapwarden.cli import main
from tapwarden.models.scaling import Scaling
from tapwarden.plans.saved_preparation import SavedPreparation
from tapwarden.queries import (
    captures,
    cleaning,
    evaluation,
    features,
    profiling,
    sampling,
    splits,
)
from tapwarden.schema import MEASURES
from tests.helpers import read_csv_rows, to_sorted_pandas, read_pandas_table


@pytest.mark.parametrize(
    "query, columns",
    [
        (profiling.class_distribution, ["label", "flows", "class_rank"]),
        (splits.split_distribution, ["label", "class_rank"]),
        (evaluation.per_class_metrics, ["model_name", "label_idx", "tp"]),
        (
            evaluation.choose_alert_thresholds,
            ["model_name", "budget_per_mille", "threshold"],
        ),
        (features.index_labels_by_frequency, ["label_idx", "label_name"]),
    ],
)
def test_rerun_overwrites_report_in_output_dir(
    spark, odd_dir, data_dir, folder, caplog, query, columns
):
    caplog.set_level(logging.INFO, "tapwarden")
    query(spark, odd_dir, folder)
    result = query(spark, data_dir, folder).toPandas()
    if "label_name" in columns:
        result = result.rename(columns={"label": "label_name"}).dropna()
    report = pd.DataFrame(read_csv_rows(folder))[columns].astype(result[columns].dtypes)
    assert sorted(report.itertuples(False)) == sorted(
        set(result[columns].itertuples(False))
    )
    assert folder in caplog.text


def test_build_network_inputs_saves_scaling(spark, training_dir, folder):
    features.build_network_inputs(spark, training_dir, folder)
    scaling = Scaling.load(spark, folder)
    flows = read_pandas_table(training_dir, "flow_splits")
    means = flows.query("split == 'train'")[list(scaling.features)].mean()
    assert scaling.centers == pytest.approx(tuple(means))


def test_reports_invalid_timestamps_and_missing_classes(spark, odd_dir, folder, caplog):
    caplog.set_level(logging.INFO, "tapwarden")
    invalid_count = (
        to_sorted_pandas(cleaning.add_epoch_seconds(spark, odd_dir))["timestamp_unix"]
        .isna()
        .sum()
    )
    assert (
        invalid_count
        and f"{invalid_count} flows have an unreadable time" in caplog.text
    )

    assignments = to_sorted_pandas(sampling.split_by_time(spark, odd_dir, folder))
    summary = json.loads(Path(folder, "reports/summary.json").read_text())
    assert summary == {"unreadable_times": invalid_count}
    output_flows = pd.read_parquet(f"{folder}/splits").set_index("flow_id")
    assert dict(output_flows["split"]) == dict(assignments["split"]) and set(
        MEASURES
    ) < set(output_flows.columns)
    missing_count = 3 * assignments["label"].nunique() - len(
        assignments.groupby(["label", "split"])
    )
    assert len(read_csv_rows(f"{folder}/reports/missing_classes")) == missing_count


def test_saved_preparation_writes_retained_measures_and_unseen_labels(
    spark, odd_dir, folder
):
    flows = captures.apply_saved_preparation(spark, odd_dir, folder).toPandas()
    preparation = SavedPreparation.load(spark, folder)
    output_flows = pd.read_parquet(f"{folder}/flows")
    assert preparation.dropped and [
        name for name in output_flows if name in MEASURES
    ] == list(preparation.fills)
    unseen_counts = (
        flows["label"][~flows["label"].isin(preparation.labels)]
        .value_counts()
        .to_dict()
    )
    report_rows = read_csv_rows(f"{folder}/unseen_labels")
    assert {row["label"]: int(row["flows"]) for row in report_rows} == unseen_counts


def test_cli_prints_or_saves_all_rows(spark, tmp_path, folder, data_dir, capsys):
    (tmp_path / "landing").mkdir()
    for day in range(120):
        (tmp_path / "landing" / f"{day}.csv").write_text("Label\n")
    main(["ingest", str(tmp_path / "landing"), f"{folder}/by_file"])
    assert len(capsys.readouterr().out.splitlines()) == 1 + 120

    output_args = ["--files", f"{folder}/splits", "--save", f"{folder}/rows"]
    main(["query", "sampling.random_split", data_dir, *output_args])
    assert (
        len(pd.read_parquet(f"{folder}/rows"))
        == len(pd.read_parquet(f"{folder}/splits"))
        > 100
    )
