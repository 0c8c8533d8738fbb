"""End-to-end tests that run the pipeline jobs through the CLI."""

import math

import pytest

from tapwarden.cli import main
from tapwarden.plans.detection import DetectorFolder
from tapwarden.queries import inputs
from tapwarden.sources.stages import read_splits
from tests.helpers import to_sorted_pandas


def test_cli_pipeline_runs_end_to_end(spark, data_dir, folder, capsys):
    raw_dir, prepared_dir, run_dir, topic_dir, stores_dir = (
        f"{folder}/{name}" for name in "abcde"
    )
    main(["land", inputs.create_landing_folder(spark, data_dir), raw_dir])
    main(["split", raw_dir, prepared_dir, "--stratified", "--benign-flows", "100"])
    main(["rank", prepared_dir])
    main(["train", prepared_dir, run_dir, "--model", "cnn", "--epochs", "1"])
    main(["resume", prepared_dir, run_dir, "--network", "cnn", "--last-epoch", "2"])
    main(["publish", prepared_dir, topic_dir])
    main(
        [
            "detect",
            f"{run_dir}/model",
            topic_dir,
            stores_dir,
            "--model",
            "cnn",
            "--catch-up",
        ]
    )
    capsys.readouterr()
    main(["verify", stores_dir])
    assert "accuracy_pct" in capsys.readouterr().out

    test_flows = to_sorted_pandas(
        read_splits(spark, f"{prepared_dir}/splits").where("split = 'test'")
    )
    predictions = to_sorted_pandas(
        DetectorFolder(spark, stores_dir).predictions(), "message_id"
    )
    assert predictions["true_label"].to_dict() == test_flows["label"].to_dict()


@pytest.mark.parametrize(
    "table, shown", [("rejected", "malformed"), ("traffic", "2025-05-07")]
)
def test_cli_monitor_prints_table_after_catch_up(
    spark, odd_dir, folder, capsys, table, shown
):
    main(
        [
            "monitor",
            table,
            odd_dir,
            inputs.message_topic(odd_dir).path,
            folder,
            "--catch-up",
        ]
    )
    assert shown in capsys.readouterr().out


def test_cli_runs_query_by_name(spark, data_dir, capsys):
    main(["query", "splits.split_sizes", data_dir])
    assert "total_flows" in capsys.readouterr().out


def test_cli_rejects_unknown_command():
    with pytest.raises(SystemExit):
        main(["retrain"])
