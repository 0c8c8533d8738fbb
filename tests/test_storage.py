"""Tests for storage round trips and overwrite semantics."""

from pathlib import Path

import pytest

from tapwarden import side_table
from tapwarden.operators.labels import ClassDictionary, encode_labels
from tapwarden.plans import artifacts
from tapwarden.session import CHECKPOINT_DIR_KEY, materialize, new_run_folder
from tapwarden.sources.stages import read_splits, write_splits
from tapwarden.sources.stores import ParquetStore
from tapwarden.sources.tables import local_table
from tests.helpers import collect_sorted_rows

EDGE_CASE_LABELS = [
    "",
    " padded ",
    "a,b",
    'say "x"',
    "two\nlines",
    "1: colon",
    "100%0A",
    "Ω\\",
]
DOCUMENT_SCHEMA = "document_id bigint, batch_id bigint, detection_time string"


@pytest.mark.parametrize(
    "write, read",
    [
        (artifacts.write_label_mapping, artifacts.read_label_mapping),
        (artifacts.write_label_lines, artifacts.read_label_lines),
    ],
)
def test_label_mapping_round_trips_edge_case_labels(spark, folder, write, read):
    entries = list(enumerate(EDGE_CASE_LABELS))
    write(local_table(spark, entries, "label_idx bigint, label_name string"), folder)
    assert collect_sorted_rows(read(spark, folder)) == entries


def test_class_dictionary_round_trip_preserves_priorities(spark, folder):
    classes = ClassDictionary(
        ("DDoS a", "Benign", "Dossier", "DOS-b")
    ).with_floods_by_name()
    assert (classes.benign, classes.high_priority) == (1, (0, 3))
    classes.save(spark, folder)
    assert ClassDictionary.load(spark, folder) == classes


def test_class_dictionary_rejects_non_contiguous_indices(spark):
    mapping = local_table(
        spark, [(0, "a"), (2, "b")], "label_idx bigint, label_name string"
    )
    with pytest.raises(ValueError, match="without gaps"):
        ClassDictionary.from_mapping(mapping)


def test_write_splits_overwrites_all_partitions(spark, folder):
    schema = "flow_id bigint, split string"
    write_splits(
        local_table(spark, [(1, "train"), (2, "val"), (3, "test")], schema), folder
    )
    write_splits(local_table(spark, [(4, "train")], schema), folder)
    assert collect_sorted_rows(read_splits(spark, folder)) == [(4, "train")]


def test_read_splits_reads_nested_files_once(spark, folder):
    for flow_id, path in enumerate(["train", "train/more", "test/day=1/deeper"]):
        spark.range(flow_id, flow_id + 1).write.parquet(f"{folder}/{path}")
    assert collect_sorted_rows(read_splits(spark, folder)) == [
        (0, "train"),
        (1, "train"),
        (2, "test"),
    ]


def test_upsert_replaces_batch_only_with_newer_write(spark, folder):
    store = ParquetStore(folder)

    def upsert_and_read(*documents: tuple) -> list[tuple]:
        store.upsert_writes(local_table(spark, documents, DOCUMENT_SCHEMA))
        return collect_sorted_rows(store.read(spark, DOCUMENT_SCHEMA))

    initial_rows = [(1, 1, "10:00"), (2, 1, "10:00"), (3, 2, "10:05")]
    replayed_row = (4, 1, "10:30")
    expected = [(3, 2, "10:05"), (4, 1, "10:30")]
    assert upsert_and_read() == []
    assert upsert_and_read(*initial_rows) == initial_rows
    other_batch_files = sorted(Path(folder, "batch_id=2").iterdir())
    assert upsert_and_read(replayed_row) == expected
    assert (
        upsert_and_read(replayed_row)
        == upsert_and_read(*initial_rows)
        == upsert_and_read()
        == expected
    )
    assert sorted(Path(folder, "batch_id=2").iterdir()) == other_batch_files


@pytest.mark.parametrize(
    "limit, join", [(2**20, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_lookup_table_is_broadcast_only_within_size_limit(
    spark, monkeypatch, capsys, limit, join
):
    monkeypatch.setattr(side_table, "BROADCAST_LIMIT_BYTES", limit)
    flows = local_table(spark, [("a",), ("b",), ("new",), (None,)], "label string")
    mapping = local_table(
        spark, [(0, "b"), (1, "a")], "label_idx bigint, label_name string"
    )
    encoded_df = encode_labels(flows, mapping)
    encoded_df.explain()
    assert join in capsys.readouterr().out
    assert dict(encoded_df.collect()) == {"a": 1, "b": 0, "new": 2, None: 2}


@pytest.fixture
def session(spark):
    """Return a new session with no checkpoint directory configured."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    new_session.conf.unset(CHECKPOINT_DIR_KEY)
    return new_session


def test_runs_and_checkpoints_use_configured_checkpoint_dir(session, folder):
    session.conf.set(CHECKPOINT_DIR_KEY, f"{folder}/")
    first_dir, second_dir = (new_run_folder(session, "splits") for _ in range(2))
    assert first_dir.startswith(f"{folder}/splits-") and first_dir != second_dir
    assert materialize(session.range(3)).count() == 3
    assert list(Path(folder).glob("*/rdd-*/part-*"))


def test_cluster_requires_explicit_checkpoint_dir(session, monkeypatch):
    monkeypatch.setattr(session.sparkContext, "master", "yarn")
    monkeypatch.setattr(session.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        new_run_folder(session, "splits")
