"""Tests for the detector and monitors across batches, failures and restarts, using synthetic messages."""

import json
from dataclasses import replace
from datetime import datetime, timedelta, timezone
from functools import partial
from itertools import count
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tapwarden.models.logistic import LinearModel
from tapwarden.models.scaling import Scaling
from tapwarden.operators.detections import flag_detections
from tapwarden.operators.labels import ClassDictionary
from tapwarden.plans.detection import DetectorFolder
from tapwarden.queries import streams
from tapwarden.queries.scoring_sql import LOGISTIC_SCORES_SQL
from tapwarden.queries.streams_sql import STREAM_PREDICTIONS_SQL
from tapwarden.session import run_concurrently
from tapwarden.settings import CATCH_UP_SETTINGS, StreamSettings
from tapwarden.sources.stores import ParquetStore
from tapwarden.sources.tables import local_table, read_table
from tapwarden.sources.topics import MESSAGE_SCHEMA, FolderTopic
from tapwarden.streaming import monitors
from tapwarden.streaming.detector import BatchReport, score_messages
from tapwarden.streaming.incidents import incident_table
from tapwarden.streaming.publisher import publish_flows
from tapwarden.streaming.sinks import run_until_caught_up
from tests.comparison import assert_matches_sql, run_sql
from tests.helpers import to_sorted_pandas, collect_sorted_rows

# Predicts class 0 for a size of 0, class 1 for a size of 10 and class 2 for a size of -10.
MODEL = LinearModel(
    Scaling(("size",), (0,), (1,)), np.array([1.0, 0, 0]), np.c_[[0.0, 1, -1]]
)
START_TIME = datetime(2030, 1, 1, tzinfo=timezone.utc)
ONE_SEGMENT_PER_BATCH = StreamSettings(trigger_seconds=None, intake_limit=5)


@pytest.fixture
def topic(folder) -> FolderTopic:
    return FolderTopic(f"{folder}/topic", segment_messages=5)


@pytest.fixture
def send(spark, topic):
    """Return a function that appends (size, label) messages to the topic as one segment."""
    message_ids = count()

    def append_segment(*flows: tuple, second: int = 0) -> None:
        payloads = [
            json.dumps({"size": size, "label_idx": label}) for size, label in flows
        ]
        rows = [
            (next(message_ids), START_TIME + timedelta(seconds=second), payload)
            for payload in payloads
        ]
        topic.append(local_table(spark, rows, MESSAGE_SCHEMA).coalesce(1))

    return append_segment


@pytest.fixture(scope="module")
def model_folder(spark, three_classes, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("model"))
    MODEL.save(spark, path)
    three_classes.save(spark, path)
    return path


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_detector_stores_every_scorable_message(spark, request, tables):
    folder = request.getfixturevalue(tables)
    predictions = streams.detect_stream(spark, folder)
    assert_matches_sql(
        predictions.drop("batch_id", "detection_time"), STREAM_PREDICTIONS_SQL, folder
    )
    batch_times = to_sorted_pandas(
        predictions.select("batch_id", "detection_time").distinct(), "batch_id"
    )
    assert all(
        datetime.strptime(time, "%Y-%m-%d %H:%M:%S")
        for time in batch_times["detection_time"]
    )


def test_detector_reports_each_batch_and_skips_empty_writes(
    spark, folder, model_folder, topic, send
):
    send((10, 1), (-10, 1), (10, None), (0, 0), (None, 0))
    send((None, 0))
    send((0, None))
    stores = DetectorFolder(spark, folder)
    reports = []
    detector = replace(stores.detector(model_folder), on_batch=reports.append)
    stores.start(detector, topic, ONE_SEGMENT_PER_BATCH).awaitTermination()
    assert reports == [
        BatchReport(0, 4, 1, 2, {"DoS": 2, "Probe": 1}, 100 * 2 / 3),
        BatchReport(1, 0, 1, 0, {}, None),
        BatchReport(2, 1, 0, 0, {}, None),
    ]
    partitions = {
        str(path.relative_to(folder)) for path in Path(folder).glob("*/batch_id=*")
    }
    assert partitions == {
        "predictions/batch_id=0",
        "predictions/batch_id=2",
        "alerts/batch_id=0",
    }


def test_restart_after_partial_write_stores_records_exactly_once(
    spark, folder, model_folder, topic, send
):
    class FailingStore:
        def replace_batch(self, documents, batch_id):
            raise ConnectionError("made-up outage")

    send((10, 1), (0, 0))
    send((-10, 2))
    stores = DetectorFolder(spark, folder)
    detector = stores.detector(model_folder)
    failing_detector = replace(detector, alerts=FailingStore())
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        stores.start(failing_detector, topic, ONE_SEGMENT_PER_BATCH).awaitTermination()
    assert stores.predictions().count() == 2
    with pytest.raises(RuntimeError, match="differ in 1 batches"):
        stores.check_alerts()

    stores.start(detector, topic, ONE_SEGMENT_PER_BATCH).awaitTermination()
    assert collect_sorted_rows(stores.predictions().select("message_id")) == [
        (0,),
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(stores.alerts().select("message_id", "batch_id")) == [
        (0, 0),
        (2, 1),
    ]
    stores.check_alerts()


def test_long_running_detector_processes_new_messages(
    spark, folder, model_folder, topic, send
):
    stores = DetectorFolder(spark, folder)
    query = stores.start(
        stores.detector(model_folder), topic, StreamSettings(trigger_seconds=0.1)
    )
    try:
        send((10, 1))
        # The first call may return after a poll that started before the message arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        assert query.isActive and stores.alerts().count() == 1
    finally:
        query.stop()


def test_alert_totals_persist_across_restarts(
    spark, folder, three_classes, topic, send
):
    def collect_alert_totals() -> list[tuple]:
        table = monitors.alert_totals(topic.stream(spark), MODEL, three_classes, folder)
        seconds_exprs = "second(first_sent_at)", "second(last_sent_at)"
        return collect_sorted_rows(
            run_until_caught_up(table).selectExpr(
                "predicted_label", "alerts", *seconds_exprs
            )
        )

    send((10, 1), (-10, 2), (0, 0), second=30)
    assert collect_alert_totals() == [("DoS", 1, 30, 30), ("Probe", 1, 30, 30)]
    send((10, 1), second=5)
    assert collect_alert_totals() == [("DoS", 2, 5, 30), ("Probe", 1, 30, 30)]


@pytest.mark.parametrize(
    "lateness, first", [(None, (0, 2, 50)), ("20 seconds", (0, 1, 100))]
)
def test_late_message_updates_window_until_watermark_passes(
    spark, folder, topic, send, lateness, first
):
    def collect_windows() -> list[tuple]:
        detections = flag_detections(score_messages(topic.stream(spark), MODEL))
        table = monitors.traffic_windows(detections, folder, lateness=lateness)
        return collect_sorted_rows(
            run_until_caught_up(table).selectExpr(
                "second(window_start)", "flows", "accuracy_pct"
            )
        )

    send((0, 0), second=4)
    send((10, None), second=55)
    assert collect_windows() == [(0, 1, 100), (55, 1, None)]
    send((10, 0), second=0)
    assert collect_windows() == [first, (55, 1, None)]


def test_concurrent_monitors_preserve_session_config(spark, folder, topic, send):
    def run_monitor(name: str) -> None:
        totals = monitors.alert_totals(
            topic.stream(session), MODEL, classes, f"{folder}/{name}"
        )
        totals.start(replace(CATCH_UP_SETTINGS, state_partitions=3)).awaitTermination()

    send((10, 1))
    session = spark.newSession()
    classes = ClassDictionary(("Benign", "DoS", "Probe"))
    session.conf.set("spark.sql.shuffle.partitions", 77)
    run_concurrently(session, [partial(run_monitor, name) for name in "ab"])
    assert session.conf.get("spark.sql.shuffle.partitions") == "77"
    assert len(list(Path(folder).glob("[ab]/checkpoint/state/0/[0-9]*"))) == 6


def test_batch_size_limit_is_enforced_regardless_of_producer(
    spark, folder, model_folder, topic, send
):
    send((10, 1))
    backlog_rows = [
        (message_id, START_TIME, '{"size": 0}') for message_id in range(1, 24)
    ]
    FolderTopic.for_backlog(topic.path).append(
        local_table(spark, backlog_rows, MESSAGE_SCHEMA).coalesce(1)
    )
    stores = DetectorFolder(spark, folder)
    reader = FolderTopic(topic.path)
    stores.start(
        stores.detector(model_folder), reader, StreamSettings(None, 11)
    ).awaitTermination()
    predictions = to_sorted_pandas(stores.predictions(), "message_id")
    assert list(predictions.index) == list(range(24))
    assert (
        predictions["batch_id"].nunique() == 3
        and predictions["batch_id"].value_counts().max() <= 11
    )
    with pytest.raises(ValueError, match="segments of 5 messages"):
        reader.stream(spark, intake_limit=4)


@pytest.mark.parametrize("backlog", [0, 2])
def test_from_latest_skips_backlog_only_on_first_start(
    spark, folder, model_folder, topic, send, backlog
):
    stores = DetectorFolder(spark, folder)
    settings = replace(ONE_SEGMENT_PER_BATCH, from_latest=True)
    for _ in range(backlog):
        send((10, 1))
    stores.start(stores.detector(model_folder), topic, settings).awaitTermination()
    send((10, 1))
    stores.start(stores.detector(model_folder), topic, settings).awaitTermination()
    assert collect_sorted_rows(stores.predictions().select("message_id")) == [
        (backlog,)
    ]
    assert topic.read(spark).count() == backlog + 1


def test_late_alert_merges_two_incidents(spark, folder, three_classes, topic, send):
    def collect_incidents() -> list[tuple]:
        table = run_until_caught_up(
            incident_table(topic.stream(spark), MODEL, three_classes, folder)
        )
        duration_expr = "unix_seconds(last_sent_at) - unix_seconds(first_sent_at)"
        return collect_sorted_rows(
            table.selectExpr("predicted_label", "dst_port", "alerts", duration_expr)
        )

    for second in (0, 60, 121):
        send((10, 1), (0, 0), second=second)
    assert collect_incidents() == [("DoS", None, 1, 0), ("DoS", None, 2, 60)]
    send((10, 1), second=61)
    assert collect_incidents() == [("DoS", None, 4, 121)]


@pytest.mark.parametrize("keys", [None, ["key"]])
def test_compaction_limits_partition_count_and_replay_overwrites_batch(
    spark, folder, keys
):
    def make_batch(batch_id: int, value: int):
        return local_table(spark, [(min(batch_id, 2), value)], "key int, value int")

    store = ParquetStore(folder, keys, compact_every=3)
    for batch_id in range(13):
        store.replace_batch(make_batch(batch_id, batch_id), batch_id)
    ParquetStore(folder, keys, compact_every=3).replace_batch(make_batch(12, -1), 12)
    assert len(list(Path(folder).glob("batch_id=*"))) == 4
    if keys:
        assert len(list(Path(folder).glob("_compacted/part-*"))) == 2
        assert collect_sorted_rows(
            store.read_latest(spark, make_batch(0, 0).schema)
        ) == [(0, 0), (1, 1), (2, -1)]
    else:
        value_by_batch = dict(store.read(spark, "batch_id long, value int").collect())
        assert value_by_batch == {batch_id: batch_id for batch_id in range(12)} | {
            12: -1
        }
        assert store.read(spark, "value int").count() == 13


def test_published_messages_deserialize_to_source_flows(spark, odd_dir):
    test_df = (
        read_table(spark, odd_dir, "flow_splits").where("split = 'test'").drop("split")
    )
    flows_by_id = {
        row.flow_id: row.asDict() | {"label_name": row.label}
        for row in test_df.collect()
    }
    messages = streams.publish_test_messages(spark, odd_dir).collect()
    assert sorted(message.flow_id for message in messages) == sorted(flows_by_id)
    for message in messages:
        flow = flows_by_id[message.flow_id]
        fields = json.loads(message.payload)
        assert fields == flow and isinstance(fields["label_idx"], int)
        null_count = list(flow.values()).count(None)
        assert message[2:] == (flow["label_idx"], flow["label"], len(flow), null_count)


def test_publish_respects_max_records_and_writes_nan_as_null(
    spark, three_classes, topic
):
    flows = spark.range(9).selectExpr(
        "id AS flow_id", "double('nan') AS size", "7.0D AS label_idx"
    )
    report = publish_flows(flows, three_classes, topic, max_records=4)
    payloads = [json.loads(message.payload) for message in topic.read(spark).collect()]
    assert (report.sent, report.failed) == (4, 0)
    assert len({payload.pop("flow_id") for payload in payloads}) == 4
    assert payloads == [{"size": None, "label_idx": 7, "label_name": "Unknown"}] * 4


def test_replayed_stream_predictions_match_batch_predictions(spark, odd_dir):
    scores = run_sql(LOGISTIC_SCORES_SQL, odd_dir).to_pandas().query("split == 'test'")
    expected = scores.set_index("flow_id").sort_index()
    result = to_sorted_pandas(streams.replay_test_split(spark, odd_dir))
    assert result["stream_prediction"].equals(expected["prediction"])
    assert result["batch_prediction"].equals(expected["prediction"])
    assert result["correct"].equals(expected["prediction"] == expected["label_idx"])
    assert result["alerted"].equals(expected["prediction"] != 0)
