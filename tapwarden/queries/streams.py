"""Queries that publish flows or stream all available records from ``flow_messages``."""

from pyspark.sql import DataFrame, SparkSession

from tapwarden.models.loading import load_model
from tapwarden.models.scaling import Scaling
from tapwarden.operators import detections, evaluation
from tapwarden.operators.features import with_features
from tapwarden.operators.labels import ClassDictionary
from tapwarden.plans.detection import DetectorFolder, compare_with_batch, replay_flows
from tapwarden.queries import inputs
from tapwarden.session import resolve_output_folder, spread
from tapwarden.settings import StreamSettings
from tapwarden.sources.topics import FolderTopic
from tapwarden.streaming import monitors
from tapwarden.streaming.detector import score_messages
from tapwarden.streaming.drift import Baseline, drift_table
from tapwarden.streaming.incidents import incident_table
from tapwarden.streaming.messages import decode_messages, describe_payloads
from tapwarden.streaming.publisher import publish_flows
from tapwarden.streaming.sinks import AppendTable, run_until_caught_up


def _read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.message_topic(data_dir).stream(spark)


def publish_test_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the test split as JSON messages and read them back from the topic."""
    test_df = inputs.split(spark, data_dir, "test")
    classes = ClassDictionary.load(spark, data_dir)
    topic = FolderTopic.for_backlog(resolve_output_folder(spark, "topic", output))
    publish_flows(spread(test_df), classes, topic)
    return describe_payloads(topic.read(spark))


def decode_message_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode messages into model features and ground-truth labels. Invalid values become null."""
    decoded_df = decode_messages(
        _read_message_stream(spark, data_dir), Scaling.load(spark, data_dir).features
    )
    output_df = decoded_df.select("message_id", "features", "label_idx", "label_name")
    return run_until_caught_up(
        AppendTable(output_df, resolve_output_folder(spark, "decoded", output))
    )


def stream_rejected_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the messages that the detector cannot score, with the rejection reason."""
    features = Scaling.load(spark, data_dir).features
    folder = resolve_output_folder(spark, "quarantine", output)
    return run_until_caught_up(
        monitors.quarantine(_read_message_stream(spark, data_dir), features, folder)
    )


def detect_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score all messages with the logistic detector at the default rate limit."""
    folder = DetectorFolder(spark, resolve_output_folder(spark, "detection", output))
    source_topic = inputs.message_topic(data_dir)
    settings = StreamSettings(trigger_seconds=None)
    topic = source_topic
    if source_topic.largest_segment(spark) > settings.intake_limit:
        topic = FolderTopic(f"{folder.path}/topic")
        if topic.read(spark).isEmpty():
            topic.append(source_topic.read(spark))
    folder.start(folder.detector(data_dir), topic, settings).awaitTermination()
    return folder.predictions()


def replay_test_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the test split through the detector and compare streaming and batch results."""
    test_df = inputs.split(spark, data_dir, "test")
    folder = DetectorFolder(spark, resolve_output_folder(spark, "detection", output))
    detector = folder.detector(data_dir)
    replay_flows(test_df, detector, folder)
    return compare_with_batch(test_df, detector.model, folder)


def _run_network_inference(
    spark: SparkSession, data_dir: str, model_name: str, output: str | None = None
) -> DataFrame:
    scored_df = score_messages(
        _read_message_stream(spark, data_dir), load_model(spark, data_dir, model_name)
    )
    enriched_df = detections.enrich_predictions(
        scored_df, ClassDictionary.load(spark, data_dir)
    )
    output_df = enriched_df.select(
        "message_id", "prediction", "confidence", "predicted_label", "is_attack"
    )
    return run_until_caught_up(
        AppendTable(
            output_df, resolve_output_folder(spark, f"{model_name}-predictions", output)
        )
    )


def stream_score_cnn(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the stream with the saved CNN model."""
    return _run_network_inference(spark, data_dir, "cnn", output=output)


def stream_score_lstm(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the stream with the saved LSTM model."""
    return _run_network_inference(spark, data_dir, "lstm", output=output)


def stream_traffic_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute flow counts, attack counts and accuracy per five-second tumbling window."""
    scored_df = score_messages(
        _read_message_stream(spark, data_dir), load_model(spark, data_dir)
    )
    flagged_df = detections.flag_detections(scored_df)
    return run_until_caught_up(
        monitors.traffic_windows(
            flagged_df, resolve_output_folder(spark, "traffic", output)
        )
    )


def stream_alerts_by_label(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the running alert count for each attack type."""
    model = load_model(spark, data_dir)
    classes = ClassDictionary.load(spark, data_dir)
    folder = resolve_output_folder(spark, "alert-totals", output)
    return run_until_caught_up(
        monitors.alert_totals(
            _read_message_stream(spark, data_dir), model, classes, folder
        )
    )


def stream_class_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute per-class precision and recall against the messages' ground-truth labels."""
    model = load_model(spark, data_dir)
    classes = ClassDictionary.load(spark, data_dir)
    folder = resolve_output_folder(spark, "class-pairs", output)
    totals = monitors.class_pair_totals(
        _read_message_stream(spark, data_dir), model, classes, folder
    )
    return evaluation.class_metrics(run_until_caught_up(totals), classes).drop(
        "tn", "support"
    )


def stream_batch_accuracy_gap(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare the logistic model's accuracy on the stream and on the test split."""
    model = load_model(spark, data_dir)
    folder = resolve_output_folder(spark, "accuracy", output)
    totals = run_until_caught_up(
        monitors.accuracy_totals(_read_message_stream(spark, data_dir), model, folder)
    )
    test_df = with_features(
        inputs.split(spark, data_dir, "test"), model.scaling.features
    )
    return detections.add_accuracy_gap(
        totals.fillna(0), "correct", "scored", model.score(test_df)
    )


def stream_alert_incidents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize alerts into incidents by attack type and port, with a one-minute session gap."""
    model = load_model(spark, data_dir)
    classes = ClassDictionary.load(spark, data_dir)
    folder = resolve_output_folder(spark, "incidents", output)
    return run_until_caught_up(
        incident_table(_read_message_stream(spark, data_dir), model, classes, folder)
    )


def stream_feature_drift(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Measure each feature's drift from the train split per five-minute window."""
    folder = resolve_output_folder(spark, "drift", output)
    features = Scaling.load(spark, data_dir).features
    Baseline.fit(inputs.split(spark, data_dir, "train"), features).save(spark, folder)
    return run_until_caught_up(
        drift_table(_read_message_stream(spark, data_dir), folder)
    )
