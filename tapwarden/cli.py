"""Command-line interface with one subcommand per job. Each prints all rows its job returns."""

import csv
import importlib
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tapwarden.models import forest
from tapwarden.models.loading import MODEL_NAMES, load_model
from tapwarden.models.networks.network import ARCHITECTURES
from tapwarden.operators import detections, distributions, evaluation
from tapwarden.operators.labels import ClassDictionary
from tapwarden.plans import (
    end_to_end,
    ingestion,
    preparation,
    staged_preparation,
    training,
)
from tapwarden.plans.artifacts import PreparedFolder
from tapwarden.plans.audit import audit_captures
from tapwarden.plans.detection import DetectorFolder
from tapwarden.plans.saved_preparation import SavedPreparation, prepare_with_saved
from tapwarden.schema import feature_columns
from tapwarden.session import build_session
from tapwarden.settings import (
    BENIGN_TARGET,
    CATCH_UP_SETTINGS,
    RESUMED_TRAINING,
    NetworkSettings,
    PreparationSettings,
    RowBudget,
    StreamSettings,
)
from tapwarden.sources.stages import read_splits
from tapwarden.sources.topics import FolderTopic, KafkaTopic, Topic
from tapwarden.streaming import monitors
from tapwarden.streaming.detector import score_messages
from tapwarden.streaming.incidents import incident_table
from tapwarden.streaming.publisher import publish_flows


def _build_preparation_settings(args: Namespace) -> PreparationSettings:
    target = (
        BENIGN_TARGET if args.benign_flows is None else RowBudget(args.benign_flows)
    )
    return PreparationSettings(benign_target=target, seed=args.seed)


def _build_network_settings(args: Namespace) -> NetworkSettings:
    blocks = args.parallel_blocks
    return NetworkSettings(
        args.epochs, parallel_blocks=blocks, block_momentum=args.block_momentum
    )


def _build_topic(args: Namespace) -> Topic:
    return (
        KafkaTopic(args.brokers, args.topic)
        if args.brokers
        else FolderTopic(args.topic)
    )


def _build_stream_settings(args: Namespace) -> StreamSettings:
    return (
        CATCH_UP_SETTINGS
        if args.catch_up
        else StreamSettings(args.trigger_seconds, args.intake_limit)
    )


def audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report column types, header drift and malformed lines in CSV captures."""
    return audit_captures(spark, args.landing, args.output).orderBy("file_path")


def land(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load CSV captures into a table of raw flows."""
    raw_flows = ingestion.land_raw_flows(spark, args.landing, args.output)
    return distributions.count_flows(raw_flows, "source_file").orderBy("source_file")


def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a cleaned and imputed dataset for each CSV capture."""
    return ingestion.ingest_captures(spark, args.landing, args.output).orderBy(
        "file_stem"
    )


def prepare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build splits, a label dictionary and a feature ranking from CSV captures."""
    settings = _build_preparation_settings(args)
    result = staged_preparation.prepare_capture_folder(
        spark, args.landing, args.output, settings
    )
    return result.overview()


def split(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build splits and a label dictionary from a table of raw flows."""
    job = preparation.prepare_training_splits
    if args.stratified:
        job = preparation.prepare_stratified_splits
    result = job(
        spark.read.parquet(args.raw_flows),
        args.output,
        _build_preparation_settings(args),
    )
    return distributions.split_distribution(result.splits).orderBy("class_rank")


def learn_preparation(spark: SparkSession, args: Namespace) -> None:
    """Learn and save imputation values, caps, dropped features and labels from raw flows."""
    SavedPreparation.learn(spark.read.parquet(args.raw_flows)).save(spark, args.saved)


def apply_preparation(spark: SparkSession, args: Namespace) -> None:
    """Apply saved preprocessing parameters to new CSV captures."""
    prepare_with_saved(spark, args.saved, args.landing, args.output)


def rank(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rank features on the training split and save the ranking alongside the splits."""
    folder = PreparedFolder(args.prepared)
    train_df = read_splits(spark, folder.splits).where("split = 'train'")
    job = forest.rank_features_balanced if args.balanced else forest.rank_features
    ranking = job(train_df, feature_columns(train_df)).table(spark)
    forest.write_ranking(ranking, folder.feature_ranking)
    return ranking


def tune(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare regularisation settings for the logistic detector on the validation split."""
    return training.tune_logistic(training.TrainingData.load(spark, args.prepared))


def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train, evaluate and save one detector."""
    data = training.TrainingData.load(spark, args.prepared)
    run = training.train_detector(
        data, args.model, args.output, _build_network_settings(args)
    )
    return evaluation.overall_metrics(evaluation.count_confusion_pairs(run.test_scores))


def compare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train all three detectors and compare their metrics and training time."""
    data = training.TrainingData.load(spark, args.prepared)
    return training.train_and_compare(data, args.output, _build_network_settings(args))


def resume(spark: SparkSession, args: Namespace) -> DataFrame:
    """Resume training a network from the checkpoint in its output folder."""
    splits = read_splits(spark, PreparedFolder(args.prepared).splits)
    settings = replace(RESUMED_TRAINING, epoch_limit=args.last_epoch)
    run = training.resume_network(
        splits, ARCHITECTURES[args.network], args.output, settings
    )
    return training.epoch_history(spark, run.fit)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the test split to a topic, one JSON message per flow."""
    folder = PreparedFolder(args.prepared)
    test_df = read_splits(spark, folder.splits).where("split = 'test'")
    publish_flows(test_df, folder.classes(spark), _build_topic(args), args.max_records)


def detect(spark: SparkSession, args: Namespace) -> None:
    """Score a topic with a saved model, store all predictions and raise alerts."""
    folder = DetectorFolder(spark, args.output, args.mongo_uri)
    detector = folder.detector(args.model_folder, args.model)
    settings = replace(_build_stream_settings(args), from_latest=args.from_latest)
    folder.start(detector, _build_topic(args), settings).awaitTermination()


def monitor(spark: SparkSession, args: Namespace) -> DataFrame:
    """Maintain a table of rejected messages, traffic, alerts, incidents or confusion counts."""
    model = load_model(spark, args.model_folder, args.model)
    output = args.output
    classes = ClassDictionary.load(spark, args.model_folder)
    messages = _build_topic(args).stream(
        spark, _build_stream_settings(args).intake_limit
    )
    if args.table == "rejected":
        table = monitors.quarantine(messages, model.scaling.features, output)
    elif args.table == "traffic":
        predictions = detections.enrich_predictions(
            score_messages(messages, model), classes
        )
        table = monitors.traffic_windows(predictions, output, lateness=args.lateness)
    elif args.table == "alerts":
        table = monitors.alert_totals(messages, model, classes, output)
    elif args.table == "incidents":
        table = incident_table(messages, model, classes, output)
    else:
        table = monitors.class_pair_totals(messages, model, classes, output)
    table.start(_build_stream_settings(args)).awaitTermination()
    return table.read()


def verify(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate a detector's alerts against its predictions and summarize predictions by class."""
    folder = DetectorFolder(spark, args.output, args.mongo_uri)
    folder.check_alerts()
    summary = detections.summarize_traffic(folder.predictions(), "predicted_label")
    return summary.orderBy("flows", ascending=False)


def run_all(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the end-to-end pipeline from raw flows through training and streaming to alerts."""
    alerts = end_to_end.run_end_to_end(spark.read.parquet(args.raw_flows), args.output)
    return alerts.orderBy("alerts", ascending=False)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query against a folder of tables."""
    module, _, name = args.name.partition(".")
    job = getattr(importlib.import_module(f"tapwarden.queries.{module}"), name)
    return job(spark, args.tables, **({"output": args.files} if args.files else {}))


_ARGUMENTS = {
    "landing": {"help": "folder of CSV captures"},
    "raw_flows": {"help": "Parquet table of raw flows"},
    "prepared": {"help": "output folder of prepare or split"},
    "model_folder": {"help": "the model folder of a training run"},
    "topic": {"help": "name of a Kafka topic, or without --brokers a folder"},
    "output": {"help": "the job's folder"},
    "table": {"choices": ["rejected", "traffic", "alerts", "incidents", "confusions"]},
    "name": {"help": "module and query, such as stores.alerts_by_label"},
    "tables": {"help": "folder of Parquet tables"},
    "saved": {"help": "folder of a saved preparation"},
    "--save": {
        "help": "store the resulting rows as a new Parquet table instead of printing them"
    },
    "--files": {
        "help": "folder for the models, splits or reports that the query leaves"
    },
    "--from-latest": {
        "action": "store_true",
        "help": "at the first start, pass over the backlog",
    },
    "--benign-flows": {"type": int, "help": "benign flows to keep"},
    "--seed": {"type": int, "default": PreparationSettings.seed},
    "--stratified": {
        "action": "store_true",
        "help": "meet each class's quotas exactly",
    },
    "--balanced": {"action": "store_true", "help": "let all classes count the same"},
    "--model": {"choices": MODEL_NAMES, "default": "lr"},
    "--network": {"choices": list(ARCHITECTURES), "default": "lstm"},
    "--epochs": {
        "type": int,
        "default": NetworkSettings.epoch_limit,
        "help": "for a network",
    },
    "--parallel-blocks": {"type": int, "default": NetworkSettings.parallel_blocks},
    "--block-momentum": {"type": float, "default": NetworkSettings.block_momentum},
    "--last-epoch": {"type": int, "default": RESUMED_TRAINING.epoch_limit},
    "--brokers": {"help": "Kafka bootstrap servers"},
    "--max-records": {"type": int, "default": 0, "help": "0 sends all flows"},
    "--mongo-uri": {"help": "keep the stores in MongoDB instead of the job's folder"},
    "--trigger-seconds": {"type": float, "default": StreamSettings.trigger_seconds},
    "--intake-limit": {"type": int, "default": StreamSettings.intake_limit},
    "--catch-up": {
        "action": "store_true",
        "help": "work off what has arrived, then end",
    },
    "--lateness": {
        "help": "when a traffic window is final, such as '1 day'; by default never"
    },
}

_STREAM_ARGUMENTS = "model_folder topic output --model --brokers --trigger-seconds --intake-limit --catch-up"

_COMMANDS: dict[Callable[[SparkSession, Namespace], DataFrame | None], str] = {
    audit: "landing output",
    land: "landing output",
    ingest: "landing output",
    prepare: "landing output --benign-flows --seed",
    split: "raw_flows output --stratified --benign-flows --seed",
    learn_preparation: "raw_flows saved",
    apply_preparation: "saved landing output",
    rank: "prepared --balanced",
    tune: "prepared",
    train: "prepared output --model --epochs --parallel-blocks --block-momentum",
    compare: "prepared output --epochs --parallel-blocks --block-momentum",
    resume: "prepared output --network --last-epoch",
    publish: "prepared topic --brokers --max-records",
    detect: f"{_STREAM_ARGUMENTS} --mongo-uri --from-latest",
    monitor: f"table {_STREAM_ARGUMENTS} --lateness",
    verify: "output --mongo-uri",
    run_all: "raw_flows output",
    query: "name tables --files",
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tapwarden", description="Intrusion detection on network flows."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job, arguments in _COMMANDS.items():
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in [*arguments.split(), "--save"]:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tapwarden").setLevel(logging.INFO)
    result = args.job(build_session(f"tapwarden {args.job.__name__}"), args)
    if result is not None and args.save:
        result.write.parquet(args.save)
    elif result is not None:
        _print_rows(result)


def _print_rows(df: DataFrame) -> None:
    """Print a DataFrame as tab-separated values, fetching one partition at a time."""
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(df.toLocalIterator())
