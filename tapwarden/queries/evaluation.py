"""Queries that evaluate the model predictions in ``holdout_scores``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapwarden.models.loading import MODEL_NAMES
from tapwarden.operators import detections, evaluation
from tapwarden.operators.labels import ClassDictionary
from tapwarden.operators.thresholds import alert_thresholds
from tapwarden.session import materialize, resolve_output_folder
from tapwarden.sources.reports import write_report
from tapwarden.sources.tables import read_table

_MODEL_KEYS = ["model_name"]
_MODEL_SPLIT_KEYS = ["model_name", "split"]
_IS_LABELLED = "label_idx IS NOT NULL"


def _labelled_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = read_table(spark, data_dir, "holdout_scores").where(_IS_LABELLED)
    return evaluation.count_confusion_pairs(scores, _MODEL_SPLIT_KEYS)


def _split_confusion_counts(
    spark: SparkSession, data_dir: str, split: str
) -> DataFrame:
    scores = read_table(spark, data_dir, "holdout_scores").where(
        F.col("split") == split
    )
    return evaluation.count_confusion_pairs(scores, _MODEL_KEYS)


def enrich_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add class names and detection flags to each prediction."""
    scores = read_table(spark, data_dir, "holdout_scores")
    return detections.enrich_predictions(
        scores, ClassDictionary.load(spark, data_dir)
    ).select(
        "sample_id",
        "model_name",
        "prediction",
        "predicted_label",
        "label_idx",
        "true_label",
        "correct",
        "is_attack",
        "is_high_priority",
    )


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flows by true and predicted class, per model and split."""
    return _labelled_confusion_counts(spark, data_dir)


def overall_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1 per model and split."""
    return evaluation.overall_metrics(
        _labelled_confusion_counts(spark, data_dir), _MODEL_SPLIT_KEYS
    )


def macro_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute macro-averaged precision, recall and F1 per model and split."""
    counts = _labelled_confusion_counts(spark, data_dir)
    classes = ClassDictionary.load(spark, data_dir)
    metrics = evaluation.class_metrics(counts, classes, _MODEL_SPLIT_KEYS)
    return evaluation.macro_metrics(metrics, _MODEL_SPLIT_KEYS)


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-entropy loss and accuracy per model and split."""
    return evaluation.log_loss(
        read_table(spark, data_dir, "holdout_scores"), _MODEL_SPLIT_KEYS
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each model's full, row-normalised confusion matrix on the test split."""
    counts = _split_confusion_counts(spark, data_dir, "test")
    classes = ClassDictionary.load(spark, data_dir)
    return evaluation.confusion_matrix(counts, classes, _MODEL_KEYS)


def class_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation recall and most frequent prediction per model and true class."""
    counts = _split_confusion_counts(spark, data_dir, "val")
    classes = ClassDictionary.load(spark, data_dir)
    return evaluation.find_top_misclassifications(counts, classes, _MODEL_KEYS)


def per_class_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute test confusion counts and metrics per model and class, and write a CSV report."""
    counts = _split_confusion_counts(spark, data_dir, "test")
    classes = ClassDictionary.load(spark, data_dir)
    metrics = materialize(
        evaluation.class_metrics(counts.where(_IS_LABELLED), classes, _MODEL_KEYS)
    )
    path = resolve_output_folder(spark, "per-class-metrics", output)
    write_report(metrics, path, [*_MODEL_KEYS, "label_idx"], decimals=4)
    return metrics


def classification_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the test classification report, including averages, and write one CSV per model."""
    counts = _split_confusion_counts(spark, data_dir, "test")
    classes = ClassDictionary.load(spark, data_dir)
    mapped_counts = counts.where(classes.contains(F.col("label_idx")))
    metrics = evaluation.class_metrics(mapped_counts, classes, _MODEL_KEYS)
    report = materialize(evaluation.classification_report(metrics, _MODEL_KEYS))
    path = resolve_output_folder(spark, "classification-report", output)
    write_report(report, path, ["row_no"], file_per=_MODEL_KEYS)
    return report


def recall_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's high-recall and low-recall classes on the test split."""
    counts = _split_confusion_counts(spark, data_dir, "test")
    classes = ClassDictionary.load(spark, data_dir)
    return evaluation.count_classes_by_recall_band(
        evaluation.class_metrics(counts, classes, _MODEL_KEYS), _MODEL_KEYS
    )


def compare_model_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot per-class test F1 scores into one column per model."""
    counts = _split_confusion_counts(spark, data_dir, "test")
    classes = ClassDictionary.load(spark, data_dir)
    return evaluation.pivot_f1_scores(counts, classes, "model_name", MODEL_NAMES)


def choose_alert_thresholds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select each model's alert thresholds for three false alarm budgets and write them to CSV."""
    path = resolve_output_folder(spark, "alert-thresholds", output)
    thresholds = materialize(
        alert_thresholds(read_table(spark, data_dir, "holdout_scores"))
    )
    keys = [*_MODEL_KEYS, "budget_per_mille"]
    write_report(thresholds.select(*keys, "threshold"), path, keys)
    return thresholds
