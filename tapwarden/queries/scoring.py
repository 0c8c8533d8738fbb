"""Queries that batch-score stored flows with the models saved in the data folder."""

from pyspark.sql import DataFrame, SparkSession

from tapwarden.models.loading import MODEL_NAMES, load_model
from tapwarden.operators.features import with_features
from tapwarden.operators.labels import ClassDictionary
from tapwarden.plans.assessment import compare_scores
from tapwarden.plans.detection import backfill_alerts
from tapwarden.queries import inputs
from tapwarden.session import spread
from tapwarden.sources.tables import read_table

_RESULT_COLUMNS = ("label_idx", "prediction", "confidence", "probabilities")


def _score_with_saved_model(
    flows: DataFrame, data_dir: str, model_name: str
) -> DataFrame:
    model = load_model(flows.sparkSession, data_dir, model_name)
    return model.score(with_features(flows, model.scaling.features))


def score_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict class probabilities for all splits with the logistic regression model."""
    flows = read_table(spark, data_dir, "flow_splits")
    return _score_with_saved_model(flows, data_dir, "lr").select(
        "flow_id", "split", *_RESULT_COLUMNS
    )


def score_cnn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict class probabilities for the test split with the CNN model."""
    test = spread(inputs.split(spark, data_dir, "test"))
    return _score_with_saved_model(test, data_dir, "cnn").select(
        "flow_id", *_RESULT_COLUMNS
    )


def score_lstm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict class probabilities for the test split with the LSTM model."""
    test = spread(inputs.split(spark, data_dir, "test"))
    return _score_with_saved_model(test, data_dir, "lstm").select(
        "flow_id", *_RESULT_COLUMNS
    )


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test accuracy and F1 of all three saved models."""
    test = spread(inputs.split(spark, data_dir, "test"))
    scores = {
        name: _score_with_saved_model(test, data_dir, name) for name in MODEL_NAMES
    }
    return compare_scores(scores, ClassDictionary.load(spark, data_dir))


def backfill_capture_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the attacks detected by the logistic regression model in each raw capture file."""
    raw = read_table(spark, data_dir, "raw_flows")
    return backfill_alerts(
        raw, load_model(spark, data_dir), ClassDictionary.load(spark, data_dir)
    )
