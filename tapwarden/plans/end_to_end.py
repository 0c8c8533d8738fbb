"""End-to-end pipeline from raw flows through training and streaming to alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapwarden.operators.cleaning import filter_labelled_flows
from tapwarden.plans.artifacts import PreparedFolder
from tapwarden.plans.detection import DetectorFolder, replay_flows
from tapwarden.plans.preparation import prepare_training_splits
from tapwarden.plans.staged_preparation import rank_train_features
from tapwarden.plans.training import TrainingData, model_folder, train_logistic
from tapwarden.sources import files


def run_end_to_end(raw_df: DataFrame, output_dir: str) -> DataFrame:
    """Prepare data, rank features, train the logistic detector and stream the test split through it.

    Each job reads the previous job's output, using the ``prepared``, ``training`` and ``detection``
    subdirectories of a new output directory. Returns one row per label with counts of flows, test
    flows, stored predictions, correct predictions and alerts.
    """
    spark = raw_df.sparkSession
    prepared = PreparedFolder(f"{output_dir}/prepared")
    training_dir = f"{output_dir}/training"
    detection = DetectorFolder(spark, f"{output_dir}/detection")
    if files.exists(spark, detection.path):
        raise FileExistsError(f"{detection.path} holds the stores of an earlier run")

    splits = prepare_training_splits(raw_df, prepared.path).splits
    rank_train_features(splits, prepared)
    train_logistic(TrainingData.load(spark, prepared.path), training_dir)
    test_df = splits.where("split = 'test'")
    replay_flows(test_df, detection.detector(model_folder(training_dir)), detection)

    row_count = F.count("*")
    predicted_label = F.col("predicted_label").alias("label")
    clean_counts = (
        filter_labelled_flows(raw_df)
        .groupBy("label")
        .agg(row_count.alias("clean_flows"))
    )
    test_counts = test_df.groupBy("label").agg(row_count.alias("test_flows"))
    by_prediction = detection.predictions().groupBy(predicted_label)
    prediction_counts = by_prediction.agg(
        row_count.alias("predicted"), F.count_if("correct").alias("correct")
    )
    alert_counts = (
        detection.alerts().groupBy(predicted_label).agg(row_count.alias("alerts"))
    )
    return (
        clean_counts.join(test_counts, "label", "left")
        .join(prediction_counts, "label", "left")
        .join(alert_counts, "label", "left")
        .fillna(0)
    )
