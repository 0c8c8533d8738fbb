"""Tests for fitting, saving and scoring the logistic regression detector."""

import json
import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array

from tapwarden.models.logistic import LinearModel, fit_logistic
from tapwarden.models.scaling import Scaling
from tapwarden.models.training_set import TrainingSet
from tapwarden.queries import inputs
from tapwarden.settings import LogisticSettings
from tapwarden.sources.tables import local_table
from tests.helpers import to_sorted_pandas, read_pandas_table
from tests.training_tables import (
    CLASSES,
    CONSTANT_FEATURE,
    NOISE_FEATURES,
    SIGNAL_FEATURES,
)

FEATURES = [*SIGNAL_FEATURES, *NOISE_FEATURES, CONSTANT_FEATURE]


@pytest.fixture(scope="module")
def flows(training_dir):
    return read_pandas_table(training_dir, "flow_splits")


@pytest.mark.parametrize("for_network", [False, True])
def test_training_rows_are_oversampled_weighted_and_scaled(
    spark, training_dir, flows, for_network
):
    data = inputs.load_training_data(spark, training_dir)
    train_pdf = to_sorted_pandas(data.training_set(for_network).rows, "row_key")
    class_counts = flows.query("split == 'train'")["label_idx"].value_counts()
    min_count = math.ceil(class_counts.sum() / 100)
    oversampled_counts = (
        class_counts.clip(lower=min_count)
        if for_network
        else class_counts + min_count * (class_counts < min_count)
    )
    assert (
        train_pdf["label_idx"].value_counts().to_dict() == oversampled_counts.to_dict()
    )

    total_rows = oversampled_counts.sum() if for_network else class_counts.sum()
    weights = (total_rows / (len(CLASSES) * oversampled_counts)).clip(upper=15)
    weights[0] = max(weights[0], 0.4)
    np.testing.assert_allclose(
        train_pdf["class_weight"], train_pdf["label_idx"].map(weights)
    )

    scaled_features = np.stack(train_pdf["inputs"])
    np.testing.assert_allclose(scaled_features.mean(axis=0), 0, atol=1e-9)
    stddevs = scaled_features.std(axis=0, ddof=0 if for_network else 1)
    np.testing.assert_allclose(stddevs, [name != CONSTANT_FEATURE for name in FEATURES])


def test_scores_match_mllib_pipeline(spark, training_dir):
    data = inputs.load_training_data(spark, training_dir)
    training_set = data.training_set()
    validation_df = data.flows("val")
    scored_df = fit_logistic(training_set, LogisticSettings(max_iter=5)).model.score(
        validation_df
    )

    vector_col = array_to_vector("features")
    weighted_df = training_set.enlarged.join(
        training_set.rows.select("row_key", "class_weight"), "row_key"
    )
    scaler = StandardScaler(withMean=True, inputCol="vector", outputCol="scaled")
    regression = LogisticRegression(
        maxIter=5, regParam=0.01, elasticNetParam=0.5
    ).setParams(featuresCol="scaled", labelCol="label_idx", weightCol="class_weight")
    pipeline_model = Pipeline(stages=[scaler, regression]).fit(
        weighted_df.withColumn("vector", vector_col)
    )
    mllib_df = pipeline_model.transform(validation_df.withColumn("vector", vector_col))
    expected = to_sorted_pandas(
        mllib_df.select("flow_id", vector_to_array("probability").alias("values"))
    )
    actual = np.stack(to_sorted_pandas(scored_df)["probabilities"])
    np.testing.assert_allclose(actual[:, :4], np.stack(expected["values"]), atol=1e-6)
    assert not actual[:, 4:].any()


def test_scoring_handles_ties_extreme_values_and_missing_features(spark):
    coefficients = np.array([[0.0, 0.0], [2.0, -1.0], [2.0, -1.0]])
    model = LinearModel(
        Scaling(("a", "b"), (0, 0), (1e-9, 1e-9)), np.zeros(3), coefficients
    )
    features = [[0.0, 0.0], [1.7e308, 1.7e308], [1.0, None], [math.nan, 1.0]]
    df = local_table(
        spark, list(enumerate(features)), "flow_id bigint, features array<double>"
    )
    assert [row[2:] for row in model.score(df).orderBy("flow_id").collect()] == [
        ([1 / 3] * 3, 0, 1 / 3),
        ([0, 0.5, 0.5], 1, 0.5),
        (None, None, None),
        (None, None, None),
    ]


def test_model_trained_on_single_class_always_predicts_it(spark, training_dir):
    data = inputs.load_training_data(spark, training_dir)
    training_set = TrainingSet.build(
        data.flows("train").where("label_idx = 2"), FEATURES, data.classes
    )
    assert set(
        to_sorted_pandas(fit_logistic(training_set).model.score(data.flows("val")))[
            "prediction"
        ]
    ) == {2}


@pytest.mark.parametrize("for_network", [False, True])
def test_class_counts_used_for_weights_match_oversampled_rows(
    spark, training_dir, for_network
):
    training_set = inputs.load_training_data(spark, training_dir).training_set(
        for_network
    )
    assert training_set.class_rows == dict(
        training_set.enlarged.groupBy("label_idx").count().collect()
    )
    assert training_set.row_count > training_set.train_flows
