"""Tests comparing saved networks with NumPy references that process one flow and timestep at a time."""

import numpy as np
import pandas as pd
import pytest

from tapwarden.queries import scoring, streams
from tapwarden.queries.streams_sql import DECODED_MESSAGES_SQL
from tests.comparison import run_sql
from tests.helpers import to_sorted_pandas, read_pandas_table


def convolutional(weights: dict, steps: np.ndarray) -> np.ndarray:
    for layer in ("cnn/conv1", "cnn/conv2"):
        kernel, outputs = weights[f"{layer}/kernel"], []
        for step in range(len(steps)):
            taps = [tap for tap in range(3) if 0 <= step + tap - 1 < len(steps)]
            weighted_sum = sum(steps[step + tap - 1] @ kernel[tap] for tap in taps)
            outputs.append(np.maximum(weighted_sum + weights[f"{layer}/bias"], 0))
        steps = [np.maximum(*pair) for pair in zip(outputs[::2], outputs[1::2])]
    dense = (
        np.concatenate(steps) @ weights["cnn/dense/kernel"] + weights["cnn/dense/bias"]
    )
    return np.maximum(dense, 0) @ weights["cnn/out/kernel"] + weights["cnn/out/bias"]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def recurrent(weights: dict, steps: np.ndarray) -> np.ndarray:
    for layer in ("lstm/lstm1", "lstm/lstm2"):
        hidden = cell = np.zeros(len(weights[f"{layer}/recurrent"]))
        outputs = []
        for step in steps:
            weighted_sum = (
                step @ weights[f"{layer}/kernel"]
                + hidden @ weights[f"{layer}/recurrent"]
            )
            input_gate, forget_gate, candidate, output_gate = np.split(
                weighted_sum + weights[f"{layer}/bias"], 4
            )
            cell = sigmoid(forget_gate) * cell + sigmoid(input_gate) * np.tanh(
                candidate
            )
            hidden = sigmoid(output_gate) * np.tanh(cell)
            outputs.append(hidden)
        steps = outputs
    return steps[-1] @ weights["lstm/out/kernel"] + weights["lstm/out/bias"]


def linear(weights: dict, steps: np.ndarray) -> np.ndarray:
    return weights["coefficients"] @ steps.ravel() + weights["intercept"]


def probabilities(data_dir: str, model, features: np.ndarray) -> np.ndarray:
    scaling_pdf = read_pandas_table(data_dir, "feature_scaling", "slot")
    tensors = read_pandas_table(data_dir, "network_weights", "tensor_name").itertuples()
    weights = {
        name: values.astype(float).reshape(dims) for name, dims, values in tensors
    }
    for name, values in read_pandas_table(
        data_dir, "linear_model", "label_idx"
    ).items():
        weights[name] = np.stack(values)
    scaled_features = (features - scaling_pdf["center"].to_numpy()) / scaling_pdf[
        "spread"
    ].to_numpy()
    logits = np.array([model(weights, row[:, None]) for row in scaled_features])
    return np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))


@pytest.fixture(scope="module")
def held_out(odd_dir) -> tuple[pd.Series, np.ndarray]:
    flows = read_pandas_table(odd_dir, "flow_splits").query("split == 'test'")
    feature_names = read_pandas_table(odd_dir, "feature_scaling", "slot")["feature"]
    return flows["label_idx"], flows[feature_names].to_numpy()


@pytest.mark.parametrize(
    "query, model",
    [(scoring.score_cnn, convolutional), (scoring.score_lstm, recurrent)],
)
def test_batch_scores_match_reference(spark, odd_dir, held_out, query, model):
    labels, features = held_out
    result = to_sorted_pandas(query(spark, odd_dir))
    expected = probabilities(odd_dir, model, features)
    assert result["label_idx"].equals(labels)
    np.testing.assert_allclose(np.stack(result["probabilities"]), expected, atol=1e-9)
    np.testing.assert_allclose(result["confidence"], expected.max(axis=1))
    np.testing.assert_array_equal(result["prediction"], expected.argmax(axis=1))


@pytest.mark.parametrize(
    "query, model",
    [(streams.stream_score_cnn, convolutional), (streams.stream_score_lstm, recurrent)],
)
def test_stream_scores_match_reference(spark, odd_dir, query, model):
    messages = (
        run_sql(DECODED_MESSAGES_SQL, odd_dir).to_pandas().set_index("message_id")
    )
    features = messages["features"].sort_index().apply(pd.Series).dropna()
    expected = probabilities(odd_dir, model, features.to_numpy())
    label_names = read_pandas_table(odd_dir, "label_mapping", "label_idx")["label_name"]

    result = to_sorted_pandas(query(spark, odd_dir), "message_id")
    assert list(result.index) == list(features.index)
    np.testing.assert_allclose(result["confidence"], expected.max(axis=1))
    np.testing.assert_array_equal(result["prediction"], expected.argmax(axis=1))
    assert result["predicted_label"].equals(result["prediction"].map(label_names))
    assert result["is_attack"].equals(result["prediction"] != 0)


def test_model_comparison_metrics_match_reference(spark, odd_dir, held_out):
    labels, features = held_out
    result = to_sorted_pandas(
        scoring.compare_saved_models(spark, odd_dir), "model_name"
    )
    for name, model in {"lr": linear, "cnn": convolutional, "lstm": recurrent}.items():
        expected = probabilities(odd_dir, model, features)
        predictions, num_classes = expected.argmax(axis=1), expected.shape[1]
        true_positives, support, predicted_counts = (
            np.bincount(class_ids, minlength=num_classes)
            for class_ids in (labels[labels == predictions], labels, predictions)
        )
        f1 = 2 * true_positives / np.maximum(support + predicted_counts, 1)
        metrics = [
            len(labels),
            true_positives.sum() / len(labels),
            f1 @ support / len(labels),
            f1.mean(),
        ]
        assert list(result.loc[name]) == pytest.approx(metrics)
