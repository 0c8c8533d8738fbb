"""Tests for model promotion after retraining. All messages are synthetic."""

import json
from datetime import datetime

import numpy as np
import pytest

from tapwarden.models.logistic import LinearModel
from tapwarden.models.scaling import Scaling
from tapwarden.operators.labels import ClassDictionary
from tapwarden.plans.retraining import ModelRegistry, retrain_and_promote
from tapwarden.sources.tables import local_table, read_table
from tapwarden.sources.topics import MESSAGE_SCHEMA
from tests.training_tables import CLASSES, SIGNAL_FEATURES

ALWAYS_BENIGN_MODEL = LinearModel(
    Scaling(SIGNAL_FEATURES, (0,) * 4, (1,) * 4), np.eye(6)[0], np.zeros((6, 4))
)


def test_promotes_candidate_only_if_fully_saved_and_better(
    spark, training_dir, folder, monkeypatch
):
    flow = dict.fromkeys(SIGNAL_FEATURES, 0.0)
    payloads = [
        *(
            json.dumps(flow | {"label_idx": label_idx})
            for label_idx in (0, 0, 99, None)
        ),
        "{",
        None,
    ]
    rows = [
        (message_id, datetime(2030, 1, 1), payload)
        for message_id, payload in enumerate(payloads)
    ]
    messages = local_table(spark, rows, MESSAGE_SCHEMA)
    splits = read_table(spark, training_dir, "flow_splits")
    registry = ModelRegistry(spark, folder)
    baseline_version = registry.add(ALWAYS_BENIGN_MODEL, ClassDictionary(CLASSES))
    registry.serve(baseline_version)

    def raise_connection_error(*_) -> None:
        raise ConnectionError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Scaling, "save", raise_connection_error)
        retrain_and_promote(splits, messages, registry)
    assert registry.record() == {"served": baseline_version}

    record_without_val = retrain_and_promote(
        splits.where("split != 'val'"), messages, registry
    )
    assert (record_without_val["promoted"], record_without_val["served"]) == (
        False,
        baseline_version,
    )

    record = retrain_and_promote(splits, messages, registry)
    assert record["promoted"] and record["served"] == record["candidate"]
    assert record["messages"] == {"used": 2, "left_out": 4}
    assert record["training_rows"] == splits.where("split = 'train'").count() + 2
    assert registry.load().coefficients.any()
