"""Tests for CNN and LSTM gradients, training task scheduling and full network runs."""

import json
import os
import pickle
import tracemalloc
from dataclasses import replace
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import TaskContext

from tapwarden.models.networks import tasks
from tapwarden.models.networks.kernels import (
    Convolutional,
    Recurrent,
    Workspace,
    run_network,
)
from tapwarden.queries import inputs
from tapwarden.session import (
    cores_per_task,
    build_resource_profile,
    max_concurrent_tasks,
)
from tapwarden.settings import NetworkSettings

SHORT_TRAINING_SETTINGS = NetworkSettings(
    epoch_limit=4, batch_size=32, learning_rate=0.002
)
SMALL_CNN = Convolutional(filters=(4, 4), dense_units=16)


@pytest.mark.parametrize("architecture", [Convolutional((2, 3), 5), Recurrent((3, 4))])
def test_gradients_match_finite_differences(architecture):
    rng = np.random.default_rng(0)
    weights = architecture.new_weights(9, 3, rng)
    weights = {
        name: weight + rng.normal(0, 0.1, weight.shape)
        for name, weight in weights.items()
    }
    features = rng.normal(size=(6, 9))
    score_grads = rng.normal(size=(6, 3))

    def run_forward(overrides: dict):
        return run_network(
            architecture, weights | overrides, features, np.random.default_rng(1)
        )

    gradients = run_forward({})[1](score_grads)
    for name, tensor in weights.items():
        delta = 1e-6 * rng.normal(size=tensor.shape)
        central_diff = (
            run_forward({name: tensor + delta})[0]
            - run_forward({name: tensor - delta})[0]
        ) / 2
        assert (gradients[name] * delta).sum() == pytest.approx(
            (central_diff * score_grads).sum(), 1e-5
        )


@pytest.fixture
def fetched_states(spark, monkeypatch) -> list[int]:
    """Record the number of training states each toArrow call collects to the driver."""
    counts, dataframe_cls = [], type(spark.range(0))
    original_to_arrow = dataframe_cls.toArrow

    def to_arrow_spy(df):
        table = original_to_arrow(df)
        if "state" in table.column_names:
            counts.append(table.num_rows)
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", to_arrow_spy)
    return counts


@pytest.mark.parametrize("flows", [1, 65, 256])
def test_scores_and_gradients_are_independent_of_thread_count(flows):
    rng = np.random.default_rng(0)
    architecture = Recurrent((24, 40))
    weights = architecture.new_weights(6, 3, rng)
    features = rng.normal(size=(flows, 6))
    score_grads = rng.normal(size=(flows, 3))

    def run_forward_backward(threads: int) -> dict:
        dropout_rng = np.random.default_rng(1)
        scores, backward = run_network(
            architecture, weights, features, dropout_rng, threads
        )
        return backward(score_grads) | {"scores": scores}

    single_threaded, *multithreaded_results = map(run_forward_backward, (1, 2, 3, 4))
    for name, tensor in single_threaded.items():
        for result in multithreaded_results:
            np.testing.assert_allclose(result[name], tensor, rtol=0, atol=1e-12)


@pytest.mark.parametrize(
    "master, slots, settings, cores",
    [
        ("local[2]", 2, {}, 1),
        ("local[8]", 8, {}, 2),
        ("local-cluster[3,4,1024]", 12, {}, 2),
        ("yarn", 12, {"spark.executor.cores": "4"}, 2),
        ("yarn", 400, {"spark.executor.cores": "4"}, 4),
        ("yarn", 400, {}, 1),
        ("yarn", 400, {"spark.executor.cores": "4", "spark.task.cpus": "2"}, 1),
        (
            "yarn",
            400,
            {"spark.executor.cores": "4", "spark.dynamicAllocation.enabled": "true"},
            1,
        ),
    ],
)
def test_cores_per_task_for_four_blocks_is_limited_to_available_cores(
    master, slots, settings, cores
):
    context = SimpleNamespace(master=master, defaultParallelism=slots)
    assert (
        cores_per_task(SimpleNamespace(sparkContext=context, conf=settings), 4) == cores
    )


def test_resource_profile_reserves_cores_only_on_cluster(spark):
    cluster_session = SimpleNamespace(sparkContext=SimpleNamespace(master="yarn"))
    assert build_resource_profile(cluster_session, 2).taskResources["cpus"].amount == 2
    assert (
        build_resource_profile(cluster_session, 1) is None
        and build_resource_profile(spark, 2) is None
    )


def measure_peak_memory(func) -> int:
    """Return the peak newly allocated memory, in bytes, while running `func`."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def recurrent_pass(flows: int, threads: int, space: Workspace | None = None) -> dict:
    rng = np.random.default_rng(flows)
    architecture = Recurrent((24, 40))
    weights = architecture.new_weights(28, 3, rng)
    features = rng.normal(size=(flows, 28))
    score_grads = rng.normal(size=(flows, 3))
    scores, backward = run_network(architecture, weights, features, rng, threads, space)
    return backward(score_grads) | {"scores": scores}


@pytest.mark.parametrize("threads", [1, 2])
def test_workspace_reuse_reduces_allocations_without_changing_results(threads):
    buffers = {}
    with Workspace(buffers) as workspace:
        for num_flows in (70, 256, 1, 130):
            expected = recurrent_pass(num_flows, threads)
            np.testing.assert_equal(
                recurrent_pass(num_flows, threads, workspace), expected
            )
            for buffer in buffers.values():
                buffer.fill(np.nan)
        run_full_batch = partial(recurrent_pass, 256, threads)
        assert (
            measure_peak_memory(partial(run_full_batch, workspace))
            < measure_peak_memory(run_full_batch) / 10
        )


def test_scoring_does_not_cache_gate_activations():
    rng = np.random.default_rng(0)
    architecture = Recurrent((40, 40))
    weights = architecture.new_weights(28, 3, rng)
    features = rng.normal(size=(128, 28))
    run_scoring = partial(tasks.class_scores, architecture, weights, features)
    run_training_pass = partial(run_network, architecture, weights, features)
    np.testing.assert_array_equal(run_scoring(), run_training_pass()[0])
    assert measure_peak_memory(run_scoring) < measure_peak_memory(run_training_pass) / 3
    with pytest.raises(ValueError, match="no gradients"):
        run_training_pass(space=Workspace(forward_only=True))[1](run_scoring())


@pytest.mark.parametrize(
    "master, slots, settings, cores, count",
    [
        ("local[8]", 8, {}, 2, 4),
        ("yarn", 12, {"spark.executor.cores": "4"}, 2, 6),
        ("yarn", 10, {"spark.executor.cores": "5"}, 2, 4),
        ("yarn", 12, {"spark.executor.cores": "4", "spark.task.cpus": "2"}, 1, 6),
        ("yarn", 400, {}, 1, 400),
    ],
)
def test_multicore_task_concurrency_is_computed_per_executor(
    master, slots, settings, cores, count
):
    context = SimpleNamespace(master=master, defaultParallelism=slots)
    assert (
        max_concurrent_tasks(
            SimpleNamespace(sparkContext=context, conf=settings), cores
        )
        == count
    )


@pytest.fixture
def validation_tasks(tmp_path, monkeypatch):
    """Return a function that lists the task count of each validation stage run so far."""

    def record_task(total_loss, *args):
        task_context = TaskContext.get()
        stage_dir = Path(tmp_path, f"validation-{task_context.stageId():09d}")
        stage_dir.mkdir(exist_ok=True)
        Path(stage_dir, str(task_context.partitionId())).touch()
        yield from total_loss(*args)

    monkeypatch.setattr(tasks, "total_loss", partial(record_task, tasks.total_loss))
    return lambda: [
        len(os.listdir(stage_dir))
        for stage_dir in sorted(tmp_path.glob("validation-*"))
    ]


@pytest.mark.parametrize("flows", [1, 300, 600])
def test_multithreaded_scoring_matches_single_threaded(flows):
    rng = np.random.default_rng(0)
    architecture = Recurrent((24, 40))
    weights = architecture.new_weights(6, 3, rng)
    features = rng.normal(size=(flows, 6))
    run_scoring = partial(tasks.class_scores, architecture, weights, features)
    np.testing.assert_allclose(
        run_scoring(threads=2), run_scoring(), rtol=0, atol=1e-12
    )


def test_adam_updates_all_weights_without_full_size_temporary_arrays():
    gradient = np.random.default_rng(0).choice(np.float32([-2, -0.5, 1, 3]), 300_001)
    state = np.zeros((3, len(gradient)), np.float32)
    assert (
        measure_peak_memory(partial(tasks._adam_step, state, gradient, 1, 0.01))
        < gradient.nbytes / 3
    )
    expected = [-0.01 * np.sign(gradient), 0.1 * gradient, 0.001 * gradient**2]
    np.testing.assert_allclose(state, expected, rtol=1e-4)
