"""Executor-side functions for training and scoring networks on Arrow batches."""

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle

from tapwarden.models.networks.kernels import (
    Architecture,
    Weights,
    Workspace,
    run_network,
)
from tapwarden.operators.evaluation import PROBABILITY_EPSILON

# Pickle this module into task closures so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOTALS_SCHEMA = "flows bigint, loss double, correct bigint"

# ``state`` stacks the flattened weights and Adam's two moments. ``origin`` holds the weights at the
# start of the wave (one round of parallel training and model averaging), and ``earlier`` holds the
# running totals from the epoch's previous waves.
UPDATE_SCHEMA = (
    f"block bigint, {TOTALS_SCHEMA}, state binary, origin binary, earlier array<double>"
)
_TOTALS_COLUMNS = ("flows", "loss", "correct")

# Adam hyperparameters: beta1, beta2 and epsilon.
_FIRST_DECAY = 0.9
_SECOND_DECAY = 0.999
_EPSILON = 1e-7

_SCORING_BATCH_SIZE = 128

# Adam updates the weights in chunks of this size so intermediate results stay in the CPU cache.
_ADAM_CHUNK_SIZE = 16_384

# Scoring and validation inputs are clipped to this magnitude so that sums stay finite.
# Training inputs need no clipping because they are scaled by their own standard deviation.
_MAX_INPUT_VALUE = 1e300

Shapes = dict[str, tuple[int, ...]]


def unflatten(vector: np.ndarray, shapes: Shapes) -> Weights:
    """Split a flat vector into named tensors that are views of it."""
    end_offsets = np.cumsum([np.prod(shape) for shape in shapes.values()])
    chunks = np.split(vector, end_offsets[:-1])
    return {name: chunk.reshape(shapes[name]) for name, chunk in zip(shapes, chunks)}


def flatten(tensors: Weights, shapes: Shapes) -> np.ndarray:
    """Concatenate tensors into a flat vector. This is the inverse of ``unflatten``."""
    return np.concatenate([tensors[name].ravel() for name in shapes])


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _build_single_row_batch(**values: object) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([values])


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def _cross_entropy(probabilities: np.ndarray, labels: np.ndarray) -> np.ndarray:
    true_class_probs = probabilities[np.arange(len(labels)), labels].astype(np.float64)
    return -np.log(true_class_probs.clip(PROBABILITY_EPSILON, 1 - PROBABILITY_EPSILON))


def _get_workspace(memory: Broadcast | None, forward_only: bool = False) -> Workspace:
    """Create a workspace backed by this Python worker's copy of the broadcast dict, if given.

    A worker runs one task at a time and keeps its copy until it runs a task without that broadcast.
    """
    return Workspace(memory.value if memory else None, forward_only)


def class_scores(
    architecture: Architecture,
    weights: Weights,
    inputs: np.ndarray,
    memory: Broadcast | None = None,
    threads: int = 1,
) -> np.ndarray:
    """Compute double-precision class scores in mini-batches, given one input row per flow."""
    weights_f64 = {name: tensor.astype(np.float64) for name, tensor in weights.items()}
    inputs = inputs.clip(-_MAX_INPUT_VALUE, _MAX_INPUT_VALUE)
    batch_size = _SCORING_BATCH_SIZE * threads
    mini_batches = np.split(inputs, range(batch_size, len(inputs), batch_size))
    space = _get_workspace(memory, forward_only=True)
    with space, np.errstate(over="ignore", invalid="ignore"):
        scores = [
            run_network(architecture, weights_f64, batch, threads=threads, space=space)[
                0
            ]
            for batch in mini_batches
        ]
    return np.concatenate(scores)


@dataclass(frozen=True)
class Scorer:
    """Standardizes raw features and scores them with a network."""

    architecture: Architecture
    weights: Weights
    centers: tuple[float, ...]
    spreads: tuple[float, ...]

    def class_scores(self, features: pa.Array) -> pa.Array:
        """Return double-precision class scores per flow, or null if any feature is missing."""
        values = (
            features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1)
        )
        with np.errstate(over="ignore", invalid="ignore"):
            inputs = (values - self.centers) / self.spreads
        scores = class_scores(self.architecture, self.weights, inputs)
        offsets = np.arange(0, scores.size + 1, scores.shape[1], dtype=np.int32)
        is_incomplete = pa.array(np.isnan(values).any(axis=1))
        return pa.ListArray.from_arrays(offsets, scores.ravel(), mask=is_incomplete)


def total_loss(
    architecture: Architecture,
    weights: Broadcast,
    memory: Broadcast | None,
    threads: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row with the task's flow count, total cross-entropy and correct prediction count."""
    num_flows, loss, num_correct = 0, 0.0, 0
    for batch in batches:
        inputs = _to_matrix(batch["inputs"])
        labels = batch["label_idx"].to_numpy()
        probabilities = _softmax(
            class_scores(architecture, weights.value, inputs, memory, threads)
        )
        num_flows += len(labels)
        loss += _cross_entropy(probabilities, labels).sum()
        num_correct += np.count_nonzero(probabilities.argmax(axis=1) == labels)
    yield _build_single_row_batch(flows=num_flows, loss=loss, correct=num_correct)


@dataclass(frozen=True)
class Position:
    """Training state between two waves, including the epoch's running totals."""

    state: np.ndarray
    last_move: np.ndarray
    totals: tuple[float, ...] = (0.0, 0.0, 0.0)

    @classmethod
    def after(cls, updates: pa.Table | pa.StructArray) -> "Position":
        """Merge a wave's block updates into the next training state."""
        update = _merge_updates(updates.to_pylist())
        state = _deserialize_state(update)
        prev_weights = np.frombuffer(update["origin"], np.float32)
        totals = tuple(
            total + update[name]
            for name, total in zip(_TOTALS_COLUMNS, update["earlier"])
        )
        return cls(state, state[0] - prev_weights, totals)


@dataclass(frozen=True)
class TrainingJobSpec:
    """Parameters shared by all tasks in a wave. ``start`` is only set for an epoch's first wave."""

    architecture: Architecture
    shapes: Shapes
    start: Broadcast | None
    steps_taken: int
    learning_rate: float
    block_momentum: float
    batch_size: int
    seed: int
    threads: int = 1
    memory: Broadcast | None = None


def train_blocks(
    job: TrainingJobSpec, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train on each block of flows with one Adam step per mini-batch, and yield its updated state.

    Each input row holds one block and, if ``job.start`` is unset, the previous wave's ``updates``.
    The RNG is seeded from the job and block ID, so results do not depend on task assignment or
    retries.
    """
    for batch in batches:
        if job.start:
            start = Position(*job.start.value)
        else:
            start = Position.after(batch["updates"][0].values)
        for block_id, flows in zip(batch["block"].to_pylist(), batch["flows"]):
            with _get_workspace(job.memory) as space:
                update = _train_block(job, start, block_id, flows.values, space)
            yield update


def _train_block(
    job: TrainingJobSpec,
    start: Position,
    block_id: int,
    block: pa.StructArray,
    space: Workspace,
) -> pa.RecordBatch:
    inputs = _to_matrix(block.field("inputs"))
    labels, sample_weights = (
        block.field(name).to_numpy() for name in ("label_idx", "class_weight")
    )
    rng = np.random.default_rng([job.seed, job.steps_taken, block_id])
    state = start.state.copy()
    state[0] += job.block_momentum * start.last_move
    weights = unflatten(state[0], job.shapes)
    num_flows, loss, num_correct = len(labels), 0.0, 0
    mini_batches = np.split(
        rng.permutation(num_flows), range(job.batch_size, num_flows, job.batch_size)
    )
    for step, indices in enumerate(mini_batches, job.steps_taken + 1):
        scores, backward = run_network(
            job.architecture, weights, inputs[indices], rng, job.threads, space
        )
        probabilities = _softmax(scores)
        loss += _cross_entropy(probabilities, labels[indices]) @ sample_weights[indices]
        num_correct += np.count_nonzero(probabilities.argmax(axis=1) == labels[indices])
        d_scores = probabilities - (
            labels[indices, None] == np.arange(probabilities.shape[1])
        )
        d_scores *= sample_weights[indices, None] / job.batch_size
        _adam_step(
            state, flatten(backward(d_scores), job.shapes), step, job.learning_rate
        )
    totals = {"flows": num_flows, "loss": loss, "correct": num_correct}
    start_fields = {"origin": start.state[0].tobytes(), "earlier": start.totals}
    return _build_single_row_batch(
        block=block_id, **totals, state=state.tobytes(), **start_fields
    )


def _adam_step(
    state: np.ndarray, gradient: np.ndarray, step: int, learning_rate: float
) -> None:
    step_size = (
        learning_rate * (1 - _SECOND_DECAY**step) ** 0.5 / (1 - _FIRST_DECAY**step)
    )
    for start in range(0, len(gradient), _ADAM_CHUNK_SIZE):
        chunk = slice(start, start + _ADAM_CHUNK_SIZE)
        weights, first_moment, second_moment = state[:, chunk]
        first_moment += (gradient[chunk] - first_moment) * (1 - _FIRST_DECAY)
        second_moment += (gradient[chunk] ** 2 - second_moment) * (1 - _SECOND_DECAY)
        weights -= step_size * first_moment / (np.sqrt(second_moment) + _EPSILON)


def _deserialize_state(update: dict) -> np.ndarray:
    return np.frombuffer(update["state"], np.float32).reshape(3, -1)


def _merge_updates(updates: list[dict]) -> dict:
    rows = sorted(updates, key=lambda row: row["block"])
    totals = {name: sum(row[name] for row in rows) for name in _TOTALS_COLUMNS}
    state = sum(
        _deserialize_state(row) * (row["flows"] / totals["flows"]) for row in rows
    )
    return rows[0] | totals | {"state": state.tobytes()}


def average_updates(updates: pa.Table) -> pa.Table:
    """Merge block updates into one row, averaging their states weighted by flow count."""
    return pa.Table.from_pylist([_merge_updates(updates.to_pylist())])
