"""The arithmetic that a task does on one mini-batch: forward and backward passes in NumPy.

Both networks read a flow's inputs as a sequence with one channel, held as (step, flow, channel).
Their weights are named ``<layer>/<part>``, and kernels have the output channel last.
"""

import math
import sys
from collections.abc import Callable, Hashable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import pairwise
from typing import ClassVar

import numpy as np
from pyspark import cloudpickle

# Tasks receive this module with their closure, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DROPOUT = 0.5

# Threads divide an axis at multiples of this, since narrower products are rounded differently.
_SLICE_ALIGNMENT = 32

_CACHE_LINE_BYTES = 64

Weights = dict[str, np.ndarray]

Backward = Callable[[np.ndarray, Weights], np.ndarray]
"""Takes the gradient of a layer's output, records that of its weights, and gives its input's."""

Layer = Callable[[np.ndarray], tuple[np.ndarray, Backward]]


class Workspace:
    """The large arrays and the threads that a task keeps from one mini-batch to the next.

    Fresh memory costs a page fault for every few kilobytes, and a pass of the recurrent network
    fills over a hundred megabytes. Each pass overwrites what the one before kept for its gradients.
    With ``forward_only``, too little is kept to work them out. The arrays are left in ``memory``,
    where a later workspace can take them over.
    """

    def __init__(self, memory: dict | None = None, forward_only: bool = False):
        self.forward_only = forward_only
        self._arrays: dict[Hashable, np.ndarray] = {} if memory is None else memory
        self._pool = ThreadPoolExecutor()

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        self._pool.shutdown()

    def array(self, use: Hashable, shape: Sequence[int], dtype: np.dtype) -> np.ndarray:
        """An array with arbitrary contents, in the memory of the last one for that use."""
        key = (use, np.dtype(dtype))
        size = math.prod(shape)
        if key not in self._arrays or len(self._arrays[key]) < size:
            self._arrays[key] = _aligned_zeros([size], dtype)
        return self._arrays[key][:size].reshape(shape)

    def side_by_side(self, work: Callable, parts: Sequence) -> list:
        """The work's result for each part, with a thread for each. NumPy frees Python's lock."""
        others = self._pool.map(work, parts[1:])
        return [work(parts[0]), *others]


def _aligned_zeros(shape: Sequence[int], dtype: np.dtype) -> np.ndarray:
    """An array that starts at a cache line, so that no wide load or store straddles two."""
    size = math.prod(shape) * np.dtype(dtype).itemsize
    memory = np.zeros(size + _CACHE_LINE_BYTES, np.uint8)
    start = -memory.ctypes.data % _CACHE_LINE_BYTES
    return memory[start : start + size].view(dtype).reshape(shape)


def _dense(weights: Weights, name: str) -> Layer:
    """An affine map of the last axis."""
    kernel = weights[f"{name}/kernel"]
    matrix = kernel.reshape(-1, kernel.shape[-1])

    def forward(x):
        rows = x.reshape(-1, len(matrix))

        def backward(gradient, gradients):
            gradient = gradient.reshape(len(rows), -1)
            gradients[f"{name}/kernel"] = (rows.T @ gradient).reshape(kernel.shape)
            gradients[f"{name}/bias"] = gradient.sum(axis=0)
            return (gradient @ matrix.T).reshape(x.shape)

        output = rows @ matrix
        output += weights[f"{name}/bias"]
        return output.reshape(*x.shape[:-1], -1), backward

    return forward


def _relu(x):
    is_open = x > 0
    return np.maximum(x, 0), lambda gradient, _: gradient * is_open


def _dropout_mask(
    noise: np.random.Generator, shape: Sequence[int], space: Workspace
) -> np.ndarray:
    """Which values dropout lets through."""
    return (
        noise.random(dtype=np.float32, out=space.array("draws", shape, np.float32))
        >= DROPOUT
    )


def _dropout(noise: np.random.Generator | None, space: Workspace) -> Layer:
    def forward(x):
        if noise is None:
            return x, lambda gradient, _: gradient
        is_kept = _dropout_mask(noise, x.shape, space)
        mask = np.divide(is_kept, x.dtype.type(1 - DROPOUT), out=np.empty_like(x))
        return x * mask, lambda gradient, _: gradient * mask

    return forward


def _im2col(x):
    """Each step's channels between those of the steps before and after it, zero at the ends."""

    def backward(gradient, _):
        before, own, after = np.split(gradient, 3, axis=-1)
        own[:-1] += before[1:]
        own[1:] += after[:-1]
        return own

    joined = np.empty((*x.shape[:-1], 3 * x.shape[-1]), x.dtype)
    before, own, after = np.split(joined, 3, axis=-1)
    before[0], before[1:], own[:], after[:-1], after[-1] = 0, x[:-1], x, x[1:], 0
    return joined, backward


def _max_pool(x):
    """The larger of each two steps. An odd last step is dropped."""
    even = slice(0, len(x) - 1, 2)
    odd = slice(1, None, 2)
    shape, even_wins = x.shape, x[even] >= x[odd]

    def backward(gradient, _):
        routed = np.empty(shape, gradient.dtype)
        routed[-1] = 0
        np.multiply(gradient, even_wins, out=routed[even])
        np.subtract(gradient, routed[even], out=routed[odd])
        return routed

    return np.maximum(x[even], x[odd]), backward


def _flatten(x):
    steps, flows, channels = x.shape
    return (
        x.swapaxes(0, 1).reshape(flows, -1),
        lambda gradient, _: gradient.reshape(flows, steps, channels).swapaxes(0, 1),
    )


def _split_axis(size: int, threads: int) -> list[slice]:
    """An axis cut into at most so many even slices. A short rest stays with the last one."""
    units = size // _SLICE_ALIGNMENT
    count = max(min(threads, units), 1)
    starts = [_SLICE_ALIGNMENT * math.ceil(units * no / count) for no in range(count)]
    return [slice(*ends) for ends in pairwise([*starts, size])]


def _lstm_forward(halved: np.ndarray, stacked: np.ndarray, trace: np.ndarray) -> None:
    """Take some flows through all steps, writing each output into the next step of ``stacked``.

    A step leaves in ``trace`` its four gates, the cell before it and the tanh of the cell after it.
    A trace that is shorter than ``stacked`` is overwritten in turn.
    """
    units, flows = trace.shape[2:]
    trace[0, 4] = 0
    for step in range(len(stacked) - 1):
        record = trace[step % len(trace)]
        next_cell = trace[(step + 1) % len(trace), 4]
        gates, (take, keep, candidate, emit, cell, squashed) = record[:4], record
        np.matmul(halved, stacked[step], out=gates.reshape(-1, flows))
        # sigmoid(z) = tanh(z / 2) / 2 + 1 / 2, which never overflows.
        np.tanh(gates, out=gates)
        for block in (gates[:2], emit):
            block *= 0.5
            block += 0.5
        np.multiply(keep, cell, out=next_cell)
        next_cell += np.multiply(take, candidate, out=squashed)
        np.tanh(next_cell, out=squashed)
        stacked[step + 1, -units - 1 : -1] = emit * squashed


def _lstm_backward(
    matrix: np.ndarray,
    trace: np.ndarray,
    gradient: np.ndarray,
    of_gates: np.ndarray,
    of_x: np.ndarray,
) -> None:
    """From the gradient of the last few outputs, or of all, fill in those of gates and inputs."""
    (steps, channels, flows), unread = of_x.shape, len(of_x) - len(gradient)
    of_step = _aligned_zeros(trace[0, :4].shape, trace.dtype)
    of_stacked = _aligned_zeros((len(matrix), flows), trace.dtype)
    of_cell, output, term = _aligned_zeros(trace[0, :3].shape, trace.dtype)
    of_hidden, (of_take, of_keep, of_candidate, of_emit) = (
        of_stacked[channels:],
        of_step,
    )
    for step in reversed(range(steps)):
        take, keep, candidate, emit, cell, squashed = trace[step]
        if step >= unread:
            of_hidden += gradient[step - unread].T
        np.subtract(1, trace[step, :2], out=of_step[:2])
        np.subtract(1, np.square(candidate, out=of_candidate), out=of_candidate)
        np.subtract(1, emit, out=of_emit)

        np.multiply(emit, squashed, out=output)
        np.subtract(emit, np.multiply(output, squashed, out=term), out=term)
        of_cell += np.multiply(of_hidden, term, out=term)
        of_emit *= np.multiply(of_hidden, output, out=output)
        of_candidate *= np.multiply(of_cell, take, out=term)
        of_take *= np.multiply(term, candidate, out=term)
        of_cell *= keep
        of_keep *= np.multiply(of_cell, cell, out=term)

        of_gates[step] = of_step.reshape(-1, flows)
        np.matmul(matrix, of_step.reshape(-1, flows), out=of_stacked)
        of_x[step] = of_stacked[:channels]


def _lstm(
    weights: Weights,
    name: str,
    space: Workspace,
    threads: int,
    noise: np.random.Generator | None = None,
    last_only: bool = False,
) -> Layer:
    """An LSTM layer, with dropout on its input if there is ``noise``.

    Each step is one product with its input, the last output and a 1 stacked. Inside, flows are the
    last axis, so that every gate is a contiguous block. Threads divide the flows among them and,
    for the gradient of the weights, the gates. So no sum is ever divided.
    """
    names = [f"{name}/{part}" for part in ("kernel", "recurrent", "bias")]
    matrix = np.vstack([weights[part] for part in names])
    channels, (units, gate_count) = len(weights[names[0]]), weights[names[1]].shape
    # The sigmoid gates need half of their sums. Halving their weights instead is exact.
    halved = space.array((name, "halved"), matrix.T.shape, matrix.dtype)
    halved[:] = matrix.T
    halved[: 2 * units] *= 0.5
    halved[3 * units :] *= 0.5

    def forward(x):
        def array(use, *shape):
            return space.array((name, use), shape, x.dtype)

        steps, flows, _ = x.shape
        stacked = array("stacked", steps + 1, len(matrix), flows)
        is_kept = None if noise is None else _dropout_mask(noise, x.shape, space)

        def run_flows(share):
            own = stacked[..., share]
            given = x[:, share].swapaxes(1, 2)
            mask = None
            if is_kept is None:
                own[:-1, :channels] = given
            else:
                mask = array(("mask", share.start), *given.shape)
                mask[:] = is_kept[:, share].swapaxes(1, 2).copy()
                mask *= 1 / (1 - DROPOUT)
                np.multiply(given, mask, out=own[:-1, :channels])
            own[0, channels:-1], own[:, -1] = 0, 1
            traced_steps = 1 if space.forward_only else steps + 1
            trace = array(("trace", share.start), traced_steps, 6, units, own.shape[-1])
            _lstm_forward(halved, own, trace)
            return share, trace, mask

        runs = space.side_by_side(run_flows, _split_axis(flows, threads))

        def backward(gradient, gradients):
            of_outputs = gradient[None] if last_only else gradient
            of_x = array("of_x", steps, channels, flows)
            of_matrix = np.empty_like(matrix)
            of_gates = space.array("of_gates", (steps, gate_count, flows), x.dtype)

            def run_back(run):
                share, trace, mask = run
                of_own = of_x[..., share]
                of_own_gates = of_gates[..., share]
                _lstm_backward(
                    matrix[:-1], trace, of_outputs[:, share], of_own_gates, of_own
                )
                if mask is not None:
                    of_own *= mask

            def sum_steps(share):
                total, term = array(("sums", share.start), 2, *matrix[:, share].shape)
                total[:] = 0
                for step in reversed(range(steps)):
                    total += np.matmul(stacked[step], of_gates[step, share].T, out=term)
                of_matrix[:, share] = total

            space.side_by_side(run_back, runs)
            space.side_by_side(sum_steps, _split_axis(gate_count, len(runs)))
            parts = of_matrix[:channels], of_matrix[channels:-1], of_matrix[-1]
            gradients.update(zip(names, parts))
            return of_x.swapaxes(1, 2)

        outputs = stacked[1:, channels:-1].swapaxes(1, 2)
        return outputs[-1] if last_only else outputs, backward

    return forward


def _init_layer_weights(rng: np.random.Generator, name: str, *shape: int) -> Weights:
    """A Glorot-uniform kernel and a zero bias."""
    limit = np.sqrt(6 / (np.prod(shape[:-2]) * (shape[-2] + shape[-1])))
    kernel = rng.uniform(-limit, limit, shape)
    return {f"{name}/kernel": kernel, f"{name}/bias": np.zeros(shape[-1])}


@dataclass(frozen=True)
class Convolutional:
    """Twice a width-3 convolution with ReLU and max-pooling, then a dense layer with dropout."""

    filters: tuple[int, int] = (64, 128)
    dense_units: int = 200

    name: ClassVar[str] = "cnn"
    max_threads: ClassVar[int] = 1
    keeps_memory: ClassVar[bool] = False

    def new_weights(
        self, inputs: int, classes: int, rng: np.random.Generator
    ) -> Weights:
        """Random starting weights."""
        if inputs < 4:
            raise ValueError("pooling twice needs at least four features")
        first, second = self.filters
        return (
            _init_layer_weights(rng, "conv1", 3, 1, first)
            | _init_layer_weights(rng, "conv2", 3, first, second)
            | _init_layer_weights(rng, "dense", inputs // 4 * second, self.dense_units)
            | _init_layer_weights(rng, "out", self.dense_units, classes)
        )

    def layers(
        self,
        weights: Weights,
        noise: np.random.Generator | None,
        space: Workspace,
        threads: int,
    ) -> list[Layer]:
        """The network from input to class scores. Pooling before the ReLU halves its work."""
        return (
            [_im2col, _dense(weights, "conv1"), _max_pool, _relu]
            + [_im2col, _dense(weights, "conv2"), _max_pool, _relu]
            + [_flatten, _dense(weights, "dense"), _relu, _dropout(noise, space)]
            + [_dense(weights, "out")]
        )


@dataclass(frozen=True)
class Recurrent:
    """Two LSTM layers, each with dropout. The second one's last step gives the class scores."""

    units: tuple[int, int] = (200, 200)

    name: ClassVar[str] = "lstm"
    max_threads: ClassVar[int] = 4
    keeps_memory: ClassVar[bool] = True

    def new_weights(
        self, inputs: int, classes: int, rng: np.random.Generator
    ) -> Weights:
        """Random starting weights that carry every input through to the last step.

        The top-ranked features are read first, so they must be remembered longest. Forget gates
        start with memories of up to the whole sequence (Tallec and Ollivier, 2018), and the single
        input channel reaches each gate with unit variance.
        """
        weights = _init_layer_weights(rng, "out", self.units[1], classes)
        for name, channels, units in zip(
            ("lstm1", "lstm2"), (1, self.units[0]), self.units
        ):
            weights |= _init_layer_weights(rng, name, channels, 4 * units)
            weights[f"{name}/bias"][units : 2 * units] = np.log(
                rng.uniform(1, inputs, units)
            )
            weights[f"{name}/recurrent"] = np.linalg.qr(
                rng.normal(size=(4 * units, units))
            )[0].T
        weights["lstm1/kernel"] /= weights["lstm1/kernel"].std()
        return weights

    def layers(
        self,
        weights: Weights,
        noise: np.random.Generator | None,
        space: Workspace,
        threads: int,
    ) -> list[Layer]:
        """The network from input to class scores."""
        return [
            _lstm(weights, "lstm1", space, threads),
            _lstm(weights, "lstm2", space, threads, noise, last_only=True),
            _dropout(noise, space),
            _dense(weights, "out"),
        ]


Architecture = Convolutional | Recurrent


def run_network(
    architecture: Architecture,
    weights: Weights,
    inputs: np.ndarray,
    noise: np.random.Generator | None = None,
    threads: int = 1,
    space: Workspace | None = None,
) -> tuple[np.ndarray, Callable[[np.ndarray], Weights]]:
    """The class scores for a row of inputs per flow, with dropout if there is ``noise``.

    The second result turns the gradient of the class scores into that of the weights. It holds
    until the workspace is used again.
    """
    signal, backwards, space = inputs.T[:, :, None], [], space or Workspace()
    for layer in architecture.layers(weights, noise, space, threads):
        signal, backward = layer(signal)
        backwards.append(backward)

    def weight_gradients(gradient: np.ndarray) -> Weights:
        if space.forward_only:
            raise ValueError("a forward-only workspace gives no gradients")
        gradients: Weights = {}
        for backward in reversed(backwards):
            gradient = backward(gradient, gradients)
        return gradients

    return signal, weight_gradients
