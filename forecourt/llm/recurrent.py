"""A gated recurrent unit (Cho et al., 2014) with a class-factored softmax (Goodman, 2001).

Texts are arrays of token ids terminated by ``END``. A token's class is its id divided by the class
size. Sequences are batched in parallel lanes, so each time step takes only a few array operations.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np

from forecourt.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from forecourt.llm.learning import Adam

END = 0
PADDING = -1
MAX_LANES = 512
# Short token streams use fewer lanes so that they still yield this many updates.
MIN_UPDATES = 100
# Texts are scored in chunks of STRETCH_SYMBOLS tokens, enlarged as needed so that no text has more
# than MAX_STRETCHES chunks.
STRETCH_SYMBOLS = 8192
MAX_STRETCHES = 64


@dataclass(frozen=True)
class Network:
    """Network dimensions, with all parameters in one flat vector so replicas can be averaged."""

    hidden: int
    classes: int
    class_size: int
    values: np.ndarray

    @classmethod
    def from_frequencies(
        cls, frequencies: np.ndarray, hidden: int, seed: int
    ) -> Network:
        """Initialise a network to predict the unigram ``frequencies``, given as one row per class."""
        size = sum(
            map(math.prod, _parameter_shapes(hidden, *frequencies.shape).values())
        )
        network = cls(hidden, *frequencies.shape, np.zeros(size, np.float32))
        params = network.named(network.values)
        rng = np.random.default_rng(seed)
        for matrix in (params.embedding, params.input, params.recurrent):
            matrix[:] = rng.normal(0, 0.5 / math.sqrt(hidden), matrix.shape)
        # Initialise the update gates with memory timescales from two to about fifty steps.
        params.gate_bias[1] = np.linspace(0, 2, hidden)
        params.class_bias[:, 0] = np.log(frequencies.sum(axis=1) / frequencies.sum())
        params.member_bias[:, :, 0] = np.log(
            frequencies / frequencies.sum(axis=1, keepdims=True)
        )
        return network

    def named(self, vector: np.ndarray) -> SimpleNamespace:
        """Return named views into a flat parameter or gradient vector."""
        views = {}
        for name, shape in _parameter_shapes(
            self.hidden, self.classes, self.class_size
        ).items():
            size = math.prod(shape)
            views[name], vector = vector[:size].reshape(shape), vector[size:]
        return SimpleNamespace(**views)


def log_likelihoods(
    network: Network, tokens: np.ndarray, lengths: np.ndarray, window: int
) -> np.ndarray:
    """Return the natural log probability of each text, carrying hidden state across windows.

    Long texts are split into chunks that are scored in parallel. A chunk is rescored until its
    initial state matches the previous chunk's final state within rounding error, so the result is
    equivalent to one sequential pass. The gates decay old state, so this usually converges in two
    passes, and it never takes more passes than there are chunks.
    """
    params = network.named(network.values)
    stride = np.maximum(STRETCH_SYMBOLS, -(-lengths // MAX_STRETCHES))
    chunk_counts = -(-lengths // stride)
    text_ids = segment_ids(chunk_counts)
    chunk_offsets = (
        concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * stride[text_ids]
    )
    starts = lengths_to_offsets(lengths)[text_ids] + chunk_offsets
    sizes = np.minimum(lengths[text_ids] - chunk_offsets, stride[text_ids])

    initial, final = np.zeros((2, len(text_ids), network.hidden), network.values.dtype)
    totals = np.zeros(len(text_ids))
    tolerance = 64 * np.finfo(initial.dtype).eps
    stale = np.arange(len(text_ids))
    dependent = np.flatnonzero(chunk_offsets)
    while len(stale):
        totals[stale], final[stale] = _score_chunks(
            params, tokens, starts[stale], sizes[stale], initial[stale], window
        )
        stale = dependent[
            np.abs(initial[dependent] - final[dependent - 1]).max(axis=1) > tolerance
        ]
        initial[stale] = final[stale - 1]
    return np.bincount(text_ids, totals, len(lengths))


def train(
    network: Network, optimiser: Adam, tokens: np.ndarray, window: int, rate: float
) -> None:
    """Run one pass of truncated backpropagation through time.

    Hidden state carries across window boundaries, but gradients do not.
    """
    num_lanes = min(max(len(tokens) // (window * MIN_UPDATES), 1), MAX_LANES)
    padding = (0, -len(tokens) % num_lanes)
    inputs = (
        np.pad(np.roll(tokens, 1), padding, constant_values=END)
        .reshape(num_lanes, -1)
        .T
    )
    targets = np.pad(tokens, padding, constant_values=PADDING).reshape(num_lanes, -1).T
    state = np.zeros((num_lanes, network.hidden), network.values.dtype)
    for start in range(0, len(inputs), window):
        steps = slice(start, start + window)
        gradient, state = window_gradient(
            network, inputs[steps].copy(), targets[steps], state
        )
        optimiser.step(
            gradient / (window * num_lanes), rate * (num_lanes / MAX_LANES) ** 0.25
        )


def window_gradient(
    network: Network, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient of one window's negative log likelihood and the final hidden state."""
    gradient = np.zeros_like(network.values)
    params = network.named(network.values)
    grads = network.named(gradient)
    cache = _unroll(params, inputs, state)
    output = _predict(params, cache.after, targets)
    _unroll_backward(
        params,
        grads,
        cache,
        inputs,
        _output_backward(params, grads, output, inputs.shape),
    )
    return gradient, cache.after[-1]


def _parameter_shapes(
    hidden: int, classes: int, class_size: int
) -> dict[str, tuple[int, ...]]:
    """Return each parameter's shape. Gates are ordered as reset, update, candidate state."""
    return {
        "embedding": (classes * class_size, hidden),
        "input": (3, hidden, hidden),
        "recurrent": (3, hidden, hidden),
        "gate_bias": (3, 1, hidden),
        "class_weights": (classes, hidden),
        "class_bias": (classes, 1),
        "member_weights": (classes, class_size, hidden),
        "member_bias": (classes, class_size, 1),
    }


def _score_chunks(
    params: SimpleNamespace,
    tokens: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    states: np.ndarray,
    window: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's log probability and final hidden state, given its initial state."""
    totals = np.zeros(len(lengths))
    states = states.copy()
    longest_first = np.argsort(-lengths, kind="stable")
    for batch_start in range(0, len(lengths), MAX_LANES):
        lanes = longest_first[batch_start : batch_start + MAX_LANES]
        offset = 0
        while len(lanes):
            # Widen the window as lanes finish to keep the array size roughly constant.
            stop = min(offset + window * (MAX_LANES // len(lanes)), lengths[lanes[0]])
            steps = np.arange(offset, stop)[:, None]
            positions = starts[lanes] + np.minimum(steps, lengths[lanes] - 1)
            targets = np.where(steps < lengths[lanes], tokens[positions], PADDING)
            cache = _unroll(params, tokens[positions - 1], states[lanes])
            output = _predict(params, cache.after, targets)
            totals[lanes] += np.bincount(
                output.cells % len(lanes), output.log_chances, len(lanes)
            )
            last_steps = np.minimum(lengths[lanes], stop) - offset - 1
            states[lanes] = cache.after[last_steps, np.arange(len(lanes))]
            lanes, offset = lanes[lengths[lanes] > stop], stop
    return totals, states


def _unroll(
    params: SimpleNamespace, inputs: np.ndarray, state: np.ndarray
) -> SimpleNamespace:
    """Run the GRU forward over a (steps, lanes) token array. ``END`` resets a lane's state."""
    # The vocabulary is far smaller than the input, so precompute each entry's gate projections.
    input_projections = params.embedding @ params.input + params.gate_bias
    gates = np.empty((len(inputs), 3, *state.shape), state.dtype)
    reset_gated, after = np.empty((2, len(inputs), *state.shape), state.dtype)
    is_start, before = inputs == END, []
    one, half = np.array([1, 0.5], state.dtype)
    for step, has_start in enumerate(is_start.any(axis=1)):
        if has_start:
            state = state.copy()
            state[is_start[step]] = 0
        before.append(state)
        gate = input_projections.take(
            inputs[step], axis=1, out=gates[step], mode="clip"
        )
        sigmoid_gates = gate[:2]
        candidate = gate[2]
        state_projections = state @ params.recurrent
        sigmoid_gates += state_projections[:2]
        # (1 + tanh(x)) / 2 equals sigmoid(2x) and cannot overflow.
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += one
        sigmoid_gates *= half
        candidate += np.multiply(gate[0], state_projections[2], out=reset_gated[step])
        np.tanh(candidate, out=candidate)
        state = np.subtract(state, candidate, out=after[step])
        state *= gate[1]
        state += candidate
    return SimpleNamespace(
        gates=gates, fresh=is_start, before=before, recalled=reset_gated, after=after
    )


def _unroll_backward(
    params: SimpleNamespace,
    grads: SimpleNamespace,
    cache: SimpleNamespace,
    inputs: np.ndarray,
    output_grads: np.ndarray,
) -> None:
    """Backpropagate through the window, overwriting the cached gates with their gradients."""
    state_grad = np.zeros_like(cache.after[0])
    recurrent_t = params.recurrent.transpose(0, 2, 1).copy()
    for step in reversed(range(len(inputs))):
        reset, update, candidate = gate_grads = cache.gates[step]
        state_grad += output_grads[step]
        prev_state_grad = state_grad * update
        state_grad -= prev_state_grad
        candidate_grad = state_grad * (1 - candidate * candidate)
        np.multiply(state_grad, cache.after[step] - candidate, out=update)
        np.multiply(candidate_grad, reset, out=candidate)
        np.multiply(candidate_grad - candidate, cache.recalled[step], out=reset)
        gate_grads[:2] *= 2
        grads.recurrent += cache.before[step].T @ gate_grads
        for gate_contribution in gate_grads @ recurrent_t:
            prev_state_grad += gate_contribution
        state_grad, gate_grads[2] = prev_state_grad, candidate_grad
        state_grad[cache.fresh[step]] = 0

    steps, lanes = np.divmod(
        np.argsort(inputs, axis=None, kind="stable"), inputs.shape[1]
    )
    counts = np.bincount(inputs.ravel(), minlength=len(grads.embedding))
    rows = 3 * inputs.shape[1] * steps + lanes
    offsets = lengths_to_offsets(counts)[:-1][counts > 0]
    flat = cache.gates.reshape(3 * inputs.size, -1)
    token_grads = np.zeros_like(grads.embedding)
    for gate in range(3):
        token_grads[counts > 0] = np.add.reduceat(
            flat.take(rows + gate * inputs.shape[1], 0), offsets
        )
        grads.gate_bias[gate] = token_grads.sum(axis=0)
        grads.input[gate] = params.embedding.T @ token_grads
        grads.embedding += token_grads @ params.input[gate].T


def _predict(
    params: SimpleNamespace, after: np.ndarray, targets: np.ndarray
) -> SimpleNamespace:
    """Score each target as log P(class) + log P(target | class)."""
    flat_targets, (n_classes, class_size, _) = (
        targets.ravel(),
        params.member_weights.shape,
    )
    indices = np.argsort(flat_targets, kind="stable")[
        np.count_nonzero(flat_targets == PADDING) :
    ]
    tokens = flat_targets.take(indices)
    classes = tokens // class_size
    states = after.reshape(len(flat_targets), -1).take(indices, axis=0)
    bounds = np.searchsorted(
        classes, np.arange(n_classes + 1, dtype=classes.dtype)
    ).tolist()
    runs = [
        (i, slice(lo, hi))
        for i, (lo, hi) in enumerate(zip(bounds, bounds[1:]))
        if lo < hi
    ]

    member_logits = np.empty((class_size, len(indices)), states.dtype)
    for i, run in runs:
        np.add(
            params.member_weights[i] @ states[run].T,
            params.member_bias[i],
            out=member_logits[:, run],
        )
    class_logits = params.class_weights @ states.T
    class_logits += params.class_bias
    levels = _Softmax(class_logits, classes), _Softmax(
        member_logits, tokens - classes * class_size
    )
    log_probs = levels[0].log_chances + levels[1].log_chances
    return SimpleNamespace(
        cells=indices, states=states, runs=runs, levels=levels, log_chances=log_probs
    )


def _output_backward(
    params: SimpleNamespace,
    grads: SimpleNamespace,
    output: SimpleNamespace,
    shape: tuple[int, int],
) -> np.ndarray:
    """Backpropagate through the output layer and return hidden state gradients by step and lane.

    Padded positions index a trailing row of zeros.
    """
    class_grads, member_grads = (level.errors() for level in output.levels)
    state_grads = np.zeros(
        (len(output.cells) + 1, params.embedding.shape[1]), class_grads.dtype
    )
    np.dot(class_grads, output.states, out=grads.class_weights)
    class_grads.sum(axis=1, keepdims=True, out=grads.class_bias)
    np.dot(class_grads.T, params.class_weights, out=state_grads[:-1])
    for i, run in output.runs:
        np.matmul(member_grads[:, run], output.states[run], out=grads.member_weights[i])
        member_grads[:, run].sum(axis=1, keepdims=True, out=grads.member_bias[i])
        state_grads[run] += member_grads[:, run].T @ params.member_weights[i]
    row_indices = np.full(math.prod(shape), len(output.cells))
    row_indices[output.cells] = np.arange(len(output.cells))
    return state_grads.take(row_indices.reshape(shape), axis=0)


class _Softmax:
    """A column-wise softmax with one target per column. Overwrites ``logits`` in place."""

    def __init__(self, logits: np.ndarray, targets: np.ndarray) -> None:
        logits -= logits.max(axis=0)
        self._targets = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
        target_logits = logits.take(self._targets)
        self._odds = np.exp(logits, out=logits)
        self._totals = self._odds.sum(axis=0)
        self.log_chances = target_logits - np.log(self._totals)

    def errors(self) -> np.ndarray:
        """Return the gradient of the negative log likelihood with respect to the logits.

        The gradient is computed in place, so call this only once.
        """
        self._odds *= 1 / self._totals
        self._odds.ravel()[self._targets] -= 1
        return self._odds
