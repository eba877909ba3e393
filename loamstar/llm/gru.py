"""A bidirectional GRU for per-byte sequence labelling, trained with backpropagation through time.

The gates use hard sigmoid and the candidate state uses softsign, which cost a third as much as the
exponential activations. Both directions are computed in one step, along an axis of length two. Symbol
arrays have shape (time, windows), and short windows are right-padded with ``PADDING``.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

PADDING = 256

_NUM_SYMBOLS = PADDING + 1
_MOMENTUM, _MEMORY = 0.9, 0.99


class Weights(NamedTuple):
    """GRU parameters in gate order update, reset, candidate. Padding inputs stay zero to keep a zero state at zero."""

    inputs: np.ndarray  # (gate, direction * symbol, unit)
    recurrent: np.ndarray  # (gate, direction, unit, unit)
    output: np.ndarray  # (direction, label, unit)
    bias: np.ndarray  # (label,)


def init_weights(num_labels: int, units: int, rng: np.random.Generator) -> Weights:
    """Initialize small random weights, with the update and reset gates centred on 0.5."""
    inputs = rng.normal(
        [[[[0.5]]], [[[0.5]]], [[[0]]]], 0.1, (3, 2, _NUM_SYMBOLS, units)
    )
    inputs[:, :, PADDING] = 0
    recurrent = rng.normal(0, 0.1, (3, 2, units, units))
    output = rng.normal(0, 0.3, (2, num_labels, units))
    params = inputs.reshape(3, -1, units), recurrent, output, np.zeros(num_labels)
    return Weights(*(param.astype(np.float32) for param in params))


def _input_indices(symbols: np.ndarray) -> np.ndarray:
    return np.stack([symbols, symbols[::-1] + _NUM_SYMBOLS], axis=1).astype(np.intp)


def _forward_steps(
    weights: Weights, symbols: np.ndarray, states: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Fill ``states`` (direction, time + 1, window, unit). Yield per-step gates and recurrent terms in reused buffers."""
    gates, recurrent = np.empty((2, 3, *states[:, 0].shape), states.dtype)
    (update, reset, candidate), sigmoids, scratch = (
        gates,
        gates[:2],
        np.empty_like(gates[0]),
    )
    for t, indices in enumerate(_input_indices(symbols)):
        state = states[:, t]
        weights.inputs.take(indices, axis=1, out=gates, mode="clip")
        np.matmul(state, weights.recurrent, out=recurrent)
        sigmoids += recurrent[:2]
        sigmoids.clip(0, 1, out=sigmoids)
        candidate += np.multiply(reset, recurrent[2], out=scratch)
        candidate /= np.add(np.abs(candidate, out=scratch), 1, out=scratch)
        np.multiply(np.subtract(candidate, state, out=scratch), update, out=scratch)
        np.add(state, scratch, out=states[:, t + 1])
        yield gates, recurrent


def _init_states(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    states = np.empty(
        (2, len(symbols) + 1, symbols.shape[1], weights.inputs.shape[2]),
        weights.inputs.dtype,
    )
    states[:, 0] = 0
    return states


def _softmax_labels(weights: Weights, states: np.ndarray) -> np.ndarray:
    _, steps, num_windows, units = states.shape
    logits = weights.output @ states[:, 1:].reshape(2, -1, units).transpose(0, 2, 1)
    forward, backward = logits.reshape(2, -1, steps - 1, num_windows)
    forward += backward[:, ::-1]
    forward += weights.bias[:, None, None]
    forward -= forward.max(axis=0)
    np.exp(forward, out=forward)
    forward /= forward.sum(axis=0)
    return forward


def label_probabilities(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    """Return the label probabilities at each position, with shape (label, time, window)."""
    states = _init_states(weights, symbols)
    for _ in _forward_steps(weights, symbols, states):
        pass
    return _softmax_labels(weights, states)


def loss_and_gradient(
    weights: Weights, symbols: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Return the mean cross-entropy loss over non-padding positions, and its gradient."""
    states = _init_states(weights, symbols)
    activations = [
        (gates.copy(), recurrent[2].copy())
        for gates, recurrent in _forward_steps(weights, symbols, states)
    ]
    probabilities = _softmax_labels(weights, states)
    loss_weights = ((symbols != PADDING) / np.count_nonzero(symbols != PADDING)).astype(
        states.dtype
    )
    one_hot = np.arange(len(weights.bias))[:, None, None] == labels
    loss = -(np.log((probabilities * one_hot).sum(axis=0) + 1e-30) * loss_weights).sum()

    d_logits = (probabilities - one_hot) * loss_weights
    d_logits = np.stack([d_logits, d_logits[:, ::-1]]).reshape(2, len(weights.bias), -1)
    d_states = (d_logits.transpose(0, 2, 1) @ weights.output).reshape(
        states[:, 1:].shape
    )
    d_gates, d_recurrent = np.empty((2, 3, *d_states.shape), states.dtype)
    transposed = np.ascontiguousarray(weights.recurrent.transpose(0, 1, 3, 2))
    d_state = 0
    for t in reversed(range(len(symbols))):
        (update, reset, candidate), recurrent = activations[t]
        d_state = d_state + d_states[:, t]
        d_candidate = d_state * update * np.square(1 - np.abs(candidate))
        d_update = d_state * (candidate - states[:, t]) * ((update > 0) & (update < 1))
        d_reset = d_candidate * recurrent * ((reset > 0) & (reset < 1))
        d_gates[:, :, t] = d_update, d_reset, d_candidate
        d_recurrent[:, :, t] = d_update, d_reset, d_candidate * reset
        d_state = d_state * (1 - update) + (d_recurrent[:, :, t] @ transposed).sum(
            axis=0
        )

    units = states.shape[3]
    indices = _input_indices(symbols).transpose(1, 0, 2).ravel()
    d_gates_by_unit = d_gates.reshape(3, -1, units).transpose(0, 2, 1)
    d_inputs = np.array(
        [
            [np.bincount(indices, unit, 2 * _NUM_SYMBOLS) for unit in gate]
            for gate in d_gates_by_unit
        ]
    )
    d_inputs[:, :, PADDING::_NUM_SYMBOLS] = 0
    return loss, Weights(
        d_inputs.transpose(0, 2, 1),
        states[:, :-1].reshape(2, -1, units).transpose(0, 2, 1)
        @ d_recurrent.reshape(3, 2, -1, units),
        d_logits @ states[:, 1:].reshape(2, -1, units),
        d_logits[0].sum(axis=1),
    )


def fit(
    weights: Weights,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> None:
    """Update the weights in place with Adam, taking one step per (symbols, labels) batch at its learning rate."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    # The hard sigmoid's 0.25 slope is folded into the gate weights, so scale their learning rate to match.
    slopes = np.array([0.25, 0.25, 1])
    lr_scales = slopes[:, None, None], slopes[:, None, None, None], 1, 1
    for step, (lr, batch) in enumerate(zip(learning_rates, batches), 1):
        _, grads = loss_and_gradient(weights, *batch)
        for param, grad, m, v, lr_scale in zip(
            weights, grads, first_moments, second_moments, lr_scales
        ):
            m += (1 - _MOMENTUM) * (grad - m)
            v += (1 - _MEMORY) * (grad**2 - v)
            param -= (
                lr
                * lr_scale
                * m
                / (1 - _MOMENTUM**step)
                / (np.sqrt(v / (1 - _MEMORY**step)) + 1e-8)
            )
