"""Forward and backward passes of a bidirectional GRU that classifies every byte.

Each segment is a column of a byte matrix, padded with `PAD_BYTE`. Arrays are laid out as
(position, direction, unit, segment), so both directions advance in one matrix multiplication. The gates
have no separate bias term and `PAD_BYTE` has a zero embedding, so the backward hidden state
stays zero until it reaches the text, and padding does not affect the predictions.
"""

from __future__ import annotations

import numpy as np

from shelfcast.llm.batches import PAD_BYTE
from shelfcast.llm.training import Weights

EMBEDDING_DIM = 8


def initial_weights(rng: np.random.Generator, classes: int, units: int) -> Weights:
    """Initialize random weights. The rows of ``input`` and ``state`` are the reset, update and candidate units."""
    weights = {
        "bytes": rng.normal(0, 1, (EMBEDDING_DIM, 256)) * (np.arange(256) != PAD_BYTE),
        "input": rng.normal(0, EMBEDDING_DIM**-0.5, (2, 3 * units, EMBEDDING_DIM)),
        "state": rng.normal(0, units**-0.5, (2, 3 * units, units)),
        "output": rng.normal(0, units**-0.5, (2, classes, units)),
        "bias": np.zeros((classes, 1)),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _stack_bidirectional(forward: np.ndarray) -> np.ndarray:
    return np.stack([forward, forward[::-1]], axis=1)


def _states(
    weights: Weights, segments: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return the initial zero state and the hidden state after each step.

    If ``cache`` is given, the activations needed for backpropagation are appended to it.
    """
    units = weights["state"].shape[-1]
    states = np.zeros(
        (len(segments) + 1, 2, units, segments.shape[1]), weights["state"].dtype
    )
    for step, symbols in enumerate(
        _stack_bidirectional(np.ascontiguousarray(segments))
    ):
        embedded = np.take(weights["bytes"], symbols, axis=1, mode="wrap").swapaxes(
            0, 1
        )
        input_proj = weights["input"] @ embedded
        state_proj = weights["state"] @ states[step]
        gates = input_proj[:, : 2 * units] + state_proj[:, : 2 * units]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        candidate_state_proj = state_proj[:, 2 * units :]
        candidate = gates[:, :units] * candidate_state_proj
        candidate += input_proj[:, 2 * units :]
        np.tanh(candidate, out=candidate)
        state = np.subtract(states[step], candidate, out=states[step + 1])
        state *= gates[:, units:]
        state += candidate
        if cache is not None:
            cache.append(
                (
                    symbols,
                    embedded,
                    gates[:, :units],
                    gates[:, units:],
                    candidate_state_proj,
                    candidate,
                )
            )
    return states


def _softmax(weights: Weights, states: np.ndarray) -> np.ndarray:
    scores = weights["output"][0] @ states[1:, 0]
    scores += (weights["output"][1] @ states[1:, 1])[::-1]
    scores += weights["bias"]
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def probabilities(weights: Weights, segments: np.ndarray) -> np.ndarray:
    """Return per-byte class probabilities with shape (position, class, segment). Padded positions are zero."""
    return (
        _softmax(weights, _states(weights, segments)) * (segments != PAD_BYTE)[:, None]
    )


def gradients(weights: Weights, segments: np.ndarray, targets: np.ndarray) -> Weights:
    """Backpropagate the mean cross-entropy loss through time, labelling each byte with its segment's class."""
    cache = []
    is_text = (segments != PAD_BYTE)[:, None]
    states = _states(weights, segments, cache)
    d_scores = _softmax(weights, states)
    d_scores[:, targets, np.arange(len(targets))] -= 1
    d_scores *= is_text / max(1, is_text.sum())
    d_scores = _stack_bidirectional(d_scores)
    d_state_from_scores = weights["output"].swapaxes(1, 2) @ d_scores

    grads = {name: np.zeros_like(values) for name, values in weights.items()}
    grads["output"] = (d_scores @ states[1:].swapaxes(2, 3)).sum(axis=0)
    grads["bias"] = d_scores[:, 0].sum(axis=(0, 2))[:, None]
    d_state = np.zeros_like(states[0])
    for step in reversed(range(len(segments))):
        symbols, embedded, reset, update, candidate_state_proj, candidate = cache[step]
        d_state += d_state_from_scores[step]
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_reset = d_candidate * candidate_state_proj * reset * (1 - reset)
        d_update = d_state * (states[step] - candidate) * update * (1 - update)
        d_input_proj = np.concatenate([d_reset, d_update, d_candidate], axis=1)
        d_state_proj = np.concatenate([d_reset, d_update, d_candidate * reset], axis=1)
        grads["input"] += d_input_proj @ embedded.swapaxes(1, 2)
        grads["state"] += d_state_proj @ states[step].swapaxes(1, 2)
        d_embedded = weights["input"].swapaxes(1, 2) @ d_input_proj
        flat_indices = 256 * np.arange(EMBEDDING_DIM)[:, None] + symbols[:, None]
        grads["bytes"] += np.bincount(
            flat_indices.ravel(), d_embedded.ravel(), 256 * EMBEDDING_DIM
        ).reshape(EMBEDDING_DIM, 256)
        d_state = d_state * update + weights["state"].swapaxes(1, 2) @ d_state_proj
    grads["bytes"][:, PAD_BYTE] = 0
    return grads
