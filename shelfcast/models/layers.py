"""Layers for small neural networks. Activations have shape (unit, row), and sequences (step, unit, row).

A layer is a function of its weights and inputs, and passing a random generator enables training mode.
It returns its outputs and a backward function that maps the output gradient to input and weight gradients.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from shelfcast.functions.arrow import register_pickle_by_value
from shelfcast.models.losses import tanh

BackwardFn = Callable[[np.ndarray], tuple[np.ndarray | None, Sequence[np.ndarray]]]
Random = np.random.Generator

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class Layer:
    """Base class for layers. By default, a layer preserves its input width and has no weights."""

    def start(self, width: int, rng: Random) -> tuple[list[np.ndarray], int]:
        """Return the initial weights and the output width for the given input ``width``."""
        return [], width

    def __call__(
        self, weights: Sequence[np.ndarray], inputs: np.ndarray, rng: Random | None
    ):
        raise NotImplementedError


@dataclass(frozen=True)
class Dense(Layer):
    """Fully connected layer with a bias."""

    units: int

    def start(self, width, rng):
        return [
            _glorot_uniform(self.units, width, rng),
            np.zeros((self.units, 1)),
        ], self.units

    def __call__(self, weights, inputs, rng):
        kernel, bias = weights

        def backward(grad_outputs):
            return kernel.T @ grad_outputs, (
                grad_outputs @ inputs.T,
                grad_outputs.sum(axis=1),
            )

        outputs = kernel @ inputs
        outputs += bias
        return outputs, backward


@dataclass(frozen=True)
class Rectifier(Layer):
    """ReLU activation: clips negative values to 0."""

    def __call__(self, weights, inputs, rng):
        # Compare against an array of zeros: NumPy uses SIMD for two arrays, but not for an array and a scalar.
        return np.maximum(inputs, np.zeros_like(inputs)), lambda grad_outputs: (
            grad_outputs * (inputs > 0),
            (),
        )


@dataclass(frozen=True)
class Dropout(Layer):
    """Inverted dropout: during training, zeroes values with probability ``share`` and rescales the rest to compensate."""

    share: float

    def __call__(self, weights, inputs, rng):
        if rng is None:
            return inputs, None
        scaled_mask = (rng.random(inputs.shape, np.float32) >= self.share) * np.float32(
            1 / (1 - self.share)
        )
        return inputs * scaled_mask, lambda grad_outputs: (
            grad_outputs * scaled_mask,
            (),
        )


@dataclass(frozen=True)
class BatchNorm(Layer):
    """Normalises each unit by batch statistics in training and running statistics at inference (Ioffe and Szegedy, 2015).

    The running statistics are stored as weights with zero gradient and updated in place during training.
    """

    momentum: float = 0.1
    epsilon: float = 1e-5

    def start(self, width, rng):
        return [np.full((width, 1), value) for value in (1.0, 0.0, 0.0, 1.0)], width

    def __call__(self, weights, inputs, rng):
        gamma, beta, running_mean, running_variance = weights
        if rng is None:
            outputs = inputs - running_mean
            outputs *= gamma / np.sqrt(running_variance + self.epsilon)
            outputs += beta
            return outputs, None
        mean = inputs.mean(axis=1, keepdims=True)
        normalised = inputs - mean
        variance = (normalised * normalised).mean(axis=1, keepdims=True)
        running_mean += self.momentum * (mean - running_mean)
        running_variance += self.momentum * (variance - running_variance)
        inv_std = 1 / np.sqrt(variance + self.epsilon)
        normalised *= inv_std

        def backward(grad_outputs):
            grad_gamma, grad_beta = (
                terms.sum(axis=1, keepdims=True)
                for terms in (grad_outputs * normalised, grad_outputs)
            )
            grad_inputs = normalised * grad_gamma
            grad_inputs += grad_beta
            grad_inputs /= -inputs.shape[1]
            grad_inputs += grad_outputs
            grad_inputs *= gamma * inv_std
            return grad_inputs, (
                grad_gamma,
                grad_beta,
                np.zeros_like(mean),
                np.zeros_like(variance),
            )

        outputs = normalised * gamma
        outputs += beta
        return outputs, backward


@dataclass(frozen=True)
class Lstm(Layer):
    """Long short-term memory layer that returns the final hidden state of a sequence. It must be the first layer.

    A single weight matrix maps each step's inputs, the previous hidden state and a bias term to the
    input, forget and output gates and the candidate cell state.
    """

    units: int

    def start(self, width, rng):
        kernel = _glorot_uniform(4 * self.units, width + self.units + 1, rng)
        # Initialise the forget gate bias to 1 so that early time steps influence the output.
        kernel[:, -1] = np.repeat([0, 1, 0, 0], self.units)
        return [kernel], self.units

    def __call__(self, weights, inputs, rng):
        (kernel,), (num_steps, width, batch_size) = weights, inputs.shape
        # The gates use sigmoid(x) = (tanh(x / 2) + 1) / 2, so halve their weights up front.
        scaled_kernel = kernel * np.repeat([0.5, 0.5, 0.5, 1], self.units)[
            :, None
        ].astype(kernel.dtype)
        # Only backpropagation needs earlier steps, so inference reuses one buffer, which stays in the CPU cache.
        shape = width + self.units + 1, batch_size
        step_inputs = (
            np.ones((num_steps + 1, *shape), kernel.dtype)
            if rng
            else [np.ones(shape, kernel.dtype)] * (num_steps + 1)
        )
        step_inputs[0][width:-1] = 0
        cell_state = np.zeros((self.units, batch_size), kernel.dtype)
        saved_activations = []
        for step in range(num_steps):
            step_inputs[step][:width] = inputs[step]
            gates = tanh(scaled_kernel @ step_inputs[step]).reshape(
                4, self.units, batch_size
            )
            gates[:3] += 1
            gates[:3] *= 0.5
            input_gate, forget_gate, output_gate, candidate = gates
            prev_cell_state, cell_state = (
                cell_state,
                forget_gate * cell_state + input_gate * candidate,
            )
            cell_tanh = tanh(cell_state)
            np.multiply(output_gate, cell_tanh, out=step_inputs[step + 1][width:-1])
            if rng is not None:
                saved_activations.append((gates, prev_cell_state, cell_tanh))

        def backward(grad_hidden):
            grad_kernel = np.zeros_like(kernel)
            grad_cell = 0
            recurrent_kernel = kernel[:, width:-1].T.copy()
            for step, (gates, prev_cell_state, cell_tanh) in reversed(
                list(enumerate(saved_activations))
            ):
                input_gate, forget_gate, output_gate, candidate = gates
                grad_cell = grad_cell + grad_hidden * output_gate * (
                    1 - cell_tanh * cell_tanh
                )
                grad_preactivations = gates - gates * gates
                grad_preactivations[0] *= grad_cell * candidate
                grad_preactivations[1] *= grad_cell * prev_cell_state
                grad_preactivations[2] *= grad_hidden * cell_tanh
                grad_preactivations[3] = (
                    grad_cell * input_gate * (1 - candidate * candidate)
                )
                grad_preactivations = grad_preactivations.reshape(-1, batch_size)
                grad_kernel += grad_preactivations @ step_inputs[step].T
                grad_hidden = recurrent_kernel @ grad_preactivations
                grad_cell = grad_cell * forget_gate
            return None, (grad_kernel,)

        return step_inputs[num_steps][width:-1], backward


LAYER_TYPES = {
    layer_cls.__name__: layer_cls
    for layer_cls in (Dense, Rectifier, Dropout, BatchNorm, Lstm)
}


def _glorot_uniform(outputs: int, inputs: int, rng: Random) -> np.ndarray:
    return rng.uniform(-1, 1, (outputs, inputs)) * np.sqrt(6 / (inputs + outputs))
