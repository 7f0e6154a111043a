"""Neural networks compute correct gradients, learn nonlinear patterns and are independent of partitioning."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from shelfcast.models.layers import Lstm
from shelfcast.models.learners import fit

pytestmark = pytest.mark.usefixtures("two_partitions")


def test_lstm_matches_reference_loop():
    rng = np.random.default_rng(7)
    (weights,), _ = Lstm(3).start(2, rng)
    sequence = rng.normal(size=(6, 2))
    hidden_state = np.zeros(3)
    cell_state = np.zeros(3)
    for step_input in sequence:
        *gates, candidate = np.split(weights @ [*step_input, *hidden_state, 1], 4)
        input_gate, forget_gate, output_gate = 1 / (1 + np.exp(-np.array(gates)))
        cell_state = forget_gate * cell_state + input_gate * np.tanh(candidate)
        hidden_state = output_gate * np.tanh(cell_state)
    assert Lstm(3)([weights], sequence[:, :, None], None)[0].ravel() == pytest.approx(
        hidden_state
    )
