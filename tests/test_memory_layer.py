"""During inference, the LSTM layer keeps only the current time step in memory."""

import numpy as np

from shelfcast.models.layers import Lstm
from tests.allocations import measure_peak_bytes


def test_lstm_inference_discards_earlier_steps_and_matches_training_output():
    rng, layer = np.random.default_rng(0), Lstm(8)
    (weights, _), inputs = layer.start(8, rng), rng.normal(size=(60, 8, 200))
    assert measure_peak_bytes(lambda: layer(weights, inputs, None)) < inputs.nbytes
    np.testing.assert_array_equal(
        layer(weights, inputs, None)[0], layer(weights, inputs, rng)[0]
    )
