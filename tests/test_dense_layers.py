"""The day network's layers compute in place to avoid temporary arrays."""

import numpy as np
import pytest

from shelfcast.models.layers import BatchNorm, Dense
from tests.allocations import measure_peak_bytes


@pytest.mark.parametrize("layer", [Dense(128), BatchNorm()])
def test_layer_allocates_only_outputs_and_does_not_mutate_inputs(layer):
    rng = np.random.default_rng(0)
    (weights, _), inputs = layer.start(128, rng), rng.normal(size=(128, 512))
    inputs.flags.writeable = False
    assert (
        measure_peak_bytes(lambda: layer(weights, inputs, None)) < 1.5 * inputs.nbytes
    )
    _, backward = layer(weights, inputs, rng)
    assert backward(inputs)[0].shape == inputs.shape
