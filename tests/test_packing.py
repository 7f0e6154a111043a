"""Tests that serialized arrays round-trip and that simple arrays bypass NumPy's slow header parsing."""

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.functions.arrow import serialize_arrays, deserialize_arrays

SAMPLE_ARRAYS = [
    np.array(2.5),
    np.empty(0),
    np.empty((3, 0)),
    np.eye(3) > 0,
    np.arange(30, dtype="u2").reshape(2, 3, 5),
]


@pytest.mark.parametrize("holder", [bytes, bytearray, pa.py_buffer])
def test_round_trip_returns_equal_writable_arrays(holder):
    arrays = [
        *SAMPLE_ARRAYS,
        np.arange(6).reshape(2, 3).T,
        np.array(["a", "bc"]),
        np.array([1j]),
        np.empty(0),
    ]
    for actual, expected in zip(
        deserialize_arrays(holder(serialize_arrays(*arrays))), arrays, strict=True
    ):
        np.testing.assert_array_equal(actual, expected, strict=True)
        assert actual.flags.writeable and actual.flags.aligned


@pytest.mark.parametrize("holder", [bytes, pa.py_buffer])
def test_simple_arrays_deserialize_without_np_load(holder, monkeypatch):
    monkeypatch.delattr(np, "load")
    np.testing.assert_equal(
        deserialize_arrays(holder(serialize_arrays(*SAMPLE_ARRAYS))), SAMPLE_ARRAYS
    )
