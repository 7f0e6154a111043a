"""Helpers for running NumPy on Arrow batches of array columns inside Spark tasks."""

from __future__ import annotations

import io
import math
import re
import sys
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Small enough for the intermediate matrices to fit in the CPU cache.
CHUNK_ROWS = 128
# Matches the .npy header of a C-order numeric array and captures its dtype and shape.
NPY_HEADER_PATTERN = re.compile(
    rb"\x93NUMPY\x01\x00..{'descr': '([<>|][biufc]\d+)', 'fortran_order': False, 'shape': \(([\d, ]*)\), } *\n",
    re.DOTALL,
)


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value with each task, so executors do not need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_pickle_by_value(__name__)


def chunked_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_size: int = CHUNK_ROWS
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on at most ``chunk_size`` rows at a time."""

    def apply(*columns):
        starts = range(0, len(columns[0]), chunk_size)
        return pa.concat_arrays(
            [
                func(*(column.slice(start, chunk_size) for column in columns))
                for start in starts
            ]
        )

    apply.__name__ = func.__name__
    return arrow_udf(apply, return_type)


def get_list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list."""
    return lists.value_lengths().to_numpy()


def lists_to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert a list array to a matrix with one row per list, right-padded with zeros."""
    lengths = get_list_lengths(lists)
    if lengths.min() == lengths.max():
        return lists.flatten().to_numpy().reshape(len(lists), lengths[0]).astype(float)
    matrix = np.zeros((len(lists), lengths.max()))
    matrix[np.arange(lengths.max()) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


def rows_last(column: pa.Array) -> np.ndarray:
    """Convert a column of numbers or equally shaped, possibly nested lists to an ndarray with rows on the last axis."""
    shape = [len(column)]
    while pa.types.is_list(column.type):
        shape.append(len(column[0]))
        column = column.flatten()
    return np.moveaxis(column.to_numpy().reshape(shape), 0, -1)


def serialize_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize arrays of any shape and dtype into a single binary value."""
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def deserialize_arrays(data: bytes | pa.Buffer) -> list[np.ndarray]:
    """Deserialize the output of `serialize_arrays`.

    Headers are parsed with a regex where possible, because NumPy compiles each header, which takes
    longer than copying a block of data.
    """
    remaining, arrays = memoryview(data), []
    while len(remaining):
        if header := NPY_HEADER_PATTERN.match(remaining):
            shape = [int(length) for length in header[2].replace(b",", b" ").split()]
            arrays.append(
                np.frombuffer(
                    remaining, header[1].decode(), math.prod(shape), header.end()
                )
                .reshape(shape)
                .copy()
            )
            remaining = remaining[header.end() + arrays[-1].nbytes :]
        else:
            arrays.append(np.load(stream := io.BytesIO(remaining)))
            remaining = remaining[stream.tell() :]
    return arrays


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list array with one list per row, replacing NaN with null."""
    num_rows, num_cols = matrix.shape
    offsets = pa.array(np.arange(num_rows + 1, dtype=np.int32) * num_cols)
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


def struct_type_ddl(fields: Sequence[str]) -> str:
    """Return the Spark DDL type string for the output of `matrix_to_structs`."""
    return "struct<" + ", ".join(f"{name}: double" for name in fields) + ">"


def matrix_to_structs(fields: Sequence[str], matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a struct array with one field per column, replacing NaN with null."""
    return pa.StructArray.from_arrays(
        [pa.array(column, from_pandas=True) for column in matrix.T], list(fields)
    )
