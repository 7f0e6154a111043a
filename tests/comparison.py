"""Compare a job's result with a SQL statement run by DuckDB over the same files."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.plans.definitions import build_definition_sql
from shelfcast.sources.schemas import TABLE_SCHEMAS

# Correlations are rounded to nine decimal places, so allow slightly more than one rounding step.
ABSOLUTE_TOLERANCE = 1.5e-9
RELATIVE_TOLERANCE = 1e-9


def run_sql(folder: Path, statement: str, **tables: pa.Table) -> pa.Table:
    """Run ``statement`` in DuckDB with the folder's input tables and any extra ``tables`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(statement).to_arrow_table()


def run_sql_definition(folder: Path, name: str) -> pa.Table:
    """Run the SQL definition ``name`` against the folder's tables."""
    return run_sql(folder, build_definition_sql(name))


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by the scalar columns, floating-point ones last, so that rounding errors cannot reorder rows."""
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_keys])


def _assert_same_values(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> None:
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), err_msg=f"nulls of {name}"
    )
    if pa.types.is_nested(actual.type):
        assert pc.list_value_length(actual) == pc.list_value_length(
            expected
        ), f"lengths of {name}"
        _assert_same_values(name, pc.list_flatten(actual), pc.list_flatten(expected))
        return
    if pa.types.is_timestamp(actual.type):
        expected = expected.cast(actual.type)
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual, expected, RELATIVE_TOLERANCE, ABSOLUTE_TOLERANCE, err_msg=name
        )
    else:
        np.testing.assert_array_equal(
            actual.drop_null(), expected.drop_null(), err_msg=name
        )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for name in actual.column_names:
        _assert_same_values(name, actual[name], expected[name])
