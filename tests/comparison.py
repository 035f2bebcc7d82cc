"""Helpers to compare Spark results with expected rows and with the SQL definitions."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spokehouse.definitions import render_definition_sql

# Trigonometric results differ between engines in the last digits. All other doubles must match exactly.
APPROXIMATE_COLUMNS = (
    "start_offset_km",
    "end_offset_km",
    "offset_m",
    "distance_m",
    "apart_km",
)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{path}/**/*.parquet" if path.is_dir() else str(path)
        ).create_view(path.stem)
    return connection


def run_sql_definition(data_dir: str, name: str) -> pa.Table:
    """Run the named SQL definition in DuckDB and return the result."""
    return connect(data_dir).sql(render_definition_sql(name)).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same schema and rows, ignoring row order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\n  should be\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, should be {expected.num_rows}"
    for name in actual.column_names:
        if name in APPROXIMATE_COLUMNS:
            np.testing.assert_allclose(
                actual[name].to_numpy(), expected[name].to_numpy(), rtol=1e-9, atol=1e-7
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs:\n{actual_row}\n  should be\n{expected_row}"
            )


def _sort_rows(table: pa.Table) -> pa.Table:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    return connection.from_arrow(table).order("ALL").to_arrow_table()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def to_dict_by_key(df: DataFrame, key_column: str, value_column: str) -> dict:
    """Collect two columns into a dict, asserting that the keys are unique."""
    pairs = df.select(key_column, value_column).collect()
    assert len(dict(pairs)) == len(pairs), f"{key_column} repeats"
    return dict(pairs)
