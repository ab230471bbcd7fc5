"""Test helpers for comparing results and injecting failures."""

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


class InjectedFailure(Exception):
    """Raised to simulate a crash in a test."""


@contextmanager
def fail_once(owner: object, name: str, when: str = "before") -> Iterator[None]:
    """Patch a function so its first call raises ``InjectedFailure``, either ``before`` or ``after`` it runs."""
    original = getattr(owner, name)
    call_counter = count()

    def wrapper(*args, **kwargs):
        if next(call_counter):
            return original(*args, **kwargs)
        if when == "after":
            original(*args, **kwargs)
        raise InjectedFailure

    with mock.patch.object(owner, name, wrapper):
        yield


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the Parquet tables in ``folder`` registered as views."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(sql))


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect rows as a sorted list of tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def collect_by_key(df: DataFrame, key: str) -> dict:
    return {row[key]: row for row in df.collect()}


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by the non-float columns, then by the float columns cast to float32 to ignore rounding noise."""
    exact_keys = {
        field.name: table[field.name]
        for field in table.schema
        if not pa.types.is_floating(field.type)
    }
    float_keys = {
        name: pc.cast(table[name], pa.float32(), safe=False)
        for name in table.column_names
        if name not in exact_keys
    }
    sort_keys = pa.table(exact_keys | float_keys)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_table(
    actual: pa.Table,
    expected: pa.Table,
    atol_by_column: Mapping[str, float] | None = None,
) -> None:
    """Assert equal column names, types and rows, ignoring row order. Floats use rtol=1e-9 and a default atol=1e-9."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert len(actual) == len(expected)
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} is null in other rows"
            tolerance = (atol_by_column or {}).get(name, 1e-9)
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=tolerance,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            raise AssertionError(
                f"{name} differs in {len(mismatches)} rows: {mismatches[:5]}"
            )


def assert_matches_sql(result_df: DataFrame, sql: str, folder: str) -> None:
    # Bin edges near zero lose precision from subtracting large numbers, so they need a looser absolute tolerance.
    # Densities are meaningful at any magnitude, so they use only the relative tolerance.
    atol_by_column = {
        "lower_edge": 1e-6,
        "upper_edge": 1e-6,
        "grid_value": 1e-6,
        "density": 0.0,
    }
    assert_same_table(result_df.toArrow(), run_sql(sql, folder), atol_by_column)
