"""Compare a DataFrame with the result of a DuckDB query."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.read_parquet(str(files)).create_view(table.stem)
        return pa.table(connection.sql(statement))


def _normalize_value(value):
    """Return a null-safe sort key, dropping time zones since engines represent UTC differently."""
    if isinstance(value, list):
        return (True, tuple(map(_normalize_value, value)))
    if isinstance(value, datetime):
        return (True, value.replace(tzinfo=None))
    return (False, 0) if value is None else (True, value)


def _is_close(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return (
            left == right
            or len(left) == len(right)
            and all(map(_is_close, left, right))
        )
    if isinstance(left, float):
        return math.isclose(left, right, rel_tol=2e-7, abs_tol=1e-9)
    return left == right


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(
        tuple(map(_normalize_value, row.values())) for row in table.to_pylist()
    )


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding."""
    actual = result.toArrow()
    expected = run_sql(statement, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
