"""Helpers for comparing job output with DuckDB results over the same input tables."""

from __future__ import annotations

import math

import duckdb
import pyarrow as pa

from tallyflow.plans.expected import with_views
from tallyflow.sources.parquet import INPUT_TABLES, table_path


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a self-contained DuckDB statement over the tables in `data_dir`."""
    with duckdb.connect() as conn:
        conn.execute("SET timezone = 'UTC'")
        for name in INPUT_TABLES:
            conn.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
        return pa.table(conn.sql(statement))


def query_rows(data_dir: str, statement: str) -> list[tuple]:
    """Run a statement that may reference the shared views and return its rows."""
    return as_tuples(run_sql(data_dir, with_views(statement)))


def as_tuples(table: pa.Table) -> list[tuple]:
    """Convert `table` to row tuples. Timestamps keep their time zone regardless of the host's."""
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    assert _schema_signature(actual) == _schema_signature(expected)
    assert actual.num_rows == expected.num_rows
    sorted_tables = (
        sorted(as_tuples(table), key=sort_key) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_tables):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"\n found  {actual_row}\n wanted {expected_row}"


def sort_key(row: tuple) -> list[tuple]:
    """Return a sort key that puts nulls first and rounds doubles to six significant digits."""
    rounded = (
        float(f"{value:.6g}") if isinstance(value, float) else value for value in row
    )
    return [(0,) if value is None else (1, value) for value in rounded]


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        name = str(data_type).split("[")[0]
        return name.removeprefix("large_").removesuffix("_view")

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
