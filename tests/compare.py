"""Helpers for comparing a plan's output with its reference SQL."""

import importlib
import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from stakewatch.plans import Plan


def get_reference_sql(plan: Plan) -> str | None:
    """Return the SQL for ``plan`` from its sibling ``_sql`` module, or None if it has no exact SQL equivalent."""
    try:
        sql_module = importlib.import_module(f"{plan.__module__}_sql")
    except ModuleNotFoundError:
        return None
    return getattr(sql_module, plan.__name__.upper(), None)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run ``query`` in DuckDB with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def _rows(table: pa.Table) -> list[tuple]:
    def strip_timezone(value):
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    def sort_key(row):
        exact = [
            repr(value) for value, is_float in zip(row, float_mask) if not is_float
        ]
        rounded = [
            math.inf if value is None else round(value, 4)
            for value, is_float in zip(row, float_mask)
            if is_float
        ]
        return exact, rounded

    float_mask = [pa.types.is_floating(dtype) for dtype in table.schema.types]
    columns = [
        [strip_timezone(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return sorted(zip(*columns), key=sort_key)


def _same(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-6)
    return type(left) is type(right) and left == right


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert row equality, ignoring order. ``expected`` may omit only the ``event_time`` emission timestamp."""
    compared_columns = [
        name
        for name in actual.columns
        if name != "event_time" or name in expected.column_names
    ]
    assert compared_columns == expected.column_names
    actual_rows = _rows(actual.select(*compared_columns).toArrow())
    expected_rows = _rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert all(
            map(_same, left, right)
        ), f"{len(actual_rows)} rows for {len(expected_rows)}; {left} != {right}"
    assert len(actual_rows) == len(expected_rows)
