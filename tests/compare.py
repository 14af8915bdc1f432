"""Assertion helpers for comparing results with reference SQL and with each other."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from creditproof.queries.statements import statement

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run ``sql`` in DuckDB over the tables in ``data_dir`` and return its schema, as Spark dtypes, and its rows."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {table.stem} AS FROM '{files}'")
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(result: DataFrame, query_name: str, data_dir: str) -> None:
    expected_dtypes, expected_rows = run_sql(data_dir, statement(query_name))
    assert result.dtypes == expected_dtypes
    assert_no_cross_join(result)
    assert_same_rows(result.collect(), expected_rows)


def assert_no_cross_join(result: DataFrame) -> None:
    """Check the physical plan for cross joins, as the optimizer silently turns joins on constants into nested loops."""
    plan = result._jdf.queryExecution().sparkPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing floats to about nine significant digits."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        ), f"{found} instead of {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)],
        [v is None for v in row],
    )


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, (int, float)):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
