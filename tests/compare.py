"""Helpers for comparing Spark results with equivalent DuckDB queries."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from roadsignal.schema import TABLE_SCHEMAS

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
    "array<double>": "DOUBLE[]",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = f"{data_dir}/{name}.parquet"
        if os.path.exists(path):
            path_glob = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{path_glob}')"
            )
    return connection


def _sort_key(row: Sequence) -> tuple:
    """Sort by exact values first so that floating-point error cannot change the row order."""
    inexact_types = (float, list, type(None))
    exact_values = tuple(
        "" if isinstance(value, inexact_types) else str(value) for value in row
    )
    return exact_values, tuple(
        f"{value + 0.0:.6e}" if isinstance(value, float) else str(value is None)
        for value in row
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, data.collect() if isinstance(data, DataFrame) else data),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    mismatches = [
        pair for pair in zip(actual_rows, expected_rows) if not _values_match(*pair)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[0]}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same column names, column types and rows as the DuckDB query."""
    with connect(data_dir) as connection:
        expected = connection.execute(sql)
        expected_schema = [
            (name, str(dtype)) for name, dtype, *_ in expected.description
        ]
        actual_schema = [
            (name, _DUCKDB_TYPES.get(dtype, dtype.upper()))
            for name, dtype in result.dtypes
        ]
        assert (
            actual_schema == expected_schema
        ), f"{actual_schema} instead of {expected_schema}"
        assert_same_rows(result, expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_bytes(df: DataFrame) -> int:
    """Return the total uncompressed shuffle size of a DataFrame that has already been collected."""

    def sum_shuffle_bytes(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return sum_shuffle_bytes(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value() if name == "Exchange" else 0
        )
        children = node.children()
        return node_bytes + sum(
            sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )

    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())
