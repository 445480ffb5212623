"""Helpers for comparing Spark results with DuckDB. Values must match exactly, except for a tolerance on doubles."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from tillwatch.plans.index import prepend_shared_views

TABLES = (
    "card_transactions",
    "export_lines",
    "label_updates",
    "merchants",
    "state_regions",
)

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    return connection


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and the shared views, and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(prepend_shared_views(sql)).fetchall()


def run_sql_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(prepend_shared_views(sql)).df()


def collect_tuples(df: DataFrame) -> list[tuple]:
    table = df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a query and return the number of rows its scan decoded. The query must not contain a shuffle."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos = (labels == 1).sum()
    return (scores.rank()[labels == 1].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(labels) - n_pos)
    )


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, so floating-point error cannot reorder rows that differ in other columns."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)],
        [value is None for value in row],
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], ordered: bool = False
) -> None:
    actual, expected = (
        list(rows) if ordered else sorted(rows, key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(actual, expected, strict=True):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that ``df`` has the same column names, types and rows as ``sql`` run on the tables in ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(data_type), str(data_type))
            for data_type in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, spark_types, strict=True))
        assert (
            df.dtypes == expected_dtypes
        ), f"got columns {df.dtypes}, expected {expected_dtypes}"
        assert_same_rows(collect_tuples(df), expected.fetchall(), ordered)
