"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import math
from collections import Counter
from datetime import datetime
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


class QueryResult(NamedTuple):
    columns: list[str]
    rows: list[tuple]


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {file.stem} AS FROM read_parquet('{file}')")
    return connection


def collect_spark_result(df: DataFrame) -> QueryResult:
    return _result_from_arrow(df.toArrow())


def collect_duckdb_result(
    connection: duckdb.DuckDBPyConnection, sql: str
) -> QueryResult:
    return _result_from_arrow(connection.sql(sql).to_arrow_table())


def diff_results(actual: QueryResult, expected: QueryResult) -> str:
    """Describe any differences, or return an empty string. Floats use a 1e-9 relative tolerance."""
    if actual.columns != expected.columns:
        return f"columns {actual.columns} instead of {expected.columns}"
    extra = sorted(
        (Counter(actual.rows) - Counter(expected.rows)).elements(), key=_non_float_key
    )
    missing = sorted(
        (Counter(expected.rows) - Counter(actual.rows)).elements(), key=_non_float_key
    )
    mismatches = [pair for pair in zip(extra, missing) if not _rows_approx_equal(*pair)]
    if len(extra) != len(missing):
        return f"{len(extra)} extra: {extra[:3]}; {len(missing)} missing: {missing[:3]}"
    return (
        f"{len(mismatches)} unequal, actual before expected: {mismatches[:3]}"
        if mismatches
        else ""
    )


def _result_from_arrow(table: pa.Table) -> QueryResult:
    columns = [
        [_to_hashable(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return QueryResult(table.column_names, list(zip(*columns)))


def _to_hashable(value):
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    if isinstance(value, dict):
        return tuple((name, _to_hashable(field)) for name, field in value.items())
    if isinstance(value, datetime) and value.tzinfo:
        return value.replace(tzinfo=None) - value.utcoffset()
    return value


def _non_float_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _rows_approx_equal(left: tuple, right: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right)
    )
