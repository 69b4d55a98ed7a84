"""Helpers for order-independent result comparison and query plan inspection."""

import contextlib
import io
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def collect_rows(result) -> list[tuple]:
    """Collect a DataFrame, an Arrow table or any iterable of rows into a list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def collect_values(df: DataFrame, column) -> list:
    """Collect the values of one column or expression, preserving row order."""
    return [value for (value,) in collect_rows(df.select(column))]


def assert_same_rows(actual, expected) -> None:
    """Assert the rows match as multisets. NaNs are equal, and floats are compared with a tolerance."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def read_input_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts, without using Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.register(path.stem, pq.read_table(path))
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def _values_equal(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return type(found) is type(wanted) and found == wanted


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [
        None if isinstance(value, float) else repr(value) for value in row
    ]
    floats = [value for value in row if isinstance(value, float)]
    return repr(non_float_reprs), [
        (True, 0.0) if math.isnan(value) else (False, value) for value in floats
    ]
