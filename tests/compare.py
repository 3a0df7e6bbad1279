"""Helpers for comparing a Spark result with expected rows or with its SQL definition."""

import math
from collections.abc import Callable, Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from unitbook.definitions import sql_definition
from unitbook.sources.schemas import ALL_TABLES


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the registry's raw tables registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in ALL_TABLES:
        connection.read_parquet(table.path_in(data_dir)).create_view(table.name)
    return connection


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, counting duplicates. Only doubles use a tolerance."""
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}: {actual_rows[:5]}"
    for row, expected_row in zip(actual_rows, expected_rows):
        matches = len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        )
        assert matches, f"{row}, expected {expected_row}"


def assert_matches_sql_definition(
    result_df: DataFrame, query: Callable, data_dir: str
) -> None:
    """Assert that the schema and rows match the query's SQL run in DuckDB on the same tables."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql_definition(query)).to_arrow_table()
    actual = result_df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, collect_rows(expected))


def _sort_key(row: tuple) -> list:
    non_float_keys = [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    return non_float_keys + [
        (1, value) if isinstance(value, float) else (0,) for value in row
    ]


def _values_match(value: object, wanted: object) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return value == wanted
