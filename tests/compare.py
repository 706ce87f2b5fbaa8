"""Helpers for comparing results with each other and with their reference SQL."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from glidepath.storage.folders import Folder

TABLES = (
    "aircraft_states",
    "lake_states",
    "lake_objects",
    "state_messages",
    "api_snapshots",
    "recovered_states",
)


def run_sql_on_dataframes(statement: str, **tables: DataFrame) -> pa.Table:
    """Run a SQL statement in DuckDB against the given DataFrames."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, _normalize_result(df))
        return connection.sql(statement).to_arrow_table()


def run_sql_on_capture(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against a capture's tables."""
    with duckdb.connect() as connection:
        for table in TABLES:
            if (path := Path(data_dir, f"{table}.parquet")).exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(statement).to_arrow_table()


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(data_type):
        return pa.timestamp("us")
    return pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type


def _normalize_result(result: DataFrame | pa.Table) -> pa.Table:
    """Convert a result to an Arrow table with naive UTC timestamps and all columns nullable."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return table.cast(
        pa.schema([(field.name, _normalize_type(field.type)) for field in table.schema])
    )


def _sort_key(row: tuple) -> tuple:
    """Return a sort key with non-float values first, so that floating-point error can't change the order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value:.6f}" if isinstance(value, float) else "" for value in row
    ]


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sorted(
        zip(*(column.to_pylist() for column in _normalize_result(result).columns)),
        key=_sort_key,
    )


def collect_dicts(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect the rows as dictionaries, sorted by the given columns."""
    return _normalize_result(df.orderBy(*order_by) if order_by else df).to_pylist()


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-9) or (
            left != left and right != right
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, order and types match, and that rows match in any order, including duplicates."""
    actual = _normalize_result(actual)
    expected = _normalize_result(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_tuples(actual), collect_tuples(expected)
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def values(df: DataFrame, *columns: str) -> list:
    """Return the sorted values of one column, or sorted tuples for several columns. Nulls sort first."""
    rows = [tuple(row.values()) for row in collect_dicts(df.select(*columns))]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return rows if len(columns) > 1 else [value for (value,) in rows]


def list_parquet_files(folder: Folder) -> set[Path]:
    """Recursively list the Parquet files in a local folder. Spark generates new file names on every write."""
    return set(Path(folder.path).rglob("[!.]*.parquet"))
