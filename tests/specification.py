"""Helpers to run a query's reference SQL in DuckDB and compare a DataFrame with the result."""

import importlib
import math
import os
from collections import Counter
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallybook.sources.tables import INPUT_TABLES


def get_sample_tables_path(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(sql: str, location: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(location) / f"{table.name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: DataFrame, sql: str, location: str) -> None:
    """Assert that columns, types and rows match the SQL result, counting duplicates and ignoring row order."""
    actual = result.toArrow()
    expected = run_sql(sql, location)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} is not {_get_column_types(expected)}"
    actual_rows = _rows(actual)
    expected_rows = _rows(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not (unexpected or missing), (
        f"{len(unexpected)} unexpected rows, such as {sorted(unexpected, key=repr)[:3]}; "
        f"{len(missing)} missing rows, such as {sorted(missing, key=repr)[:3]}"
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list of {data_type.value_type}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _rows(table: pa.Table) -> Counter:
    def normalize_value(value):
        if isinstance(value, float) and math.isfinite(value):
            return f"{value:.11e}"
        return tuple(value) if isinstance(value, list) else value

    return Counter(
        zip(*(map(normalize_value, column.to_pylist()) for column in table.columns))
    )


def get_queries_with_sql(*modules: ModuleType) -> dict[str, tuple[Callable, str]]:
    """Return (query, SQL) pairs, keyed by name, for the queries in `modules` that have reference SQL."""
    queries = {}
    for module in modules:
        statements = vars(importlib.import_module(f"{module.__name__}_sql"))
        for name, query in vars(module).items():
            if (
                callable(query)
                and name.upper() in statements
                and not name.startswith("_")
            ):
                queries[name] = (query, statements[name.upper()])
    return queries
