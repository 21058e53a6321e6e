"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from collections.abc import Callable
from pathlib import Path
from types import ModuleType

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')"
            )
        return pa.table(connection.sql(sql))


def pair_queries_with_sql(
    query_module: ModuleType, sql_module: ModuleType
) -> dict[str, tuple[Callable, str]]:
    """Pair each public query with the SQL statement of the same name, skipping those without one."""
    return {
        name: (query, getattr(sql_module, name.upper()))
        for name, query in vars(query_module).items()
        if getattr(query, "__module__", None) == query_module.__name__
        and not name.startswith("_")
        and hasattr(sql_module, name.upper())
    }


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows; floating-point values may differ by rounding."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _normalize_schema(actual) == _normalize_schema(expected), (
        _normalize_schema(actual),
        _normalize_schema(expected),
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col) == pc.list_value_length(
                expected_col
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert actual_col.is_null() == expected_col.is_null(), f"nulls differ in {name}"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-6, err_msg=name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def _normalize_schema(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return (
            f"list<{format_type(dtype.value_type)}>"
            if pa.types.is_list(dtype)
            else str(dtype)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort rows by the non-float scalar columns, then by the rounded float columns."""
    scalar_columns = [
        column for column in table.columns if not pa.types.is_list(column.type)
    ]
    sort_keys = [
        column for column in scalar_columns if not pa.types.is_floating(column.type)
    ]
    sort_keys += [
        pc.round(column, 4)
        for column in scalar_columns
        if pa.types.is_floating(column.type)
    ]
    names = [str(i) for i in range(len(sort_keys))]
    indices = pc.sort_indices(
        pa.table(sort_keys, names), [(name, "ascending") for name in names]
    )
    return table.take(indices)
