"""Helpers for comparing Spark results with equivalent SQL queries run in DuckDB."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path
from types import ModuleType

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "trips",
    "trips_legacy",
    "trips_nofee",
    "trips_late",
    "trip_lines",
    "deliveries",
    "zones",
    "zone_csv_lines",
)


def queries_with_sql(*modules: ModuleType) -> list[tuple[Callable, str]]:
    """Return (function, SQL) pairs for functions that have a matching `<NAME>_SQL` constant in their module."""
    return [
        (query, vars(module)[f"{name.upper()}_SQL"])
        for module in modules
        for name, query in vars(module).items()
        if getattr(query, "__module__", None) == module.__name__
        and f"{name.upper()}_SQL" in vars(module)
    ]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{pattern}')")
        return pa.table(connection.sql(sql))


def run_sql_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    return run_sql(sql, data_dir).to_pandas()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the SQL result, ignoring row order.

    The floating-point tolerance only allows for differences in summation order.
    """
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-11, atol=1e-11
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pandas()
