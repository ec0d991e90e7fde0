"""Helpers for comparing DataFrames with each other and with DuckDB query results."""

import datetime as dt
import importlib.util
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from commitlake.catalogue import Query

INPUT_TABLES = (
    "silver_commits",
    "bronze_events",
    "dump_lines",
    "source_hours",
    "ingest_runs",
    "account_labels",
)


def get_reference_sql(query: Query) -> str | None:
    """Return the SQL constant named after the query from its sibling `sql` module, if any."""
    module_name = query.__module__.removesuffix("queries") + "sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


def run_sql(statement: str, data_dir: Path | str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect all or selected columns as sorted tuples, with nulls first and timestamps in UTC."""
    table = _to_arrow_table(result)
    values = (
        map(_in_utc, table[name].to_pylist()) for name in columns or table.column_names
    )
    return sort_rows(zip(*values))


def sort_rows(rows) -> list[tuple]:
    """Sort tuples with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, order and types match, and rows match within float tolerance."""
    actual_table = _to_arrow_table(actual)
    expected_table = _to_arrow_table(expected)
    assert _get_column_types(actual_table) == _get_column_types(expected_table)
    assert_rows_equal(
        collect_sorted_rows(actual_table), collect_sorted_rows(expected_table)
    )


def assert_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two sorted lists of rows are equal within floating-point tolerance."""
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"found {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"


def read_data_files(data_dir: Path | str) -> dict[str, bytes]:
    """Return the contents of all files visible to Spark in `data_dir`, keyed by relative path."""
    paths = (
        path.relative_to(data_dir)
        for path in Path(data_dir).rglob("*")
        if path.is_file()
    )
    visible_paths = (
        path for path in paths if not any(part[0] in "._" for part in path.parts)
    )
    return {str(path): (data_dir / path).read_bytes() for path in visible_paths}


def _to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition(",")[0]) for field in table.schema]


def _in_utc(value):
    return value.astimezone(dt.UTC) if isinstance(value, dt.datetime) else value


def _same_value(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-10)
    return one == other
