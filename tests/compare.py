"""Helpers to inspect results, files and query plans, and to compare Spark and DuckDB output ignoring row order."""

import datetime
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from quotelake.sources.exports import EXPORT_SCHEMAS, export_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in EXPORT_SCHEMAS:
            path = Path(export_path(data_dir, table))
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as sorted tuples, with naive UTC timestamps and NaN as the string ``NaN`` so it compares equal."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    ]
    rows = zip(
        *([_normalize_value(value) for value in _values(column)] for column in columns)
    )
    sort_indices = sorted(
        range(len(columns)), key=lambda i: pa.types.is_float64(columns[i].type)
    )
    return sorted(rows, key=lambda row: [_sort_key(row[i]) for i in sort_indices])


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and values match, allowing a small tolerance for doubles."""
    actual_table, expected_table = (
        result if isinstance(result, pa.Table) else result.toArrow()
        for result in (actual, expected)
    )
    assert _get_column_types(actual_table) == _get_column_types(expected_table)
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows instead of {expected_table.num_rows}"
    for actual_row, expected_row in zip(
        collect_rows(actual_table), collect_rows(expected_table)
    ):
        if actual_row != expected_row:
            for field, a, b in zip(actual_table.schema, actual_row, expected_row):
                are_doubles = (
                    pa.types.is_float64(field.type)
                    and isinstance(a, float)
                    and isinstance(b, float)
                )
                is_close = are_doubles and math.isclose(
                    a, b, rel_tol=1e-9, abs_tol=1e-11
                )
                assert (
                    a == b or is_close
                ), f"{field.name}: {actual_row} instead of {expected_row}"


def list_data_files(folder: Path) -> set[Path]:
    """List data files recursively. Every write uses new file names, so an unchanged set means nothing was rewritten."""
    return set(folder.rglob("part-*"))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def parse_utc(text: str) -> datetime.datetime:
    """Parse an ISO timestamp for comparison with ``collect_rows`` output."""
    return datetime.datetime.fromisoformat(text)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).split("[")[0].split("<")[0])
        for field in table.schema
    ]


def _values(column: pa.ChunkedArray) -> list:
    """Convert a column to a list, using raw integers for dates and timestamps outside Python's supported range."""
    try:
        return column.to_pylist()
    except OverflowError:
        mid = len(column) // 2
        return (
            _values(column[:mid]) + _values(column[mid:]) if mid else [column[0].value]
        )


def _normalize_value(value):
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _sort_key(value) -> tuple:
    return (
        type(value).__name__,
        str(value) if isinstance(value, (list, dict)) or value is None else value,
    )
