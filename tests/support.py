"""Shared test helpers for data directories, small DataFrames and row comparison."""

from __future__ import annotations

import math
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlight.sources.schemas import SCHEMAS

START = datetime(2024, 3, 4, tzinfo=UTC)


def data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(seconds: float = 0, minutes: float = 0, days: float = 0) -> datetime:
    """Return the timestamp at the given offset from the start of the sample week."""
    return START + timedelta(days=days, minutes=minutes, seconds=seconds)


def _to_arrow_table(schema: str, records: list) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(spark: SparkSession, schema: str, records: list) -> DataFrame:
    """Create a DataFrame from tuples or partial dicts, given a DDL schema or input table name."""
    return spark.createDataFrame(_to_arrow_table(schema, records))


def append_parquet_file(directory: Path, schema: str, records: list) -> str:
    """Write records to a new Parquet file in a directory, given a DDL schema or input table name."""
    directory.mkdir(parents=True, exist_ok=True)
    # Write, then rename, so that a running stream never reads a partial file.
    pq.write_table(_to_arrow_table(schema, records), directory / "_incomplete")
    (directory / "_incomplete").rename(
        directory / f"part-{len(os.listdir(directory))}.parquet"
    )
    return str(directory)


def rows(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    records = rows(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in records), key=_sort_key)


def run_duckdb_query(sql: str, directory: str) -> list[dict]:
    """Run a SQL query in DuckDB against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for path in Path(directory).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(value: object) -> tuple:
    if isinstance(value, list | tuple):
        return 1, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.7g}"))
    return (0,) if value is None else (1, value)


def _close(left: object, right: object) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert rows match in any order, with exact column names and types and doubles within 1e-9."""
    if actual and expected:
        assert list(actual[0]) == list(
            expected[0]
        ), f"{list(actual[0])} != {list(expected[0])}"
    left, right = (
        sorted(map(_normalize_value, records), key=_sort_key)
        for records in (actual, expected)
    )
    count_message = f"{len(left)} rows, expected {len(right)}"
    for actual_row, expected_row in zip(left, right):
        assert _close(
            actual_row, expected_row
        ), f"{count_message}; first difference: {actual_row} != {expected_row}"
    assert len(left) == len(right), count_message
