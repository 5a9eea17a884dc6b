"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import io
import math
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout, suppress
from datetime import UTC, datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerchorus.cli import main
from tickerchorus.plans import sql
from tickerchorus.sources.dataset import TABLES

Rows = DataFrame | pa.Table | Iterable[Sequence]


def get_data_folder(scale: str) -> str:
    """Return the path to the shared test tables for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@cache
def _get_duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_name in TABLES:
        path = Path(folder, f"{table_name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table_name)
    return connection


def run_reference_sql(name: str, folder: str) -> duckdb.DuckDBPyRelation:
    """Run the named reference query in DuckDB on the tables in ``folder``, reusing already materialized steps."""
    connection = _get_duckdb_connection(str(folder))
    for step in sql.steps(name):
        connection.execute(f"CREATE TABLE IF NOT EXISTS {step} AS {sql.text(step)}")
    return connection.table(name)


def assert_matches_sql(actual: DataFrame | pa.Table, name: str, folder: str) -> None:
    """Assert that the column names and rows match the result of the named reference query."""
    expected = run_reference_sql(name, folder)
    assert actual.schema.names == expected.columns
    assert_same_rows(actual, expected.fetchall())


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that the rows match in any order, including duplicates, within floating-point tolerance."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if not _values_match(left, right)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual_rows)} rows differ, such as {mismatches[:2]}"


def _sorted_rows(rows: Rows) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))

    def normalize_timestamp(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime) and value.tzinfo
            else value
        )

    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted((tuple(map(normalize_timestamp, row)) for row in rows), key=sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def table(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Create a small DataFrame from tuples or dicts. Dicts may omit columns."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_parquet(
    path: Path, schema: StructType, rows: Iterable[Sequence | dict]
) -> str:
    """Write rows as one Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)
    return str(path)


def write_text(path: Path, text: str) -> str:
    """Write a text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def _to_arrow_table(schema: StructType, rows: Iterable[Sequence | dict]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def run(command: str, **options: object) -> int:
    """Run a CLI command with keyword arguments as its options and return the exit status."""
    arguments = [command]
    for name, value in options.items():
        arguments += [
            f"--{name.replace('_', '-')}",
            *map(str, value if isinstance(value, list) else [value]),
        ]
    return main(arguments)


@contextmanager
def bytes_read(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function that returns the number of bytes read from local files since entering the context."""

    def get_total_bytes_read() -> int:
        counters = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(counter.getBytesRead() for counter in counters)

    baseline = get_total_bytes_read()
    yield lambda: get_total_bytes_read() - baseline


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the total size in bytes of the shuffle files it wrote."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def get_file_sizes() -> dict[str, int]:
        file_sizes = {}
        for parent, _, names in (
            entry for folder in local_dirs for entry in os.walk(folder)
        ):
            for name in names:
                # Spark deletes files from earlier jobs in the background.
                with suppress(FileNotFoundError):
                    file_sizes[name] = Path(parent, name).stat().st_size
        return file_sizes

    existing_files = get_file_sizes()
    action()
    return sum(
        size
        for name, size in get_file_sizes().items()
        if name.startswith("shuffle_") and name not in existing_files
    )
