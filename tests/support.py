"""Test helpers for building small input tables and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from functools import cache
from pathlib import Path
from unittest.mock import patch
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortkit.definitions import build_query
from cohortkit.sources.location import Location
from cohortkit.sources.schemas import SCHEMAS
from cohortkit.sources.tables import Table

at = datetime.fromisoformat
on = date.fromisoformat


@cache
def _arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))


def _coerce_value(value, dtype: pa.DataType):
    """Convert ISO strings to timestamps or dates, and numbers to decimals, to match `dtype`."""
    if isinstance(value, str) and pa.types.is_timestamp(dtype):
        return at(value)
    if isinstance(value, str) and pa.types.is_date(dtype):
        return on(value)
    if value is not None and pa.types.is_decimal(dtype):
        return Decimal(str(value))
    return value


def write_table(path: Path, table: str, records: list[dict]) -> None:
    schema = _arrow_schema(table)
    typed_records = [
        {name: _coerce_value(v, schema.field(name).type) for name, v in r.items()}
        for r in records
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(typed_records, schema), path)


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables. Omitted tables are empty and omitted columns are null."""
    for table in {**SCHEMAS, **tables}:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def event(event_id: int, time: str, idfv: str | None = "A", **columns) -> dict:
    times = {"event_time": time, "event_day": time[:10], "received_at": time}
    names = {"app_name": "ARENA", "event_name": "appOpen"}
    return {"event_id": event_id, "idfv": idfv, **times, **names, **columns}


def make_transaction(
    number: int, time: str, kind: str, amount, user_id: int = 1, **columns
) -> dict:
    row = {
        "int_trans_id": number,
        "trans_date": time,
        "trans_type": kind,
        "amount": amount,
    }
    return {**row, "user_id": user_id, **columns}


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [
        str(value) for value in row if not isinstance(value, float | Decimal)
    ]
    return exact_values, [
        round(float(v), 6) for v in row if isinstance(v, float | Decimal)
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as sorted tuples, with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_matches_definition(df: DataFrame, name: str, data_dir: str) -> None:
    assert_matches_sql(df, build_query(name), data_dir)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns and rows match the SQL result, with a tolerance for doubles only."""
    columns, expected = run_sql(sql, data_dir)
    actual = [tuple(row) for row in df.collect()]
    assert df.columns == columns
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        mismatches = {
            c: (a, b)
            for c, a, b in zip(columns, actual_row, expected_row)
            if not _values_match(a, b)
        }
        assert not mismatches, f"(found, expected) {mismatches} in {actual_row}"


def land_file(
    folder: Path, name: str, *lines: str, modified: int | None = None
) -> None:
    """Write a text file to a landing folder, optionally setting its modification time."""
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    if modified is not None:
        os.utime(path, (modified, modified))


def list_data_files(table: Table, containing: str = "") -> set[str]:
    """Return the table's current data files. Rows that were not rewritten stay in the same file."""
    return {path for path in table.read().inputFiles() if containing in path}


@contextmanager
def unreadable(files: Iterable[str | Path]) -> Iterator[None]:
    """Temporarily corrupt files so jobs that read them fail, preserving name, size and mtime."""
    paths = [
        Path(unquote(urlparse(f).path)) if isinstance(f, str) else f for f in files
    ]
    originals = {path: (path.read_bytes(), path.stat()) for path in paths}
    assert originals

    def rewrite_files(corrupt: bool) -> None:
        for path, (content, stat) in originals.items():
            path.write_bytes(b"?" * len(content) if corrupt else content)
            os.utime(path, ns=(stat.st_atime_ns, stat.st_mtime_ns))

    rewrite_files(corrupt=True)
    try:
        yield
    finally:
        rewrite_files(corrupt=False)


def count_scanned_rows(df: DataFrame) -> int:
    """Run a single-scan, shuffle-free plan and count the rows read after Parquet data skipping."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan before execution, from the root operator down to the scans."""
    return df._jdf.queryExecution().executedPlan().toString()


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_before_publishing(table: str) -> Iterator[None]:
    """Inject and expect a failure after the block writes `table` but before it is published."""
    create_text = Location.create_text

    def create_text_or_fail(location: Location, text: str) -> None:
        if f"/{table}/versions/" in location.path:
            raise Stopped(table)
        create_text(location, text)

    with patch.object(Location, "create_text", create_text_or_fail):
        with pytest.raises((Stopped, StreamingQueryException), match=table):
            yield
