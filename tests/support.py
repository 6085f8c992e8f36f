"""Helpers for building small tables and for comparing results."""

from __future__ import annotations

import csv
import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shelftrace.schemas import CATALOG, TABLES
from shelftrace.sources.tables import Catalog


def at(text: str) -> datetime:
    """Parse an ISO 8601 timestamp."""
    return datetime.fromisoformat(text)


def make_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Columns missing from a row are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table]))


def frame(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the named table's schema, using ``make_arrow_table``."""
    return spark.createDataFrame(make_arrow_table(table, rows), TABLES[table])


def with_sequential_ids(rows: Iterable[dict]) -> list[dict]:
    """Add sequential IDs, starting at 1, to history rows in input order."""
    return [{"id": row_id, **row} for row_id, row in enumerate(rows, start=1)]


def make_catalog(spark: SparkSession, **tables: Iterable[dict]) -> Catalog:
    """Build a catalog from the given rows. Unspecified tables are empty."""
    return Catalog.of(
        **{table: frame(spark, table, tables.get(table, [])) for table in CATALOG}
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def read_csv_records(folder: str | Path) -> list[dict[str, str]]:
    """Read the records of a CSV output folder in write order, using Python's ``csv`` module."""
    records = []
    for part_path in sorted(Path(folder).glob("part-*.csv")):
        with part_path.open(encoding="utf-8-sig", newline="") as csv_file:
            records += csv.DictReader(csv_file, strict=True)
    return records


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write each table to a Parquet file in ``folder``. Unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in TABLES:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def read_rows(folder: str, table: str) -> list[dict]:
    """Read a Parquet table from ``folder`` without Spark."""
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def run_sql(folder: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(folder, f"{table}.parquet")
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(query).to_arrow_table()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)


def _sort_key(row: Sequence) -> list[tuple]:
    return [
        (
            value is not None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )
        for value in row
    ]


def _canonical_json(text: str) -> str:
    return json.dumps(json.loads(text, parse_int=float), sort_keys=True)


def _normalize_result(
    result: DataFrame | pa.Table, json_columns: Sequence[str]
) -> tuple[list[str], list[tuple]]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = table.to_pydict()
    for name in json_columns:
        columns[name] = [text and _canonical_json(text) for text in columns[name]]
    return list(columns), sorted(zip(*columns.values()), key=_sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    json_columns: Sequence[str] = (),
) -> None:
    """Assert that column names, value types and rows match, ignoring row order. ``json_columns`` are compared as parsed JSON."""
    actual_names, actual_rows = _normalize_result(actual, json_columns)
    expected_names, expected_rows = _normalize_result(expected, json_columns)
    assert (
        actual_names == expected_names
    ), f"columns {actual_names}, expected {expected_names}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
