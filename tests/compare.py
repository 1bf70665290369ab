"""Helpers for comparing Spark results with each other and with DuckDB."""

from __future__ import annotations

import csv
from math import isclose
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

# Maps DuckDB type names to their Spark equivalents where the two differ.
SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "bigint[]": "array<bigint>",
}


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all rows as sorted tuples, optionally selecting only ``columns``."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first. Floats come last in the sort key so that rounding errors can't reorder rows."""

    def sort_key(row: tuple) -> list:
        return [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ] + [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def read_csv_files(manifest_path: str | Path) -> list[list[list[str]]]:
    """Read the records of each CSV file in an export's manifest, as an external consumer would."""
    records_by_file = []
    for name in Path(manifest_path).read_text().splitlines():
        with (Path(manifest_path).parent / name).open(
            newline="", encoding="utf-8"
        ) as file:
            records_by_file.append(list(csv.reader(file)))
    return records_by_file


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def open_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal, allowing a relative tolerance of 1e-9 for floats."""
    for got, wanted in zip(actual, expected, strict=False):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same schema and rows as ``sql`` run in DuckDB on the tables in ``data_dir``."""
    connection = open_duckdb(data_dir)
    duckdb_schema = connection.sql(f"DESCRIBE FROM ({sql})").fetchall()
    expected_dtypes = [
        (name, SPARK_TYPE_NAMES.get(dtype.lower(), dtype.lower()))
        for name, dtype, *_ in duckdb_schema
    ]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_same_rows(collect_rows(df), sort_rows(connection.sql(sql).fetchall()))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-15)
    return got == wanted
