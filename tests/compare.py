"""Helpers for comparing Spark results with DuckDB and with each other, ignoring row order."""

import math
import re
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from fleetgauge.schemas import RELATIONS_BY_NAME


def run_sql(source_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the telemetry tables in a directory."""
    with duckdb.connect() as connection:
        for name in RELATIONS_BY_NAME:
            path = Path(source_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value for value in row if isinstance(value, float)]
    return non_floats, [math.inf if math.isnan(value) else value for value in floats]


def _values_equal(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return ours == theirs


def _to_arrow(table: pa.Table | DataFrame) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def collect_tuples(table: pa.Table | DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, optionally selecting only the given columns."""
    arrow_table = _to_arrow(table)
    return list(
        zip(
            *(
                arrow_table[name].to_pylist()
                for name in columns or arrow_table.column_names
            ),
            strict=True,
        )
    )


def assert_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs have the same rows in any order, comparing floats with a tolerance of 1e-9."""
    actual_rows, expected_rows = (
        sorted(
            collect_tuples(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for i, (actual_row, expected_row) in enumerate(
        zip(actual_rows, expected_rows, strict=False)
    ):
        is_equal = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert (
            is_equal
        ), f"row {i} of {len(actual_rows)} is {actual_row}, expected {expected_row} of {len(expected_rows)}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"unexpected {actual_rows[len(expected_rows) :][:3]}, missing {expected_rows[len(actual_rows) :][:3]}"


def assert_matches_sql(result: DataFrame | pa.Table, source_dir: str, sql: str) -> None:
    """Assert that a result has the same columns, types and rows as the output of a DuckDB query."""
    actual = _to_arrow(result)
    expected = run_sql(source_dir, sql)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert (
        expected.num_rows
    ), "the statement gives no rows, so the comparison would prove nothing"
    assert_rows(collect_tuples(actual), collect_tuples(expected))


def read_rows_in_file_order(directory: str, *columns: str) -> list[tuple]:
    """Read the given columns from all Parquet files under a directory, preserving write order."""
    return [
        row
        for path in sorted(Path(directory).rglob("*.parquet"))
        for row in collect_tuples(pq.read_table(path), *columns)
    ]


def count_rows_in_files(store_dir: str, pattern: str) -> int:
    """Count all rows ever written to the store's subdirectories that match a glob pattern."""
    return sum(
        pq.read_metadata(path).num_rows
        for path in Path(store_dir).glob(f"{pattern}/**/*.parquet")
    )


def get_scanned_day_partitions(df: DataFrame) -> set[str]:
    """Return the day partitions that a DataFrame reads files from."""
    return {
        day for path in df.inputFiles() for day in re.findall("/day=([^/]+)/", path)
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()
