"""Helpers for comparing results, ignoring row order and allowing for floating-point error."""

import io
import math
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from roadtally.plans.definitions import build_sql_definition


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order, with timestamps as timezone-aware datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(
        (
            collect_rows(expected)
            if isinstance(expected, DataFrame | pa.Table)
            else expected
        ),
        key=_sort_key,
    )
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"unmatched: {actual_rows[len(expected_rows) :][:3] or expected_rows[len(actual_rows) :][:3]}"


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                file_glob = f"{path}/**/*.parquet" if path.is_dir() else str(path)
                connection.read_parquet(file_glob, hive_partitioning=False).create_view(
                    path.stem
                )
        return connection.sql(query).to_arrow_table()


def assert_matches_definition(
    job: Callable, result: DataFrame, data_dir: str | Path
) -> int:
    """Assert that a job's result has the columns, types and rows of its SQL definition; return the row count."""
    expected = run_sql(build_sql_definition(job), data_dir)
    actual = result.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(_cast_temporal_to_int(actual), _cast_temporal_to_int(expected))
    return actual.num_rows


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by `explain`."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _cast_temporal_to_int(table: pa.Table) -> pa.Table:
    """Cast timestamps and dates to integers, which can represent years outside Python's datetime range."""
    int_types = {pa.timestamp("us", "UTC"): pa.int64(), pa.date32(): pa.int32()}
    return table.cast(
        pa.schema(
            (field.name, int_types.get(field.type, field.type))
            for field in table.schema
        )
    )


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        value for value in row if value is not None and not isinstance(value, float)
    ]
    return (
        [value is None for value in row],
        exact_values,
        [value for value in row if isinstance(value, float)],
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
