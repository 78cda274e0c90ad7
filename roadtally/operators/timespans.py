"""Helpers for computing and filtering by time ranges.

Bounds are collected as scalars and used as literals, because predicate pushdown needs literals to
skip files and row groups or to send a WHERE clause to a database.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.functions.clock import TimestampLike, timestamp_literal


def get_time_range(df: DataFrame, column: str) -> tuple[int | None, int | None]:
    """Return the min and max of a timestamp column in epoch microseconds, both None if it has no values."""
    min_micros, max_micros = df.agg(
        F.unix_micros(F.min(column)), F.unix_micros(F.max(column))
    ).first()
    return min_micros, max_micros


def get_min_timestamp(df: DataFrame, column: str) -> int | None:
    """Return the minimum of a timestamp column in epoch microseconds."""
    return get_time_range(df, column)[0]


def get_max_timestamp(df: DataFrame, column: str) -> int | None:
    """Return the maximum of a timestamp column in epoch microseconds."""
    return get_time_range(df, column)[1]


def filter_at_or_after(
    df: DataFrame, column: str, cutoff: TimestampLike | None
) -> DataFrame:
    """Return rows at or after `cutoff`, or all rows if it is None."""
    return (
        df if cutoff is None else df.filter(F.col(column) >= timestamp_literal(cutoff))
    )


def filter_before(
    df: DataFrame, column: str, cutoff: TimestampLike | None
) -> DataFrame:
    """Return rows whose timestamp is null or before `cutoff`, or all rows if `cutoff` is None."""
    return (
        df
        if cutoff is None
        else df.filter(F.isnull(column) | (F.col(column) < timestamp_literal(cutoff)))
    )
