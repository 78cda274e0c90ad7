"""Shared readers that resolve summary logs to the latest row per window and location."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from roadtally.functions.clock import TimestampLike, epoch_micros, to_micros
from roadtally.grains import DASHBOARD_GRAINS, Grain
from roadtally.operators.versions import get_latest_versions
from roadtally.sources.loads import run_manual_load
from roadtally.sources.stores import JdbcStore, Store
from roadtally.sources.tables import read_windows


def read_current(spark: SparkSession, data_dir: str, grain: Grain) -> DataFrame:
    """Read the latest row versions from the grain's table in `data_dir`. The table must exist."""
    return get_latest_versions(
        read_windows(spark, data_dir, grain.table, grain.log_schema, or_compacted=True)
    )


def seed_database(database: JdbcStore, data_dir: str) -> None:
    """Insert any missing current rows from both summary tables in `data_dir`. The database must be reachable."""
    database.check()
    for grain in DASHBOARD_GRAINS:
        run_manual_load(
            database, grain.table, read_current(database.spark, data_dir, grain)
        )


def read_current_summary(store: Store, grain: Grain) -> DataFrame:
    """Read the latest row versions from the grain's table in `store`; empty if nothing has been written yet."""
    return read_recent_summary(store, grain, None)


def get_latest_window_start(store: Store, *grains: Grain) -> int | None:
    """Return the latest window start across the grains' tables, used as the as-of time for stored data."""
    return max(
        {store.newest_start(grain.table) for grain in grains} - {None}, default=None
    )


def read_recent_log(
    store: Store,
    grain: Grain,
    as_of: TimestampLike | None,
    lookback: timedelta | None = None,
) -> DataFrame:
    """Read row versions and their `stored_rows` for windows starting at or after `as_of` minus the lookback."""
    return store.read_condensed(
        grain.table, grain.log_schema, get_lookback_start(grain, as_of, lookback)
    )


def read_recent_summary(
    store: Store,
    grain: Grain,
    as_of: TimestampLike | None,
    lookback: timedelta | None = None,
) -> DataFrame:
    """Read the latest row versions for windows starting at or after `as_of` minus the lookback."""
    return get_latest_versions(
        read_recent_log(store, grain, as_of, lookback).drop("stored_rows")
    )


def get_lookback_start(
    grain: Grain, as_of: TimestampLike | None, lookback: timedelta | None = None
) -> int | None:
    """Return the lookback's lower bound in epoch microseconds, or None (unbounded) if `as_of` is None."""
    if as_of is None:
        return None
    return epoch_micros(as_of) - to_micros(
        grain.lookback if lookback is None else lookback
    )
