"""Streams that merge each micro-batch into a table instead of keeping state in Spark.

They need no watermark, so late readings are never dropped and the state store does not grow.
The table records the last micro-batch in the same commit as its rows, so replaying a batch
after a failure is idempotent.
"""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadtally.functions.clock import MINUTE, floor_to
from roadtally.functions.measures import (
    merge_partial_mean_aggs,
    mean_from_totals,
    partial_mean_aggs,
)
from roadtally.grains import Grain
from roadtally.operators.ordering import merge_intervals
from roadtally.operators.windows import add_to_windows, summarise
from roadtally.sources.snapshots import SnapshotTable
from roadtally.sources.stores import create_empty_df
from roadtally.streaming.group import StreamGroup

SESSION_GAP = 10 * MINUTE


def start_upsert(
    streams: StreamGroup, readings: DataFrame, grain: Grain, target: SnapshotTable
) -> StreamingQuery:
    """Upsert traffic readings into a summary table with one row per window and location."""
    aggregate_batch = partial(summarise, grain=grain)
    return _start_merge_stream(
        streams,
        f"{grain.name}_upsert",
        readings,
        target,
        aggregate_batch,
        add_to_windows,
    )


def start_running_totals(
    streams: StreamGroup, readings: DataFrame, grain: Grain, target: SnapshotTable
) -> StreamingQuery:
    """Maintain the exact sum and count of values per window and location in a table partitioned by start_time."""

    def merge_totals(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(updates_df)
            .groupBy("start_time", "end_time", "location")
            .agg(*merge_partial_mean_aggs())
        )

    aggregate_batch = partial(summarise, grain=grain, measures=partial_mean_aggs())
    return _start_merge_stream(
        streams, f"{grain.name}_totals", readings, target, aggregate_batch, merge_totals
    )


def read_running_means(target: SnapshotTable) -> DataFrame:
    """Return the mean and count of each window in a running totals table."""
    return target.read().select(
        "start_time", "end_time", "location", mean_from_totals(), "data_points"
    )


def start_sessions(
    streams: StreamGroup,
    readings: DataFrame,
    target: SnapshotTable,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Sessionise readings by location, starting a new session after more than `gap` of inactivity.

    Readings less than `gap` apart always share a session, so each micro-batch is pre-aggregated to
    one interval per bucket of that length. The target is partitioned by periods of `first_seen`, and
    sessions are split at partition boundaries. A reading therefore rewrites only its own partition,
    in which only the sessions for its location are sorted and merged again.
    """

    def aggregate_intervals(batch_df: DataFrame) -> DataFrame:
        bucket_cols = [
            floor_to("timestamp", gap).alias("bucket"),
            floor_to("timestamp", target.period).alias("period"),
        ]
        bounds_aggs = [
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        ]
        total_aggs = [F.count("*").alias("readings"), *partial_mean_aggs()]
        return (
            batch_df.groupBy("location", *bucket_cols)
            .agg(*bounds_aggs, *total_aggs)
            .drop("bucket", "period")
        )

    def upsert_sessions(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        updated_locations = updates_df.select("location").distinct()
        affected_df = existing_df.join(
            updated_locations, "location", "left_semi"
        ).unionByName(updates_df)
        return _merge_sessions(affected_df, gap, target.period).unionByName(
            existing_df.join(updated_locations, "location", "left_anti")
        )

    return _start_merge_stream(
        streams,
        "reporting_sessions",
        readings,
        target,
        aggregate_intervals,
        upsert_sessions,
    )


def read_sessions(target: SnapshotTable, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return all sessions, including open ones, merged across partition boundaries."""
    sessions = _merge_sessions(target.read(), gap, within=None)
    return sessions.select(
        "location", "first_seen", "last_seen", "readings", mean_from_totals()
    )


def _merge_sessions(
    intervals: DataFrame, gap: timedelta, within: timedelta | None
) -> DataFrame:
    return merge_intervals(
        intervals,
        gap,
        [F.sum("readings").alias("readings"), *merge_partial_mean_aggs()],
        within=within,
    )


def _start_merge_stream(
    streams: StreamGroup,
    query_name: str,
    readings: DataFrame,
    target: SnapshotTable,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> StreamingQuery:
    if not target.exists():
        empty_df = aggregate_batch(create_empty_df(streams.spark, readings.schema))
        target.create(merge_fn(empty_df, empty_df).schema)
    return streams.start_batches(
        query_name,
        readings,
        lambda batch_df, marker: target.merge(
            aggregate_batch(batch_df), merge_fn, marker
        ),
    )
