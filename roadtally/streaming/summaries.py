"""Stateful streaming aggregations that write window summaries as they change."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from roadtally import schemas
from roadtally.functions.clock import (
    EPOCH,
    SECOND,
    timestamp_literal,
    to_interval_string,
    utc_date,
)
from roadtally.grains import Grain
from roadtally.operators.readings import READING_KEY, drop_duplicates_per_batch
from roadtally.operators.windows import aggregate_windows, assign_windows
from roadtally.sources.day_folders import DAY_PARTITION_COLUMN
from roadtally.sources.loads import append_once
from roadtally.sources.snapshots import BatchMarker
from roadtally.sources.stores import JdbcStore, Store
from roadtally.streaming.group import BatchHandler, StreamGroup


def build_streaming_summary(
    readings: DataFrame,
    grain: Grain,
    measures: Sequence[Column] | None = None,
    *,
    drop_repeats: bool = False,
) -> DataFrame:
    """Build a windowed aggregation over a stream of traffic readings.

    A window's state is evicted, and its late readings are dropped, once it lags the maximum event
    time by more than the grain's lateness. With `drop_repeats`, resent readings are deduplicated.

    The watermark tracks window start times, so its delay includes the window width. It starts at
    the Unix epoch, so the watermark column is clamped to just after the epoch; otherwise readings
    from a reset clock would be dropped as late even in the first batch.
    """
    if drop_repeats:
        readings = drop_duplicates_per_batch(readings.select(*READING_KEY))
    windowed_df = (
        assign_windows(readings, grain)
        .withColumn(
            "opened_at", F.greatest("start_time", timestamp_literal(EPOCH + SECOND))
        )
        .withWatermark("opened_at", to_interval_string(grain.width + grain.lateness))
    )
    if drop_repeats:
        windowed_df = windowed_df.dropDuplicates(
            ["opened_at", "start_time", *READING_KEY]
        )
    return aggregate_windows(windowed_df, grain, measures, also_by=["opened_at"])


def make_version_writer(streams: StreamGroup, store: Store, table: str) -> BatchHandler:
    """Return a micro-batch handler that appends rows to a log table, versioned by batch_id.

    A new checkpoint restarts batch IDs at 0, so existing versions would take precedence over new
    rows. IDs therefore continue from the table's maximum at the time the stream first started.
    A batch_id column is added to a relational table that lacks one.
    """

    def get_next_batch_id() -> int:
        batch_ids = store.read(table, StructType([schemas.SUMMARY_LOG["batch_id"]]))
        return batch_ids.agg(F.greatest(F.max("batch_id") + 1, F.lit(0))).first()[0]

    store.allow_versions(table)
    first_batch_id = streams.remember(
        f"{table}.first_batch_id",
        lambda: get_next_batch_id() if store.exists(table) else 0,
    )

    def append_batch(batch_df: DataFrame, marker: BatchMarker) -> None:
        store.append(
            table,
            batch_df.withColumn(
                "batch_id", F.lit(first_batch_id + marker.batch_id).cast("long")
            ),
        )

    return append_batch


def log_schema(df: DataFrame) -> StructType:
    """Return the schema of `df` plus batch_id, as written by a `make_version_writer` handler."""
    return StructType([*df.schema, schemas.SUMMARY_LOG["batch_id"]])


def start_summary_log(
    streams: StreamGroup,
    readings: DataFrame,
    grain: Grain,
    store: Store,
    *,
    drop_repeats: bool = False,
) -> StreamingQuery:
    """Append every new version of the grain's windows to its table."""
    summary = build_streaming_summary(readings, grain, drop_repeats=drop_repeats)
    return streams.start_batches(
        grain.query_name, summary, make_version_writer(streams, store, grain.table)
    )


def start_plain_summary(
    streams: StreamGroup,
    readings: DataFrame,
    grain: Grain,
    database: JdbcStore,
    *,
    drop_repeats: bool = False,
) -> StreamingQuery:
    """Append every new version of the grain's windows to a table with no batch_id, without altering its schema.

    Such a table cannot distinguish a duplicate from a new version, so each micro-batch is written exactly once.
    """
    summary = build_streaming_summary(readings, grain, drop_repeats=drop_repeats)
    return streams.start_batches(
        grain.query_name, summary, partial(append_once, database, grain.table)
    )


def start_closed_windows(
    streams: StreamGroup, readings: DataFrame, grain: Grain, path: str
) -> StreamingQuery:
    """Write each finalised window exactly once to a Parquet table partitioned by day."""
    summary = build_streaming_summary(readings, grain).withColumn(
        DAY_PARTITION_COLUMN, utc_date("start_time")
    )
    writer = (
        summary.writeStream.outputMode("append")
        .format("parquet")
        .partitionBy(DAY_PARTITION_COLUMN)
        .option("path", path)
    )
    return streams.start(f"{grain.name}_closed_windows", writer, emit_when_idle=True)
