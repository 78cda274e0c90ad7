"""Capture late-arriving readings dropped by the summary streams' watermarks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from roadtally.functions.clock import (
    TimestampLike,
    floor_to,
    timestamp_literal,
    add_duration,
)
from roadtally.grains import DASHBOARD_GRAINS, Grain
from roadtally.sources.snapshots import BatchMarker
from roadtally.sources.stores import Store
from roadtally.sources.workspace import cached
from roadtally.streaming.frontier import MaxEventTimeTracker
from roadtally.streaming.group import StreamGroup

LATE_READINGS_TABLE = "late_readings"

_READING_COLUMNS = ("timestamp", "location", "value")
_LATE_READINGS_SCHEMA = """
    message_id BIGINT, grain STRING, start_time TIMESTAMP, end_time TIMESTAMP,
    timestamp TIMESTAMP, location STRING, value INT
"""


def start_late_capture(
    streams: StreamGroup,
    readings: DataFrame,
    store: Store,
    grains: Sequence[Grain] = DASHBOARD_GRAINS,
) -> StreamingQuery:
    """Append each micro-batch's late traffic readings to a table, once for every grain that drops them.

    Spark only counts dropped rows, so this reproduces its watermark rule: micro-batch N uses the
    maximum event time seen through batch N - 2. That maximum is persisted after each batch.
    The result matches a summary stream that receives the same micro-batches.
    """
    tracker = MaxEventTimeTracker(streams, "frontier")

    def capture_late_readings(batch_df: DataFrame, marker: BatchMarker) -> None:
        with cached(batch_df):
            tracker.advance(marker.batch_id, batch_df, "timestamp")
            if (max_event_time := tracker.after(marker.batch_id - 2)) is not None:
                store.append(
                    LATE_READINGS_TABLE,
                    find_late_readings(batch_df, max_event_time, grains),
                )

    return streams.start_batches(
        LATE_READINGS_TABLE,
        readings.select("message_id", *_READING_COLUMNS),
        capture_late_readings,
    )


def find_late_readings(
    readings: DataFrame, max_event_time: TimestampLike, grains: Sequence[Grain]
) -> DataFrame:
    """Return a row per reading and grain whose tumbling window end plus allowed lateness is at most `max_event_time`."""
    closed_windows = []
    for grain in grains:
        start = floor_to("timestamp", grain.width)
        end = add_duration(start, grain.width)
        window = F.struct(
            F.lit(grain.name).alias("grain"),
            start.alias("start_time"),
            end.alias("end_time"),
        )
        closed_windows.append(
            F.when(
                add_duration(end, grain.lateness) <= timestamp_literal(max_event_time),
                window,
            )
        )
    return readings.select(
        "message_id", F.inline(F.array(*closed_windows)), *_READING_COLUMNS
    ).dropna(subset="grain")


def read_late_readings(store: Store) -> DataFrame:
    """Read the captured late readings, deduplicating rows written by replayed micro-batches."""
    return (
        store.read(LATE_READINGS_TABLE, StructType.fromDDL(_LATE_READINGS_SCHEMA))
        .drop("start_time")
        .distinct()
    )
