"""Traffic monitoring streams: offline locations, surge alerts and district KPIs."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from roadtally.functions.clock import (
    DAY,
    HOUR,
    TimestampLike,
    timestamp_literal,
    to_micros,
    add_duration,
    utc_hour,
)
from roadtally.functions.measures import kpi_measures, traffic_measures
from roadtally.grains import FIVE_MINUTE, WINDOW_KEY
from roadtally.operators.joins import join_matching_nulls, with_district
from roadtally.operators.series import MEAN_COLUMN, filter_non_null_means
from roadtally.operators.timespans import (
    filter_before,
    get_min_timestamp,
    get_time_range,
)
from roadtally.operators.versions import get_latest_versions
from roadtally.sources.snapshots import BatchMarker
from roadtally.sources.stores import Store
from roadtally.sources.workspace import cached
from roadtally.streaming.frontier import MaxEventTimeTracker
from roadtally.streaming.group import StreamGroup
from roadtally.streaming.summaries import (
    build_streaming_summary,
    log_schema,
    make_version_writer,
)

PRESENCE_TABLE = "presence"
OFFLINE_ALERTS_TABLE = "offline_alerts"
SURGE_ALERTS_TABLE = "surge_alerts"
DISTRICT_KPIS_TABLE = "district_figures"
DISTRICT_MEMBERS_TABLE = "district_member_summary"

_PRESENCE_SCHEMA = "location STRING, start_time TIMESTAMP, last_value INT, readings BIGINT, batch_id BIGINT"
_OFFLINE_ALERTS_SCHEMA = (
    "start_time TIMESTAMP, location STRING, last_seen TIMESTAMP, last_value INT"
)
_SURGE_ALERTS_SCHEMA = f"""
    start_time TIMESTAMP, location STRING, {MEAN_COLUMN} DOUBLE, data_points BIGINT, baseline DOUBLE, ratio DOUBLE,
    raised BOOLEAN, batch_id BIGINT
"""
_DISTRICT_KPIS_SCHEMA = """
    start_time TIMESTAMP, district STRING, active_locations BIGINT, total_data_points BIGINT,
    avg_traffic DOUBLE, std_traffic DOUBLE, batch_id BIGINT
"""


def start_offline_monitor(
    streams: StreamGroup,
    readings: DataFrame,
    store: Store,
    timeout: timedelta = FIVE_MINUTE.lookback,
) -> StreamingQuery:
    """Log each location's latest reading when it changes, and append an alert when the location goes offline.

    A location is offline once its latest reading lags the maximum event time across all locations by
    more than `timeout`. Totals use built-in aggregates to get partial aggregation before the shuffle;
    a custom stateful function would process every reading for a hot key in a single task.

    The log's start_time is the time of the latest reading, so a micro-batch writes only the locations
    that reported and reads only the recent part of the log, which covers every location that was online.
    """
    totals = readings.groupBy("location").agg(
        F.max("timestamp").alias("start_time"),
        F.max(F.when(F.col("value").isNotNull(), F.struct("timestamp", "value")))[
            "value"
        ].alias("last_value"),
        F.count("*").alias("readings"),
    )
    write_presence = make_version_writer(streams, store, PRESENCE_TABLE)
    tracker = MaxEventTimeTracker(streams, PRESENCE_TABLE)

    def process_batch(batch_df: DataFrame, marker: BatchMarker) -> None:
        with cached(batch_df):
            previous_max_time = tracker.after(marker.batch_id - 1)
            max_time = tracker.advance(marker.batch_id, batch_df, "start_time")
            write_presence(batch_df, marker)
            if max_time is None:
                return
            previous_cutoff = (
                None
                if previous_max_time is None
                else previous_max_time - to_micros(timeout)
            )
            offline_df = filter_before(
                _read_latest_readings(store, previous_cutoff),
                "start_time",
                max_time - to_micros(timeout),
            )
            if previous_max_time is not None:
                # A new location can be offline from its first reading. Any other that was offline already has an alert.
                late_df = filter_before(batch_df, "start_time", previous_cutoff)
                offline_df = offline_df.unionByName(
                    late_df.join(read_offline_alerts(store), "location", "left_anti")
                )
            offline_at = add_duration("start_time", timeout).alias("start_time")
            last_seen = F.col("start_time").alias("last_seen")
            store.append(
                OFFLINE_ALERTS_TABLE,
                offline_df.select(offline_at, "location", last_seen, "last_value"),
            )

    return streams.start_batches("offline_monitor", totals, process_batch)


def read_presence(store: Store, timeout: timedelta = FIVE_MINUTE.lookback) -> DataFrame:
    """Return each location's latest reading, reading count and online status."""
    latest_df = _read_latest_readings(store, None).withColumnRenamed(
        "start_time", "last_seen"
    )
    return latest_df.withColumn(
        "online",
        add_duration("last_seen", timeout)
        >= timestamp_literal(store.newest_start(PRESENCE_TABLE)),
    )


def read_offline_alerts(store: Store) -> DataFrame:
    """Return one alert per outage. The location went offline just after `start_time`."""
    return store.read(
        OFFLINE_ALERTS_TABLE, StructType.fromDDL(_OFFLINE_ALERTS_SCHEMA)
    ).distinct()


def compute_traffic_baselines(hourly_df: DataFrame) -> DataFrame:
    """Compute each location's `baseline` per UTC `hour` of day from current hourly rows, keeping only positive ones."""
    grouped = filter_non_null_means(hourly_df).groupBy(
        "location", utc_hour("start_time").alias("hour")
    )
    return grouped.agg(F.avg(MEAN_COLUMN).alias("baseline")).filter(
        F.col("baseline") > 0
    )


def start_surge_alerts(
    streams: StreamGroup,
    readings: DataFrame,
    baselines: DataFrame,
    store: Store,
    ratio_threshold: float = 1.5,
    min_data_points: int = 3,
) -> StreamingQuery:
    """Raise an alert while a 5-minute window's mean exceeds `ratio_threshold` times its baseline.

    Windows are evaluated on every update, not when they close. If later readings bring a window back
    within the threshold, a new version is appended to retract its alert.
    """
    write_alerts = make_version_writer(streams, store, SURGE_ALERTS_TABLE)

    def process_batch(batch_df: DataFrame, marker: BatchMarker) -> None:
        with cached(batch_df):
            since, until = get_time_range(batch_df, "start_time")
            if since is None:
                return
            # A micro-batch spans an hour or two, so most baselines can be filtered out before the join.
            first_hour = since // to_micros(HOUR)
            last_hour = until // to_micros(HOUR)
            in_batch_hours = (
                F.pmod(F.col("hour") - first_hour, F.lit(DAY // HOUR))
                <= last_hour - first_hour
            )
            active_alerts = read_surge_alerts(store, since).select(
                *WINDOW_KEY, F.lit(True).alias("was_raised")
            )
            alert_updates = (
                batch_df.filter(F.col("data_points") >= min_data_points)
                .withColumn("hour", utc_hour("start_time"))
                .join(baselines.filter(in_batch_hours), ["location", "hour"])
                .withColumn("ratio", F.col(MEAN_COLUMN) / F.col("baseline"))
                .withColumn("raised", F.col("ratio") > ratio_threshold)
                .join(active_alerts, list(WINDOW_KEY), "left")
                .filter(F.col("raised") | F.col("was_raised"))
            )
            write_alerts(
                alert_updates.select(
                    *WINDOW_KEY,
                    MEAN_COLUMN,
                    "data_points",
                    "baseline",
                    "ratio",
                    "raised",
                ),
                marker,
            )

    return streams.start_batches(
        SURGE_ALERTS_TABLE, _build_streaming_means(readings), process_batch
    )


def read_surge_alerts(store: Store, since: TimestampLike | None = None) -> DataFrame:
    """Return the active surge alerts, each with its window's latest measures."""
    return (
        get_latest_versions(
            store.read(
                SURGE_ALERTS_TABLE, StructType.fromDDL(_SURGE_ALERTS_SCHEMA), since
            )
        )
        .filter("raised")
        .drop("raised")
    )


def start_district_kpis(
    streams: StreamGroup, readings: DataFrame, sites: DataFrame, store: Store
) -> StreamingQuery:
    """Maintain KPIs per district and 5-minute window, including open windows.

    The KPIs aggregate per-location means, and Spark only chains streaming aggregations over closed
    windows. The means are therefore written to a log table, and each micro-batch uses the recent part
    of that log to recompute KPIs for only the districts and windows it changed.
    """
    key_cols = ["start_time", "district"]
    write_members = make_version_writer(streams, store, DISTRICT_MEMBERS_TABLE)
    write_kpis = make_version_writer(streams, store, DISTRICT_KPIS_TABLE)

    def process_batch(batch_df: DataFrame, marker: BatchMarker) -> None:
        with cached(with_district(batch_df, sites)) as members:
            since = get_min_timestamp(members, "start_time")
            if since is None:
                return
            write_members(members, marker)
            log_df = store.read(DISTRICT_MEMBERS_TABLE, log_schema(members), since)
            kpis = get_latest_versions(log_df).groupBy(*key_cols).agg(*kpi_measures())
            write_kpis(
                join_matching_nulls(
                    kpis, members.select(*key_cols).distinct(), key_cols, "left_semi"
                ),
                marker,
            )

    return streams.start_batches(
        DISTRICT_KPIS_TABLE, _build_streaming_means(readings), process_batch
    )


def read_district_kpis(store: Store) -> DataFrame:
    """Return the latest KPIs for each district and window."""
    return get_latest_versions(
        store.read(DISTRICT_KPIS_TABLE, StructType.fromDDL(_DISTRICT_KPIS_SCHEMA)),
        ("start_time", "district"),
    )


def _read_latest_readings(store: Store, since: TimestampLike | None) -> DataFrame:
    return get_latest_versions(
        store.read(PRESENCE_TABLE, StructType.fromDDL(_PRESENCE_SCHEMA), since),
        ["location"],
    )


def _build_streaming_means(readings: DataFrame) -> DataFrame:
    return build_streaming_summary(
        readings, FIVE_MINUTE, traffic_measures([MEAN_COLUMN, "data_points"])
    ).drop("end_time")
