"""Streaming jobs that consume the message topic and return their output tables.

By default, each job processes the backlog of the file-based topic in `data_dir` and stops. Use the
`StreamRun` options to read from Kafka, resume from a checkpoint or run continuously.
"""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from roadtally.functions.clock import HOUR
from roadtally.grains import DASHBOARD_GRAINS, FIVE_MINUTE, HOURLY, SLIDING_QUARTER_HOUR
from roadtally.operators import panels
from roadtally.operators.codec import decode
from roadtally.operators.readings import filter_usable_readings
from roadtally.operators.timespans import filter_at_or_after
from roadtally.operators.windows import mark_unchanged, union_grains
from roadtally.plans.streams.running import StreamOptions, StreamRun
from roadtally.plans.summary_tables import (
    read_current_summary,
    get_latest_window_start,
    get_lookback_start,
    read_current,
    read_recent_summary,
    seed_database,
)
from roadtally.sources.snapshots import SnapshotTable
from roadtally.sources.stores import JdbcStore
from roadtally.sources.tables import archive_path, read_sites
from roadtally.sources.workspace import stage_to_parquet
from roadtally.streaming import health, landing, merging, monitors, summaries


def stream_both_summaries(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Update the 5-minute and hourly summary tables from one topic and return their union."""
    store = StreamRun(spark, data_dir, **options).summarise(DASHBOARD_GRAINS)
    return union_grains(
        {grain: read_current_summary(store, grain) for grain in DASHBOARD_GRAINS}
    )


def stream_five_minute_summary(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Maintain the mean, maximum, minimum and count of traffic readings per location and 5-minute window."""
    store = StreamRun(spark, data_dir, **options).summarise([FIVE_MINUTE])
    return read_current_summary(store, FIVE_MINUTE)


def stream_hourly_summary(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Maintain the mean traffic per location and hour."""
    store = StreamRun(spark, data_dir, **options).summarise([HOURLY])
    return read_current_summary(store, HOURLY)


def stream_sliding_average(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Maintain a moving average per location over 15-minute windows that slide every 5 minutes."""
    store = StreamRun(spark, data_dir, **options).summarise([SLIDING_QUARTER_HOUR])
    return read_current_summary(store, SLIDING_QUARTER_HOUR)


def stream_deduplicated_summary(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Maintain 5-minute summaries of deduplicated readings."""
    store = StreamRun(spark, data_dir, **options).summarise(
        [FIVE_MINUTE], drop_repeats=True
    )
    return read_current_summary(store, FIVE_MINUTE)


def stream_relational_summaries(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Maintain both summary tables in the JDBC database configured on the session."""
    return stream_both_summaries(
        spark, data_dir, **_with_default_jdbc_store(spark, options)
    )


def relational_application_run(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Run the JDBC pipeline end to end: seed the history, stream updates and build all dashboard panels."""
    run = StreamRun(spark, data_dir, **_with_default_jdbc_store(spark, options))
    seed_database(run.store, data_dir)
    database = run.summarise(DASHBOARD_GRAINS)
    as_of = get_latest_window_start(database, *DASHBOARD_GRAINS)
    live_as_of = get_latest_window_start(database, FIVE_MINUTE)
    five_minute_df = stage_to_parquet(
        read_recent_summary(database, FIVE_MINUTE, live_as_of)
    )
    live_df = filter_at_or_after(
        five_minute_df, "start_time", get_lookback_start(FIVE_MINUTE, as_of)
    )
    trend_df = stage_to_parquet(read_recent_summary(database, HOURLY, as_of))
    heatmap_df = panels.heatmap_cells(panels.heatmap_matrix(five_minute_df))
    kpis_df = stage_to_parquet(
        panels.headline(live_df, trend_df, read_sites(spark, data_dir), as_of)
    )
    return panels.all_panels(live_df, trend_df, heatmap_df, kpis_df)


def messages_to_dashboard(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Run the pipeline end to end: aggregate raw messages into both summary tables and build the location cards."""
    store = StreamRun(spark, data_dir, **options).summarise(DASHBOARD_GRAINS)
    as_of = get_latest_window_start(store, FIVE_MINUTE)
    return panels.location_cards(
        read_recent_summary(store, FIVE_MINUTE, as_of),
        read_recent_summary(store, HOURLY, as_of),
    )


def stream_closed_windows(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Emit each hourly mean once its window closes, for consumers that cannot resolve row versions."""
    run = StreamRun(spark, data_dir, **options)
    path = f"{run.folder}/closed_hours"
    with run.subscription() as (streams, messages):
        summaries.start_closed_windows(
            streams, filter_usable_readings(decode(messages)), HOURLY, path
        )
    return spark.read.schema(HOURLY.schema).parquet(path).select(*HOURLY.columns)


def stream_summary_upsert(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Upsert streaming aggregates into a copy of the stored 5-minute table, keeping one row per window."""
    run = StreamRun(spark, data_dir, **options)
    target = SnapshotTable(
        spark, f"{run.folder}/merged_five_minute", "start_time", HOUR
    )
    if not target.exists():
        target.replace(mark_unchanged(read_current(spark, data_dir, FIVE_MINUTE)))
    with run.subscription() as (streams, messages):
        merging.start_upsert(
            streams, filter_usable_readings(decode(messages)), FIVE_MINUTE, target
        )
    return target.read()


def stream_archive_readings(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Archive traffic readings by day, quarantine all other messages and return the archive.

    The job's `out_dir` can then be used as the `data_dir` for backfills and archive reports.
    """
    run = StreamRun(spark, data_dir, **options)
    path = archive_path(run.folder)
    with run.subscription() as (streams, messages):
        landing.start_landing(streams, messages, path)
    return landing.read_archive(spark, path)


def stream_reporting_sessions(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Group each location's readings into sessions, splitting on gaps longer than 10 minutes."""
    run = StreamRun(spark, data_dir, **options)
    sessions = SnapshotTable(
        spark, f"{run.folder}/reporting_sessions", "first_seen", HOUR
    )
    with run.subscription() as (streams, messages):
        merging.start_sessions(
            streams, filter_usable_readings(decode(messages), "location"), sessions
        )
    return merging.read_sessions(sessions)


def stream_offline_monitor(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Track each location's latest reading and write an alert after two hours of inactivity."""
    run = StreamRun(spark, data_dir, **options)
    with run.subscription() as (streams, messages):
        monitors.start_offline_monitor(
            streams, filter_usable_readings(decode(messages), "location"), run.store
        )
    return monitors.read_presence(run.store)


def stream_surge_alerts(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Alert on 5-minute means far above the historical baseline for that location and hour."""
    run = StreamRun(spark, data_dir, **options)
    baselines = stage_to_parquet(
        monitors.compute_traffic_baselines(read_current(spark, data_dir, HOURLY))
    )
    with run.subscription() as (streams, messages):
        monitors.start_surge_alerts(
            streams,
            filter_usable_readings(decode(messages), "location"),
            baselines,
            run.store,
        )
    return monitors.read_surge_alerts(run.store)


def stream_district_kpis(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Maintain the dashboard KPIs per district and 5-minute window."""
    run = StreamRun(spark, data_dir, **options)
    with run.subscription() as (streams, messages):
        readings = filter_usable_readings(decode(messages), "location")
        monitors.start_district_kpis(
            streams, readings, read_sites(spark, data_dir), run.store
        )
    return monitors.read_district_kpis(run.store)


def topic_health(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Count messages, bytes, and usable, delayed and early readings per topic partition and 5-minute window."""
    run = StreamRun(spark, data_dir, **options)
    with run.subscription() as (streams, messages):
        health.start_topic_health(streams, messages, run.store)
    return health.read_topic_health(run.store)


def _with_default_jdbc_store(
    spark: SparkSession, options: StreamOptions
) -> StreamOptions:
    return options | {
        "store": options.get("store")
        or JdbcStore.from_settings(spark, or_embedded=True)
    }
