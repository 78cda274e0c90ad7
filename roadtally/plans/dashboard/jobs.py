"""Jobs that serve the dashboard.

Jobs read the summary tables from `store` if given, otherwise from `data_dir`, and treat a missing table
as empty. `as_of` is the reference time for lookbacks and defaults to the latest stored window start.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from roadtally.functions.clock import TimestampLike
from roadtally.grains import FIVE_MINUTE, HOURLY, Grain
from roadtally.operators import panels
from roadtally.plans.summary_tables import (
    read_current_summary,
    get_latest_window_start,
    get_lookback_start,
    read_recent_log,
    read_recent_summary,
)
from roadtally.session import run_concurrently
from roadtally.sources.snapshots import save
from roadtally.sources.stores import ParquetStore, Store
from roadtally.sources.tables import read_sites
from roadtally.sources.workspace import cached, resolve_output_dir

# The third table intentionally does not exist. Its row shows how the health panel reports a missing table.
_MONITORED_TABLES = (FIVE_MINUTE, HOURLY, replace(HOURLY, table="absent_summary"))


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: TimestampLike | None = None,
    store: Store | None = None,
) -> DataFrame:
    """Write the dataset for each panel and return the headline KPIs."""
    store = store or ParquetStore(spark, data_dir)
    as_of = as_of or get_latest_window_start(store, FIVE_MINUTE, HOURLY)
    output_path = resolve_output_dir(spark, out_dir)
    with (
        cached(read_recent_summary(store, FIVE_MINUTE, as_of)) as live,
        cached(read_recent_summary(store, HOURLY, as_of)) as trend,
    ):
        builders = {
            "live_series": lambda: panels.line_points(live, "live"),
            "trend_series": lambda: panels.line_points(trend, "trend"),
            "detail": lambda: panels.detail_table(live),
            "heatmap": lambda: panels.heatmap_matrix(live),
            "headline": lambda: panels.headline(
                live, trend, read_sites(spark, data_dir), as_of
            ),
        }
        saved = run_concurrently(
            spark,
            lambda panel: save(builders[panel](), f"{output_path}/{panel}"),
            builders,
        )
    return saved["headline"]


def headline_cards(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: TimestampLike | None = None,
    store: Store | None = None,
) -> DataFrame:
    """Return the headline KPIs, store status and refresh time, formatted for display."""
    store = store or ParquetStore(spark, data_dir)
    as_of = as_of or get_latest_window_start(store, FIVE_MINUTE, HOURLY)
    live = read_recent_summary(store, FIVE_MINUTE, as_of)
    trend = read_recent_summary(store, HOURLY, as_of)
    return panels.card_texts(
        panels.headline(live, trend, read_sites(spark, data_dir), as_of)
    )


def five_minute_lookback(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: TimestampLike | None = None,
    lookback: timedelta = FIVE_MINUTE.lookback,
    store: Store | None = None,
) -> DataFrame:
    """Return the last two hours of 5-minute summaries with row numbers, newest first."""
    return panels.numbered_newest_first(
        _read_recent(spark, data_dir, store, FIVE_MINUTE, as_of, lookback)
    )


def hourly_lookback(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: TimestampLike | None = None,
    lookback: timedelta = HOURLY.lookback,
    store: Store | None = None,
) -> DataFrame:
    """Return the last 24 hours of hourly summaries with row numbers, newest first."""
    return panels.numbered_newest_first(
        _read_recent(spark, data_dir, store, HOURLY, as_of, lookback)
    )


def live_detail(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: TimestampLike | None = None,
    store: Store | None = None,
) -> DataFrame:
    """Return the live chart's detail table: mean, maximum and count for the last two hours, newest first."""
    return panels.detail_table(_read_recent(spark, data_dir, store, FIVE_MINUTE, as_of))


def latest_per_location(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: TimestampLike | None = None,
    store: Store | None = None,
) -> DataFrame:
    """Return each location's latest 5-minute metrics within the last two hours."""
    return panels.latest_figures(
        _read_recent(spark, data_dir, store, FIVE_MINUTE, as_of)
    )


def live_heatmap(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: TimestampLike | None = None,
    store: Store | None = None,
) -> DataFrame:
    """Write the matrix of traffic by location and time slot for the last two hours, and return its cells."""
    with cached(_read_recent(spark, data_dir, store, FIVE_MINUTE, as_of)) as live:
        matrix = save(
            panels.heatmap_matrix(live), f"{resolve_output_dir(spark, out_dir)}/heatmap"
        )
    return panels.heatmap_cells(matrix)


def chart_series(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: TimestampLike | None = None,
    store: Store | None = None,
) -> DataFrame:
    """Return the data points for the live and 24-hour charts, with one series per location."""
    store = store or ParquetStore(spark, data_dir)
    as_of = as_of or get_latest_window_start(store, FIVE_MINUTE, HOURLY)
    live = panels.line_points(read_recent_summary(store, FIVE_MINUTE, as_of), "live")
    return live.unionByName(
        panels.line_points(read_recent_summary(store, HOURLY, as_of), "trend")
    )


def location_status(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: TimestampLike | None = None,
    store: Store | None = None,
) -> DataFrame:
    """Classify sites as online, offline or never seen, and flag reporting locations missing from the sites table."""
    store = store or ParquetStore(spark, data_dir)
    online_cutoff = get_lookback_start(
        FIVE_MINUTE, as_of or get_latest_window_start(store, FIVE_MINUTE)
    )
    log = store.read_condensed(FIVE_MINUTE.table, FIVE_MINUTE.log_schema)
    return panels.site_status(log, read_sites(spark, data_dir), online_cutoff)


def summary_record_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: TimestampLike | None = None,
    store: Store | None = None,
    grains: Sequence[Grain] = _MONITORED_TABLES,
) -> DataFrame:
    """Count the recent records in each summary table, reporting missing tables as empty."""
    store = store or ParquetStore(spark, data_dir)
    as_of = as_of or get_latest_window_start(store, *grains)
    counts = [
        panels.record_counts(
            read_recent_log(store, grain, as_of), grain.table, store.exists(grain.table)
        )
        for grain in grains
    ]
    return reduce(DataFrame.unionByName, counts)


def kpi_history(
    spark: SparkSession, data_dir: str, *, store: Store | None = None
) -> DataFrame:
    """Recompute the headline KPIs at 5-minute intervals over the stored history."""
    return panels.headline_history(
        read_current_summary(store or ParquetStore(spark, data_dir), FIVE_MINUTE)
    )


def _read_recent(
    spark: SparkSession,
    data_dir: str,
    store: Store | None,
    grain: Grain,
    as_of: TimestampLike | None,
    lookback: timedelta | None = None,
) -> DataFrame:
    store = store or ParquetStore(spark, data_dir)
    return read_recent_summary(
        store, grain, as_of or get_latest_window_start(store, grain), lookback
    )
