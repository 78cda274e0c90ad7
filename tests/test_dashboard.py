"""Tests for dashboard panels: sort order, parameters, and handling of missing or corrupt tables."""

from pathlib import Path

import pytest

from roadtally.functions.clock import HOUR, MICROSECOND, MINUTE
from roadtally.grains import DASHBOARD_GRAINS, FIVE_MINUTE, HOURLY
from roadtally.plans.dashboard import jobs
from roadtally.sources.snapshots import SnapshotTable
from roadtally.sources.stores import JdbcStore
from roadtally.sources.tables import read_log
from tests.building import at, write_tables
from tests.comparing import assert_matches_definition, assert_rows_equal, collect_rows

EVENING = at("2025-04-01T23:55")


def make_window_row(start, location, mean, count=2, batch_id=1):
    max_and_min = (None, None) if mean is None else (99, 0)
    return start, start + 5 * MINUTE, location, mean, *max_and_min, count, batch_id


@pytest.fixture
def night_dir(tmp_path):
    """Two sites around midnight, with a superseded version, a null mean and a row just outside the lookback."""
    return write_tables(
        tmp_path / "night",
        sensor_sites=[("a", None, None), ("b", None, None)],
        realtime_traffic_summary=[
            make_window_row(at("2025-04-01T22:05") - MICROSECOND, "a", 500.0),
            make_window_row(EVENING, "a", 1.0, batch_id=0),
            make_window_row(EVENING, "a", 10.0),
            make_window_row(at("00:05"), "a", None, count=0),
            make_window_row(at("00:05"), "b", 30.5, count=7),
            make_window_row(at("00:05"), None, 70.0),
        ],
        hourly_traffic_summary=[(at("00:00"), at("01:00"), "b", 31.0, 1)],
    )


def test_refresh_writes_all_panels(spark, night_dir, out_dir):
    def read_panel(name):
        return SnapshotTable(spark, f"{out_dir}/{name}").read()

    for as_of in (at("09:00"), None):
        headline = jobs.dashboard_refresh(
            spark, night_dir, out_dir=out_dir, as_of=as_of
        )
    assert_rows_equal(
        headline,
        [(at("00:05"), 20.25, 20.5 / 2**0.5, 2, "All Online", 7, "00:05:00", 4, 1)],
    )
    assert_rows_equal(read_panel("headline"), headline)
    assert_rows_equal(
        read_panel("live_series").union(read_panel("trend_series")),
        jobs.chart_series(spark, night_dir),
    )
    assert_rows_equal(read_panel("detail"), jobs.live_detail(spark, night_dir))
    assert read_panel("heatmap").columns == ["location", "00:05", "23:55"]
    assert collect_rows(read_panel("heatmap")) == [("a", 0.0, 10.0), ("b", 30.5, 0.0)]


def test_cards_round_half_even_to_one_decimal(spark, night_dir):
    assert collect_rows(jobs.headline_cards(spark, night_dir)) == [
        ("average_traffic", "20.2", "14.5"),
        ("active_locations", "2", "All Online"),
        ("data_points", "7", "00:05:00"),
        ("store", "Receiving data", "4 five-minute and 1 hourly records"),
        ("refreshed", "2025-04-02 00:05:00", "UTC"),
    ]


def test_latest_metrics_may_come_from_different_windows(spark, night_dir):
    latest = jobs.latest_per_location(spark, night_dir).filter("location = 'a'")
    assert_rows_equal(latest, [("a", at("00:05"), at("00:10"), 10.0, 99, 0, 0)])


@pytest.mark.parametrize(
    ("as_of", "lookback", "rows"),
    [
        (None, 2 * HOUR, 4),
        (None, 3 * HOUR, 5),
        (at("01:55"), 2 * HOUR, 4),
        (at("01:56"), 2 * HOUR, 3),
    ],
)
def test_as_of_and_lookback_are_configurable(spark, night_dir, as_of, lookback, rows):
    assert (
        jobs.five_minute_lookback(
            spark, night_dir, as_of=as_of, lookback=lookback
        ).count()
        == rows
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "job", [jobs.five_minute_lookback, jobs.hourly_lookback, jobs.live_detail]
)
def test_rows_are_sorted_by_start_time_desc_then_location(spark, awkward_dir, job):
    keys = collect_rows(job(spark, awkward_dir).select("start_time", "location"))
    assert keys == sorted(
        keys, key=lambda key: (EVENING - key[0], key[1] is None, key[1])
    )


def test_missing_tables_are_shown_as_empty(spark, night_dir, store):
    lookback = jobs.hourly_lookback(spark, night_dir, store=store)
    assert (lookback.columns, lookback.count()) == (
        [*HOURLY.columns, "row_position"],
        0,
    )
    headline = jobs.dashboard_refresh(spark, night_dir, store=store)
    assert_rows_equal(headline, [(None, None, None, 0, "Some Offline", 0, None, 0, 0)])
    counts = jobs.summary_record_counts(
        spark, night_dir, store=store, grains=[FIVE_MINUTE]
    )
    assert_rows_equal(counts, [(FIVE_MINUTE.table, False, 0, 0, True)])


@pytest.mark.parametrize(
    "job", [jobs.dashboard_refresh, jobs.summary_record_counts, jobs.hourly_lookback]
)
def test_corrupt_table_raises_instead_of_reading_as_empty(spark, night_dir, job):
    # Simulate a corrupt Parquet file.
    Path(night_dir, f"{HOURLY.table}.parquet").write_text("not parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        job(spark, night_dir, as_of=EVENING).collect()


@pytest.mark.parametrize(
    "job",
    [jobs.dashboard_refresh, jobs.five_minute_lookback, jobs.summary_record_counts],
)
def test_jdbc_store_produces_same_panels_as_files(spark, awkward_dir, job):
    jdbc_store = JdbcStore.from_settings(spark, or_embedded=True)
    for grain in DASHBOARD_GRAINS:
        jdbc_store.append(grain.table, read_log(spark, awkward_dir, grain))
    assert_matches_definition(
        job, job(spark, awkward_dir, store=jdbc_store), awkward_dir
    )
