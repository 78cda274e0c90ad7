"""Tests that approximate aggregates stay within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from roadtally import schemas
from roadtally.functions.clock import HOUR
from roadtally.operators import sketches
from roadtally.plans.definitions import build_sql_definition
from roadtally.plans.ingest.jobs import readings_of_type
from roadtally.plans.quality.jobs import approx_arrival_delay
from roadtally.plans.reports.jobs import (
    approx_active_locations,
    approx_value_percentiles,
)
from roadtally.sources.snapshots import SnapshotTable
from roadtally.sources.tables import read_readings
from tests.building import at, make_df, write_tables
from tests.comparing import assert_rows_equal, collect_rows, run_sql


@pytest.fixture(scope="module")
def varied_dir(tmp_path_factory):
    """Readings with too many distinct locations and values for a sketch to be exact; one hot key has a third of the rows."""
    rng = random.Random(5)
    rows = [
        (
            at("2025-03-30T22:00") + rng.randrange(4) * HOUR,
            "hot" if index % 3 == 0 else f"site_{rng.randrange(20_000)}",
            "traffic",
            rng.randrange(-(2**31), 2**31),
        )
        for index in range(60_000)
    ]
    return write_tables(tmp_path_factory.mktemp("varied"), sensor_readings=rows)


@pytest.fixture(params=["sample_dir", "awkward_dir", "varied_dir"])
def archive_dir(request):
    return request.getfixturevalue(request.param)


def assert_within_rank_error(sorted_values, estimates, rank_error):
    for quantile, estimate in estimates.items():
        lower_rank = bisect_left(sorted_values, estimate)
        upper_rank = bisect_right(sorted_values, estimate)
        assert lower_rank < upper_rank
        assert lower_rank <= (quantile + rank_error) * len(sorted_values)
        assert upper_rank >= (quantile - rank_error) * len(sorted_values)


def test_value_percentile_rank_error_is_within_half_percent(spark, archive_dir):
    query = """
        SELECT location, list(value ORDER BY value) FROM sensor_readings
        WHERE sensor_type = 'traffic' AND COLUMNS(*) IS NOT NULL GROUP BY ROLLUP (location)
    """
    values = dict(collect_rows(run_sql(query, archive_dir)))
    for location, count, p50, p85, p95 in collect_rows(
        approx_value_percentiles(spark, archive_dir)
    ):
        assert count == len(values[location])
        assert_within_rank_error(
            values.pop(location), {0.5: p50, 0.85: p85, 0.95: p95}, 0.005
        )
    assert not values


def test_delay_percentile_rank_error_is_within_one_tenth_percent(spark, any_dir):
    query = f"""
        SELECT date_trunc('hour', arrived_at), list_sort(list(epoch_us(arrived_at) - epoch_us("timestamp")))
        FROM ({build_sql_definition(readings_of_type)}) JOIN sensor_messages USING (message_id) GROUP BY 1
    """
    delays = dict(collect_rows(run_sql(query, any_dir)))
    for hour, count, max_delay, p50, p95, p99 in collect_rows(
        approx_arrival_delay(spark, any_dir)
    ):
        assert (count, max_delay) == (len(delays[hour]), delays[hour][-1])
        assert_within_rank_error(
            delays.pop(hour), {0.5: p50, 0.95: p95, 0.99: p99}, 0.001
        )
    assert not delays


def test_active_locations_are_within_five_percent(spark, archive_dir):
    query = """
        SELECT grain, date_trunc(grain, "timestamp"), count(*), count(DISTINCT location)
        FROM sensor_readings, (VALUES ('hour'), ('day'), ('week')) AS grains (grain)
        WHERE sensor_type = 'traffic' AND "timestamp" IS NOT NULL AND location IS NOT NULL GROUP BY 1, 2
    """
    exact = collect_rows(run_sql(query, archive_dir))
    estimated = collect_rows(approx_active_locations(spark, archive_dir))
    for (*expected_period, distinct_count), (*actual_period, estimate) in zip(
        sorted(exact), sorted(estimated), strict=True
    ):
        assert expected_period == actual_period
        assert abs(estimate - distinct_count) <= 0.05 * distinct_count


def test_estimate_is_invariant_to_duplicates_and_partitioning(spark, varied_dir):
    def estimate(readings):
        return sketches.active_locations(
            sketches.build_hourly_location_sketches(readings)
        )

    readings = read_readings(spark, varied_dir)
    with_duplicates = readings.unionByName(
        readings.filter(F.col("value") > 0)
    ).repartition(7)
    assert_rows_equal(
        estimate(with_duplicates).drop("readings"),
        estimate(readings.coalesce(1)).drop("readings"),
    )


def test_stored_sketches_reproduce_estimates_without_raw_readings(
    spark, awkward_dir, out_dir
):
    result = approx_active_locations(spark, awkward_dir, out_dir=out_dir)
    assert_rows_equal(
        sketches.active_locations(
            SnapshotTable(spark, f"{out_dir}/location_sketches").read()
        ),
        result,
    )


def test_empty_string_counts_as_location(spark):
    hourly = sketches.build_hourly_location_sketches(
        make_df(spark, [(at("07:00"), "", "traffic", None)], schemas.READINGS)
    )
    assert_rows_equal(
        sketches.active_locations(hourly).select("active_locations"), [(1,)] * 3
    )
