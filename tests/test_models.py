"""Tests for the fitted models against brute-force reference implementations and held-out data."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadtally.functions.clock import DAY, HOUR, HOURS_OF_DAY, MINUTE, timestamp_literal
from roadtally.grains import FIVE_MINUTE, HOURLY
from roadtally.operators import districts, models
from roadtally.plans.learning import jobs
from roadtally.plans.summary_tables import read_current
from roadtally.sources.tables import read_sites
from tests.building import at, make_df
from tests.comparing import assert_rows_equal, collect_rows, run_sql

MEANS_SCHEMA = "location STRING, start_time TIMESTAMP, avg_traffic_count DOUBLE"
RUSH_HOURS_OF_DAY = (7, 8, 9, 17, 18, 19)


def read_series(data_dir, grain=HOURLY):
    """Return the current non-null means for each non-null location, keyed by start_time in ascending order."""
    query = f"""
        SELECT location, start_time, first(avg_traffic_count ORDER BY batch_id DESC) AS mean
        FROM {grain.table} GROUP BY ALL HAVING location IS NOT NULL AND mean IS NOT NULL ORDER BY start_time
    """
    series = defaultdict(dict)
    for location, start, mean in collect_rows(run_sql(query, data_dir)):
        series[location][start] = mean
    return series


def newest_start(series):
    return max(start for means in series.values() for start in means)


def perturb_means_after(df, cutoff):
    mean = F.col("avg_traffic_count")
    perturbed = F.when(
        F.col("start_time") > timestamp_literal(cutoff), mean * 3 + 17
    ).otherwise(mean)
    return df.withColumn("avg_traffic_count", perturbed)


def reference_smoothing(series):
    for location, means in series.items():
        level = next(iter(means.values()))
        seasonal_offsets = defaultdict(float)
        for start, mean in means.items():
            expected = level + seasonal_offsets[start.hour]
            level += 0.05 * (mean - expected)
            seasonal_offsets[start.hour] += 0.3 * (mean - expected)
            yield location, start, mean, expected, level


def reference_imputation(data_dir):
    series = read_series(data_dir)
    series_by_district = defaultdict(dict)
    for location, district in collect_rows(
        run_sql("SELECT location, district FROM sensor_sites", data_dir)
    ):
        positive_means = {
            start: mean for start, mean in series[location].items() if mean > 0
        }
        if district is not None and positive_means:
            series_by_district[district][location] = positive_means
    for district, observed in series_by_district.items():
        peers = {
            start: [site for site in observed if start in observed[site]]
            for start in set().union(*observed.values())
        }
        factor = dict.fromkeys(peers, 1.0)
        for _ in range(10):
            level = {
                site: sum(means.values()) / sum(map(factor.get, means))
                for site, means in observed.items()
            }
            for start, sites in peers.items():
                factor[start] = sum(observed[site][start] for site in sites) / sum(
                    map(level.get, sites)
                )
        for site, means in observed.items():
            for start in peers.keys() - means.keys():
                if start > min(means):
                    yield site, start, district, level[site] * factor[start], len(
                        peers[start]
                    )


@pytest.mark.usefixtures("many_partitions", "tiny_batches")
def test_smoothing_matches_reference(spark, any_dir):
    assert_rows_equal(
        jobs.seasonal_smoothing(spark, any_dir),
        reference_smoothing(read_series(any_dir)),
    )


def test_imputation_matches_reference(spark, any_dir):
    expected = list(reference_imputation(any_dir))
    assert expected
    assert_rows_equal(jobs.impute_missing_hours(spark, any_dir), expected)


def test_imputation_matches_reference_when_district_exceeds_task_limit(
    spark, awkward_dir
):
    hourly = read_current(spark, awkward_dir, HOURLY)
    sites = read_sites(spark, awkward_dir)
    cells_for_five_sites = 5 * hourly.select("start_time").distinct().count()
    estimates = districts.estimate_missing_hours(
        hourly, sites, max_cells_per_task=cells_for_five_sites
    )
    assert_rows_equal(
        sites.dropna(subset="district").groupBy("district").count(),
        [("north", 8), ("south", 3)],
    )
    assert_rows_equal(estimates, reference_imputation(awkward_dir))


def reference_daily_profiles(series):
    """Return (positive-hour count, normalized daily profile) per location with a positive mean in every hour of the day."""
    profiles = {}
    for location, means in series.items():
        by_hour = [
            [mean for start, mean in means.items() if start.hour == hour and mean > 0]
            for hour in HOURS_OF_DAY
        ]
        if all(by_hour):
            hourly_means = np.array(list(map(np.mean, by_hour)))
            profiles[location] = (
                sum(map(len, by_hour)),
                hourly_means / hourly_means.mean(),
            )
    return profiles


def test_locations_are_assigned_to_nearest_centroid(spark, any_dir):
    profiles = reference_daily_profiles(read_series(any_dir))
    assignments = jobs.cluster_daily_profiles(spark, any_dir).collect()
    assert {row.location: row.hours for row in assignments} == {
        location: hours for location, (hours, _) in profiles.items()
    }
    assert {row.cluster for row in assignments} == {0, 1, 2, 3}
    centroids = [
        np.mean(
            [profiles[row.location][1] for row in assignments if row.cluster == k],
            axis=0,
        )
        for k in range(4)
    ]
    for row in assignments:
        distances = np.linalg.norm(profiles[row.location][1] - centroids, axis=1)
        assert row.distance == pytest.approx(distances[row.cluster], abs=1e-9)
        assert row.distance <= distances.min() + 1e-6


def test_clusters_explain_at_least_40_percent_of_profile_variance(spark, sample_dir):
    profiles = np.array(
        [
            profile
            for _, profile in reference_daily_profiles(read_series(sample_dir)).values()
        ]
    )
    within_cluster_sse = sum(
        row.distance**2
        for row in jobs.cluster_daily_profiles(spark, sample_dir).collect()
    )
    assert within_cluster_sse <= 0.6 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("peaks", [[8], [8, 8, 17], [8] * 60 + [3, 12, 17]], ids=len)
def test_identical_profiles_share_cluster_regardless_of_volume(spark, peaks):
    rows = [
        (
            f"{peak}/{index}",
            at("00:00") + hour * HOUR,
            2.0 ** (index % 5) * (9 if hour == peak else 1),
        )
        for index, peak in enumerate(peaks)
        for hour in HOURS_OF_DAY
    ]
    assignments = models.cluster_day_shapes(
        make_df(spark, rows, MEANS_SCHEMA)
    ).collect()
    assert len({row.cluster for row in assignments}) == len(set(peaks))
    assert [row.distance for row in assignments] == pytest.approx([0.0] * len(peaks))


def test_forecasts_all_holdout_hours_for_locations_with_enough_history(spark, any_dir):
    series, expected = read_series(any_dir), []
    cutoff = newest_start(series) - DAY
    for location, means in series.items():
        history = [mean for start, mean in means.items() if start <= cutoff]
        if len(history) >= 72:
            expected += [
                (location, start, mean, sum(history) / len(history))
                for start, mean in means.items()
                if start > cutoff
            ]
    result = jobs.forecast_next_day(spark, any_dir).toArrow()
    assert_rows_equal(result.drop_columns("forecast"), expected)
    assert all(
        math.isfinite(forecast) and forecast >= 0
        for forecast in result["forecast"].to_pylist()
    )


def test_forecast_beats_constant_baseline_without_data_leakage(spark, sample_dir):
    hourly = read_current(spark, sample_dir, HOURLY)
    cutoff = newest_start(read_series(sample_dir)) - DAY
    result = models.backtest_day_ahead(hourly)
    forecast_mae, baseline_mae = result.selectExpr(
        "avg(abs(forecast - actual))", "avg(abs(baseline - actual))"
    ).first()
    assert forecast_mae <= 0.6 * baseline_mae
    assert_rows_equal(
        models.backtest_day_ahead(perturb_means_after(hourly, cutoff)).drop("actual"),
        result.drop("actual"),
    )


def make_periodic_traffic(spark, locations, faults=()):
    """Build 15 days of hourly means: 120 in rush hours, 2 otherwise, and a fault code at each (location, hour) in `faults`."""
    rows = [
        (
            location,
            at("2025-03-18") + hour * HOUR,
            (
                2e8
                if (location, hour) in faults
                else 120.0 if hour % 24 in RUSH_HOURS_OF_DAY else 2.0
            ),
        )
        for location in locations
        for hour in range(15 * 24)
    ]
    return make_df(spark, rows, MEANS_SCHEMA)


@pytest.mark.parametrize(
    "faults", [[], [("a", 3), ("a", 4 * 24 + 8), ("a", 13 * 24 + 5)]], ids=len
)
def test_forecast_captures_rush_hour_peaks_despite_fault_codes(spark, faults):
    result = models.backtest_day_ahead(
        make_periodic_traffic(spark, "ab", faults)
    ).collect()
    assert len(result) == 48
    assert [row.forecast for row in result] == pytest.approx(
        [row.actual for row in result], rel=0.02, abs=0.5
    )


def test_district_correlations_are_robust_to_single_fault_code(spark):
    sites = make_df(
        spark,
        [(location, "north") for location in "abc"],
        "location STRING, district STRING",
    )
    result = districts.compute_district_agreement(
        make_periodic_traffic(spark, "abc", [("a", 3)]), sites
    ).collect()
    assert [row.correlation for row in result] == pytest.approx([1.0] * 3, abs=0.02)


def build_congestion_examples(series):
    return [
        (location, start, means[start + 30 * MINUTE] >= 80)
        for location, means in series.items()
        for start in means
        if start + 30 * MINUTE in means
    ]


def test_predicts_probability_for_all_labeled_holdout_windows(spark, any_dir):
    series = read_series(any_dir, FIVE_MINUTE)
    cutoff = newest_start(series) - 12 * HOUR
    result = jobs.predict_congestion(spark, any_dir).toArrow()
    assert_rows_equal(
        result.drop_columns("probability"),
        [row for row in build_congestion_examples(series) if row[1] > cutoff],
    )
    assert all(
        0 <= probability <= 1 for probability in result["probability"].to_pylist()
    )


def test_congestion_model_beats_base_rate_without_data_leakage(spark, sample_dir):
    five_minute = read_current(spark, sample_dir, FIVE_MINUTE)
    series = read_series(sample_dir, FIVE_MINUTE)
    cutoff = newest_start(series) - 12 * HOUR
    base_rate = np.mean(
        [
            congested
            for _, start, congested in build_congestion_examples(series)
            if start + 30 * MINUTE <= cutoff
        ]
    )
    result = models.backtest_congestion(five_minute)
    labels, probabilities = np.array(
        collect_rows(result.select("congested", "probability")), dtype=float
    ).T
    assert np.mean((probabilities - labels) ** 2) <= 0.6 * np.mean(
        (base_rate - labels) ** 2
    )

    midpoint = cutoff + 6 * HOUR
    up_to_midpoint = F.col("start_time") <= timestamp_literal(midpoint)
    perturbed_result = models.backtest_congestion(
        perturb_means_after(five_minute, midpoint)
    )
    assert_rows_equal(
        perturbed_result.filter(up_to_midpoint).drop("congested"),
        result.filter(up_to_midpoint).drop("congested"),
    )


def test_congestion_probability_is_zero_without_positive_examples(spark):
    rng = random.Random(3)
    rows = [
        ("quiet", at("00:00") + step * 5 * MINUTE, rng.uniform(0, 79))
        for step in range(288)
    ]
    assert_rows_equal(
        models.backtest_congestion(make_df(spark, rows, MEANS_SCHEMA))
        .select("probability")
        .distinct(),
        [(0.0,)],
    )
