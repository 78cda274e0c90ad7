"""Jobs that detect trends and events in the summary tables without scanning raw readings."""

from pyspark.sql import DataFrame, SparkSession

from roadtally.grains import FIVE_MINUTE, HOURLY
from roadtally.operators import districts, series, windows
from roadtally.plans.summary_tables import read_current
from roadtally.sources.tables import read_sites


def rollup_summary_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the 5-minute summaries to 15-minute, hourly and daily grains."""
    return windows.roll_up(read_current(spark, data_dir, FIVE_MINUTE))


def fill_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate short gaps in each 5-minute series so that charts do not show them as zero traffic."""
    return series.interpolate_gaps(read_current(spark, data_dir, FIVE_MINUTE))


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods of at least 15 minutes in which a location's traffic stayed at rush-hour levels."""
    return series.detect_congestion_episodes(read_current(spark, data_dir, FIVE_MINUTE))


def hour_of_day_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot long-term mean traffic to one row per location and one column per UTC hour, filling nulls with 0."""
    return (
        series.pivot_means_by_hour(read_current(spark, data_dir, HOURLY))
        .drop("hours")
        .fillna(0.0)
    )


def busiest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten busiest locations per hour and include each one's rank in the previous hour."""
    return series.rank_top_locations(read_current(spark, data_dir, HOURLY))


def hourly_trend_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hour with its 24-hour moving average and the same hour a day and a week earlier."""
    return series.compare_with_prior_periods(read_current(spark, data_dir, HOURLY))


def hourly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours that deviate from the same hour over the preceding week, e.g. due to closures or diversions."""
    return series.detect_hourly_anomalies(read_current(spark, data_dir, HOURLY))


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the day of each location's strongest traffic level shift, e.g. after roadworks."""
    return series.detect_level_shifts(read_current(spark, data_dir, HOURLY))


def district_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations that correlate with the rest of their district, which can then serve as a proxy for them."""
    return districts.compute_district_agreement(
        read_current(spark, data_dir, HOURLY), read_sites(spark, data_dir)
    )
