"""Batch reporting jobs over the full readings archive."""

from pyspark.sql import DataFrame, SparkSession

from roadtally.operators import effects, profiles, sketches, volumes
from roadtally.sources.snapshots import save
from roadtally.sources.tables import read_readings, read_sites
from roadtally.sources.workspace import resolve_output_dir


def day_part_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by location and UTC day part (rush hour, night or normal hours)."""
    return profiles.aggregate_by_day_part(read_readings(spark, data_dir))


def local_day_part_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by district and local-time day part, split into weekdays and weekends."""
    return profiles.aggregate_by_local_day_part(
        read_readings(spark, data_dir), read_sites(spark, data_dir)
    )


def weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the typical traffic level and spread per location, day of week and hour."""
    return profiles.aggregate_by_weekday_hour(read_readings(spark, data_dir))


def daily_location_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report typical and high traffic levels and the peak hour per location and day."""
    return profiles.aggregate_daily_by_location(read_readings(spark, data_dir))


def daily_vehicle_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily vehicle volume per location from irregularly sampled flow rates."""
    return volumes.estimate_daily_volume(read_readings(spark, data_dir))


def district_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily traffic to location, district and network level in one report."""
    return profiles.roll_up_daily_by_district(
        read_readings(spark, data_dir), read_sites(spark, data_dir)
    )


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each location's time series for line charts using M4, which preserves peaks and dips."""
    return profiles.downsample_m4(read_readings(spark, data_dir))


def traffic_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress speed, air quality and noise on each location's trailing 5-minute traffic flow."""
    return effects.regress_on_flow(
        effects.with_recent_flow(read_readings(spark, data_dir))
    )


def approx_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and upper traffic percentiles per location, for alert thresholds and colour scales."""
    return sketches.estimate_value_percentiles(read_readings(spark, data_dir))


def approx_active_locations(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Save hourly location sketches and use them to estimate distinct active locations per period."""
    hourly_sketches = sketches.build_hourly_location_sketches(
        read_readings(spark, data_dir)
    )
    return sketches.active_locations(
        save(hourly_sketches, f"{resolve_output_dir(spark, out_dir)}/location_sketches")
    )
