"""Jobs that check data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.functions.clock import HOUR, ceil_to, floor_to, timestamp_literal
from roadtally.grains import FIVE_MINUTE, HOURLY
from roadtally.operators import arrivals, audits, codec, sensor_faults, versions
from roadtally.operators.timespans import get_time_range
from roadtally.plans.summary_tables import read_current
from roadtally.sources.tables import read_log, read_messages, read_readings, read_sites


def watermark_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many late readings each candidate watermark delay would drop, to tune the two streams."""
    return arrivals.estimate_late_data_loss(read_messages(spark, data_dir))


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of the delay from event time to topic arrival, including tail latency."""
    return arrivals.delay_percentiles(read_messages(spark, data_dir))


def state_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored windows whose totals were reset because the stream restarted without its state."""
    return versions.find_count_regressions(read_log(spark, data_dir, FIVE_MINUTE))


def summary_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid rows in the 5-minute table, which has no constraints and accepts manually loaded rows."""
    return audits.find_rule_violations(read_log(spark, data_dir, FIVE_MINUTE))


def reconcile_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the independently written 5-minute and hourly tables over the hours that both cover."""
    min_start, max_start = get_time_range(
        read_log(spark, data_dir, FIVE_MINUTE), "start_time"
    )
    start = F.col("start_time")
    in_complete_hours = (start >= ceil_to(timestamp_literal(min_start), HOUR)) & (
        start < floor_to(timestamp_literal(max_start), HOUR)
    )
    five_minute = read_current(spark, data_dir, FIVE_MINUTE)
    hourly = read_current(spark, data_dir, HOURLY)
    return audits.compare_grains(
        five_minute.filter(in_complete_hours), hourly.filter(in_complete_hours)
    )


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's daily availability, excluding hours in which the whole stream was down."""
    return audits.coverage_by_day(
        read_current(spark, data_dir, HOURLY), read_sites(spark, data_dir)
    )


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods in which a location sent no readings for more than two hours."""
    return sensor_faults.detect_outages(read_readings(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stuck sensors that reported the same value at least ten consecutive times."""
    return sensor_faults.detect_stuck_runs(read_readings(spark, data_dir))


def reading_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings that are outliers for their location and hour, such as fault codes."""
    return sensor_faults.detect_outliers(read_readings(spark, data_dir))


def sensor_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors whose clocks run fast, jump backwards or have only whole-second precision."""
    return sensor_faults.detect_clock_faults(
        codec.decode(read_messages(spark, data_dir))
    )


def unlisted_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List reporting locations missing from the sites table, matching misspelt names to the intended site."""
    return sensor_faults.find_unlisted_locations(
        read_readings(spark, data_dir), read_sites(spark, data_dir)
    )
