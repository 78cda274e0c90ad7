"""Data quality checks for the summary tables, which have multiple writers and no enforced constraints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.functions.clock import (
    HOUR,
    floor_to,
    is_period_boundary,
    add_duration,
    utc_date,
    utc_hour,
)
from roadtally.functions.measures import weighted_mean
from roadtally.grains import FIVE_MINUTE, WINDOW_KEY


def find_rule_violations(log: DataFrame) -> DataFrame:
    """Return one row per record version and violated rule in the 5-minute log. Only violations are shuffled."""
    rule_names = [
        F.when(is_violated, name)
        for name, is_violated in _violation_conditions().items()
    ]
    check_results = log.select(
        *WINDOW_KEY, "batch_id", F.explode(F.array(*rule_names)).alias("rule")
    )
    return check_results.filter(F.col("rule").isNotNull()).distinct()


def compare_grains(
    five_minute: DataFrame, hourly: DataFrame, tolerance: float = 0.05
) -> DataFrame:
    """Reconcile the hourly mean with the weighted mean of the 5-minute rows, per hour and location.

    They agree if their difference is within `tolerance`, relative to the hourly mean.
    """
    hourly_avg = F.col("hourly_avg")
    five_minute_avg = F.col("five_minute_avg")
    aligned_hourly = hourly.filter(
        is_period_boundary("start_time", HOUR)
    ).withColumnRenamed("avg_traffic_count", "hourly_avg")
    status = (
        F.when(hourly_avg.isNull(), "no_hourly")
        .when(five_minute_avg.isNull(), "no_five_minute")
        .when(
            F.abs(hourly_avg - five_minute_avg) > tolerance * F.abs(hourly_avg),
            "differs",
        )
        .otherwise("agrees")
    )
    return (
        five_minute.unionByName(aligned_hourly, allowMissingColumns=True)
        .groupBy(floor_to("start_time", HOUR).alias("hour_start"), "location")
        .agg(
            F.max(hourly_avg).alias("hourly_avg"),
            weighted_mean().alias("five_minute_avg"),
        )
        .filter(hourly_avg.isNotNull() | five_minute_avg.isNotNull())
        .withColumn("status", status)
    )


def coverage_by_day(hourly: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute daily coverage for each known site: its reported hours divided by the hours with any stream output.

    Each day's hours are stored as an integer bitmask, which counts distinct hours without a second
    shuffle. Every site is expanded against a calendar with one entry per day.
    """
    hours = hourly.select(
        "location",
        "avg_traffic_count",
        utc_date("start_time").alias("day"),
        F.call_function("shiftleft", F.lit(1), utc_hour("start_time")).alias(
            "hour_bit"
        ),
    )
    distinct_hours = F.bit_count(F.bit_or("hour_bit"))
    expected_hours = hours.groupBy("day").agg(distinct_hours.alias("expected_hours"))
    calendar = expected_hours.agg(
        F.collect_list(F.struct("day", "expected_hours"))
    ).scalar()
    reported_hours = (
        hours.filter(F.col("avg_traffic_count").isNotNull())
        .groupBy("location", "day")
        .agg(distinct_hours.alias("reported_hours"))
    )
    return (
        sites.select("location", calendar.alias("calendar"))
        .select("location", F.inline("calendar"))
        .join(reported_hours, ["location", "day"], "left")
        .fillna({"reported_hours": 0})
        .withColumn("coverage", F.col("reported_hours") / F.col("expected_hours"))
    )


def _violation_conditions() -> dict[str, Column]:
    """Map each rule name to a condition that is true when a row violates it."""
    mean, maximum, minimum, count = map(F.col, FIVE_MINUTE.measures)
    has_any_measure = mean.isNotNull() | maximum.isNotNull() | minimum.isNotNull()
    has_all_measures = mean.isNotNull() & maximum.isNotNull() & minimum.isNotNull()
    return {
        "no_location": F.col("location").isNull() | (F.col("location") == ""),
        "off_grid": ~is_period_boundary("start_time", FIVE_MINUTE.width),
        "wrong_length": F.col("end_time")
        != add_duration("start_time", FIVE_MINUTE.width),
        "negative": (mean < 0) | (maximum < 0) | (minimum < 0) | (count < 0),
        "out_of_order": (minimum > mean) | (mean > maximum) | (minimum > maximum),
        "count_mismatch": ((count == 0) & has_any_measure)
        | ((count > 0) & ~has_all_measures),
    }
