"""Detect sensor faults: outages, stuck values, outliers, clock errors and unlisted locations."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtally.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    floor_to,
    to_micros,
    micros_between,
    is_period_boundary,
    utc_hour,
)
from roadtally.grains import FIVE_MINUTE
from roadtally.operators.quantiles import with_median
from roadtally.operators.readings import measured_traffic, filter_usable_readings
from roadtally.operators.runs import (
    RUN_KEY,
    filter_long_run_segments,
    with_run_segments,
)
from roadtally.sources.workspace import stage_to_parquet


def detect_outages(
    readings: DataFrame, max_gap: timedelta = FIVE_MINUTE.lookback
) -> DataFrame:
    """Find gaps longer than `max_gap` per location; an ongoing outage is measured up to the archive's latest reading.

    Such a gap cannot fit inside a bucket of length `max_gap`, so only the first and last timestamp of
    each bucket are shuffled and sorted, regardless of the location's volume.
    """
    buckets = (
        filter_usable_readings(readings, "location")
        .groupBy("location", floor_to("timestamp", max_gap))
        .agg(
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    # The subquery uses the same columns as the main query, so Spark reuses the shuffle and scans only once.
    as_of = buckets.agg(F.max(F.greatest("first_seen", "last_seen"))).scalar()
    return (
        buckets.withColumn(
            "next_seen",
            F.lead("first_seen").over(
                Window.partitionBy("location").orderBy("first_seen")
            ),
        )
        .withColumn(
            "silence", micros_between("last_seen", F.coalesce("next_seen", as_of))
        )
        .filter(F.col("silence") > to_micros(max_gap))
        .withColumn(
            "silent_seconds",
            F.call_function("div", F.col("silence"), F.lit(to_micros(SECOND))),
        )
        .select("location", "last_seen", "next_seen", "silent_seconds")
    )


def detect_stuck_runs(
    readings: DataFrame, min_readings: int = 10, block: timedelta = HOUR
) -> DataFrame:
    """Find runs of at least `min_readings` consecutive distinct readings with the same value.

    Readings are sorted per location and time `block`; the block length does not affect the result.
    """
    return (
        filter_long_run_segments(
            with_run_segments(measured_traffic(readings).distinct(), block),
            min_readings,
        )
        .groupBy(*RUN_KEY, "value", "readings")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .select("location", "first_seen", "last_seen", "value", "readings")
    )


def detect_outliers(
    readings: DataFrame, mad_multiplier: float = 6.0, min_readings: int = 10
) -> DataFrame:
    """Return distinct readings that are outliers for their location and UTC hour of day.

    An outlier differs from the median by more than `mad_multiplier` times the median absolute deviation
    (`mad`, treated as at least 1). Both medians are exact and computed from a histogram, so the readings
    are never sorted, only joined to the outlier values. If those are too many to broadcast, adaptive
    query execution splits a skewed join key across several tasks.
    """
    keys = ["location", "hour"]
    with_hour = measured_traffic(readings).withColumn("hour", utc_hour("timestamp"))
    histogram = with_median(
        with_hour.groupBy(*keys, "value").count(), keys, "value", "median"
    )
    deviations = histogram.withColumn(
        "distance", F.abs(F.col("value") - F.col("median"))
    )
    outlier_values = stage_to_parquet(
        with_median(deviations, keys, "distance", "mad")
        .filter(
            (F.col("size") >= min_readings)
            & (F.col("distance") > mad_multiplier * F.greatest("mad", F.lit(1.0)))
        )
        .select(*keys, "value", "median", "mad")
    )
    outliers = with_hour.join(outlier_values, [*keys, "value"])
    return outliers.select("location", "timestamp", "value", "median", "mad").distinct()


def detect_clock_faults(
    readings: DataFrame,
    max_lead: timedelta = MINUTE,
    max_lag: timedelta = 365 * DAY,
    min_readings: int = 10,
) -> DataFrame:
    """Return one row per location and clock fault in the decoded messages, with the number of readings `affected`.

    "runs_fast" means readings arrive more than `max_lead` before their event time. This advances the
    watermark, so the streams drop other locations' readings prematurely. "falls_back" means they arrive
    more than `max_lag` after their event time. "whole_seconds" means there are at least `min_readings`
    and none has fractional seconds, which makes separate readings look like duplicates.
    """
    lead = micros_between("arrived_at", "timestamp")
    fault_conditions = {
        "runs_fast": lead > to_micros(max_lead),
        "falls_back": lead < -to_micros(max_lag),
        "whole_seconds": is_period_boundary("timestamp", SECOND),
    }
    min_affected = F.when(
        F.col("fault") == "whole_seconds", F.greatest("readings", F.lit(min_readings))
    ).otherwise(1)
    return (
        filter_usable_readings(readings, "location")
        .groupBy("location")
        .agg(
            F.count("*").alias("readings"),
            F.max(lead).alias("max_lead_us"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in fault_conditions.items()
            ],
        )
        .unpivot(
            ["location", "readings", "max_lead_us"],
            list(fault_conditions),
            "fault",
            "affected",
        )
        .filter(F.col("affected") >= min_affected)
        .select("location", "fault", "affected", "readings", "max_lead_us")
    )


def find_unlisted_locations(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Find locations that report traffic but are missing from `sites`, with the likely match in `listed_as`.

    A match is a site whose name differs only in case, surrounding spaces or Unicode normalisation. `listed_as`
    is null unless exactly one site matches. Both sides are aggregated to one row per name before the join.
    """
    normalised_name = F.collate(F.trim("location"), "UNICODE_CI").alias("spelling")
    site_lookup = sites.groupBy(normalised_name).agg(
        F.when(F.count("*") == 1, F.min("location")).alias("listed_as")
    )
    return (
        filter_usable_readings(readings, "location")
        .groupBy("location")
        .agg(F.count("*").alias("readings"), F.max("timestamp").alias("last_seen"))
        .join(sites, "location", "left_anti")
        .select("*", normalised_name)
        .join(site_lookup, "spelling", "left")
        .select("location", "listed_as", "readings", "last_seen")
    )
