"""Clean archived traffic readings: normalise locations and remove fault codes, duplicates and frozen sensor values."""

import unicodedata
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.functions.clock import HOUR, floor_to
from roadtally.operators.readings import (
    READING_KEY,
    count_duplicates_per_batch,
    is_plausible,
    filter_usable_readings,
)
from roadtally.operators.runs import (
    SEGMENT_KEY,
    filter_long_run_segments,
    with_run_segments,
)
from roadtally.sources.workspace import stage_to_parquet

CHECKS = ("bad_values", "copies", "frozen")


def normalise_location_names(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Map unknown locations to a site name if exactly one matches after trimming, lowercasing and NFC normalisation.

    Each distinct name is compared once. The readings are joined only with the small set of corrections.
    """
    site_lookup = sites.groupBy(_normalised_location().alias("spelling")).agg(
        F.count("*").alias("sites"), F.min("location").alias("listed")
    )
    # Stage the distinct names, or Spark pushes the join's null check into the scan and runs the UDF on every reading.
    unknown_locations = stage_to_parquet(readings.select("location").distinct()).join(
        sites, "location", "left_anti"
    )
    corrections = unknown_locations.withColumn("spelling", _normalised_location()).join(
        site_lookup.filter(F.col("sites") == 1), "spelling"
    )
    with_corrections = readings.join(
        stage_to_parquet(corrections.select("location", "listed")), "location", "left"
    )
    return with_corrections.withColumn(
        "location", F.coalesce("listed", "location")
    ).select(*readings.columns)


def apply_quality_checks(
    readings: DataFrame,
    sites: DataFrame,
    min_run_length: int = 10,
    block: timedelta = HOUR,
) -> DataFrame:
    """Return each distinct traffic reading with its normalised location and the number of rows each check rejects.

    Checks apply in order: `bad_values` rejects nulls and fault codes, `copies` rejects duplicates, and `frozen`
    rejects runs of `min_run_length` or more equal values. `data_points` is 1 if a row passes all checks.
    The last two checks share one shuffle. Nearby duplicates are pre-aggregated before it, so a producer
    stuck in a retry loop does not cause skew.
    """
    normalised = normalise_location_names(
        filter_usable_readings(readings, "location"), sites
    ).select(*READING_KEY)
    reading_counts = count_duplicates_per_batch(normalised.filter(is_plausible()))
    segmented = stage_to_parquet(
        with_run_segments(reading_counts, block, counted_in="copies").drop("first_seen")
    )
    frozen_segments = stage_to_parquet(
        filter_long_run_segments(segmented, min_run_length).select(
            *SEGMENT_KEY, F.lit(1).alias("frozen")
        )
    )
    plausible = segmented.join(frozen_segments, list(SEGMENT_KEY), "left").select(
        *READING_KEY,
        F.isnull("frozen").cast("int").alias("data_points"),
        (F.col("copies") - 1).alias("copies"),
        "frozen",
    )
    implausible = stage_to_parquet(
        normalised.filter(~is_plausible())
        .groupBy(*READING_KEY)
        .agg(F.count("*").alias("bad_values"))
    )
    return plausible.unionByName(implausible, allowMissingColumns=True).fillna(
        0, ["data_points", *CHECKS]
    )


def get_valid_readings(check_results: DataFrame) -> DataFrame:
    """Return the readings that passed every check."""
    return check_results.filter(F.col("data_points") > 0).select(
        "timestamp", "location", "value"
    )


def get_rejected_readings(check_results: DataFrame) -> DataFrame:
    """Return every rejected row with the `check` that rejected it."""
    rejected = check_results.filter(F.greatest(*CHECKS) > 0)
    counts = rejected.unpivot(
        ["timestamp", "location", "value"], list(CHECKS), "check", "rows"
    ).filter(F.col("rows") > 0)
    # A reading may have many duplicates, so split it into chunks of 1,000 rows and rebalance before exploding them.
    chunks = counts.withColumn(
        "made", F.explode(F.sequence(F.lit(0), F.col("rows") - 1, F.lit(1000)))
    ).hint("rebalance")
    row_numbers = F.explode(
        F.sequence(F.lit(1), F.least(F.col("rows") - F.col("made"), F.lit(1000)))
    )
    return chunks.withColumn("made", row_numbers).drop("rows", "made")


def summarise_hourly_quality(check_results: DataFrame) -> DataFrame:
    """Aggregate the mean and count of valid readings, and each check's rejection count, per location and UTC hour."""
    mean = F.avg(F.when(F.col("data_points") > 0, F.col("value"))).alias(
        "avg_traffic_count"
    )
    hourly_groups = check_results.groupBy(
        floor_to("timestamp", HOUR).alias("start_time"), "location"
    )
    return hourly_groups.agg(
        mean, *(F.sum(name).alias(name) for name in ("data_points", *CHECKS))
    )


def _normalised_location() -> Column:
    """Trim, lowercase and NFC-normalise the location. Uses a UDF because Spark has no built-in for NFC."""

    @F.arrow_udf("string")
    def normalise_names(names: pa.Array) -> pa.Array:
        return pa.array(
            (
                name and unicodedata.normalize("NFC", name.lower())
                for name in names.to_pylist()
            ),
            pa.string(),
        )

    return normalise_names(F.make_valid_utf8(F.trim("location")))
