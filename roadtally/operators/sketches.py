"""Approximate aggregations over the reading archive, using fixed-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.functions.clock import DAY, HOUR, floor_to, week_start
from roadtally.operators.readings import measured_traffic, filter_usable_readings

# A KLL sketch of this size holds about 6,000 values. Its rank error has a standard deviation near 0.04%.
_VALUE_SKETCH_SIZE = 2048
# A HyperLogLog sketch with 2^14 registers takes 8 KB and has a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def estimate_value_percentiles(readings: DataFrame) -> DataFrame:
    """Estimate the p50, p85 and p95 values per location, plus an overall row with a null location.

    One KLL sketch is built per location, and these are merged to produce the overall sketch.
    """
    quantiles = {"p50": 0.5, "p85": 0.85, "p95": 0.95}
    return (
        measured_traffic(readings)
        .groupBy("location")
        .agg(F.kll_sketch_agg_bigint("value", _VALUE_SKETCH_SIZE).alias("sketch"))
        .withColumn("location", F.explode(F.array("location", F.lit(None))))
        .groupBy("location")
        .agg(F.kll_merge_agg_bigint("sketch", _VALUE_SKETCH_SIZE).alias("sketch"))
        .select(
            "location",
            F.kll_sketch_get_n_bigint("sketch").alias("data_points"),
            *(
                F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank))
                .cast("int")
                .alias(name)
                for name, rank in quantiles.items()
            ),
        )
    )


def build_hourly_location_sketches(readings: DataFrame) -> DataFrame:
    """Return the traffic reading count and a HyperLogLog sketch of the locations for each UTC hour."""
    # Hash the location because sketches ignore empty strings, which are valid locations.
    sketch = F.hll_sketch_agg(F.xxhash64("location"), _HLL_LG_CONFIG_K)
    return (
        filter_usable_readings(readings, "location")
        .groupBy(floor_to("timestamp", HOUR).alias("hour_start"))
        .agg(F.count("*").alias("readings"), sketch.alias("locations"))
    )


def active_locations(hourly_sketches: DataFrame) -> DataFrame:
    """Estimate the distinct location count per hour, day and week by merging the hourly sketches."""
    period_starts = {
        "hour": F.col("hour_start"),
        "day": floor_to("hour_start", DAY),
        "week": week_start("hour_start"),
    }
    periods = [
        F.struct(F.lit(name).alias("grain"), start.alias("period_start"))
        for name, start in period_starts.items()
    ]
    # An unmerged sketch's estimate depends on input order. A self-union forces a register-only
    # estimate, which is unaffected by order or duplicates.
    estimate = F.hll_sketch_estimate(F.hll_union("locations", "locations"))
    return (
        hourly_sketches.select(F.inline(F.array(*periods)), "readings", "locations")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("readings").alias("readings"),
            F.hll_union_agg("locations").alias("locations"),
        )
        .select("grain", "period_start", "readings", estimate.alias("active_locations"))
    )
