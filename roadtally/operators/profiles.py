"""Reports on the reading archive: traffic by day, week, day part and district."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    floor_to,
    timestamp_literal,
    to_micros,
    micros_into_period,
    utc_date,
    utc_hour,
    utc_weekday,
    is_utc_weekend,
)
from roadtally.functions.day_parts import day_part, zone_or_utc
from roadtally.functions.measures import (
    merge_partial_mean_aggs,
    mean_from_totals,
    traffic_measures,
    partial_mean_aggs,
)
from roadtally.operators.joins import with_district
from roadtally.operators.quantiles import histogram_percentile, with_cumulative_counts
from roadtally.operators.readings import measured_traffic, filter_usable_readings

# Since this date, all time zone offsets and transitions have been aligned to 15-minute boundaries.
_QUARTER_HOUR_ZONES_SINCE = datetime(2012, 1, 1, tzinfo=UTC)
_INT32_CARDINALITY = 2**32


def aggregate_by_day_part(readings: DataFrame) -> DataFrame:
    """Aggregate traffic by location and UTC day part (rush, night or normal hours)."""
    day_part_col = day_part(utc_hour("timestamp")).alias("day_part")
    return (
        filter_usable_readings(readings)
        .groupBy("location", day_part_col)
        .agg(*traffic_measures())
    )


def aggregate_by_local_day_part(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Aggregate traffic by district, weekend flag and day part, using each site's local time.

    Readings are pre-aggregated into buckets that never cross a local hour boundary. This limits the
    join with the sites to about a hundred rows per location and day, even for the busiest location.
    """
    has_aligned_offsets = F.col("timestamp") >= timestamp_literal(
        _QUARTER_HOUR_ZONES_SINCE
    )
    bucket_start = F.when(
        has_aligned_offsets, floor_to("timestamp", 15 * MINUTE)
    ).otherwise(floor_to("timestamp", SECOND))
    return (
        measured_traffic(readings)
        .groupBy("location", bucket_start.alias("stretch"))
        .agg(*partial_mean_aggs())
        .join(
            sites.withColumn("time_zone", zone_or_utc(F.col("time_zone"))), "location"
        )
        .withColumn("wall_time", F.from_utc_timestamp("stretch", F.col("time_zone")))
        .withColumns(
            {
                "weekend": is_utc_weekend("wall_time"),
                "day_part": day_part(utc_hour("wall_time")),
            }
        )
        .groupBy("district", "weekend", "day_part")
        .agg(
            *merge_partial_mean_aggs(), F.count_distinct("location").alias("locations")
        )
        .select(
            "district",
            "weekend",
            "day_part",
            mean_from_totals(),
            "data_points",
            "locations",
        )
    )


def aggregate_by_weekday_hour(readings: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of traffic per location, UTC weekday and hour."""
    time_keys = [
        utc_weekday("hour_start").alias("weekday"),
        utc_hour("hour_start").alias("hour_of_day"),
    ]
    return (
        measured_traffic(readings)
        .withColumn("hour_start", floor_to("timestamp", HOUR))
        .groupBy("location", *time_keys)
        .agg(
            F.count("*").alias("data_points"),
            F.count_distinct("hour_start").alias("days"),
            F.avg("value").alias("avg_traffic_count"),
            F.stddev_samp("value").alias("std_traffic_count"),
        )
    )


def aggregate_daily_by_location(readings: DataFrame) -> DataFrame:
    """Compute count, mean, maximum, exact median and 95th percentile, and peak hour per location and UTC day.

    Grouping sets count the readings by value and by hour in one scan, before the shuffle. Grouping by both
    at once would produce nearly as many rows as the input.
    """
    day_keys = ["location", "day"]
    is_hour_row = F.col("hour").isNotNull()
    counts = (
        measured_traffic(readings)
        .withColumns(
            {
                "day": utc_date("timestamp"),
                "hour": utc_hour("timestamp"),
                "level": F.col("value"),
            }
        )
        .groupingSets(
            [[*day_keys, "level"], [*day_keys, "hour"]], *day_keys, "level", "hour"
        )
        .agg(*partial_mean_aggs())
        .withColumn("count", F.when(~is_hour_row, F.col("data_points")))
    )
    peak = F.max(
        F.when(
            is_hour_row,
            F.struct(mean_from_totals(), (-F.col("hour")).alias("earliness")),
        )
    )
    return (
        with_cumulative_counts(counts, day_keys, "level")
        .groupBy(*day_keys)
        .agg(
            F.sum("count").alias("data_points"),
            (F.sum(F.when(is_hour_row, F.col("value_sum"))) / F.sum("count")).alias(
                "avg_traffic_count"
            ),
            F.max("level").alias("max_traffic_count"),
            histogram_percentile("level", 50).alias("p50"),
            histogram_percentile("level", 95).alias("p95"),
            (-peak["earliness"]).alias("peak_hour"),
            peak["avg_traffic_count"].alias("peak_hour_avg"),
        )
    )


def roll_up_daily_by_district(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Roll up daily traffic by location, district and whole network; `level` identifies the aggregation level."""
    level = F.when(F.grouping("district") == 1, "network").when(
        F.grouping("location") == 1, "district"
    )
    per_location = (
        measured_traffic(readings)
        .groupBy(utc_date("timestamp").alias("day"), "location")
        .agg(*partial_mean_aggs(), F.max("value").alias("max_traffic_count"))
    )
    return (
        with_district(per_location, sites)
        .groupingSets(
            [["day", "district", "location"], ["day", "district"], ["day"]],
            "day",
            "district",
            "location",
        )
        .agg(
            level.otherwise("location").alias("level"),
            *merge_partial_mean_aggs(),
            F.max("max_traffic_count").alias("max_traffic_count"),
            F.count("*").alias("locations"),
        )
        .select(
            "day",
            "level",
            "district",
            "location",
            "data_points",
            mean_from_totals(),
            "max_traffic_count",
            "locations",
        )
    )


def downsample_m4(readings: DataFrame, bucket: timedelta = 6 * HOUR) -> DataFrame:
    """Return the first, last, minimum and maximum reading per location and bucket; ties go to the earlier reading.

    A line chart of these points matches that of all readings when a bucket is one pixel wide
    (M4 aggregation; Jugel et al., VLDB 2014). Time and value are packed into one numeric sort key,
    because taking the minimum of a struct would force a sort-based aggregation.
    """
    bucket_micros = to_micros(bucket)
    offset = micros_into_period("timestamp", bucket)
    unsigned_value = F.col("value").cast("long") + _INT32_CARDINALITY // 2
    first, last = (
        _unpack_sort_key(
            agg_func(_pack_sort_key(offset, unsigned_value, _INT32_CARDINALITY)),
            _INT32_CARDINALITY,
        )
        for agg_func in (F.min, F.max)
    )
    min_value, offset_at_min = _unpack_sort_key(
        F.min(_pack_sort_key(unsigned_value, offset, bucket_micros)), bucket_micros
    )
    inverted_max, offset_at_max = _unpack_sort_key(
        F.min(
            _pack_sort_key(_INT32_CARDINALITY - unsigned_value, offset, bucket_micros)
        ),
        bucket_micros,
    )
    points = [
        F.struct(
            point_offset.alias("offset"),
            (point_value - _INT32_CARDINALITY // 2).cast("int").alias("value"),
        )
        for point_offset, point_value in (
            first,
            last,
            (offset_at_min, min_value),
            (offset_at_max, _INT32_CARDINALITY - inverted_max),
        )
    ]
    return (
        measured_traffic(readings)
        .groupBy("location", floor_to("timestamp", bucket).alias("bucket_start"))
        .agg(F.array_distinct(F.array(*points)).alias("points"))
        .select("location", F.inline("points"), "bucket_start")
        .withColumn(
            "timestamp",
            F.timestamp_micros(F.unix_micros("bucket_start") + F.col("offset")),
        )
        .select("location", "timestamp", "value", "bucket_start")
    )


def _pack_sort_key(major: Column, minor: Column, base: int) -> Column:
    """Pack a pair into one number with the same sort order. Both must be non-negative, and `minor` less than `base`."""
    return major.cast("decimal(18,0)") * base + minor


def _unpack_sort_key(sort_key: Column, base: int) -> tuple[Column, Column]:
    return F.call_function("div", sort_key, F.lit(base)), (sort_key % base).cast("long")
