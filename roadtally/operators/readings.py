"""Filter and deduplicate decoded readings."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from roadtally import schemas
from roadtally.functions.clock import DAY, period_number

TRAFFIC_SENSOR_TYPE = "traffic"
# Sensors report a fault as a negative value or a value at or above this threshold.
MIN_FAULT_CODE = 999
# Deduplication key for traffic readings.
READING_KEY = ("location", "timestamp", "value")


def is_usable(sensor_type: str = TRAFFIC_SENSOR_TYPE) -> Column:
    """Check that a reading qualifies for windowing: it matches `sensor_type` exactly and has a timestamp."""
    return F.col("sensor_type").eqNullSafe(sensor_type) & F.col("timestamp").isNotNull()


def is_plausible() -> Column:
    """Check that a reading's value is neither null nor a fault code."""
    return (
        F.col("value").isNotNull()
        & (F.col("value") >= 0)
        & (F.col("value") < MIN_FAULT_CODE)
    )


def filter_usable_readings(
    readings: DataFrame, *required_cols: str, sensor_type: str = TRAFFIC_SENSOR_TYPE
) -> DataFrame:
    """Return the usable readings with no nulls in `required_cols`."""
    condition = is_usable(sensor_type)
    for name in required_cols:
        condition &= F.col(name).isNotNull()
    return readings.filter(condition).drop("sensor_type")


def measured_traffic(readings: DataFrame) -> DataFrame:
    """Return the traffic readings with a non-null timestamp, location and value."""
    return filter_usable_readings(readings, "location", "value").select(*READING_KEY)


def deduplicate(readings: DataFrame, buckets_per_day: int | None = None) -> DataFrame:
    """Return one row per distinct timestamped reading, with its number of `copies`, clustered by day.

    `conflicting` flags timestamps at which one sensor reported several values. A single shuffle hashes each day's
    rows into `buckets_per_day` buckets, by default a quarter of the shuffle partitions. Duplicates are counted
    map-side to limit skew, so even a sensor with a stopped clock shuffles little more than its distinct values.
    """
    key_cols = ["timestamp", "location", "sensor_type"]
    num_buckets = buckets_per_day or max(
        1, int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 4
    )
    key_window = Window.partitionBy(*key_cols, "part").orderBy("value")
    full_frame = key_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    same_value_frame = key_window.rangeBetween(Window.currentRow, Window.currentRow)
    return (
        count_duplicates_per_batch(readings.filter(F.col("timestamp").isNotNull()))
        .withColumn(
            "part",
            period_number("timestamp", DAY) * num_buckets
            + F.pmod(F.xxhash64(*key_cols), F.lit(num_buckets)),
        )
        .repartition("part")
        .select(
            *schemas.READINGS.names,
            F.sum("copies").over(same_value_frame).alias("copies"),
            (F.min("value").over(full_frame) < F.max("value").over(full_frame))
            .eqNullSafe(True)
            .alias("conflicting"),
            (F.rank().over(key_window) == F.row_number().over(key_window)).alias(
                "is_first"
            ),
        )
        .filter("is_first")
        .drop("is_first")
    )


def count_duplicates_per_batch(df: DataFrame) -> DataFrame:
    """Collapse duplicates within each Arrow batch into one row with a `copies` count, without a shuffle."""

    def count_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (
                pa.table(batch)
                .group_by(batch.column_names, use_threads=False)
                .aggregate([([], "count_all")])
            )
            yield from counts.rename_columns({"count_all": "copies"}).to_batches()

    return df.mapInArrow(
        count_duplicates, StructType([*df.schema, StructField("copies", LongType())])
    )


def drop_duplicates_per_batch(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Streaming dropDuplicates does no map-side aggregation, so all duplicates from a producer that
    is stuck in a retry loop would otherwise be shuffled to one task.
    """
    return count_duplicates_per_batch(df).drop("copies")
