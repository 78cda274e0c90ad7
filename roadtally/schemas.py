"""Explicit schemas for the stored tables; schemas are never inferred from files."""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MESSAGES = StructType(
    [
        StructField("message_id", LongType()),
        StructField("topic_partition", IntegerType()),
        StructField("arrived_at", TimestampType()),
        StructField("value", BinaryType()),
    ]
)

READINGS = StructType(
    [
        StructField("timestamp", TimestampType()),
        StructField("location", StringType()),
        StructField("sensor_type", StringType()),
        StructField("value", IntegerType()),
    ]
)

SITES = StructType(
    [
        StructField("location", StringType()),
        StructField("district", StringType()),
        StructField("time_zone", StringType()),
    ]
)

# Superset of summary log columns; each grain stores only the measures it defines.
SUMMARY_LOG = StructType(
    [
        StructField("start_time", TimestampType()),
        StructField("end_time", TimestampType()),
        StructField("location", StringType()),
        StructField("avg_traffic_count", DoubleType()),
        StructField("max_traffic_count", IntegerType()),
        StructField("min_traffic_count", IntegerType()),
        StructField("data_points", LongType()),
        StructField("batch_id", LongType()),
    ]
)

# Sentinel batch_id for summary rows not written by a streaming query.
MANUAL_LOAD_BATCH_ID = -1
