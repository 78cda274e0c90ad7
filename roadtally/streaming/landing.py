"""Land the stream in durable storage: archive traffic readings by day and quarantine all other messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadtally.functions.clock import utc_date
from roadtally.operators.arrivals import diagnose_messages
from roadtally.operators.readings import is_usable
from roadtally.streaming.group import StreamGroup

_LANDING_SCHEMA = """
    message_id BIGINT, topic_partition INT, arrived_at TIMESTAMP,
    timestamp TIMESTAMP, location STRING, value INT, fault STRING, body BINARY,
    route STRING, reading_date DATE
"""


def start_landing(
    streams: StreamGroup, messages: DataFrame, path: str
) -> StreamingQuery:
    """Write each message to the `route=archive` or `route=quarantine` partition under `path`.

    Both routes share one file sink, so each payload is decoded once and a single commit log ensures
    each message lands in exactly one partition, even across failures and restarts. The full table
    includes the `schemas.READINGS` columns and all readings of every sensor type.
    """
    is_accepted = is_usable()
    routed_df = diagnose_messages(messages.withColumn("body", F.col("value"))).select(
        "message_id",
        "topic_partition",
        "arrived_at",
        "timestamp",
        "location",
        "sensor_type",
        "value",
        "fault",
        F.when(~is_accepted, F.col("body")).alias("body"),
        F.when(is_accepted, "archive").otherwise("quarantine").alias("route"),
        F.when(is_accepted, utc_date("timestamp")).alias("reading_date"),
    )
    writer = (
        routed_df.writeStream.format("parquet")
        .partitionBy("route", "reading_date")
        .option("path", path)
    )
    return streams.start("landing", writer)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the accepted readings from the archive."""
    return _read(spark, path, "archive").select(
        "message_id", "reading_date", "timestamp", "location", "value"
    )


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read quarantined messages with their raw payload and `fault`, ready to be republished."""
    payload = F.col("body").alias("value")
    return _read(spark, path, "quarantine").select(
        "message_id", "topic_partition", "arrived_at", payload, "fault"
    )


def _read(spark: SparkSession, path: str, route: str) -> DataFrame:
    return (
        spark.read.schema(_LANDING_SCHEMA).parquet(path).filter(F.col("route") == route)
    )
