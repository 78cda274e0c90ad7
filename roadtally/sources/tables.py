"""Paths and readers for the tables in a data directory. Each table is a `<name>.parquet` file or directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadtally import schemas
from roadtally.functions.clock import TimestampLike, utc_midnight
from roadtally.grains import Grain
from roadtally.operators.timespans import filter_at_or_after
from roadtally.sources.day_folders import DayPartitions
from roadtally.sources.topics import FolderTopic


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def compacted_path(data_dir: str, name: str) -> str:
    """Return the path of the named log's compacted data."""
    return f"{str(data_dir).rstrip('/')}/compacted_{name}"


def get_day_partitions(spark: SparkSession, data_dir: str, name: str) -> DayPartitions:
    """Return the day partitions of the named log."""
    return DayPartitions(
        spark, table_path(data_dir, name), compacted_path(data_dir, name)
    )


def get_message_topic(data_dir: str) -> FolderTopic:
    """Return the file-backed topic of raw messages."""
    return FolderTopic(table_path(data_dir, "sensor_messages"))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all recorded messages as a batch DataFrame."""
    return get_message_topic(data_dir).read(spark)


def archive_path(data_dir: str) -> str:
    """Return the path of the decoded readings archive."""
    return table_path(data_dir, "sensor_readings")


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of decoded readings for all sensor types."""
    return _read(spark, archive_path(data_dir), schemas.READINGS)


def read_traffic_since(
    spark: SparkSession, data_dir: str, since: date | None
) -> DataFrame:
    """Read all traffic readings on or after a UTC date. The result may also include other readings.

    For an archive written by the landing stream, partition pruning skips the quarantine and earlier days.
    """
    archive_df = spark.read.schema(schemas.READINGS).parquet(archive_path(data_dir))
    if "route" in archive_df.columns:
        archive_df = archive_df.filter(F.col("route") == "archive")
    if "reading_date" in archive_df.columns and since is not None:
        archive_df = archive_df.filter(F.col("reading_date").cast("date") >= since)
    return filter_at_or_after(archive_df, "timestamp", utc_midnight(since)).select(
        *schemas.READINGS.names
    )


def read_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sensor locations that are expected to report."""
    return _read(spark, table_path(data_dir, "sensor_sites"), schemas.SITES)


def read_log(
    spark: SparkSession, data_dir: str, grain: Grain, since: TimestampLike | None = None
) -> DataFrame:
    """Read a summary log, including all versions. Raises if the table is missing."""
    return read_windows(spark, data_dir, grain.table, grain.log_schema, since)


def read_windows(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType,
    since: TimestampLike | None = None,
    *,
    or_compacted: bool = False,
) -> DataFrame:
    """Read rows with a start_time at or after `since`, or all rows if it is None.

    Spark lists every file in a table before pruning partitions, and streams add files continuously,
    so for day-partitioned tables only the relevant partition paths are passed to Spark. With
    `or_compacted`, compacted days are read without their superseded versions.
    """
    partitions = get_day_partitions(spark, data_dir, name)
    days = partitions.days(since)
    paths = (
        partitions.folders(days, or_compacted=or_compacted)
        if days
        else [table_path(data_dir, name)]
    )
    return filter_at_or_after(
        spark.read.schema(schema).parquet(*paths), "start_time", since
    ).select(*schema.names)


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.names)
