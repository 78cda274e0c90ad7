"""Jobs that decode, publish and clean sensor data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.operators import arrivals, cleaning, codec, readings
from roadtally.session import run_concurrently
from roadtally.sources.snapshots import save
from roadtally.sources.tables import (
    get_message_topic,
    read_messages,
    read_readings,
    read_sites,
)
from roadtally.sources.topics import Topic
from roadtally.sources.workspace import resolve_output_dir


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into a typed reading. Unparseable values become null instead of failing the job."""
    return codec.decode(read_messages(spark, data_dir).select("message_id", "value"))


def readings_of_type(
    spark: SparkSession,
    data_dir: str,
    *,
    sensor_type: str = readings.TRAFFIC_SENSOR_TYPE,
) -> DataFrame:
    """Return the decoded messages eligible for windowing: those of `sensor_type` with a non-null timestamp."""
    return readings.filter_usable_readings(
        decode_messages(spark, data_dir), sensor_type=sensor_type
    )


def message_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the messages that are fully or partly excluded from the summaries, with the reason for each."""
    return arrivals.get_faulty_messages(read_messages(spark, data_dir))


def publish_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Publish the archive as sensor messages to feed or replay the stream, and return the topic's payloads.

    If `topic` is omitted, messages are written to the file-based topic in `out_dir`, which a stream
    can then use as its data directory.
    """
    topic = topic or get_message_topic(resolve_output_dir(spark, out_dir))
    topic.publish(codec.encode(read_readings(spark, data_dir)))
    return topic.read(spark).select(F.col("value").cast("string").alias("message"))


def deduplicate_readings(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated archive, flagging timestamps at which a sensor reported conflicting values."""
    deduplicated = readings.deduplicate(read_readings(spark, data_dir))
    return save(
        deduplicated,
        f"{resolve_output_dir(spark, out_dir)}/distinct_readings",
        "timestamp",
        in_time_order=True,
    )


def clean_and_resummarise(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Fix misspelt locations, quarantine fault codes, duplicates and stuck values, and write clean hourly means."""
    output_path = resolve_output_dir(spark, out_dir)
    checked = cleaning.apply_quality_checks(
        read_readings(spark, data_dir), read_sites(spark, data_dir)
    )
    tables = {
        "clean_readings": (cleaning.get_valid_readings(checked), "timestamp"),
        "quarantined_readings": (cleaning.get_rejected_readings(checked), "timestamp"),
        "clean_hourly": (cleaning.summarise_hourly_quality(checked), "start_time"),
    }
    saved = run_concurrently(
        spark,
        lambda name: save(tables[name][0], f"{output_path}/{name}", tables[name][1]),
        tables,
    )
    return saved["clean_hourly"]
