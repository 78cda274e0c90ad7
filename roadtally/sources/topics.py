"""Message sources: a Kafka topic, or a directory of Parquet files that emulates one.

Both return the `schemas.MESSAGES` schema, so jobs can use them interchangeably.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally import schemas
from roadtally.sources.files import Location, write_parquet

StartPosition = Literal["earliest", "latest"]

# Messages are slow to decode. Small row groups let Spark split one file across several tasks.
MESSAGE_FILE_OPTIONS = {"parquet.block.row.count.limit": "20000"}

_START_POSITION_FILE = "start_position.json"
_FILE_KEY_EXPR = "xxhash64(_metadata.file_path)"
_OFFSET_BITS = 48


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Streams pick up every file added to the directory."""

    path: str
    max_files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the currently available messages as a batch DataFrame."""
        return (
            spark.read.schema(schemas.MESSAGES)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def stream(
        self,
        spark: SparkSession,
        checkpoint_dir: str,
        start: StartPosition = "earliest",
    ) -> DataFrame:
        """Read the messages as a streaming DataFrame.

        "latest" skips existing files without opening them. It does not use timestamps or IDs, because
        a later message may tie with an earlier one. The start position is saved in `checkpoint_dir` on
        the first run and reused on every restart, regardless of `start`.
        """
        checkpoint = Location(spark, checkpoint_dir)
        if not (checkpoint / _START_POSITION_FILE).exists():
            checkpoint.write_note(
                _START_POSITION_FILE,
                self._file_keys(spark) if _is_latest(start) else [],
            )
        skipped_file_keys = checkpoint.read_note(_START_POSITION_FILE)
        messages = self._stream_files(spark)
        return (
            messages.filter(
                f"{_FILE_KEY_EXPR} NOT IN ({', '.join(map(str, skipped_file_keys))})"
            )
            if skipped_file_keys
            else messages
        )

    def publish(self, payloads: DataFrame) -> None:
        """Append one message per binary `value`, assigning IDs above the current maximum."""
        spark = payloads.sparkSession
        last_id = (
            self.read(spark).agg(F.max("message_id")).first()[0]
            if Location(spark, self.path).exists()
            else None
        )
        messages = payloads.select(
            (
                F.monotonically_increasing_id()
                + (0 if last_id is None else last_id + 1)
            ).alias("message_id"),
            F.spark_partition_id().alias("topic_partition"),
            F.current_timestamp().alias("arrived_at"),
            "value",
        )
        write_parquet(messages, self.path, append=True, options=MESSAGE_FILE_OPTIONS)

    def _file_keys(self, spark: SparkSession) -> list[int]:
        """Collect one path hash per file, which is less than the streaming file source already tracks."""
        return [
            key
            for (key,) in self.read(spark)
            .selectExpr(_FILE_KEY_EXPR)
            .distinct()
            .collect()
        ]

    def _stream_files(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(schemas.MESSAGES).option(
            "recursiveFileLookup", True
        )
        # By default, Spark silently skips files more than a week older than the newest one.
        reader = reader.option("maxFileAge", "36500d")
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        if not Location(spark, self.path).is_file():
            return reader.parquet(self.path)
        # The file source requires a directory or a glob, so express a single file as a glob.
        return reader.parquet(re.sub(r"([^/]+)$", r"{\1}", self.path))


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the spark-sql-kafka package.

    `options` are passed to the connector unchanged, e.g. security settings, `maxOffsetsPerTrigger` to limit
    micro-batch size, or `minPartitions` to split a hot topic partition across several tasks.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages retained by the brokers as a batch DataFrame."""
        return kafka_records_to_messages(
            spark.read.format("kafka").options(**self.reader_options("earliest")).load()
        )

    def stream(
        self,
        spark: SparkSession,
        checkpoint_dir: str,
        start: StartPosition = "earliest",
    ) -> DataFrame:
        """Stream the messages. Each query checkpoints its own offsets, so `start` applies only to its first run."""
        return kafka_records_to_messages(
            spark.readStream.format("kafka")
            .options(**self.reader_options(start))
            .load()
        )

    def publish(self, payloads: DataFrame) -> None:
        """Send one keyless message per binary `value`."""
        payloads.select("value").write.format("kafka").options(
            **self.writer_options()
        ).save()

    def reader_options(self, start: StartPosition) -> dict[str, str]:
        """Return the connector options for reading from the given position."""
        starting_offsets = "latest" if _is_latest(start) else "earliest"
        return {
            **self._connection(),
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
        }

    def writer_options(self) -> dict[str, str]:
        """Return the connector options for publishing."""
        return {**self._connection(), "topic": self.name}

    def _connection(self) -> dict[str, str]:
        return {**self.options, "kafka.bootstrap.servers": self.servers}


Topic = FolderTopic | KafkaTopic


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Offsets are unique only within a partition, so the ID combines both."""
    return records.select(
        (
            F.shiftleft(F.col("partition").cast("long"), _OFFSET_BITS) + F.col("offset")
        ).alias("message_id"),
        F.col("partition").alias("topic_partition"),
        F.col("timestamp").alias("arrived_at"),
        "value",
    )


def _is_latest(start: str) -> bool:
    if start not in ("earliest", "latest"):
        raise ValueError(f"the start position is 'earliest' or 'latest', not {start!r}")
    return start == "latest"
