"""Start, monitor and stop streaming queries as a group."""

import uuid
from collections.abc import Callable
from datetime import timedelta
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadtally.functions.clock import to_interval_string
from roadtally.session import (
    PARQUET_DEFAULTS,
    SCAN_DEFAULTS,
    is_local,
    session_defaults,
)
from roadtally.sources.files import Location
from roadtally.sources.snapshots import BatchMarker
from roadtally.sources.topics import StartPosition, Topic

BatchHandler = Callable[[DataFrame, BatchMarker], None]

_POLL_SECONDS = 0.5

# Window state grows with the number of locations, so keep it on disk in RocksDB rather than on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a local disk, renames are atomic and Hadoop already writes a checksum for each file. The default
# checkpoint file manager would spawn several shell commands per file in every micro-batch.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


def get_checkpoint_dir(output_dir: str) -> str:
    """Return a job's streaming checkpoint directory, located alongside its output tables."""
    return f"{output_dir}/checkpoints"


class StreamGroup:
    """Context manager for queries that share a checkpoint directory, fail together and are stopped on exit.

    Each query resumes from its checkpoint under `checkpoint_dir`. Queries terminate once the backlog is processed,
    unless `follow` is set; then they keep running with `every` as the trigger interval (zero means no delay).
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint_dir: str,
        *,
        follow: bool = False,
        every: timedelta = timedelta(0),
    ):
        self.spark = spark
        self.queries: list[StreamingQuery] = []
        self._checkpoints = Location(spark, checkpoint_dir)
        self._trigger = (
            {"processingTime": to_interval_string(every)}
            if follow
            else {"availableNow": True}
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        for query in self.queries:
            query.stop()

    def subscribe(self, topic: Topic, start: StartPosition = "earliest") -> DataFrame:
        """Read the topic as a streaming DataFrame. `start` is ignored once a checkpoint exists."""
        return topic.stream(self.spark, self._checkpoints.path, start)

    def start(
        self, name: str, writer: DataStreamWriter, *, emit_when_idle: bool = False
    ) -> StreamingQuery:
        """Start a named query.

        `emit_when_idle` lets Spark run a no-data micro-batch after the watermark advances. This is
        only useful for queries that emit windows as they close.
        """
        defaults = {**PARQUET_DEFAULTS, **SCAN_DEFAULTS, **_STATE_DEFAULTS}
        if self._checkpoints.is_on_local_disk():
            defaults.update(_LOCAL_DISK_DEFAULTS)
        if is_local(self.spark):
            defaults["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        overrides = {
            "spark.sql.streaming.noDataMicroBatches.enabled": str(
                emit_when_idle
            ).lower()
        }
        writer = writer.queryName(name).option(
            "checkpointLocation", f"{self._checkpoints.path}/queries/{name}"
        )
        with session_defaults(self.spark, defaults, overrides):
            self.queries.append(writer.trigger(**self._trigger).start())
        return self.queries[-1]

    def start_batches(
        self, name: str, stream_df: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Start a foreachBatch query that passes each micro-batch's new or updated rows to `handler`.

        After a failure, the last micro-batch is replayed with the same batch marker.
        """
        stream_id = self.remember(f"{name}.id", lambda: uuid.uuid4().hex)
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: handler(
                batch_df, BatchMarker(stream_id, batch_id)
            )
        )
        return self.start(name, writer.outputMode("update"))

    def remember(self, key: str, compute: Callable[[], Any]) -> Any:
        """Return a small value that is computed on first use and persisted with the checkpoint across restarts."""
        metadata_dir = self._checkpoints / "notes"
        filename = f"{key}.json"
        if not (metadata_dir / filename).exists():
            metadata_dir.write_note(filename, compute())
        return metadata_dir.read_note(filename)

    def catch_up(self) -> None:
        """Block until every query in `follow` mode has processed all currently available data."""
        for query in self.queries:
            query.processAllAvailable()

    def wait(
        self, on_poll: Callable[[list[StreamingQuery]], None] | None = None
    ) -> None:
        """Block until all queries terminate, raising as soon as any of them fails.

        `on_poll` is called with the queries while they run, and once more after they terminate.
        """
        all_terminated = False
        while not all_terminated:
            terminated = [
                query.awaitTermination(_POLL_SECONDS) for query in self.queries
            ]
            all_terminated = all(terminated)
            if on_poll is not None:
                on_poll(self.queries)
