"""Helpers for writing custom-format shard files to shared storage from Spark tasks.

Each task attempt writes uniquely named files and returns the names as rows. Spark commits those rows
as a Parquet table, and only the files listed there are valid. Executor loss or speculative execution
can therefore leave orphaned files, but never missing or duplicate data.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from roadtally.sources.files import Location

_BUFFER_BYTES = 1 << 20


@dataclass(frozen=True)
class ShardFolder:
    """A directory that tasks access through a PyArrow file system: a shared mount, HDFS, S3, GCS or Azure."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "ShardFolder":
        """Resolve a path the way Spark does. The path may be relative or have no URI scheme."""
        return cls(re.sub("^s3[an]:", "s3:", Location(spark, path).uri()))

    def create(self, name: str) -> pa.NativeFile:
        """Create a file and open it for writing."""
        fs, base_path = FileSystem.from_uri(self.uri)
        return fs.open_output_stream(
            f"{base_path}/{name}", compression=None, buffer_size=_BUFFER_BYTES
        )

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        fs, base_path = FileSystem.from_uri(self.uri)
        return fs.open_input_file(f"{base_path}/{name}")


def shard_name(shard_number: int) -> str:
    """Return a shard name unique to this task attempt. Names sort by partition id, then by shard number."""
    return f"shard-{TaskContext.get().partitionId():08d}-{shard_number:05d}-{uuid.uuid4().hex[:12]}"


def split_into_shards(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Group consecutive batches into shards, rolling over once a shard reaches `max_bytes`.

    Exhaust each shard's iterator before advancing to the next.
    """
    batches = filter(len, batches)

    def iter_shard_batches(first_batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        n_bytes = 0
        for batch in chain([first_batch], batches):
            yield batch
            n_bytes += batch.nbytes
            if n_bytes >= max_bytes:
                return

    return map(iter_shard_batches, batches)
