"""Directory listings and JSON metadata files on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from roadtally.session import PARQUET_DEFAULTS, session_defaults

_VISIBLE_FILES_GLOB = "[!_.]*"


class Location:
    """A path on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._hadoop_path)

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._fs.makeQualified(self._hadoop_path).toUri().toASCIIString()

    def is_on_local_disk(self) -> bool:
        """Return whether the path is on the local file system, including mounts."""
        return self._fs.getScheme() == "file"

    def is_file(self) -> bool:
        """Return whether the path is an existing file."""
        return self.exists() and self._fs.getFileStatus(self._hadoop_path).isFile()

    def names(self, pattern: str = _VISIBLE_FILES_GLOB) -> list[str]:
        """Return the sorted names of directory entries matching a glob, by default all non-hidden entries."""
        return sorted(status.getPath().getName() for status in self._listing(pattern))

    def count(self) -> int:
        """Count the non-hidden entries in this directory."""
        return len(self._listing(_VISIBLE_FILES_GLOB))

    def make_folder(self) -> None:
        """Create this directory if it does not exist."""
        if not self._fs.mkdirs(self._hadoop_path):
            raise OSError(f"cannot create the folder {self.path}")

    def move_to(self, target: "Location") -> None:
        """Atomically rename this path, failing if `target` exists."""
        if target.exists() or not self._fs.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(f"cannot move {self.path} to {target.path}")

    def read_note(self, name: str) -> Any:
        """Read and parse a JSON metadata file in this directory."""
        stream = self._fs.open((self / name)._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_note(self, name: str, value: Any) -> None:
        """Atomically write a small JSON metadata file to this directory, failing if it already exists."""
        temp_file = self / f"_{name}.{uuid.uuid4().hex}"
        stream = self._fs.create(temp_file._hadoop_path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def _listing(self, pattern: str) -> Sequence[Any]:
        if not self.exists():
            return []
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        return self._fs.listStatus(self._hadoop_path, glob_filter)


def write_parquet(
    df: DataFrame,
    path: str,
    *partition_by: str,
    append: bool = False,
    options: Mapping[str, str] | None = None,
) -> None:
    """Write a new Parquet dataset or append to an existing one; never overwrite."""
    writer = df.write.options(**(options or {})).mode(
        "append" if append else "errorifexists"
    )
    with session_defaults(df.sparkSession, PARQUET_DEFAULTS):
        writer.parquet(path, partitionBy=list(partition_by) or None)
