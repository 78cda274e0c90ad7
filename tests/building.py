"""Helpers for building small test tables and topics. All test data is synthetic."""

import json
import os
import uuid
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadtally import schemas
from roadtally.grains import FIVE_MINUTE, HOURLY
from roadtally.sources.stores import ParquetStore
from roadtally.sources.topics import FolderTopic

TABLE_SCHEMAS = {
    "sensor_messages": schemas.MESSAGES,
    "sensor_readings": schemas.READINGS,
    "sensor_sites": schemas.SITES,
    FIVE_MINUTE.table: FIVE_MINUTE.log_schema,
    HOURLY.table: HOURLY.log_schema,
}
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "23",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def at(text: str) -> datetime:
    """Parse an ISO timestamp as UTC. The date defaults to Wednesday, 2 April 2025."""
    return datetime.fromisoformat(
        text if "-" in text else f"2025-04-02T{text}"
    ).replace(tzinfo=UTC)


def make_message_body(
    event_time: str | datetime,
    value: int | None,
    location: str | None = "a",
    sensor_type: str = "traffic",
) -> bytes:
    """Build a JSON message body in the format the sensors send."""
    timestamp = at(event_time) if isinstance(event_time, str) else event_time
    fields = {"location": location, "sensor_type": sensor_type, "value": value}
    return json.dumps(
        {"timestamp": timestamp.replace(tzinfo=None).isoformat(), **fields}
    ).encode()


def make_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    """Create an Arrow table from row tuples and a Spark schema."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from row tuples and a schema or DDL string."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(folder: Path, **rows_by_table: Iterable[tuple]) -> str:
    """Write every table to `folder` as Parquet. Tables with no rows provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.pop(name, []), schema),
            folder / f"{name}.parquet",
        )
    assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
    return str(folder)


class TopicFixture:
    """A data directory with a file-based topic that tests publish to, one file at a time."""

    def __init__(self, folder: Path):
        self.data_dir = str(folder)
        self._files = folder / "sensor_messages.parquet"
        self._files.mkdir(parents=True)
        self.topic = FolderTopic(str(self._files))
        self._sent = 0

    def send(self, *bodies: bytes | None, arrived: str = "12:00") -> None:
        """Publish the messages atomically, so a stream sees them all at once."""
        rows = [
            (self._sent + index, 0, at(arrived), body)
            for index, body in enumerate(bodies)
        ]
        temp_path = self._files / f"_{uuid.uuid4().hex}"
        pq.write_table(make_arrow_table(rows, schemas.MESSAGES), temp_path)
        # File streams order files by modification time, and rapid writes can get the same timestamp.
        mtime_ns = (
            max(file.stat().st_mtime_ns for file in self._files.iterdir()) + 1_000_000
        )
        os.utime(temp_path, ns=(mtime_ns, mtime_ns))
        temp_path.rename(self._files / f"{self._sent:06d}.parquet")
        self._sent += len(rows)


class FailingStore(ParquetStore):
    """A store that raises after appending to a given table, before the stream can commit to its checkpoint."""

    def __init__(self, spark: SparkSession, folder: str, failing_table: str):
        super().__init__(spark, folder)
        self._failing_table = failing_table

    def append(self, table: str, df: DataFrame) -> None:
        super().append(table, df)
        if table == self._failing_table:
            raise OSError("lost the connection")
