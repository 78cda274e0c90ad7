"""Metrics for the system health panel: topic health, query progress and consumer lag."""

import json
from collections.abc import Iterable
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from roadtally.functions.clock import DAY, timestamp_literal, to_interval_string
from roadtally.operators.arrivals import partition_health
from roadtally.operators.versions import get_latest_versions
from roadtally.sources.stores import Store
from roadtally.sources.topics import KafkaTopic, Topic
from roadtally.streaming.group import StreamGroup
from roadtally.streaming.summaries import make_version_writer

TOPIC_HEALTH_TABLE = "topic_health"
STREAM_PROGRESS_TABLE = "stream_progress"

_ARRIVALS_OBSERVATION = "arrivals"
_HEALTH_SCHEMA = """
    topic_partition INT, start_time TIMESTAMP, messages BIGINT, body_bytes BIGINT,
    readings BIGINT, delayed BIGINT, ahead BIGINT, batch_id BIGINT
"""
_PROGRESS_SCHEMA = """
    query_name STRING, batch_id BIGINT, start_time TIMESTAMP, messages BIGINT, duration_ms BIGINT,
    messages_per_second DOUBLE, backlog_messages BIGINT, state_rows BIGINT, state_bytes BIGINT,
    late_state_updates BIGINT, watermark TIMESTAMP
"""


def start_topic_health(
    streams: StreamGroup, messages: DataFrame, store: Store
) -> StreamingQuery:
    """Log volume and data quality metrics per topic partition in 5-minute arrival-time windows.

    The watermark delay is one day, so a partition that lags far behind the others is still counted.
    """
    counts_df = partition_health(
        messages.withWatermark("arrived_at", to_interval_string(DAY))
    )
    return streams.start_batches(
        TOPIC_HEALTH_TABLE,
        counts_df,
        make_version_writer(streams, store, TOPIC_HEALTH_TABLE),
    )


def read_topic_health(store: Store) -> DataFrame:
    """Read the latest counts for each topic partition and window."""
    return get_latest_versions(
        store.read(TOPIC_HEALTH_TABLE, StructType.fromDDL(_HEALTH_SCHEMA)),
        ("topic_partition", "start_time"),
    )


class ProgressRecorder:
    """Appends a progress row to the store for each completed micro-batch of a query over `topic`.

    Build the queries on `watch(messages)`, and pass `record` to `StreamGroup.wait`.
    """

    def __init__(self, store: Store, topic: Topic):
        self._store = store
        self._topic = topic
        self._recorded: dict[str, int] = {}

    def watch(self, messages: DataFrame) -> DataFrame:
        """Return the stream with an observed metric for each micro-batch's latest arrival time."""
        return messages.observe(
            _ARRIVALS_OBSERVATION, F.unix_micros(F.max("arrived_at")).alias("newest")
        )

    def record(self, queries: Iterable[StreamingQuery]) -> None:
        """Append progress rows for the micro-batches completed since the last call."""
        new_reports = [
            report for query in queries for report in self._unrecorded(query)
        ]
        if new_reports:
            schema = StructType.fromDDL(_PROGRESS_SCHEMA)
            arrow_table = pa.Table.from_pylist(
                list(
                    map(_build_progress_row, new_reports, self._backlogs(new_reports))
                ),
                to_arrow_schema(schema),
            )
            self._store.append(
                STREAM_PROGRESS_TABLE,
                self._store.spark.createDataFrame(arrow_table, schema),
            )
            self._recorded.update(
                {report["runId"]: report["batchId"] for report in new_reports}
            )

    def read(self) -> DataFrame:
        """Read the progress rows for all recorded micro-batches."""
        return self._store.read(
            STREAM_PROGRESS_TABLE, StructType.fromDDL(_PROGRESS_SCHEMA)
        )

    def _unrecorded(self, query: StreamingQuery) -> list[dict[str, Any]]:
        """Return unrecorded reports of completed micro-batches. The slow `recentProgress` is fetched only after a gap."""
        last_progress = query.lastProgress
        last_recorded_id = self._recorded.get(query.runId, -1)
        if last_progress is None:
            return []
        candidates = (
            [last_progress]
            if last_progress.batchId <= last_recorded_id + 1
            else query.recentProgress
        )
        reports = [json.loads(progress.json) for progress in candidates]
        return [
            report
            for report in reports
            if "addBatch" in report["durationMs"]
            and report["batchId"] > last_recorded_id
        ]

    def _backlogs(self, reports: list[dict[str, Any]]) -> list[int | None]:
        """Return the number of messages in the topic beyond each micro-batch's read position."""
        if isinstance(self._topic, KafkaTopic):
            return [sum(map(offsets_behind, report["sources"])) for report in reports]
        max_arrival_times = [
            report.get("observedMetrics", {})
            .get(_ARRIVALS_OBSERVATION, {})
            .get("newest")
            for report in reports
        ]
        cutoffs = sorted(set(max_arrival_times) - {None})
        if not cutoffs:
            return [None for _ in reports]
        backlog_filters = [
            F.col("arrived_at") > timestamp_literal(cutoff) for cutoff in cutoffs
        ]
        counts = (
            self._topic.read(self._store.spark)
            .where(backlog_filters[0])
            .agg(*map(F.count_if, backlog_filters))
            .first()
        )
        return list(map(dict(zip(cutoffs, counts, strict=True)).get, max_arrival_times))


def offsets_behind(source: dict[str, Any]) -> int:
    """Return the total consumer lag across partitions from a Kafka source's progress report."""
    end_offsets = source["endOffset"] or {}
    return sum(
        latest_offset - end_offsets.get(topic, {}).get(partition, 0)
        for topic, partitions in (source["latestOffset"] or {}).items()
        for partition, latest_offset in partitions.items()
    )


def _build_progress_row(report: dict[str, Any], backlog: int | None) -> dict[str, Any]:
    state_operators = report["stateOperators"]
    watermark = report.get("eventTime", {}).get("watermark")
    return {
        "query_name": report["name"],
        "batch_id": report["batchId"],
        "start_time": _parse_epoch_micros(report["timestamp"]),
        "messages": report["numInputRows"],
        "duration_ms": report["batchDuration"],
        "messages_per_second": report.get("processedRowsPerSecond"),
        "backlog_messages": backlog,
        "state_rows": sum(operator["numRowsTotal"] for operator in state_operators),
        "state_bytes": sum(operator["memoryUsedBytes"] for operator in state_operators),
        "late_state_updates": sum(
            operator["numRowsDroppedByWatermark"] for operator in state_operators
        ),
        "watermark": watermark and _parse_epoch_micros(watermark),
    }


def _parse_epoch_micros(iso_timestamp: str) -> int:
    """Parse a progress timestamp to epoch microseconds. Watermarks follow sensor clocks, so any year is possible."""
    return int(np.datetime64(iso_timestamp.removesuffix("Z"), "us").astype(np.int64))
