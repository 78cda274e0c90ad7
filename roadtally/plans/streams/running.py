"""Source, sink and trigger configuration shared by all streaming jobs."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta
from typing import TypedDict

from pyspark.sql import DataFrame, SparkSession

from roadtally.grains import DASHBOARD_GRAINS, Grain
from roadtally.operators.codec import decode
from roadtally.operators.readings import TRAFFIC_SENSOR_TYPE, filter_usable_readings
from roadtally.sources.stores import ParquetStore, Store
from roadtally.sources.tables import get_message_topic
from roadtally.sources.topics import StartPosition, Topic
from roadtally.sources.workspace import resolve_output_dir
from roadtally.streaming.group import StreamGroup, get_checkpoint_dir
from roadtally.streaming.health import ProgressRecorder
from roadtally.streaming.summaries import start_plain_summary, start_summary_log


def run_summary_streams(
    spark: SparkSession,
    topic: Topic,
    store: Store,
    checkpoint_dir: str,
    *,
    grains: Sequence[Grain] = DASHBOARD_GRAINS,
    sensor_type: str = TRAFFIC_SENSOR_TYPE,
    start: StartPosition = "earliest",
    follow: bool = False,
    every: timedelta = timedelta(0),
    drop_repeats: bool = False,
    record_progress: bool = False,
    keep_layout: bool = False,
) -> None:
    """Run one named streaming query per grain, appending updated windows to that grain's table.

    Blocks until the backlog is processed or, with `follow`, until the queries are stopped. No query starts
    if the store is unreachable, and all queries stop if one fails. With `keep_layout`, database tables
    are written without a batch_id column.
    """
    store.check()
    start_query = start_plain_summary if keep_layout else start_summary_log
    recorder = ProgressRecorder(store, topic) if record_progress else None
    with StreamGroup(spark, checkpoint_dir, follow=follow, every=every) as streams:
        messages = streams.subscribe(topic, start)
        readings = filter_usable_readings(
            decode(recorder.watch(messages) if recorder else messages),
            sensor_type=sensor_type,
        )
        for grain in grains:
            start_query(streams, readings, grain, store, drop_repeats=drop_repeats)
        streams.wait(recorder.record if recorder else None)


class StreamOptions(TypedDict, total=False):
    """Keyword arguments accepted by every streaming job; see `StreamRun`."""

    out_dir: str
    store: Store
    topic: Topic
    start: StartPosition
    follow: bool
    every: timedelta


class StreamRun:
    """A single run of a streaming job.

    Reads `topic`, which defaults to the file-based topic in `data_dir`. Checkpoints are written to `out_dir`,
    as are the tables unless `store` is given. The first run begins at `start`; later runs with the same
    `out_dir` resume from the checkpoint. The run stops once the backlog is processed unless `follow` is
    set, in which case it continues with `every` as the trigger interval.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        *,
        out_dir: str | None = None,
        store: Store | None = None,
        topic: Topic | None = None,
        start: StartPosition = "earliest",
        follow: bool = False,
        every: timedelta = timedelta(0),
    ):
        self.folder = resolve_output_dir(spark, out_dir)
        self.store = store or ParquetStore(spark, self.folder)
        self._spark = spark
        self._topic = topic or get_message_topic(data_dir)
        self._start = start
        self._pace = {"follow": follow, "every": every}

    def summarise(
        self, grains: Sequence[Grain], *, drop_repeats: bool = False
    ) -> Store:
        """Run the summary query for each grain and return the output store."""
        options = {
            "grains": grains,
            "start": self._start,
            "drop_repeats": drop_repeats,
            **self._pace,
        }
        run_summary_streams(
            self._spark,
            self._topic,
            self.store,
            get_checkpoint_dir(self.folder),
            **options,
        )
        return self.store

    @contextmanager
    def subscription(self) -> Iterator[tuple[StreamGroup, DataFrame]]:
        """Yield the stream group and message stream, then await the queries started in the block."""
        self.store.check()
        with StreamGroup(
            self._spark, get_checkpoint_dir(self.folder), **self._pace
        ) as streams:
            yield streams, streams.subscribe(self._topic, self._start)
            streams.wait()
