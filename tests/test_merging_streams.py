"""Tests for streams that merge or ingest into a table. Results must not depend on micro-batch boundaries."""

import pytest
from pyspark.errors import StreamingQueryException

from roadtally.functions.clock import MINUTE
from roadtally.grains import FIVE_MINUTE, HOURLY
from roadtally.operators.codec import decode
from roadtally.operators.readings import filter_usable_readings
from roadtally.plans.streams import jobs
from roadtally.sources.snapshots import SnapshotTable
from roadtally.sources.tables import archive_path
from roadtally.streaming import landing, merging
from roadtally.streaming.group import StreamGroup
from tests.building import at, make_message_body, write_tables
from tests.comparing import assert_rows_equal


def test_merge_is_idempotent_on_batch_replay(spark, inbox, checkpoints, out_dir):
    class FailAfterMergeTable(SnapshotTable):
        def merge(self, *args):
            super().merge(*args)
            raise OSError("lost the connection")

    def run_stream(table_cls):
        with StreamGroup(spark, checkpoints) as streams:
            readings = filter_usable_readings(decode(streams.subscribe(inbox.topic)))
            query = merging.start_running_totals(
                streams, readings, HOURLY, table_cls(spark, out_dir, "start_time")
            )
            streams.wait()
        return sum(progress.numInputRows for progress in query.recentProgress)

    inbox.send(make_message_body("00:01", 10), make_message_body("00:02", 20))
    with pytest.raises(StreamingQueryException, match="lost the connection"):
        run_stream(FailAfterMergeTable)
    run_stream(SnapshotTable)
    inbox.send(make_message_body("00:03", 60))
    assert run_stream(SnapshotTable) == 1
    assert_rows_equal(
        merging.read_running_means(SnapshotTable(spark, out_dir)),
        [(at("00:00"), at("01:00"), "a", 30.0, 3)],
    )


def test_upsert_weights_stored_mean_by_data_points(spark, tmp_path, inbox):
    stored = {
        "sound": (10.0, 12, 8, 3),
        "no_mean": (None, None, None, 2),
        "no_count": (10.0, 99, 1, 0),
        "gains_no_value": (10.0, 12, 8, 0),
        "left_alone": (10.0, 12, 8, 3),
    }
    log = [
        (at("00:00"), at("00:05"), location, *measures, 1)
        for location, measures in stored.items()
    ]
    data_dir = write_tables(tmp_path / "stored", **{FIVE_MINUTE.table: log})
    inbox.send(
        *(
            make_message_body("00:01", 50, location)
            for location in ("sound", "no_mean", "no_count", None)
        )
    )
    inbox.send(make_message_body("00:01", None, "gains_no_value"))
    assert_rows_equal(
        jobs.stream_summary_upsert(spark, data_dir, topic=inbox.topic).drop(
            "start_time", "end_time"
        ),
        [
            ("sound", 20.0, 50, 8, 4, "updated"),
            ("no_mean", 50.0, 50, 50, 3, "updated"),
            ("no_count", 50.0, 99, 1, 1, "updated"),
            ("gains_no_value", 10.0, 12, 8, 0, "updated"),
            ("left_alone", 10.0, 12, 8, 3, "unchanged"),
            (None, 50.0, 50, 50, 1, "inserted"),
        ],
    )


def test_late_reading_merges_sessions_across_midnight(spark, inbox, out_dir):
    def run_sessions_job():
        return jobs.stream_reporting_sessions(spark, inbox.data_dir, out_dir=out_dir)

    evening = at("2025-04-01T23:48")
    after_gap = at("00:18:00.000001")
    inbox.send(
        make_message_body(evening, 10),
        make_message_body("00:08", 30),
        make_message_body(after_gap, None),
    )
    assert run_sessions_job().count() == 3
    inbox.send(make_message_body("2025-04-01T23:58", None))
    assert_rows_equal(
        run_sessions_job(),
        [("a", evening, at("00:08"), 3, 20.0), ("a", after_gap, after_gap, 1, None)],
    )


def test_new_reading_rewrites_only_its_hourly_session_partition(spark, inbox, out_dir):
    def run_and_list_partitions():
        assert (
            jobs.stream_reporting_sessions(
                spark, inbox.data_dir, out_dir=out_dir
            ).count()
            == 2
        )
        return set(SnapshotTable(spark, f"{out_dir}/reporting_sessions").folders())

    inbox.send(
        *(
            make_message_body(at("00:00") + step * 10 * MINUTE, 1, location)
            for step in range(24)
            for location in "ab"
        )
    )
    initial_partitions = run_and_list_partitions()
    inbox.send(make_message_body("01:05", 1))
    assert (
        len(initial_partitions),
        len(run_and_list_partitions() - initial_partitions),
    ) == (4, 1)


def test_rejected_messages_are_quarantined_unmodified(spark, inbox, out_dir):
    # The malformed bodies are synthetic.
    rejected = {
        None: "empty",
        b"\x80\xfe": "unreadable",
        make_message_body("00:01", 1, sensor_type="noise"): "other_type",
    }
    inbox.send(make_message_body("00:01", None, None), *rejected)
    archive = jobs.stream_archive_readings(spark, inbox.data_dir, out_dir=out_dir)
    assert_rows_equal(archive, [(0, at("00:01").date(), at("00:01"), None, None)])
    assert_rows_equal(
        landing.read_quarantine(spark, archive_path(out_dir)).select("value", "fault"),
        rejected.items(),
    )
