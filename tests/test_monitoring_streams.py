"""Tests for alerts, district KPIs and health metrics across successive micro-batches."""

from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException

from roadtally.grains import HOURLY
from roadtally.operators.codec import decode
from roadtally.operators.readings import filter_usable_readings
from roadtally.plans.streams import jobs
from roadtally.plans.streams.running import run_summary_streams
from roadtally.sources.topics import FolderTopic
from roadtally.streaming import health, monitors
from roadtally.streaming.group import StreamGroup
from tests.building import FailingStore, at, make_message_body, write_tables
from tests.comparing import assert_rows_equal, collect_rows


def test_alerts_each_time_location_goes_offline(spark, inbox, store):
    def send_and_process(*bodies):
        inbox.send(*bodies)
        presence = jobs.stream_offline_monitor(
            spark, inbox.data_dir, out_dir=store.folder
        )
        online = presence.filter("location = 'a'").first().online
        return online, sorted(
            collect_rows(
                monitors.read_offline_alerts(store).select("location", "last_seen")
            )
        )

    first_alert = ("a", at("00:00"))
    second_alert = ("a", at("03:00"))
    assert send_and_process(
        make_message_body("00:00", 1), make_message_body("02:00", 1, "b")
    ) == (True, [])
    assert send_and_process(make_message_body("02:00:00.000001", 1, "b")) == (
        False,
        [first_alert],
    )
    assert send_and_process(
        make_message_body("02:30", 1, "b"), make_message_body("2025-04-01T20:00", 9)
    ) == (False, [first_alert])
    assert send_and_process(make_message_body("03:00", None)) == (True, [first_alert])
    assert send_and_process(make_message_body("06:00", 1, "b")) == (
        False,
        [first_alert, second_alert],
    )


@pytest.mark.parametrize("cuts", [[], [1], [1, 2, 3]], ids=str)
def test_initially_offline_location_alerts_once(spark, inbox, store, cuts):
    bodies = [
        make_message_body("05:00", 1, "b"),
        make_message_body("00:00", 7),
        make_message_body("00:30", 8),
        make_message_body("05:01", 1, "b"),
    ]
    for start, end in pairwise([0, *cuts, len(bodies)]):
        inbox.send(*bodies[start:end])
        presence = jobs.stream_offline_monitor(
            spark, inbox.data_dir, out_dir=store.folder
        )
    assert_rows_equal(
        presence.select("location", "online"), [("a", False), ("b", True)]
    )
    assert_rows_equal(monitors.read_offline_alerts(store).select("location"), [("a",)])
    presence_log = spark.read.parquet(
        f"{store.folder}/{monitors.PRESENCE_TABLE}.parquet"
    )
    assert presence_log.count() == {0: 2, 1: 3, 3: 4}[len(cuts)]


def test_offline_alert_is_read_exactly_once_after_sink_failure(
    spark, inbox, store, checkpoints
):
    def run_stream(alert_store):
        with StreamGroup(spark, checkpoints) as streams:
            readings = filter_usable_readings(
                decode(streams.subscribe(inbox.topic)), "location"
            )
            monitors.start_offline_monitor(streams, readings, alert_store)
            streams.wait()

    inbox.send(make_message_body("00:00", 7), make_message_body("05:00", 1, "b"))
    with pytest.raises(StreamingQueryException, match="lost the connection"):
        run_stream(FailingStore(spark, store.folder, monitors.OFFLINE_ALERTS_TABLE))
    run_stream(store)
    assert_rows_equal(
        monitors.read_offline_alerts(store), [(at("02:00"), "a", at("00:00"), 7)]
    )
    assert_rows_equal(
        monitors.read_presence(store),
        [("a", at("00:00"), 7, 1, False), ("b", at("05:00"), 1, 1, True)],
    )


def test_surge_alert_is_raised_retracted_and_raised_again(
    spark, tmp_path, inbox, out_dir
):
    history = [(at("2025-04-01T07:00"), at("2025-04-01T08:00"), "a", 20.0, 1)]
    data_dir = write_tables(tmp_path / "history", **{HOURLY.table: history})

    def send_and_process(*values):
        inbox.send(*(make_message_body("07:01", value) for value in values))
        alerts = jobs.stream_surge_alerts(
            spark, data_dir, out_dir=out_dir, topic=inbox.topic
        )
        return collect_rows(alerts.select("data_points", "ratio"))

    assert send_and_process(40, 40) == []
    assert send_and_process(40) == [(3, 2.0)]
    assert send_and_process(0) == []
    assert send_and_process(180) == [(5, 3.0)]


def test_short_batch_spanning_midnight_joins_both_hourly_baselines(
    spark, tmp_path, inbox
):
    hours = [at("2025-03-30T23:00"), at("2025-03-31T00:00"), at("2025-03-31T01:00")]
    history = [(*hours[:2], "a", 10.0, 1), (*hours[1:], "a", 20.0, 1)]
    data_dir = write_tables(tmp_path / "history", **{HOURLY.table: history})
    inbox.send(
        *[make_message_body("2025-04-01T23:59", 40), make_message_body("00:01", 40)] * 3
    )
    alerts = jobs.stream_surge_alerts(spark, data_dir, topic=inbox.topic)
    assert_rows_equal(
        alerts.select("start_time", "ratio"),
        [(at("2025-04-01T23:55"), 4.0), (at("00:00"), 2.0)],
    )


def test_district_kpis_include_locations_unchanged_by_batch(
    spark, tmp_path, inbox, out_dir
):
    data_dir = write_tables(
        tmp_path / "sites", sensor_sites=[("a", "north", None), ("b", "north", None)]
    )
    inbox.send(
        make_message_body("07:01", 10),
        make_message_body("07:01", 50, "b"),
        make_message_body("07:01", 5, "unlisted"),
        make_message_body("07:06", 1),
    )
    jobs.stream_district_kpis(spark, data_dir, out_dir=out_dir, topic=inbox.topic)
    inbox.send(
        make_message_body("07:02", 50),
        make_message_body("07:02", None, "also_unlisted"),
    )
    assert_rows_equal(
        jobs.stream_district_kpis(spark, data_dir, out_dir=out_dir, topic=inbox.topic),
        [
            (at("07:00"), "north", 2, 3, 40.0, 200**0.5),
            (at("07:00"), None, 2, 1, 5.0, None),
            (at("07:05"), "north", 1, 1, 1.0, None),
        ],
    )


def test_records_progress_per_batch_while_draining_backlog(
    spark, inbox, store, checkpoints
):
    for minute in range(3):
        inbox.send(
            make_message_body("00:00", 1),
            make_message_body("00:00", 2),
            arrived=f"00:0{minute}",
        )
    topic = FolderTopic(inbox.topic.path, max_files_per_batch=1)
    run_summary_streams(
        spark, topic, store, checkpoints, grains=[HOURLY], record_progress=True
    )
    progress_df = health.ProgressRecorder(store, topic).read()
    assert_rows_equal(
        progress_df.select("batch_id", "messages", "backlog_messages"),
        [(0, 2, 4), (1, 2, 2), (2, 2, 0)],
    )


def test_kafka_offset_lag_is_summed_across_partitions():
    source = {
        "endOffset": {"t": {"0": 10, "1": 7}},
        "latestOffset": {"t": {"0": 15, "1": 7, "2": 3}},
    }
    assert health.offsets_behind(source) == 8
