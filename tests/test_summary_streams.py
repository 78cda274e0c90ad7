"""Tests for summary streams across micro-batches: versioning, late data, restarts and failures."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from roadtally.grains import FIVE_MINUTE, HOURLY
from roadtally.operators.codec import decode
from roadtally.operators.readings import filter_usable_readings
from roadtally.plans.ingest.jobs import publish_readings
from roadtally.plans.streams import jobs
from roadtally.plans.streams.running import run_summary_streams
from roadtally.plans.summary_tables import read_current_summary
from roadtally.session import session_defaults
from roadtally.sources.loads import run_manual_load
from roadtally.sources.stores import JdbcStore, StoreUnavailableError
from roadtally.streaming.group import StreamGroup
from roadtally.streaming.lateness import read_late_readings, start_late_capture
from roadtally.streaming.summaries import start_summary_log
from tests.building import FailingStore, at, make_message_body, make_df
from tests.comparing import assert_rows_equal


def read_versions(store, grain=FIVE_MINUTE):
    return store.read(grain.table, grain.log_schema).select(
        "batch_id", "start_time", "avg_traffic_count"
    )


def read_means(store, grain=FIVE_MINUTE):
    return read_current_summary(store, grain).select("start_time", "avg_traffic_count")


@pytest.fixture
def catch_up(spark, inbox, store, checkpoints):
    """Return a function that starts the 5-minute stream, processes the backlog and stops."""

    def run(sink=store, checkpoint_dir=checkpoints, grains=(FIVE_MINUTE,), **options):
        run_summary_streams(
            spark, inbox.topic, sink, checkpoint_dir, grains=grains, **options
        )

    return run


@pytest.mark.parametrize("restarts", [False, True])
def test_each_batch_appends_a_version_until_the_window_closes(
    spark, inbox, store, checkpoints, catch_up, restarts
):
    batches = [
        [("00:01", 10), ("00:02", 20)],
        [("00:03", 30), ("00:14:59.999999", 5)],
        [("00:04", 40), ("00:15", 1)],
        [("00:04", 50)],
        [("00:04", 60), ("00:05", 7)],
    ]
    with StreamGroup(spark, checkpoints, follow=True) as streams:
        if not restarts:
            start_summary_log(
                streams,
                filter_usable_readings(decode(streams.subscribe(inbox.topic))),
                FIVE_MINUTE,
                store,
            )
        for batch in batches:
            inbox.send(*(make_message_body(*reading) for reading in batch))
            catch_up() if restarts else streams.catch_up()
    assert_rows_equal(
        read_versions(store),
        [
            (0, at("00:00"), 15.0),
            (1, at("00:00"), 20.0),
            (1, at("00:10"), 5.0),
            (2, at("00:00"), 25.0),
            (2, at("00:15"), 1.0),
            (3, at("00:00"), 30.0),
            (4, at("00:05"), 7.0),
        ],
    )


@pytest.mark.parametrize(
    ("batches", "written"),
    [
        pytest.param(
            [
                {"00:01": 10, "00:02": 20},
                {"00:03": 30, "00:12": 5},
                {"00:04": 99, "00:30": 1},
                {"00:04": 77, "01:40": 2},
                {"00:31": 8, "01:41": 3},
            ],
            [
                {"00:00": 15.0},
                {"00:00": 20.0, "00:10": 5.0},
                {"00:00": 39.75, "00:30": 1.0},
                {"00:00": 47.2, "01:40": 2.0},
                {"00:30": 4.5, "01:40": 2.5},
            ],
            id="one batch behind",
        ),
        pytest.param(
            [
                {"00:01": 10},
                {"01:00": 1},
                {"01:01": 1},
                {"00:02": 77, "00:52": 5, "01:02": 1},
            ],
            [
                {"00:00": 10.0},
                {"01:00": 1.0},
                {"01:00": 1.0},
                {"00:50": 5.0, "01:00": 1.0},
            ],
            id="two batches behind",
        ),
    ],
)
def test_watermark_starts_dropping_late_readings_two_batches_after_event_time_jump(
    spark, inbox, store, checkpoints, batches, written
):
    with StreamGroup(spark, checkpoints, follow=True) as streams:
        start_summary_log(
            streams,
            filter_usable_readings(decode(streams.subscribe(inbox.topic))),
            FIVE_MINUTE,
            store,
        )
        for batch in batches:
            inbox.send(
                *(make_message_body(time, value) for time, value in batch.items())
            )
            streams.catch_up()
    expected = [
        (batch_id, at(start), mean)
        for batch_id, batch in enumerate(written)
        for start, mean in batch.items()
    ]
    assert_rows_equal(read_versions(store), expected)


def test_late_capture_contains_exactly_the_readings_dropped_by_summaries(
    spark, inbox, store, checkpoints
):
    for batch in (
        [make_message_body("03:00", 1)],
        [b"noise"],
        [
            make_message_body("01:59", 2),
            make_message_body("02:00", 3),
            make_message_body("02:50", 4),
        ],
    ):
        inbox.send(*batch)
        with StreamGroup(spark, checkpoints) as streams:
            readings = filter_usable_readings(decode(streams.subscribe(inbox.topic)))
            start_late_capture(streams, readings, store)
            for grain in (FIVE_MINUTE, HOURLY):
                start_summary_log(streams, readings, grain, store)
            streams.wait()
    late_df = read_late_readings(store).select("grain", "value")
    assert_rows_equal(late_df, [("five_minute", 2), ("five_minute", 3), ("hourly", 2)])
    assert_rows_equal(read_means(store), [(at("02:50"), 4.0), (at("03:00"), 1.0)])
    assert_rows_equal(
        read_means(store, HOURLY), [(at("02:00"), 3.5), (at("03:00"), 1.0)]
    )


def test_closed_windows_are_evicted_from_state(spark, inbox, store, checkpoints):
    with StreamGroup(spark, checkpoints, follow=True) as streams:
        readings = filter_usable_readings(decode(streams.subscribe(inbox.topic)))
        query = start_summary_log(
            streams, readings, FIVE_MINUTE, store, drop_repeats=True
        )
        for batch in (["1969-01-01", "01:00", "02:00", "03:00"], ["03:01"]):
            inbox.send(*(make_message_body(time, 1) for time in batch))
            streams.catch_up()
        assert sorted(
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        ) == [1, 2]


def test_replayed_batch_does_not_change_current_summary(spark, inbox, store, catch_up):
    inbox.send(make_message_body("00:01", 10))
    catch_up()
    inbox.send(make_message_body("00:02", 20))
    with pytest.raises(StreamingQueryException, match="lost the connection"):
        catch_up(sink=FailingStore(spark, store.folder, FIVE_MINUTE.table))
    catch_up()
    assert_rows_equal(
        read_versions(store),
        [(0, at("00:00"), 10.0), (1, at("00:00"), 15.0), (1, at("00:00"), 15.0)],
    )
    assert_rows_equal(read_means(store), [(at("00:00"), 15.0)])


@pytest.mark.parametrize("failing", [FIVE_MINUTE, HOURLY], ids=lambda grain: grain.name)
def test_both_queries_stop_when_either_fails(spark, inbox, store, checkpoints, failing):
    inbox.send(make_message_body("00:01", 10))
    failing_store = FailingStore(spark, store.folder, failing.table)
    with pytest.raises(StreamingQueryException, match="lost the connection"):
        run_summary_streams(spark, inbox.topic, failing_store, checkpoints, follow=True)
    assert spark.streams.active == []


def test_no_query_starts_when_store_is_unavailable(spark, inbox, tmp_path):
    (tmp_path / "a_file").touch()
    with pytest.raises(StoreUnavailableError):
        jobs.messages_to_dashboard(
            spark, inbox.data_dir, out_dir=f"{tmp_path}/a_file/tables"
        )
    assert spark.streams.active == []


def test_versions_from_new_checkpoint_supersede_earlier_versions(
    inbox, store, catch_up, tmp_path
):
    for value in (10, 20):
        inbox.send(make_message_body("00:01", value))
        catch_up()
    inbox.send(make_message_body("00:01", 60))
    catch_up(checkpoint_dir=str(tmp_path / "new"))
    assert_rows_equal(
        read_versions(store),
        [(0, at("00:00"), 10.0), (1, at("00:00"), 15.0), (2, at("00:00"), 30.0)],
    )


def test_start_position_applies_only_to_first_run(inbox, store, catch_up):
    inbox.send(make_message_body("00:01", 1000), arrived="00:01")
    catch_up(start="latest")
    assert_rows_equal(read_means(store), [])
    for arrival_time, value, start_position in (
        ("00:02", 10, "latest"),
        ("00:03", 20, "earliest"),
    ):
        inbox.send(make_message_body("00:01", value), arrived=arrival_time)
        catch_up(start=start_position)
    assert_rows_equal(read_means(store), [(at("00:00"), 15.0)])


def test_start_from_latest_skips_existing_files_but_reads_new_message_with_same_arrival_time(
    inbox, store, catch_up
):
    inbox.send(make_message_body("00:01", 1000), arrived="00:01")
    with StreamGroup(store.spark, f"{store.folder}/saved") as streams:
        streams.subscribe(inbox.topic, "latest")
    # Corrupt the existing file so that any scan that opens it fails.
    next(Path(inbox.topic.path).iterdir()).write_text("not parquet")
    inbox.send(make_message_body("00:01", 10), arrived="00:01")
    catch_up(checkpoint_dir=f"{store.folder}/saved")
    assert_rows_equal(read_means(store), [(at("00:00"), 10.0)])


def test_small_batch_writes_one_file_per_day_regardless_of_state_partition_count(
    spark, inbox, store, catch_up
):
    inbox.send(
        *(
            make_message_body(time, 1, f"site_{site_id}")
            for site_id in range(300)
            for time in ("2025-04-01T23:59", "00:00")
        )
    )
    with session_defaults(spark, {}, {"spark.sql.shuffle.partitions": "64"}):
        catch_up()
    assert len(list(Path(store.folder).glob("*/*/*.parquet"))) == 2
    assert read_means(store).count() == 600


def test_duplicates_are_dropped_across_batches_and_json_representations(
    inbox, store, catch_up
):
    reformatted_duplicate = b'{"value":10,"sensor_type":"traffic","location":"\\u0061","timestamp":"2025-04-02T02:01:00+02:00"}'
    for batch in (
        [make_message_body("00:01", 10), make_message_body("00:11", 1)],
        [make_message_body("00:01", 30)],
        [reformatted_duplicate, make_message_body("00:01", 30)],
    ):
        inbox.send(*batch)
        catch_up(drop_repeats=True)
    counts = read_current_summary(store, FIVE_MINUTE).select(
        "start_time", "data_points"
    )
    assert_rows_equal(counts, [(at("00:00"), 2), (at("00:10"), 1)])


def test_other_sensor_types_can_be_summarised(inbox, store, catch_up):
    inbox.send(
        make_message_body("00:01", 10),
        make_message_body("00:01", 50, sensor_type="speed"),
    )
    catch_up(sensor_type="speed")
    assert_rows_equal(read_means(store), [(at("00:00"), 50.0)])


def test_versions_are_appended_to_jdbc_store(spark, inbox, catch_up):
    database = JdbcStore.from_settings(spark, or_embedded=True)
    for value in (10, 20, 60):
        inbox.send(make_message_body("00:01", value))
        catch_up(sink=database)
    assert_rows_equal(
        read_versions(database),
        [(0, at("00:00"), 10.0), (1, at("00:00"), 15.0), (2, at("00:00"), 30.0)],
    )
    assert_rows_equal(read_means(database), [(at("00:00"), 30.0)])


def test_manual_load_backfills_gaps_without_overriding_streamed_rows(
    spark, inbox, catch_up
):
    database = JdbcStore.from_settings(spark, or_embedded=True)
    inbox.send(make_message_body("00:01", 10))
    catch_up(sink=database)
    rows = [
        (start, start + FIVE_MINUTE.width, "a", 77.0, 80, 70, 5)
        for start in (at("00:00"), at("00:05"))
    ]
    run_manual_load(
        database, FIVE_MINUTE.table, make_df(spark, rows, FIVE_MINUTE.schema)
    )
    assert_rows_equal(read_means(database), [(at("00:00"), 10.0), (at("00:05"), 77.0)])


def test_closed_window_is_published_once_and_never_updated(spark, inbox, out_dir):
    def publish_closed_windows():
        closed_windows = jobs.stream_closed_windows(
            spark, inbox.data_dir, out_dir=out_dir
        )
        return closed_windows.select("start_time", "avg_traffic_count")

    inbox.send(make_message_body("00:10", 10), make_message_body("01:59:59.999999", 1))
    assert_rows_equal(publish_closed_windows(), [])
    inbox.send(make_message_body("00:20", 20), make_message_body("02:00", 2))
    assert_rows_equal(publish_closed_windows(), [(at("00:00"), 15.0)])
    inbox.send(make_message_body("00:30", 90), make_message_body("03:00", 3))
    assert_rows_equal(
        publish_closed_windows(), [(at("00:00"), 15.0), (at("01:00"), 1.0)]
    )


def test_streams_leave_session_config_unchanged(spark, inbox, catch_up):
    original_conf = spark.conf.getAll
    inbox.send(make_message_body("00:01", 10))
    catch_up()
    assert spark.conf.getAll == original_conf
