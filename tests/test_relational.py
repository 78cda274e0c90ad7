"""Tests for JDBC writes: atomic loads and streaming into existing tables."""

import pytest
from pyspark.errors import StreamingQueryException

from roadtally.grains import FIVE_MINUTE
from roadtally.plans.streams import jobs
from roadtally.plans.streams.running import run_summary_streams
from roadtally.plans.summary_tables import read_current_summary
from roadtally.sources.loads import all_or_nothing, run_manual_load, loading_by_hand
from roadtally.sources.stores import JdbcStore, StoreUnavailableError
from roadtally.streaming import summaries
from tests.building import at, make_message_body, make_df
from tests.comparing import assert_rows_equal

TABLE = FIVE_MINUTE.table
ROWS = [
    (at("00:00"), at("00:05"), name, 77.0, 80, None, 5)
    for name in ("a", "a ", "A", "", None, "x" * 40_000)
]


@pytest.fixture
def database(spark):
    return JdbcStore.from_settings(spark, or_embedded=True)


def read_stored_rows(database):
    return database.read(TABLE, FIVE_MINUTE.schema)


def list_tables(database):
    return {
        name.lower()
        for (name,) in database.query(
            "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
        ).collect()
    }


def test_manual_load_deduplicates_rows_and_keeps_similar_locations_distinct(
    spark, database
):
    with loading_by_hand(database, TABLE) as stage_rows:
        stage_rows(make_df(spark, ROWS[1:], FIVE_MINUTE.schema))
        stage_rows(make_df(spark, ROWS[1:] * 2, FIVE_MINUTE.schema))
        assert_rows_equal(read_stored_rows(database), [])
    run_manual_load(database, TABLE, make_df(spark, ROWS, FIVE_MINUTE.schema))
    assert_rows_equal(read_stored_rows(database), ROWS)
    assert list_tables(database) == {TABLE}


@pytest.mark.parametrize("failure", ["while sending", "while committing"])
def test_failed_load_rolls_back_and_drops_staging_tables(spark, database, failure):
    run_manual_load(database, TABLE, make_df(spark, ROWS[:1], FIVE_MINUTE.schema))
    with pytest.raises(Exception, match="(?i)nowhere"), all_or_nothing(
        database, TABLE, "DELETE FROM nowhere"
    ) as stage_rows:
        stage_rows(make_df(spark, ROWS[1:], FIVE_MINUTE.schema))
        if failure == "while sending":
            raise OSError("the rest is nowhere to be found")
    assert_rows_equal(read_stored_rows(database), ROWS[:1])
    assert list_tables(database) == {TABLE}


def test_stream_supersedes_preloaded_rows(spark, database, inbox):
    run_manual_load(database, TABLE, make_df(spark, ROWS[:2], FIVE_MINUTE.schema))
    inbox.send(make_message_body("00:01", 10))
    dashboard_df = jobs.messages_to_dashboard(spark, inbox.data_dir, store=database)
    assert_rows_equal(
        dashboard_df.select("location", "avg_traffic_count", "hourly_avg"),
        [("a", 10.0, 10.0), ("a ", 77.0, None)],
    )


def test_batch_replay_is_idempotent_for_table_without_batch_id(
    spark, database, inbox, checkpoints, monkeypatch
):
    def send_and_process(value):
        inbox.send(make_message_body("00:01", value))
        run_summary_streams(
            spark,
            inbox.topic,
            database,
            checkpoints,
            grains=[FIVE_MINUTE],
            keep_layout=True,
        )

    def append_then_fail(*args):
        original_append_once(*args)
        raise OSError("lost the connection")

    original_append_once = summaries.append_once
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost the connection"
    ):
        patch.setattr(summaries, "append_once", append_then_fail)
        send_and_process(10)
    send_and_process(20)
    assert database.schema_of(TABLE).names == FIVE_MINUTE.columns
    assert_rows_equal(
        read_stored_rows(database).select("avg_traffic_count"), [(10.0,), (15.0,)]
    )
    assert_rows_equal(
        read_current_summary(database, FIVE_MINUTE).select("avg_traffic_count"),
        [(15.0,)],
    )


def test_application_fails_to_start_when_database_is_unavailable(spark, awkward_dir):
    with pytest.raises(StoreUnavailableError):
        jobs.relational_application_run(
            spark,
            awkward_dir,
            store=JdbcStore(spark, {"url": "jdbc:derby:memory:absent"}),
        )
