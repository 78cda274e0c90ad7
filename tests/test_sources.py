"""Tests for stores, snapshot tables, topics and the shared directory."""

import uuid
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from roadtally import schemas
from roadtally.functions.clock import HOUR, epoch_micros
from roadtally.grains import HOURLY
from roadtally.sources.files import Location
from roadtally.sources.snapshots import BatchMarker, SnapshotTable
from roadtally.sources.stores import JdbcStore, StoreUnavailableError
from roadtally.sources.topics import FolderTopic, KafkaTopic, kafka_records_to_messages
from roadtally.sources.workspace import resolve_output_dir, get_shared_dir
from tests.building import at, make_df
from tests.comparing import assert_rows_equal, get_physical_plan

HOURLY_ROWS = [
    (start, start + HOUR, "a", 1.5, 0)
    for start in (at("2025-03-31T10:00"), at("09:00"), at("10:00:00.000001"))
]
COUNTS_SCHEMA = "time TIMESTAMP, n BIGINT"


def make_fake_cluster_session(**settings):
    """Return a stub SparkSession configured with a non-local master."""
    settings["spark.master"] = "yarn"
    conf = SimpleNamespace(get=settings.get, getAll=settings)
    return SimpleNamespace(
        conf=conf, sparkContext=SimpleNamespace(getCheckpointDir=lambda: None)
    )


def add_counts(stored, changes):
    return stored.unionByName(changes).groupBy("time").agg(F.sum("n").alias("n"))


@pytest.fixture(params=["parquet", "jdbc"])
def any_store(request, spark, store):
    return (
        store
        if request.param == "parquet"
        else JdbcStore.from_settings(spark, or_embedded=True)
    )


def test_missing_table_reads_as_empty_with_requested_schema(any_store):
    any_store.check()
    df = any_store.read("nowhere", HOURLY.log_schema)
    assert (df.schema, df.count()) == (HOURLY.log_schema, 0)
    assert not any_store.exists("nowhere")
    assert any_store.newest_start("nowhere") is None


def test_store_read_pushes_down_start_time_filter(spark, any_store):
    any_store.append("hours", make_df(spark, HOURLY_ROWS, HOURLY.log_schema))
    recent_df = any_store.read("hours", HOURLY.log_schema, at("09:00"))
    assert_rows_equal(recent_df, HOURLY_ROWS[1:])
    assert "GreaterThanOrEqual(start_time" in get_physical_plan(recent_df)
    assert_rows_equal(any_store.read("hours", HOURLY.log_schema, at("23:00")), [])
    assert any_store.newest_start("hours") == epoch_micros(at("10:00:00.000001"))


def test_parquet_read_prunes_older_date_partitions(spark, store):
    store.append("hours", make_df(spark, HOURLY_ROWS, HOURLY.log_schema))
    # Add a corrupt file so that any scan that opens it fails.
    Path(
        store.folder, "hours.parquet", "start_date=2025-03-31", "damaged.parquet"
    ).write_text("not parquet")
    recent_df = store.read("hours", HOURLY.log_schema, at("00:00"))
    assert recent_df.count() == 2
    assert all("start_date=2025-04-02" in path for path in recent_df.inputFiles())
    assert store.newest_start("hours") == epoch_micros(at("10:00:00.000001"))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        store.read("hours", HOURLY.log_schema).count()


@pytest.mark.parametrize("connections", [1, 16])
def test_jdbc_read_partitions_are_balanced_despite_outlier_timestamp(
    spark, connections
):
    database = JdbcStore(
        spark,
        {
            "url": f"jdbc:derby:memory:{uuid.uuid4()};create=true",
            "numPartitions": connections,
        },
    )
    start_times = [
        at("2000-01-01"),
        *(at("00:00") + step * HOUR for step in range(159)),
    ]
    hourly_rows = [(start, start + HOUR, "a", 1.5, 0) for start in start_times]
    database.append("hours", make_df(spark, hourly_rows, HOURLY.log_schema))
    df = database.read("hours", HOURLY.log_schema)
    assert_rows_equal(df, hourly_rows)
    assert_rows_equal(
        df.groupBy(F.spark_partition_id()).count().select("count"),
        [(160 // connections,)] * connections,
    )


def test_unreachable_database_raises_instead_of_returning_empty_table(spark):
    database = JdbcStore(spark, {"url": "jdbc:derby:memory:never_created"})
    with pytest.raises(StoreUnavailableError):
        database.check()
    with pytest.raises(Exception, match="never_created"):
        database.read("hours", HOURLY.log_schema)


def test_cluster_session_requires_jdbc_url_and_checkpoint_dir():
    with pytest.raises(ValueError, match="jdbc.url"):
        JdbcStore.from_settings(make_fake_cluster_session(), or_embedded=True)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_cluster_session())


def test_default_output_dirs_are_unique_and_under_shared_dir(spark):
    first_dir = resolve_output_dir(spark)
    second_dir = resolve_output_dir(spark)
    assert first_dir != second_dir
    assert second_dir.startswith(get_shared_dir(spark))


def test_metadata_file_cannot_be_overwritten(spark, out_dir):
    metadata_dir = Location(spark, out_dir)
    metadata_dir.write_note("note.json", {"é": 1})
    with pytest.raises(FileExistsError):
        metadata_dir.write_note("note.json", 2)
    assert (metadata_dir.names(), metadata_dir.read_note("note.json")) == (
        ["note.json"],
        {"é": 1},
    )


def test_merge_rewrites_only_affected_partitions(spark, out_dir):
    table = SnapshotTable(spark, out_dir, "time", HOUR)
    table.replace(
        make_df(
            spark,
            [(at("07:10"), 1), (at("08:10"), 2), (at("08:20"), 3), (None, 4)],
            COUNTS_SCHEMA,
        )
    )
    pre_merge_folders = table.folders()
    pre_merge_df = table.read()
    table.merge(
        make_df(spark, [(at("08:10"), 10), (at("09:00"), 20)], COUNTS_SCHEMA),
        add_counts,
    )
    assert_rows_equal(
        table.read(),
        [
            (at("07:10"), 1),
            (at("08:10"), 12),
            (at("08:20"), 3),
            (at("09:00"), 20),
            (None, 4),
        ],
    )
    assert [folder in table.folders() for folder in pre_merge_folders] == [
        True,
        False,
        True,
    ]
    assert pre_merge_df.agg(F.sum("n")).first()[0] == 10


def test_commits_are_visible_to_other_table_instances(spark, out_dir):
    reader = SnapshotTable(spark, out_dir)
    writer = SnapshotTable(spark, out_dir)
    for values in ([0], [1], [2, 3, 4, 5]):
        for value in values:
            writer.replace(spark.range(value, value + 1))
        assert_rows_equal(reader.read(), [(value,)])
        assert_rows_equal(SnapshotTable(spark, out_dir).read(), [(value,)])


def test_merge_handles_null_timestamps(spark, out_dir):
    table = SnapshotTable(spark, out_dir, "time")
    df = make_df(spark, [(None, 1), (at("07:00"), 2)], COUNTS_SCHEMA)
    table.replace(df)
    table.merge(df, add_counts)
    assert_rows_equal(table.read(), [(None, 2), (at("07:00"), 4)])


def test_failed_write_leaves_table_unchanged(spark, out_dir):
    table = SnapshotTable(spark, out_dir, "time")
    df = make_df(spark, [(at("07:10"), 1)], COUNTS_SCHEMA)
    table.replace(df)
    with pytest.raises(Exception, match="executor lost"):
        table.merge(
            df,
            lambda stored, _: stored.withColumn(
                "n", F.raise_error("executor lost").cast("long")
            ),
        )
    assert_rows_equal(table.read(), df)
    table.merge(df, add_counts)
    assert_rows_equal(table.read(), [(at("07:10"), 2)])


def test_merge_is_idempotent_per_stream_and_batch_id(spark, out_dir):
    table = SnapshotTable(spark, out_dir)
    df = make_df(spark, [(at("07:10"), 1)], COUNTS_SCHEMA)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create(df.schema)
    for marker in (
        BatchMarker("a", 0),
        BatchMarker("a", 0),
        BatchMarker("a", 1),
        BatchMarker("b", 0),
        BatchMarker("a", 1),
    ):
        table.merge(df, add_counts, marker)
    assert_rows_equal(table.read(), [(at("07:10"), 3)])


def test_published_messages_get_distinct_ids(spark, out_dir):
    topic = FolderTopic(out_dir)
    for _ in range(2):
        topic.publish(
            make_df(spark, [(b"x",), (b"x",), (None,)], "value BINARY").repartition(2)
        )
    assert topic.read(spark).select("message_id").distinct().count() == 6


def test_kafka_options_include_topic_and_starting_offsets():
    topic = KafkaTopic("broker.example:9092", "counts", {"minPartitions": "64"})
    common_options = {
        "kafka.bootstrap.servers": "broker.example:9092",
        "minPartitions": "64",
    }
    assert topic.reader_options("latest") == {
        **common_options,
        "subscribe": "counts",
        "startingOffsets": "latest",
    }
    assert topic.writer_options() == {**common_options, "topic": "counts"}
    with pytest.raises(ValueError, match="start position"):
        topic.reader_options("yesterday")


def test_kafka_records_convert_to_messages_with_distinct_ids(spark):
    records = [
        (None, b"x", "counts", partition, 5, at("07:00")) for partition in (0, 1)
    ]
    schema = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"
    messages = kafka_records_to_messages(make_df(spark, records, schema))
    assert messages.schema == schemas.MESSAGES
    assert_rows_equal(
        messages, [(5, 0, at("07:00"), b"x"), (2**48 + 5, 1, at("07:00"), b"x")]
    )
