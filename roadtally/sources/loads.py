"""Atomic loads of summary rows into JDBC tables.

Spark tasks cannot share a transaction, and a task lost after committing is retried. Tasks therefore write
to a staging table, and a single transaction inserts the deduplicated rows into the target.
"""

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadtally import schemas
from roadtally.grains import WINDOW_KEY
from roadtally.operators.joins import join_matching_nulls
from roadtally.operators.timespans import get_min_timestamp
from roadtally.sources.snapshots import BatchMarker
from roadtally.sources.stores import OVERFLOW_SUFFIX, JdbcStore

APPLIED_BATCHES_TABLE = "roadtally_applied_batches"

_STAGING_COLUMNS = ("key_high", "key_low", "copy")
# Streams in one application commit concurrently, so creation of a shared table must be serialised.
_CREATE_TABLE_LOCK = threading.Lock()


@contextmanager
def all_or_nothing(
    database: JdbcStore, table: str, *also: str
) -> Iterator[Callable[[DataFrame], None]]:
    """Yield a function that stages rows, then commit them atomically if the block succeeds.

    Rows are deduplicated on start_time and location. Keys are hashed in Spark, so the database's handling
    of case and trailing spaces has no effect. The SQL statements in `also` run in the same transaction.
    The target table is created if needed, and the staging table is always dropped.
    """
    staging_table = f"roadtally_load_{uuid.uuid4().hex}"
    staging_to_target = {
        staging_table + suffix: database.name(table) + suffix
        for suffix in ("", OVERFLOW_SUFFIX)
    }
    try:
        yield lambda rows: database.append(staging_table, _with_key_hash(rows))
        inserts = [
            _prepare_insert_from_staging(database, source, target)
            for source, target in staging_to_target.items()
            if database.exists(source)
        ]
        database.transaction(*inserts, *also)
    finally:
        database.transaction(
            *(
                f"DROP TABLE {source}"
                for source in staging_to_target
                if database.exists(source)
            )
        )


@contextmanager
def loading_by_hand(
    database: JdbcStore, table: str
) -> Iterator[Callable[[DataFrame], None]]:
    """Like `all_or_nothing`, but for rows without a batch_id, skipping windows already in the table.

    This makes the load idempotent. If a stream also writes to the table, its row versions take
    precedence. Concurrent manual loads into the same table are not supported.
    """
    with all_or_nothing(database, table) as stage_rows:
        yield lambda rows: stage_rows(_filter_new_rows(database, table, rows))


def run_manual_load(database: JdbcStore, table: str, rows: DataFrame) -> None:
    """Insert `rows` in a single atomic load; see `loading_by_hand`."""
    with loading_by_hand(database, table) as stage_rows:
        stage_rows(rows)


def append_once(
    database: JdbcStore, table: str, rows: DataFrame, mark: BatchMarker
) -> None:
    """Append a micro-batch exactly once, recording it in the applied-batches table in the same transaction."""
    with _CREATE_TABLE_LOCK:
        if not database.exists(APPLIED_BATCHES_TABLE):
            columns = "stream_id VARCHAR(64) NOT NULL, batch_id BIGINT NOT NULL, PRIMARY KEY (stream_id, batch_id)"
            database.transaction(
                f"CREATE TABLE {database.name(APPLIED_BATCHES_TABLE)} ({columns})"
            )
    batches_table = database.name(APPLIED_BATCHES_TABLE)
    stream_id = uuid.UUID(mark.stream_id).hex
    lookup_sql = f"SELECT batch_id FROM {batches_table} WHERE stream_id = '{stream_id}' AND batch_id = {mark.batch_id:d}"
    if database.query(lookup_sql).isEmpty():
        with all_or_nothing(
            database,
            table,
            f"INSERT INTO {batches_table} VALUES ('{stream_id}', {mark.batch_id:d})",
        ) as stage_rows:
            stage_rows(rows)
    else:
        # Force evaluation: a streaming query commits its state only when the batch is computed.
        rows.write.format("noop").mode("append").save()


def _filter_new_rows(database: JdbcStore, table: str, rows: DataFrame) -> DataFrame:
    if not database.exists(table):
        return rows
    key_schema = StructType([schemas.SUMMARY_LOG[name] for name in WINDOW_KEY])
    existing_keys = database.read(
        table, key_schema, get_min_timestamp(rows, "start_time")
    )
    new_rows = join_matching_nulls(rows, existing_keys, WINDOW_KEY, "left_anti")
    if "batch_id" in database.schema_of(table).names:
        return new_rows.withColumn(
            "batch_id", F.lit(schemas.MANUAL_LOAD_BATCH_ID).cast("long")
        )
    return new_rows


def _with_key_hash(rows: DataFrame) -> DataFrame:
    """Add a 128-bit hash of the window key. JSON encoding distinguishes a null location from an empty string."""
    key = F.to_json(F.struct(F.unix_micros("start_time").alias("start"), "location"))
    return rows.withColumns(
        {"key_high": F.xxhash64(key), "key_low": F.xxhash64(F.md5(key))}
    )


def _prepare_insert_from_staging(database: JdbcStore, source: str, target: str) -> str:
    """Create the target table if needed and return the SQL that inserts the deduplicated staging rows."""
    schema = StructType(
        [
            column
            for column in database.schema_of(source)
            if column.name not in _STAGING_COLUMNS
        ]
    )
    database.create(target, schema)
    columns = ", ".join(f'"{name}"' for name in schema.names)
    insert_sql = (
        f"INSERT INTO {target} ({columns}) SELECT {columns} FROM {source} staged"
    )
    keys = database.query(f'SELECT "key_high", "key_low" FROM {source}')
    if keys.groupBy(*keys.columns).count().filter(F.col("count") > 1).isEmpty():
        return insert_sql
    # Duplicates match in every column and some databases cannot compare long text, so add an identity tiebreaker.
    database.transaction(
        f'ALTER TABLE {source} ADD COLUMN "copy" BIGINT GENERATED ALWAYS AS IDENTITY',
        f'CREATE INDEX {source}_key ON {source} ("key_high", "key_low", "copy")',
    )
    key_condition = (
        'other."key_high" = staged."key_high" AND other."key_low" = staged."key_low"'
    )
    return f'{insert_sql} WHERE NOT EXISTS (SELECT 1 FROM {source} other WHERE {key_condition} AND other."copy" < staged."copy")'
