"""Parquet and JDBC stores for append-only tables of time-windowed rows.

Every table has a `start_time` column. Both stores read a recent time range without a full scan
and return an empty result for a missing table; any other failure is raised.
"""

import os
import uuid
from collections.abc import Mapping
from datetime import UTC, datetime
from functools import reduce
from itertools import pairwise
from operator import and_

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from roadtally import schemas
from roadtally.functions.clock import (
    TimestampLike,
    epoch_micros,
    timestamp_literal,
    utc_date,
)
from roadtally.operators.timespans import (
    filter_at_or_after,
    filter_before,
    get_max_timestamp,
)
from roadtally.session import MissingSettingError, is_local, session_defaults
from roadtally.sources.day_folders import DAY_PARTITION_COLUMN
from roadtally.sources.files import Location, write_parquet
from roadtally.sources.tables import get_day_partitions, read_windows, table_path
from roadtally.sources.workspace import cached

JDBC_SETTINGS_PREFIX = "spark.roadtally.jdbc."
PASSWORD_ENV_VAR = "ROADTALLY_JDBC_PASSWORD"
OVERFLOW_SUFFIX = "_overflow"

# SQLSTATE codes for "no such table": PostgreSQL; H2; Derby (table, schema).
_MISSING_TABLE_STATES = {"42P01", "42S02", "42X05", "42Y07"}
_JDBC_DEFAULTS = {"batchsize": "10000", "numPartitions": "16", "fetchsize": "10000"}
# Timestamp range supported by all common databases, in any time zone.
_FIRST_STORABLE = datetime(1753, 1, 2, tzinfo=UTC)
_LAST_STORABLE = datetime(9999, 12, 30, tzinfo=UTC)
_START_TIME_SCHEMA = StructType([schemas.SUMMARY_LOG["start_time"]])


class StoreUnavailableError(RuntimeError):
    """Raised when the store cannot be reached."""


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return (
        spark.range(0)
        .select(
            *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


class ParquetStore:
    """Parquet tables under one data directory. Writes are partitioned by day."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def check(self) -> None:
        """Raise StoreUnavailableError unless the directory exists or can be created."""
        try:
            Location(self.spark, self.folder).make_folder()
        except (OSError, Py4JJavaError, PySparkException) as error:
            raise StoreUnavailableError(
                f"cannot use the folder {self.folder}"
            ) from error

    def exists(self, table: str) -> bool:
        """Return whether the table exists."""
        return Location(self.spark, table_path(self.folder, table)).exists()

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows, creating the table if needed. Writes one file per day partition, or several for a large one."""
        # Rebalancing requires adaptive query execution, which stateful streams disable for their micro-batches.
        with session_defaults(
            df.sparkSession, {}, {"spark.sql.adaptive.enabled": "true"}
        ):
            rebalanced_df = df.withColumn(
                DAY_PARTITION_COLUMN, utc_date("start_time")
            ).hint("rebalance", DAY_PARTITION_COLUMN)
            write_parquet(
                rebalanced_df,
                table_path(self.folder, table),
                DAY_PARTITION_COLUMN,
                append=True,
            )

    def allow_versions(self, table: str) -> None:
        """Do nothing: Parquet tables accept a batch_id column without a schema migration."""

    def read(
        self, table: str, schema: StructType, since: TimestampLike | None = None
    ) -> DataFrame:
        """Read rows with a start_time at or after `since`, or all rows if it is None."""
        if not self.exists(table):
            return create_empty_df(self.spark, schema)
        return read_windows(self.spark, self.folder, table, schema, since)

    def read_condensed(
        self, table: str, schema: StructType, since: TimestampLike | None = None
    ) -> DataFrame:
        """Like `read`, but compacted days return only the latest versions. `stored_rows` counts each row's source rows."""
        schema_with_count = StructType(
            [*schema, StructField("stored_rows", LongType())]
        )
        if not self.exists(table):
            return create_empty_df(self.spark, schema_with_count)
        return read_windows(
            self.spark, self.folder, table, schema_with_count, since, or_compacted=True
        ).fillna({"stored_rows": 1})

    def newest_start(self, table: str) -> int | None:
        """Return the maximum start_time in epoch microseconds, scanning only the last non-empty day if partitioned."""
        partitions = get_day_partitions(self.spark, self.folder, table)
        for day in reversed(partitions.days()):
            start_times_df = self.spark.read.schema(_START_TIME_SCHEMA).parquet(
                *partitions.folders([day], or_compacted=True)
            )
            if (
                max_start_time := get_max_timestamp(start_times_df, "start_time")
            ) is not None:
                return max_start_time
        return get_max_timestamp(self.read(table, _START_TIME_SCHEMA), "start_time")


class JdbcStore:
    """Tables in a relational database. `options` are passed to Spark's JDBC data source.

    A sensor can report a timestamp outside the database's supported range. Such rows are written to a
    `<table>_overflow` table, which stores timestamps as epoch microseconds, and are included in reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        options: Mapping[str, str],
        table_names: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self._options = {**_JDBC_DEFAULTS, **options}
        self._connections = int(self._options["numPartitions"])
        self._table_names = dict(table_names or {})

    @classmethod
    def from_settings(
        cls, spark: SparkSession, *, or_embedded: bool = False
    ) -> "JdbcStore":
        """Create a store from the Spark session configuration.

        `spark.roadtally.jdbc.<option>` sets a JDBC option such as `url` or `user`, and
        `spark.roadtally.jdbc.table.<name>` overrides a table name. The password may also come from the
        environment. With `or_embedded`, a local session with no configured URL falls back to a new
        in-memory database, visible only to its own process.
        """
        settings = {
            key.removeprefix(JDBC_SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(JDBC_SETTINGS_PREFIX)
        }
        table_names = {
            key.removeprefix("table."): settings.pop(key)
            for key in list(settings)
            if key.startswith("table.")
        }
        if "url" not in settings:
            if not (or_embedded and is_local(spark)):
                raise MissingSettingError(
                    f"set {JDBC_SETTINGS_PREFIX}url to a database that all executors can reach"
                )
            settings = {
                "url": f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
                "numPartitions": "4",
                **settings,
            }
        elif PASSWORD_ENV_VAR in os.environ:
            settings.setdefault("password", os.environ[PASSWORD_ENV_VAR])
        return cls(spark, settings, table_names)

    def check(self) -> None:
        """Raise StoreUnavailableError if the database is unreachable."""
        try:
            self.exists("roadtally_connection_check")
        except (Py4JJavaError, PySparkException) as error:
            raise StoreUnavailableError("the database does not answer") from error

    def exists(self, table: str) -> bool:
        """Return whether the table exists."""
        try:
            self._table(table)
        except (Py4JJavaError, PySparkException) as error:
            if self._sql_states(error) & _MISSING_TABLE_STATES:
                return False
            raise
        return True

    def append(self, table: str, df: DataFrame) -> None:
        """Bulk insert rows, creating the table if needed.

        Each task commits independently, so a retried task inserts duplicates. Versioned logs tolerate
        this; for other tables, see `loads.all_or_nothing`.
        """
        timestamp_columns = [name for name, dtype in df.dtypes if dtype == "timestamp"]
        range_checks = [
            F.col(name).between(
                timestamp_literal(_FIRST_STORABLE), timestamp_literal(_LAST_STORABLE)
            )
            for name in timestamp_columns
        ]
        is_storable = ~reduce(and_, range_checks, F.lit(True)).eqNullSafe(False)
        # Repartition explicitly: Spark would otherwise coalesce, limiting upstream parallelism to the connection count.
        with cached(df.repartition(self._connections)) as repartitioned_df:
            self._write(self.name(table), repartitioned_df.filter(is_storable))
            if repartitioned_df.filter(~is_storable).count():
                overflow_df = repartitioned_df.filter(~is_storable).withColumns(
                    {name: F.unix_micros(name) for name in timestamp_columns}
                )
                self._write(self.name(table) + OVERFLOW_SUFFIX, overflow_df)

    def create(self, table: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists(table):
            self._write(self.name(table), create_empty_df(self.spark, schema))

    def allow_versions(self, table: str) -> None:
        """Add a batch_id column to an existing table if missing. Existing rows get the manual-load batch ID."""
        column_ddl = (
            f'"batch_id" BIGINT DEFAULT {schemas.MANUAL_LOAD_BATCH_ID} NOT NULL'
        )
        for name in (self.name(table), self.name(table) + OVERFLOW_SUFFIX):
            if self.exists(name) and "batch_id" not in self.schema_of(name).names:
                self.transaction(f"ALTER TABLE {name} ADD COLUMN {column_ddl}")

    def transaction(self, *statements: str) -> None:
        """Execute SQL statements atomically in a single transaction."""
        jvm = self.spark._jvm
        settings = jvm.PythonUtils.toScalaMap(
            {key: str(value) for key, value in self._options.items()} | {"dbtable": "-"}
        )
        options = getattr(
            jvm, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
        )(settings)
        dialect = getattr(jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            options.url()
        )
        connection = dialect.createConnectionFactory(options).apply(-1)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def name(self, table: str) -> str:
        """Return the table's physical name in the database."""
        return self._table_names.get(table, table)

    def schema_of(self, table: str) -> StructType:
        """Return the schema of an existing table."""
        return self._table(table).schema

    def query(self, sql: str) -> DataFrame:
        """Push a SQL query down to the database and return its result."""
        return self._reader().option("query", sql).load()

    def read(
        self, table: str, schema: StructType, since: TimestampLike | None = None
    ) -> DataFrame:
        """Read rows with a start_time at or after `since`, fetching start_time ranges in parallel.

        If the table has no batch_id, a window's versions are ordered by data_points when that column exists.
        """
        if not self.exists(table):
            return create_empty_df(self.spark, schema)
        lower_bound = None if since is None else _clamp_lower_bound(since)
        df = filter_at_or_after(self._table(table), "start_time", lower_bound)
        partition_ranges = pairwise([None, *self._even_cuts(table, lower_bound), None])
        partition_dfs = [
            filter_before(
                filter_at_or_after(df, "start_time", lower), "start_time", upper
            )
            for lower, upper in partition_ranges
        ]
        df = reduce(
            DataFrame.unionByName, [*partition_dfs, *self._overflow(table, since)]
        )
        if "batch_id" not in df.columns:
            fallback_batch_id = (
                F.col("data_points")
                if "data_points" in df.columns
                else F.lit(schemas.MANUAL_LOAD_BATCH_ID)
            )
            df = df.withColumn("batch_id", fallback_batch_id)
        return df.select(*[F.col(field.name).cast(field.dataType) for field in schema])

    def read_condensed(
        self, table: str, schema: StructType, since: TimestampLike | None = None
    ) -> DataFrame:
        """Like `read`, with `stored_rows` set to 1 because database tables are never compacted."""
        return self.read(table, schema, since).withColumn(
            "stored_rows", F.lit(1).cast("long")
        )

    def newest_start(self, table: str) -> int | None:
        """Return the maximum start_time in epoch microseconds, pushing the aggregation down to the database."""
        if not self.exists(table):
            return None
        max_start_df = self.query(
            f'SELECT MAX("start_time") AS "start_time" FROM {self.name(table)}'
        )
        overflow_dfs = [df.select("start_time") for df in self._overflow(table, None)]
        return get_max_timestamp(
            reduce(DataFrame.union, overflow_dfs, max_start_df), "start_time"
        )

    def _overflow(self, table: str, since: TimestampLike | None) -> list[DataFrame]:
        """Read rows with out-of-range timestamps from the overflow table, if it exists."""
        overflow_table = self.name(table) + OVERFLOW_SUFFIX
        if not self.exists(overflow_table):
            return []
        timestamp_exprs = {
            column: F.timestamp_micros(column)
            for column, dtype in self._table(table).dtypes
            if dtype == "timestamp"
        }
        return [
            filter_at_or_after(
                self._table(overflow_table).withColumns(timestamp_exprs),
                "start_time",
                since,
            )
        ]

    def _write(self, name: str, df: DataFrame) -> None:
        df.write.format("jdbc").options(**self._options).option("dbtable", name).mode(
            "append"
        ).save()

    def _even_cuts(self, table: str, since: TimestampLike | None) -> list[int]:
        """Return start_time partition boundaries that balance row counts across connections.

        Spark's built-in JDBC partitioning uses equal-width ranges, which are prone to skew: one sensor
        whose clock is years behind would push all other rows into the last partition.
        """
        counts_df = self.query(
            f'SELECT "start_time", COUNT(*) AS n FROM {self.name(table)} GROUP BY "start_time"'
        )
        quantiles = [index / self._connections for index in range(self._connections)]
        boundaries_expr = F.percentile(
            F.unix_micros("start_time"), quantiles, F.col("n").cast("long")
        ).cast("array<long>")
        (boundaries,) = (
            filter_at_or_after(counts_df, "start_time", since)
            .agg(F.array_distinct(boundaries_expr))
            .first()
        )
        return (boundaries or [])[1:]

    def _table(self, table: str) -> DataFrame:
        return self._reader().option("dbtable", self.name(table)).load()

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(**self._options)

    def _sql_states(self, error: Exception) -> set[str]:
        """Collect the SQLSTATE codes from a JVM exception's cause chain."""
        states = set()
        cause = getattr(error, "java_exception", None) or getattr(
            error, "_origin", None
        )
        while cause is not None:
            if is_instance_of(
                self.spark.sparkContext._gateway, cause, "java.sql.SQLException"
            ):
                states.add(cause.getSQLState())
            cause = cause.getCause()
        return states


Store = ParquetStore | JdbcStore


def _clamp_lower_bound(bound: TimestampLike) -> int:
    """Clamp a lower bound to the database's supported range without changing which rows it selects."""
    return min(
        max(epoch_micros(bound), epoch_micros(_FIRST_STORABLE)),
        epoch_micros(_LAST_STORABLE) + 1,
    )
