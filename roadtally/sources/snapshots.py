"""Copy-on-write Parquet tables with atomic replace and merge operations that never delete files."""

import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadtally.functions.clock import DAY, period_number, utc_date
from roadtally.sources.files import Location, write_parquet
from roadtally.sources.stores import create_empty_df
from roadtally.sources.workspace import cached

_PERIOD_COLUMN = "period"
# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SINGLE_PARTITION = "all"


class BatchMarker(NamedTuple):
    """Identifies a stream's micro-batch so that a table can detect replays."""

    stream_id: str
    batch_id: int


@dataclass
class _Commit:
    """Metadata for one table version, mapping each partition to its data directory."""

    number: int = -1
    schema: dict | None = None
    folders: dict[str, str] = field(default_factory=dict)
    last_batches: dict[str, int] = field(default_factory=dict)

    def includes(self, marker: BatchMarker | None) -> bool:
        return (
            marker is not None
            and self.last_batches.get(marker.stream_id, -1) >= marker.batch_id
        )


class SnapshotTable:
    """A single-writer table, optionally partitioned by periods of `time_column`.

    Overwriting Parquet in place exposes partial writes, loses rows if the writer crashes, and
    cannot use the existing rows as input. Instead, each write goes to a new directory under `data/`,
    and a commit file under `commits/` then points the written partitions to it. Other partitions
    keep their files, so the cost of a merge depends only on the affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        time_column: str | None = None,
        period: timedelta = DAY,
    ):
        self._spark = spark
        self._root = Location(spark, path)
        self._commits = self._root / "commits"
        self._time_column = time_column
        self.period = period
        self._known = _Commit()

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._last_commit().schema is not None

    def has_applied(self, marker: BatchMarker) -> bool:
        """Return whether this micro-batch has already been committed."""
        return self._last_commit().includes(marker)

    def folders(self) -> list[str]:
        """Return the Parquet directories in the current snapshot. All other data directories are obsolete."""
        return [
            f"{self._root.path}/{relative_dir}"
            for _, relative_dir in sorted(self._last_commit().folders.items())
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot; later writes do not affect the returned DataFrame."""
        commit = self._last_commit()
        return self._read(commit, commit.folders)

    def create(self, schema: StructType) -> None:
        """Create an empty table, failing if it already exists."""
        self._save(_Commit(0, schema.jsonValue()))

    def replace(
        self,
        df: DataFrame,
        marker: BatchMarker | None = None,
        *,
        in_time_order: bool = False,
    ) -> None:
        """Replace the table's contents with `df`, creating the table if needed.

        Set `in_time_order` to skip the shuffle when rows are already clustered by period.
        """
        commit = self._last_commit()
        self._commit(commit, df.schema, self._write(commit, df, in_time_order), marker)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        marker: BatchMarker | None = None,
    ) -> None:
        """Rewrite the partitions affected by `updates_df` as `merge_fn(existing rows, updates_df)`.

        `merge_fn` must not move rows between partitions. With a `marker`, a micro-batch is applied only once.
        """
        commit = self._last_commit()
        if commit.includes(marker):
            return
        if not commit.folders:
            self.replace(merge_fn(self._read(commit, []), updates_df), marker)
            return
        with cached(updates_df):
            periods_df = (
                updates_df.select(self._period_of_row())
                .distinct()
                .select(F.col(_PERIOD_COLUMN).cast("string"))
            )
            affected_periods = {
                period or _NULL_PARTITION for (period,) in periods_df.collect()
            }
            unchanged_dirs = {
                period: relative_dir
                for period, relative_dir in commit.folders.items()
                if period not in affected_periods
            }
            merged_df = merge_fn(self._read(commit, affected_periods), updates_df)
            self._commit(
                commit,
                merged_df.schema,
                unchanged_dirs | self._write(commit, merged_df),
                marker,
            )

    def _period_of_row(self) -> Column:
        if self._time_column is None:
            return F.lit(_SINGLE_PARTITION).alias(_PERIOD_COLUMN)
        if self.period == DAY:
            return utc_date(self._time_column).alias(_PERIOD_COLUMN)
        return period_number(self._time_column, self.period).alias(_PERIOD_COLUMN)

    def _last_commit(self) -> _Commit:
        """Find the latest commit in O(log n) probes by exponential search, which relies on contiguous versions."""
        version, stride = self._known.number, 1
        while stride:
            if (self._commits / _commit_filename(version + stride)).exists():
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version != self._known.number:
            self._known = _Commit(**self._commits.read_note(_commit_filename(version)))
        return self._known

    def _read(self, commit: _Commit, periods: Iterable[str]) -> DataFrame:
        if commit.schema is None:
            raise FileNotFoundError(f"no table has been written at {self._root.path}")
        schema = StructType.fromJson(commit.schema)
        paths = [
            f"{self._root.path}/{commit.folders[period]}"
            for period in periods
            if period in commit.folders
        ]
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self._spark, schema)
        )

    def _write(
        self, previous: _Commit, df: DataFrame, in_time_order: bool = False
    ) -> dict[str, str]:
        """Write `df` to a new data directory and return the relative path of each partition."""
        relative_dir = f"data/{previous.number + 1:010d}-{uuid.uuid4().hex[:8]}"
        target = self._root / relative_dir
        if self._time_column is None:
            write_parquet(df, target.path)
            return {_SINGLE_PARTITION: relative_dir}
        output_df = df.select("*", self._period_of_row())
        # Rebalance to avoid small files and to split skewed partitions across tasks.
        write_parquet(
            output_df if in_time_order else output_df.hint("rebalance", _PERIOD_COLUMN),
            target.path,
            _PERIOD_COLUMN,
        )
        return {
            name.removeprefix(f"{_PERIOD_COLUMN}="): f"{relative_dir}/{name}"
            for name in target.names()
        }

    def _commit(
        self,
        previous: _Commit,
        schema: StructType,
        partition_dirs: dict[str, str],
        marker: BatchMarker | None,
    ) -> None:
        last_batches = previous.last_batches | (
            {marker.stream_id: marker.batch_id} if marker else {}
        )
        self._save(
            _Commit(
                previous.number + 1, schema.jsonValue(), partition_dirs, last_batches
            )
        )

    def _save(self, commit: _Commit) -> None:
        self._commits.write_note(_commit_filename(commit.number), asdict(commit))
        self._known = commit


def save(
    df: DataFrame,
    path: str,
    time_column: str | None = None,
    *,
    in_time_order: bool = False,
) -> DataFrame:
    """Replace the table at `path` with `df` and return the committed snapshot."""
    table = SnapshotTable(df.sparkSession, path, time_column)
    table.replace(df, in_time_order=in_time_order)
    return table.read()


def _commit_filename(version: int) -> str:
    return f"{version:010d}.json"
