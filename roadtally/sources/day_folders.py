"""Log tables partitioned by UTC date, and the compacted copies of their partitions."""

from collections.abc import Iterable, Mapping

import numpy as np
from pyspark.sql import SparkSession

from roadtally.functions.clock import DAY, TimestampLike, epoch_micros, to_micros
from roadtally.sources.files import Location

# Partition column for tables partitioned by the UTC date of start_time.
DAY_PARTITION_COLUMN = "start_date"


class DayPartitions:
    """Daily partitions of the log at `path`, with an optional compacted table at `compacted_path`.

    Compaction records each partition's file count in a manifest. Logs are append-only, so an unchanged count
    means the compacted copy is up to date. Partitions that have gained files are read from the log.
    """

    def __init__(self, spark: SparkSession, path: str, compacted_path: str):
        self._log = Location(spark, path)
        self._compacted_path = compacted_path
        self._notes = Location(spark, f"{compacted_path}/covered")

    def days(self, since: TimestampLike | None = None) -> list[str]:
        """List partition dates that may hold rows from `since` on, oldest first; empty if not partitioned by day."""
        days = sorted(
            (
                name.partition("=")[2]
                for name in self._log.names(f"{DAY_PARTITION_COLUMN}=[!_]*")
            ),
            key=_to_epoch_day,
        )
        if since is None:
            return days
        return [
            day
            for day in days
            if _to_epoch_day(day) >= epoch_micros(since) // to_micros(DAY)
        ] or days[-1:]

    def folders(self, days: Iterable[str], *, or_compacted: bool = False) -> list[str]:
        """Return each day's partition path. With `or_compacted`, prefer the compacted copy if it is up to date."""
        manifest = self._covered() if or_compacted else {}
        paths = []
        for day in days:
            if day in manifest and manifest[day]["files"] == self._folder(day).count():
                paths.append(self._compacted_path + manifest[day]["folder"])
            else:
                paths.append(f"{self._log.path}/{DAY_PARTITION_COLUMN}={day}")
        return paths

    def file_counts(self, since: TimestampLike | None = None) -> dict[str, int]:
        """Count the files for each full day from `since` on. Call this before reading the partitions to compact."""
        full_days = (
            day
            for day in self.days()
            if since is None
            or _to_epoch_day(day) * to_micros(DAY) >= epoch_micros(since)
        )
        return {day: self._folder(day).count() for day in full_days}

    def note_compacted(
        self, file_counts: Mapping[str, int], compacted_dirs: Iterable[str]
    ) -> None:
        """Add the days in `file_counts` to the manifest. Each compacted directory's name must end in its date."""
        dirs_by_day = {
            directory.rpartition("=")[2]: directory.removeprefix(self._compacted_path)
            for directory in compacted_dirs
        }
        new_entries = {
            day: {"files": count, "folder": dirs_by_day[day]}
            for day, count in file_counts.items()
            if day in dirs_by_day
        }
        if new_entries:
            self._notes.write_note(
                _manifest_filename(self._notes.count()), self._covered() | new_entries
            )

    def _covered(self) -> dict[str, dict]:
        manifest_count = self._notes.count()
        return (
            self._notes.read_note(_manifest_filename(manifest_count - 1))
            if manifest_count
            else {}
        )

    def _folder(self, day: str) -> Location:
        return self._log / f"{DAY_PARTITION_COLUMN}={day}"


def _to_epoch_day(day: str) -> int:
    """Convert a date string to epoch days. Years outside 1-9999 neither sort as strings nor fit in `datetime.date`."""
    return int(np.datetime64(day, "D").astype(np.int64))


def _manifest_filename(version: int) -> str:
    return f"{version:010d}.json"
