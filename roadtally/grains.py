"""Time grains for traffic aggregation and their configuration."""

from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql.types import StructType

from roadtally import schemas
from roadtally.functions.clock import HOUR, MINUTE

WINDOW_KEY = ("start_time", "location")
ALL_MEASURES = (
    "avg_traffic_count",
    "max_traffic_count",
    "min_traffic_count",
    "data_points",
)


@dataclass(frozen=True)
class Grain:
    """Configuration for one aggregation grain: its window, measures, table and streaming query.

    `lateness` is the watermark delay for late readings, and `lookback` is how much history
    the dashboard shows. Windows are tumbling unless `slide` is set.
    """

    name: str
    table: str
    query_name: str
    width: timedelta
    lateness: timedelta
    lookback: timedelta
    measures: tuple[str, ...] = ALL_MEASURES
    slide: timedelta | None = None

    @property
    def step(self) -> timedelta:
        """The interval between consecutive window starts."""
        return self.slide or self.width

    @property
    def columns(self) -> list[str]:
        """The column names of the summary table."""
        return ["start_time", "end_time", "location", *self.measures]

    @property
    def schema(self) -> StructType:
        """The schema of a table with one row per window and location."""
        return StructType([schemas.SUMMARY_LOG[name] for name in self.columns])

    @property
    def log_schema(self) -> StructType:
        """The schema of the append-only log, where batch_id identifies each version of a window."""
        return self.schema.add(schemas.SUMMARY_LOG["batch_id"])


FIVE_MINUTE = Grain(
    name="five_minute",
    table="realtime_traffic_summary",
    query_name="realtime_aggregation",
    width=5 * MINUTE,
    lateness=10 * MINUTE,
    lookback=2 * HOUR,
)

HOURLY = Grain(
    name="hourly",
    table="hourly_traffic_summary",
    query_name="hourly_aggregation",
    width=HOUR,
    lateness=HOUR,
    lookback=24 * HOUR,
    measures=("avg_traffic_count",),
)

SLIDING_QUARTER_HOUR = replace(
    FIVE_MINUTE,
    name="sliding",
    table="sliding_traffic_summary",
    query_name="sliding_aggregation",
    width=15 * MINUTE,
    slide=5 * MINUTE,
)

DASHBOARD_GRAINS = (FIVE_MINUTE, HOURLY)
