"""Order-dependent operations, partitioned so that no task holds an entire table or location."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roadtally.functions.clock import (
    DAY,
    to_micros,
    micros_between,
    period_number,
    add_duration,
)
from roadtally.sources.workspace import materialize_checkpoint

# monotonically_increasing_id stores the row index in this many low bits and the partition ID above them.
_INDEX_BITS = 33
# Ratio of a time block's length to the overlap margins replicated from adjacent blocks.
_BLOCK_TO_MARGIN_RATIO = 12


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Sort the rows and number them from 1.

    An unpartitioned row_number would run in one task. Instead, each range partition numbers its
    own rows, and only the per-partition counts are collected to compute the global offsets.
    """
    indexed = materialize_checkpoint(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _INDEX_BITS).cast("int")
    partition_sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    partition_offset = F.split(F.lit(",".join(map(str, offsets))), ",").cast(
        "array<long>"
    )[partition_id]
    return indexed.withColumn(
        output_col, partition_offset + F.col(output_col).bitwiseAND(2**_INDEX_BITS - 1)
    )


def with_time_window_columns(
    df: DataFrame,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    *,
    behind: timedelta = timedelta(0),
    ahead: timedelta = timedelta(0),
    time_col: str = "start_time",
    keys: Sequence[Column | str] = ("location",),
) -> DataFrame:
    """Add per-key window columns with a lookback of at most `behind` and a lookahead of at most `ahead`.

    `build_columns` receives a window ordered by epoch microseconds. Rows are split into time blocks, each with
    a margin replicated from adjacent blocks, so partition size does not grow with the length of the history.
    """
    block_length = max(DAY, _BLOCK_TO_MARGIN_RATIO * (behind + ahead))
    blocks = F.sequence(
        period_number(add_duration(time_col, -ahead), block_length),
        period_number(add_duration(time_col, behind), block_length),
    )
    timeline = Window.partitionBy(*keys, "_block").orderBy("_micros")
    return (
        df.select(
            "*",
            F.unix_micros(time_col).alias("_micros"),
            F.explode(blocks).alias("_block"),
        )
        .withColumns(dict(build_columns(timeline)))
        .filter(F.col("_block") == period_number(time_col, block_length))
        .drop("_micros", "_block")
    )


def between(
    timeline: WindowSpec, start: timedelta, end: timedelta = timedelta(0)
) -> WindowSpec:
    """Return the range frame from `start` to `end` relative to the current row, both inclusive."""
    return timeline.rangeBetween(to_micros(start), to_micros(end))


def value_at_offset(
    column: Column | str, timeline: WindowSpec, offset: timedelta
) -> Column:
    """Return the value in the row exactly `offset` after the current one, or null if there is no such row."""
    return F.max(column).over(between(timeline, offset, offset))


def merge_intervals(
    intervals: DataFrame,
    max_gap: timedelta,
    measures: Sequence[Column],
    *,
    within: timedelta | None = None,
) -> DataFrame:
    """Merge each location's intervals (`first_seen` to `last_seen`) that overlap or are at most `max_gap` apart.

    `measures` are aggregated over each merged group. If `within` is set, only intervals that start in
    the same epoch-aligned period are merged.
    """
    scope = F.lit(0) if within is None else period_number("first_seen", within)
    window = Window.partitionBy("location", "_scope").orderBy("first_seen", "last_seen")
    previous_max_end = F.max("last_seen").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("_scope", scope)
        .withColumn(
            "_breaks",
            micros_between(previous_max_end, "first_seen") > to_micros(max_gap),
        )
        .withColumn("_chain", F.count_if("_breaks").over(window))
        .groupBy("location", "_scope", "_chain")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            *measures,
        )
        .drop("_scope", "_chain")
    )
