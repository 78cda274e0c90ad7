"""Exact order statistics of large groups.

They are computed from a histogram: one row per group and value, with the value's `count`. Counts are
aggregated map-side, so shuffle size depends on the number of distinct values, even for the busiest location.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the group's total count as `size` and its cumulative count, including the current row, as `through`."""
    window = Window.partitionBy(*keys).orderBy(value_col)
    return histogram.withColumns(
        {
            name: F.sum("count").over(
                window.rowsBetween(Window.unboundedPreceding, frame_end)
            )
            for name, frame_end in {
                "through": Window.currentRow,
                "size": Window.unboundedFollowing,
            }.items()
        }
    )


def histogram_percentile(value_col: str, percent: int) -> Column:
    """Aggregate cumulative counts to the smallest value with at least `percent` percent of the group at or below it."""
    return F.min(
        F.when(F.col("through") * 100 >= F.col("size") * percent, F.col(value_col))
    )


def with_median(
    histogram: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative counts and the group's median, computed as the mean of its two middle values."""
    group_window = Window.partitionBy(*keys)
    lower = histogram_percentile(value_col, 50).over(group_window)
    upper = F.min(F.when(F.col("through") * 2 > F.col("size"), F.col(value_col))).over(
        group_window
    )
    return with_cumulative_counts(histogram, keys, value_col).withColumn(
        output_col, (lower.cast("double") + upper) / 2
    )
