"""Aggregate expressions for the summary tables."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_MEASURES = {
    "avg_traffic_count": F.avg,
    "max_traffic_count": F.max,
    "min_traffic_count": F.min,
    "data_points": F.count,
}


def traffic_measures(names: Iterable[str] = tuple(_MEASURES)) -> list[Column]:
    """Return the named aggregates over non-null reading values."""
    return [_MEASURES[name]("value").alias(name) for name in names]


def partial_mean_aggs() -> list[Column]:
    """Return the sum and count of the values as mergeable partial aggregates for a mean.

    The sum is a double, since fault codes near the 32-bit limit could overflow an integer.
    """
    return [
        F.sum(F.col("value").cast("double")).alias("value_sum"),
        F.count("value").alias("data_points"),
    ]


def merge_partial_mean_aggs() -> list[Column]:
    """Return aggregates that merge `partial_mean_aggs` results across groups."""
    return [
        F.sum("value_sum").alias("value_sum"),
        F.sum("data_points").alias("data_points"),
    ]


def mean_from_totals() -> Column:
    """Compute the mean from a row's sum and count, or null if there are no values."""
    return F.try_divide("value_sum", "data_points").alias("avg_traffic_count")


def mean_weight() -> Column:
    """Return a summary row's count as its weight; null unless the row has a mean and a positive count."""
    return F.when(
        F.col("avg_traffic_count").isNotNull() & (F.col("data_points") > 0),
        F.col("data_points"),
    )


def weighted_mean() -> Column:
    """Compute the mean across summary rows, weighted by data_points."""
    return F.sum(F.col("avg_traffic_count") * mean_weight()) / F.sum(mean_weight())


def latest_non_null(column: str, time_column: str = "start_time") -> Column:
    """Return an aggregate that selects the latest non-null value of `column`, ordered by `time_column`."""
    return F.max_by(
        column, F.when(F.col(column).isNotNull(), F.col(time_column))
    ).alias(column)


def kpi_measures() -> list[Column]:
    """Return the dashboard KPI aggregates. Expects one input row per location."""
    return [
        F.count("*").alias("active_locations"),
        F.avg("avg_traffic_count").alias("avg_traffic"),
        F.stddev_samp("avg_traffic_count").alias("std_traffic"),
        F.coalesce(F.sum("data_points"), F.lit(0)).alias("total_data_points"),
    ]
