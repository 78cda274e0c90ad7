"""Traffic aggregations by time window and location."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.functions.clock import MINUTE, floor_to, to_interval_string, add_duration
from roadtally.functions.measures import mean_weight, traffic_measures, weighted_mean
from roadtally.grains import WINDOW_KEY, Grain
from roadtally.operators.joins import join_matching_nulls


def summarise(
    readings: DataFrame, grain: Grain, measures: Sequence[Column] | None = None
) -> DataFrame:
    """Aggregate readings by epoch-aligned window and location, using the grain's measures by default."""
    return aggregate_windows(assign_windows(readings, grain), grain, measures)


def assign_windows(readings: DataFrame, grain: Grain) -> DataFrame:
    """Add the window `start_time` to each reading. Sliding windows produce one row per matching window."""
    window = F.window(
        "timestamp", to_interval_string(grain.width), to_interval_string(grain.step)
    )
    return readings.select("*", window["start"].alias("start_time"))


def aggregate_windows(
    windowed: DataFrame,
    grain: Grain,
    measures: Sequence[Column] | None = None,
    also_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate readings that have been assigned to windows. Shared by batch and streaming jobs.

    The window is part of the grouping key and all measures are partially aggregated before the
    shuffle, so skewed locations need no salting.
    """
    keys = ["start_time", "location", *also_by]
    summary = windowed.groupBy(*keys).agg(
        *(measures or traffic_measures(grain.measures))
    )
    end_time = add_duration("start_time", grain.width).alias("end_time")
    return summary.select(
        "start_time", end_time, "location", *summary.columns[len(keys) :]
    )


def union_grains(summaries: Mapping[Grain, DataFrame]) -> DataFrame:
    """Union summaries of several grains, adding a `grain` column and filling missing measures with null."""
    labelled = [
        df.select(F.lit(grain.name).alias("grain"), "*")
        for grain, df in summaries.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )


def roll_up(
    summary: DataFrame, grain_minutes: Sequence[int] = (15, 60, 1440)
) -> DataFrame:
    """Roll up 5-minute rows to coarser grains, weighting each mean by its data points.

    Rows are pre-aggregated at the greatest common divisor of the target grains, so fewer rows
    have to be exploded for each grain.
    """
    aggregates = [
        F.sum("weighted_sum").alias("weighted_sum"),
        F.sum("weight").alias("weight"),
        F.max("max_traffic_count").alias("max_traffic_count"),
        F.min("min_traffic_count").alias("min_traffic_count"),
        F.sum("data_points").alias("data_points"),
        F.sum("windows").alias("windows"),
    ]
    weighted = summary.withColumns(
        {
            "weighted_sum": F.col("avg_traffic_count") * mean_weight(),
            "weight": mean_weight(),
            "windows": F.lit(1),
        }
    )
    by_base_grain = weighted.groupBy(
        floor_to("start_time", gcd(*grain_minutes) * MINUTE).alias("start_time"),
        "location",
    )
    periods = [_period_struct(minutes * MINUTE) for minutes in grain_minutes]
    return (
        by_base_grain.agg(*aggregates)
        .select("*", F.inline(F.array(*periods)))
        .groupBy("grain_minutes", "period_start", "location")
        .agg(
            (F.sum("weighted_sum") / F.sum("weight")).alias("avg_traffic_count"),
            *aggregates
        )
        .drop("weighted_sum", "weight")
    )


def upsert_windows(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into `stored`, matching on window and location."""
    return join_matching_nulls(
        stored, updates.select(*WINDOW_KEY), WINDOW_KEY, "left_anti"
    ).unionByName(updates)


def backfill_missing_windows(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Insert missing windows and fill null stored means from `recomputed`.

    A non-null stored mean is never overwritten. `action` is relative to the initially seeded table,
    so it still identifies the means backfilled from the archive after subsequent repairs.
    """
    is_stored = F.col("_stored")
    mean = F.col("avg_traffic_count")
    stored_mean = F.max(F.when(is_stored, mean))
    new_mean = F.max(F.when(~is_stored, mean))
    is_backfilled = stored_mean.isNull() & new_mean.isNotNull()
    return (
        _union_merge_inputs(stored, recomputed)
        .groupBy(*WINDOW_KEY)
        .agg(
            F.max_by("end_time", is_stored).alias("end_time"),
            F.coalesce(stored_mean, new_mean).alias("avg_traffic_count"),
            _merge_action(updated=is_backfilled),
        )
        .select("start_time", "end_time", "location", "avg_traffic_count", "action")
    )


def add_to_windows(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Incrementally merge summaries of new readings into the stored 5-minute rows.

    `action` is relative to the initially seeded table, so a row inserted by an earlier micro-batch
    stays "inserted" and the result does not depend on batch boundaries.
    """
    is_stored = F.col("_stored")
    has_new_values = F.bool_or(~is_stored & (F.col("data_points") > 0))
    stored_mean = F.max(F.when(is_stored, F.col("avg_traffic_count")))
    return (
        _union_merge_inputs(stored, fresh)
        .groupBy(*WINDOW_KEY)
        .agg(
            F.max_by("end_time", is_stored).alias("end_time"),
            F.when(has_new_values, weighted_mean())
            .otherwise(stored_mean)
            .alias("avg_traffic_count"),
            F.max("max_traffic_count").alias("max_traffic_count"),
            F.min("min_traffic_count").alias("min_traffic_count"),
            F.sum("data_points").alias("data_points"),
            _merge_action(updated=F.bool_or(~is_stored)),
        )
        .select(*fresh.columns, "action")
    )


def mark_unchanged(summary: DataFrame) -> DataFrame:
    """Set `action` to "unchanged" on every row to seed a merge target."""
    return summary.withColumn("action", F.lit("unchanged"))


def _union_merge_inputs(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Union both sides of a merge. Grouping the result is null-safe on location and needs no sort."""
    labelled_updates = updates.withColumns(
        {"action": F.lit("inserted"), "_stored": F.lit(False)}
    )
    return stored.withColumn("_stored", F.lit(True)).unionByName(labelled_updates)


def _merge_action(updated: Column) -> Column:
    """Build the aggregate for a merged row's `action`. `updated` is true if this merge updated a stored row."""
    action = F.col("action")
    return (
        F.when(F.bool_and(action == "inserted"), "inserted")
        .when(F.bool_or(action == "updated") | updated, "updated")
        .otherwise("unchanged")
        .alias("action")
    )


def _period_struct(duration: timedelta) -> Column:
    start = floor_to("start_time", duration)
    return F.struct(
        F.lit(duration // MINUTE).alias("grain_minutes"), start.alias("period_start")
    )
