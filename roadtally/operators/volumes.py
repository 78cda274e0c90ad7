"""Vehicle counts estimated from irregularly sampled rates."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtally.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    to_micros,
    micros_between,
    micros_into_period,
    period_number,
    utc_date,
)
from roadtally.operators.readings import measured_traffic


def estimate_daily_volume(
    readings: DataFrame, max_hold: timedelta = 5 * MINUTE, block: timedelta = HOUR
) -> DataFrame:
    """Estimate vehicles per location and UTC day, forward-filling each rate for at most `max_hold`.

    The rate at a timestamp is the mean of its distinct values. Duplicates are dropped before the
    shuffle, and rates are integrated within time blocks. Only a block's last rate depends on the next
    block or can extend into the next day, so the shuffle by location handles just one row per block.
    """
    if max_hold > DAY or DAY % block:
        raise ValueError(
            "a rate cannot hold for more than a day, and blocks must divide a day"
        )
    block_window = Window.partitionBy("location", "block").orderBy("timestamp")
    gap = F.col("gap")
    rate = F.col("rate")
    max_hold_micros = F.lit(to_micros(max_hold))
    hold_micros = F.least(F.coalesce(gap, F.lit(0)), max_hold_micros)
    next_first_seen = F.lead("first_seen").over(
        Window.partitionBy("location").orderBy("block")
    )
    return (
        measured_traffic(readings)
        .filter(F.col("value") >= 0)
        .distinct()
        .withColumn("block", period_number("timestamp", block))
        .repartition("location", "block")
        .groupBy("location", "block", "timestamp")
        .agg(F.avg("value").alias("rate"))
        .withColumn(
            "gap", micros_between("timestamp", F.lead("timestamp").over(block_window))
        )
        .groupBy("location", "block")
        .agg(
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            F.max_by(rate, "timestamp").alias("last_rate"),
            F.sum(hold_micros).alias("held"),
            F.sum(rate * hold_micros).alias("flow"),
        )
        .withColumn(
            "tail",
            F.least(micros_between("last_seen", next_first_seen), max_hold_micros),
        )
        .select("location", F.inline(_split_at_midnight()))
        .filter(F.col("held") > 0)
        .groupBy("location", "day")
        .agg(
            (F.sum("held") / to_micros(MINUTE)).alias("covered_minutes"),
            (F.sum("flow") / to_micros(MINUTE)).alias("vehicles"),
        )
    )


def _split_at_midnight() -> Column:
    """Split a block's totals between its own day and the next. `tail` is the duration of its last rate."""
    day = utc_date("last_seen")
    tail = F.col("tail")
    rate = F.col("last_rate")
    same_day_tail = F.least(tail, to_micros(DAY) - micros_into_period("last_seen", DAY))
    day_totals = [
        (day, F.col("held") + same_day_tail, F.col("flow") + rate * same_day_tail),
        (F.date_add(day, 1), tail - same_day_tail, rate * (tail - same_day_tail)),
    ]
    return F.array(
        *[
            F.struct(date.alias("day"), duration.alias("held"), flow.alias("flow"))
            for date, duration, flow in day_totals
        ]
    )
