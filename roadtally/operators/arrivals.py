"""Message ingestion diagnostics: faults, arrival delays and late-data loss."""

from collections.abc import Sequence
from datetime import timedelta
from math import gcd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtally.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    floor_to,
    to_interval_string,
    to_micros,
    micros_between,
    add_duration,
)
from roadtally.grains import FIVE_MINUTE
from roadtally.operators.codec import decode
from roadtally.operators.readings import (
    TRAFFIC_SENSOR_TYPE,
    is_usable,
    filter_usable_readings,
)
from roadtally.sources.workspace import stage_to_parquet

DROPPING_FAULTS = ("empty", "unreadable", "other_type", "no_timestamp")

# The relative rank error of percentile_approx is at most 1 / accuracy.
_DELAY_ACCURACY = 10_000


def diagnose_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and add `body_bytes` and `fault`: the first failed check, or null for a valid message."""
    all_fields_null = (
        F.isnull("timestamp")
        & F.isnull("location")
        & F.isnull("sensor_type")
        & F.isnull("value")
    )
    fault = (
        F.when(F.col("body_bytes") == 0, "empty")
        .when(all_fields_null, "unreadable")
        .when(~F.col("sensor_type").eqNullSafe(TRAFFIC_SENSOR_TYPE), "other_type")
        .when(F.isnull("timestamp"), "no_timestamp")
        .when(F.isnull("location"), "no_location")
        .when(F.isnull("value"), "no_value")
    )
    with_body_bytes = messages.withColumn(
        "body_bytes", F.coalesce(F.length("value"), F.lit(0)).cast("long")
    )
    return decode(with_body_bytes).withColumn("fault", fault)


def get_faulty_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that the summaries drop or only partially use."""
    is_dropped = F.col("fault").isin(*DROPPING_FAULTS).alias("dropped")
    faulty_messages = diagnose_messages(messages).filter(F.col("fault").isNotNull())
    return faulty_messages.select(
        "message_id", "arrived_at", "fault", is_dropped, "body_bytes"
    )


def partition_health(
    messages: DataFrame,
    window: timedelta = FIVE_MINUTE.width,
    allowed_lateness: timedelta = FIVE_MINUTE.lateness,
) -> DataFrame:
    """Count messages, bytes, and usable, late and future-dated readings per topic partition and arrival window."""
    delay = micros_between("timestamp", "arrived_at")
    counts = (
        diagnose_messages(messages)
        .groupBy("topic_partition", F.window("arrived_at", to_interval_string(window)))
        .agg(
            F.count("*").alias("messages"),
            F.sum("body_bytes").alias("body_bytes"),
            F.count_if(is_usable()).alias("readings"),
            F.count_if(is_usable() & (delay > to_micros(allowed_lateness))).alias(
                "delayed"
            ),
            F.count_if(is_usable() & (delay < 0)).alias("ahead"),
        )
    )
    return counts.withColumn("window", F.col("window.start")).withColumnRenamed(
        "window", "start_time"
    )


def delay_percentiles(messages: DataFrame) -> DataFrame:
    """Estimate event-to-arrival delay percentiles of traffic readings per arrival hour, using mergeable sketches."""
    delay = micros_between("timestamp", "arrived_at")
    percentiles = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
    return (
        filter_usable_readings(decode(messages))
        .groupBy(floor_to("arrived_at", HOUR).alias("arrival_hour"))
        .agg(
            F.count("*").alias("readings"),
            F.max(delay).alias("max_delay_us"),
            F.percentile_approx(
                delay, list(percentiles.values()), _DELAY_ACCURACY
            ).alias("levels"),
        )
        .withColumns(
            {name: F.col("levels")[index] for index, name in enumerate(percentiles)}
        )
        .drop("levels")
    )


def estimate_late_data_loss(
    messages: DataFrame,
    window_minutes: Sequence[int] = (5, 60),
    lateness_minutes: Sequence[int] = (1, 10, 30, 60, 360),
) -> DataFrame:
    """Estimate late-data loss for each window size and allowed lateness, assuming one micro-batch per minute.

    A reading is dropped if its window ends at or before the watermark: the maximum event time over all earlier
    arrival minutes (`frontier`) minus the lateness. Messages are decoded once and pre-aggregated into counts.
    """
    counts = stage_to_parquet(
        filter_usable_readings(decode(messages))
        .groupBy(
            floor_to("arrived_at", MINUTE).alias("minute"),
            floor_to("timestamp", gcd(*window_minutes) * MINUTE).alias("pane"),
            "location",
        )
        .agg(F.count("*").alias("readings"), F.max("timestamp").alias("newest"))
    )
    policy_cols = ["window_minutes", "lateness_minutes"]
    policies = {
        (width, lateness): F.struct(
            F.lit(width).alias(policy_cols[0]), F.lit(lateness).alias(policy_cols[1])
        )
        for width in window_minutes
        for lateness in lateness_minutes
    }
    violated_policies = [
        F.when(
            add_duration(floor_to("pane", width * MINUTE), (width + lateness) * MINUTE)
            <= F.col("frontier"),
            policy,
        )
        for (width, lateness), policy in policies.items()
    ]
    window_index = F.floor(F.unix_seconds("pane") / (F.col("window_minutes") * 60))
    losses = (
        counts.join(_prior_max_event_times(counts), "minute")
        .select("*", F.inline(F.array_compact(F.array(*violated_policies))))
        .groupBy(*policy_cols, window_index, "location")
        .agg(F.sum("readings").alias("lost_readings"))
        .select(*policy_cols, "lost_readings")
    )
    totals = counts.agg(F.sum("readings").alias("readings")).select(
        F.inline(F.array(*policies.values())), "readings"
    )
    return (
        totals.unionByName(losses, allowMissingColumns=True)
        .groupBy(*policy_cols)
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("lost_readings").alias("lost_readings"),
            F.count("lost_readings").alias("damaged_windows"),
        )
        .fillna(0)
    )


def _prior_max_event_times(counts: DataFrame) -> DataFrame:
    """For each arrival minute, return the maximum event time over all earlier minutes.

    The running maximum is partitioned by day, so the unpartitioned window sorts only one row per day.
    """
    preceding_rows = (Window.unboundedPreceding, -1)
    minutes = (
        counts.groupBy("minute")
        .agg(F.max("newest").alias("newest"))
        .withColumn("day", floor_to("minute", DAY))
    )
    days = (
        minutes.groupBy("day")
        .agg(F.max("newest").alias("newest"))
        .select(
            "day",
            F.max("newest")
            .over(Window.orderBy("day").rowsBetween(*preceding_rows))
            .alias("before_day"),
        )
    )
    intraday_max = F.max("newest").over(
        Window.partitionBy("day").orderBy("minute").rowsBetween(*preceding_rows)
    )
    return minutes.join(days, "day").select(
        "minute", F.greatest("before_day", intraday_max).alias("frontier")
    )
