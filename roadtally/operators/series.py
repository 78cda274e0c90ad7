"""Time series analysis of per-location window means. All inputs hold the latest version of each summary row."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtally.functions.clock import (
    DAY,
    HOUR,
    HOURS_OF_DAY,
    MICROSECOND,
    MINUTE,
    WEEK,
    to_micros,
    micros_between,
    micros_into_period,
    is_period_boundary,
    add_duration,
    utc_date,
    utc_hour,
)
from roadtally.functions.day_parts import RUSH_TRAFFIC_THRESHOLD
from roadtally.grains import FIVE_MINUTE, WINDOW_KEY
from roadtally.operators.ordering import (
    between,
    merge_intervals,
    with_time_window_columns,
    value_at_offset,
)
from roadtally.sources.workspace import stage_to_parquet

MEAN_COLUMN = "avg_traffic_count"
HOUR_COLUMNS = [f"h{hour:02d}" for hour in HOURS_OF_DAY]


def filter_non_null_means(summary: DataFrame) -> DataFrame:
    """Return the windows with a non-null location and mean."""
    return summary.filter(
        F.col("location").isNotNull() & F.col(MEAN_COLUMN).isNotNull()
    ).select("location", "start_time", MEAN_COLUMN)


def pivot_means_by_hour(hourly: DataFrame) -> DataFrame:
    """Return each location's row count (`hours`) and its mean per UTC hour of day, null if there is no data.

    Conditional aggregation needs one shuffle, whereas a pivot needs two.
    """
    hour_aggs = [
        F.avg(F.when(F.col("hour") == hour, F.col(MEAN_COLUMN))).alias(name)
        for hour, name in enumerate(HOUR_COLUMNS)
    ]
    with_hour = filter_non_null_means(hourly).withColumn("hour", utc_hour("start_time"))
    return with_hour.groupBy("location").agg(F.count("*").alias("hours"), *hour_aggs)


def interpolate_gaps(
    five_minute: DataFrame, max_gap: timedelta = 30 * MINUTE
) -> DataFrame:
    """Return the 5-minute-aligned windows, linearly interpolating between those at most `max_gap` apart."""
    step_micros = to_micros(FIVE_MINUTE.width)
    with_next = with_time_window_columns(
        filter_non_null_means(five_minute).filter(
            is_period_boundary("start_time", FIVE_MINUTE.width)
        ),
        lambda window_spec: {
            "gap": micros_between("start_time", F.lead("start_time").over(window_spec)),
            "next_mean": F.lead(MEAN_COLUMN).over(window_spec),
        },
        ahead=max_gap,
    )
    gap = F.col("gap")
    offset = F.col("offset")
    mean = F.col(MEAN_COLUMN)
    offsets = F.sequence(
        F.lit(0),
        F.when(gap <= to_micros(max_gap), gap - step_micros).otherwise(0),
        F.lit(step_micros),
    )
    return with_next.select("*", F.explode(offsets).alias("offset")).select(
        "location",
        F.timestamp_micros(F.unix_micros("start_time") + offset).alias("start_time"),
        F.when(offset > 0, mean + (F.col("next_mean") - mean) * offset / gap)
        .otherwise(mean)
        .alias(MEAN_COLUMN),
        (offset > 0).alias("filled"),
    )


def detect_congestion_episodes(
    five_minute: DataFrame,
    threshold: float = RUSH_TRAFFIC_THRESHOLD,
    min_windows: int = 3,
) -> DataFrame:
    """Find runs of consecutive 5-minute windows with a mean of at least `threshold`.

    Windows are first merged within each day, so only the resulting intervals are merged across midnight.
    """
    step = FIVE_MINUTE.width
    congested = filter_non_null_means(five_minute).filter(
        is_period_boundary("start_time", step) & (F.col(MEAN_COLUMN) >= threshold)
    )
    intervals = congested.select(
        "location",
        F.col("start_time").alias("first_seen"),
        F.col("start_time").alias("last_seen"),
        F.lit(1).alias("windows"),
        F.col(MEAN_COLUMN).alias("peak_avg"),
        F.col(MEAN_COLUMN).alias("total"),
    )
    measures = [
        F.sum("windows").alias("windows"),
        F.max("peak_avg").alias("peak_avg"),
        F.sum("total").alias("total"),
    ]
    return (
        merge_intervals(
            merge_intervals(intervals, step, measures, within=DAY), step, measures
        )
        .filter(F.col("windows") >= min_windows)
        .select(
            "location",
            F.col("first_seen").alias("episode_start"),
            add_duration("last_seen", step).alias("episode_end"),
            "windows",
            "peak_avg",
            (F.col("total") / F.col("windows")).alias("mean_avg"),
        )
    )


def compare_with_prior_periods(hourly: DataFrame) -> DataFrame:
    """Add the 24-hour moving average, the means one day and one week earlier, and the week-over-week ratio."""
    return with_time_window_columns(
        filter_non_null_means(hourly),
        lambda window_spec: {
            "moving_avg": F.avg(MEAN_COLUMN).over(
                between(window_spec, MICROSECOND - DAY)
            ),
            "moving_hours": F.count("*")
            .over(between(window_spec, MICROSECOND - DAY))
            .cast("int"),
            "day_before": value_at_offset(MEAN_COLUMN, window_spec, -DAY),
            "week_before": value_at_offset(MEAN_COLUMN, window_spec, -WEEK),
        },
        behind=WEEK,
    ).withColumn("week_ratio", F.try_divide(MEAN_COLUMN, "week_before"))


def detect_hourly_anomalies(
    hourly: DataFrame,
    z_threshold: float = 4.0,
    lookback: timedelta = WEEK,
    min_days: int = 4,
) -> DataFrame:
    """Find hours more than `z_threshold` standard deviations from the mean for that time on previous days."""
    with_baseline = with_time_window_columns(
        filter_non_null_means(hourly).withColumn(
            "time_of_day", micros_into_period("start_time", DAY)
        ),
        lambda window_spec: {
            name: agg_func(MEAN_COLUMN).over(between(window_spec, -lookback, -DAY))
            for name, agg_func in {
                "days": F.count,
                "baseline_mean": F.avg,
                "baseline_std": F.stddev_samp,
            }.items()
        },
        keys=("location", "time_of_day"),
        behind=lookback,
    )
    return (
        with_baseline.withColumn(
            "z_score",
            F.try_divide(F.col(MEAN_COLUMN) - F.col("baseline_mean"), "baseline_std"),
        )
        .filter((F.col("days") >= min_days) & (F.abs("z_score") > z_threshold))
        .drop("time_of_day", "days")
    )


def detect_level_shifts(
    hourly: DataFrame, min_hours: int = 18, min_days: int = 3, tolerance: float = 1e-6
) -> DataFrame:
    """Find the change point that best splits each location's daily means into two segments.

    Each day needs at least `min_hours` hours and each segment at least `min_days` days. Minimising the
    squared error is equivalent to maximising the explained sum of squares, which is computed from
    cumulative sums of the centred daily means. The earliest split within `tolerance` of the best is
    chosen. The window functions process only one row per location and day.
    """
    location_window = Window.partitionBy("location")
    preceding_window = location_window.orderBy("shift_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    days_before = F.col("before")
    days_after = F.col("days") - F.col("before")
    cusum = F.col("surplus")
    return (
        filter_non_null_means(hourly)
        .groupBy("location", utc_date("start_time").alias("shift_day"))
        .agg(F.avg(MEAN_COLUMN).alias("level"), F.count("*").alias("hours"))
        .filter(F.col("hours") >= min_hours)
        .withColumns(
            {
                "days": F.count("*").over(location_window).cast("int"),
                "centre": F.avg("level").over(location_window),
            }
        )
        .withColumns(
            {
                "before": F.count("*").over(preceding_window),
                "surplus": F.sum(F.col("level") - F.col("centre")).over(
                    preceding_window
                ),
            }
        )
        .filter((days_before >= min_days) & (days_after >= min_days))
        .withColumn("explained", cusum * cusum * (1 / days_before + 1 / days_after))
        .withColumn("best", F.max("explained").over(location_window))
        .filter(F.col("explained") >= F.col("best") - tolerance)
        .groupBy("location", "days")
        .agg(
            F.min("shift_day").alias("shift_day"),
            F.min_by(F.col("centre") + cusum / days_before, "shift_day").alias(
                "mean_before"
            ),
            F.min_by(F.col("centre") - cusum / days_after, "shift_day").alias(
                "mean_after"
            ),
        )
    )


def rank_top_locations(hourly: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` busiest locations per hour, with each one's rank in the previous hour.

    This avoids ranking every row of an hour. Spark applies the top-N limit in each task before the shuffle,
    and the previous rank is the number of rows that sorted at or above the location in that hour.
    """
    means = stage_to_parquet(filter_non_null_means(hourly))
    rank = F.row_number().over(
        Window.partitionBy("start_time").orderBy(F.desc(MEAN_COLUMN), "location")
    )
    top_locations = stage_to_parquet(
        means.withColumn("traffic_rank", rank).filter(F.col("traffic_rank") <= top_n)
    )
    previous_means = means.withColumn("start_time", add_duration("start_time", HOUR))
    rank_targets = stage_to_parquet(
        previous_means.join(top_locations.drop(MEAN_COLUMN), list(WINDOW_KEY))
        .groupBy("start_time")
        .agg(
            F.collect_list(F.struct("traffic_rank", "location", MEAN_COLUMN)).alias(
                "marks"
            )
        )
    )
    mean, target = F.col(MEAN_COLUMN), F.col("mark")
    ranks_at_or_above = (mean > target[MEAN_COLUMN]) | (
        (mean == target[MEAN_COLUMN]) & (F.col("location") <= target["location"])
    )
    previous_ranks = (
        previous_means.join(rank_targets, "start_time")
        .select("start_time", "location", MEAN_COLUMN, F.explode("marks").alias("mark"))
        .filter(ranks_at_or_above)
        .groupBy("start_time", "mark.traffic_rank")
        .agg(F.count("*").cast("int").alias("previous_rank"))
    )
    return top_locations.join(previous_ranks, ["start_time", "traffic_rank"], "left")
