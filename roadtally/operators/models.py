"""MLlib models trained on the summaries. All inputs are current rows of a summary."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from roadtally.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    WEEK,
    timestamp_literal,
    add_duration,
    utc_hour,
    is_utc_weekend,
)
from roadtally.functions.day_parts import RUSH_TRAFFIC_THRESHOLD
from roadtally.operators.ordering import (
    between,
    with_time_window_columns,
    value_at_offset,
)
from roadtally.operators.series import (
    HOUR_COLUMNS,
    MEAN_COLUMN,
    filter_non_null_means,
    pivot_means_by_hour,
)
from roadtally.operators.timespans import get_max_timestamp
from roadtally.session import run_concurrently
from roadtally.sources.workspace import stage_to_parquet

_FORECAST_FEATURES = ("all_days", "alike_days", "last_alike_day")
# Lookback periods for the rolling mean of load (traffic as a fraction of the congestion threshold).
_LOAD_LOOKBACKS = {"quarter_hour": 10 * MINUTE, "hour": HOUR, "three_hours": 3 * HOUR}


def cluster_day_shapes(
    hourly: DataFrame, num_clusters: int = 4, num_inits: int = 3
) -> DataFrame:
    """Cluster locations by daily traffic shape with k-means; `distance` is the distance to the centroid.

    A shape is a location's 24 hour-of-day means, normalised by their mean to remove the effect of
    volume. Locations missing an hour are excluded. The lowest-cost model of `num_inits` runs is used.
    """
    by_hour = pivot_means_by_hour(hourly.filter(F.col(MEAN_COLUMN) > 0)).dropna()
    volume = sum(F.col(name) for name in HOUR_COLUMNS) / len(HOUR_COLUMNS)
    shapes = stage_to_parquet(
        by_hour.withColumn("volume", volume).withColumns(
            {name: F.col(name) / F.col("volume") for name in HOUR_COLUMNS}
        )
    )
    num_clusters = min(num_clusters, shapes.select(*HOUR_COLUMNS).distinct().count())
    if num_clusters < 2:
        return shapes.select(
            "location", "hours", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")
        )
    features = VectorAssembler(inputCols=HOUR_COLUMNS, outputCol="features").transform(
        shapes
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, seed=seed, maxIter=100, predictionCol="cluster"
        ).fit(features)

    models = run_concurrently(hourly.sparkSession, fit, range(num_inits)).values()
    assignments = min(models, key=lambda model: model.summary.trainingCost).transform(
        features
    )
    centroids = assignments.groupBy("cluster").agg(
        F.array(*map(F.avg, HOUR_COLUMNS)).alias("centre")
    )
    squared_diffs = F.zip_with(
        F.array(*HOUR_COLUMNS),
        "centre",
        lambda x, centroid: (x - centroid) * (x - centroid),
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    with_centroids = assignments.join(
        F.broadcast(centroids), "cluster"
    )  # Safe to broadcast: one row per cluster.
    return with_centroids.select(
        "location", "hours", "cluster", distance.alias("distance")
    )


def backtest_day_ahead(
    hourly: DataFrame,
    min_training_hours: int = 72,
    history: timedelta = 4 * WEEK,
    fault_ratio: float = 5.0,
) -> DataFrame:
    """Forecast the last 24 hours from all earlier ones, alongside the `actual` value and a constant `baseline`.

    Traffic is normalised by each location's median, so one regression covers all locations.
    Its features come from the same hour on previous days within `history`, lagged by at least one day.

    Values are not capped, although a fault code can push a mean into the millions. For robustness, features
    are medians, the last day's value is replaced if it exceeds `fault_ratio` times its hour's median, and
    samples are down-weighted by their distance from that median.
    """
    means = stage_to_parquet(filter_non_null_means(hourly))
    is_training = F.col("start_time") <= add_duration(
        timestamp_literal(get_max_timestamp(means, "start_time")), -DAY
    )
    location_stats = (
        means.filter(is_training)
        .groupBy("location")
        .agg(
            F.count("*").alias("hours"),
            F.avg(MEAN_COLUMN).alias("baseline"),
            F.greatest(F.percentile_approx(MEAN_COLUMN, 0.5), F.lit(1.0)).alias(
                "usual"
            ),
        )
        .filter(F.col("hours") >= min_training_hours)
    )
    normalised = means.join(location_stats, "location").withColumns(
        {
            "label": F.col(MEAN_COLUMN) / F.col("usual"),
            "hour": utc_hour("start_time"),
            "weekend": is_utc_weekend("start_time"),
        }
    )
    build_history = partial(_same_hour_history, history)
    with_history = stage_to_parquet(
        with_time_window_columns(
            normalised, build_history, keys=("location", "hour"), behind=history
        )
    )
    features = with_history.withColumns(_forecast_features(fault_ratio)).withColumn(
        "weight", _sample_weight()
    )
    samples = VectorAssembler(
        inputCols=list(_FORECAST_FEATURES), outputCol="features"
    ).transform(features)
    if samples.isEmpty():
        predictions = samples.withColumn("prediction", F.lit(0.0))
    else:
        model = LinearRegression(
            regParam=1e-4, solver="normal", weightCol="weight"
        ).fit(samples.filter(is_training))
        predictions = model.transform(samples.filter(~is_training))
    forecast = F.greatest("prediction", F.lit(0.0)) * F.col("usual")
    return predictions.select(
        "location",
        "start_time",
        F.col(MEAN_COLUMN).alias("actual"),
        "baseline",
        forecast.alias("forecast"),
    )


def backtest_congestion(
    five_minute: DataFrame,
    horizon: timedelta = 30 * MINUTE,
    test_period: timedelta = 12 * HOUR,
    threshold: float = RUSH_TRAFFIC_THRESHOLD,
    max_load: float = 5.0,
    load_step: float = 1 / 32,
) -> DataFrame:
    """Predict, for each window in `test_period`, the probability that traffic is at least `threshold` one `horizon` later.

    The model is a logistic regression on the location's last three hours. To avoid leakage, it is trained
    only on windows whose label was already known when the test period began.

    The features are loads (traffic as a fraction of the threshold), clipped to between 0 and `max_load`
    so that a fault code just looks congested; labels use unclipped values. For training, loads are rounded
    to `load_step` and aggregated into counts, so the cost of a solver pass does not grow with the number of locations.
    """
    load = F.greatest(
        F.least(F.col(MEAN_COLUMN) / threshold, F.lit(max_load)), F.lit(0.0)
    )
    features = stage_to_parquet(
        with_time_window_columns(
            filter_non_null_means(five_minute).withColumn("load", load),
            lambda timeline: {
                "congested": value_at_offset(MEAN_COLUMN, timeline, horizon)
                >= threshold,
                **_rolling_load_features(timeline),
            },
            behind=max(_LOAD_LOOKBACKS.values()),
            ahead=horizon,
        )
    )
    cutoff = add_duration(
        timestamp_literal(get_max_timestamp(features, "start_time")), -test_period
    )
    samples = features.filter(F.col("congested").isNotNull())
    feature_cols = ["load", *_LOAD_LOOKBACKS]
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    train_set = assembler.transform(
        samples.filter(add_duration("start_time", horizon) <= cutoff)
        .groupBy(
            F.col("congested").cast("double").alias("label"),
            *[_round_to_step(name, load_step) for name in feature_cols]
        )
        .count()
    )
    test_set = assembler.transform(samples.filter(F.col("start_time") > cutoff))
    positive_rate = train_set.agg(
        F.sum(F.col("label") * F.col("count")) / F.sum("count")
    ).first()[0]
    if positive_rate is None or positive_rate in (0.0, 1.0):
        test_set = test_set.withColumn(
            "probability", F.lit(0.5 if positive_rate is None else positive_rate)
        )
    else:
        model = LogisticRegression(
            regParam=1e-3, maxIter=30, tol=1e-4, weightCol="count"
        ).fit(train_set)
        test_set = model.transform(test_set).withColumn(
            "probability", vector_to_array("probability")[1]
        )
    return test_set.select("location", "start_time", "congested", "probability")


def _same_hour_history(history: timedelta, timeline: WindowSpec) -> dict[str, Column]:
    """Build lag features from the same hour on previous days; "alike" days share the day type (weekend or workday)."""
    history_frame = between(timeline, -history, -DAY)
    is_weekend = F.col("weekend")
    label = F.col("label")

    def aggregate_same_day_type(agg_func: Callable[[Column], Column]) -> Column:
        weekend_agg, workday_agg = (
            agg_func(F.when(condition, label)).over(history_frame)
            for condition in (is_weekend, ~is_weekend)
        )
        return F.when(is_weekend, weekend_agg).otherwise(workday_agg)

    # percentile_approx returns the lower of two middle values, so a high fault code is not selected.
    median = partial(F.percentile_approx, percentage=0.5)
    return {
        "all_days": median(label).over(history_frame),
        "alike_days": aggregate_same_day_type(median),
        "last_alike_day": aggregate_same_day_type(partial(F.last, ignorenulls=True)),
    }


def _forecast_features(fault_ratio: float) -> dict[str, Column]:
    """Return the lag features, replacing nulls and suspected faults with the all-days median."""
    fallback = F.coalesce("all_days", F.lit(1.0))
    max_plausible = fault_ratio * F.greatest(fallback, F.lit(1.0))
    return {
        name: F.when(F.abs(name) <= max_plausible, F.col(name)).otherwise(fallback)
        for name in _FORECAST_FEATURES
    }


def _sample_weight() -> Column:
    """Return a weight that scales errors by the hour's level and bounds the influence of outliers on the fit."""
    level = F.greatest(F.abs("all_days"), F.lit(1.0))
    residual = F.col("label") - F.col("alike_days")
    return 1 / (level * level + residual * residual)


def _rolling_load_features(timeline: WindowSpec) -> dict[str, Column]:
    return {
        name: F.avg("load").over(between(timeline, -lookback))
        for name, lookback in _LOAD_LOOKBACKS.items()
    }


def _round_to_step(name: str, step: float) -> Column:
    return (F.rint(F.col(name) / step) * step).alias(name)
