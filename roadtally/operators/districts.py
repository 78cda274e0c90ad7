"""Compare and impute location traffic using district peers. All inputs are current rows of the hourly summary."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtally.functions.clock import DAY, HOUR, to_micros, period_number
from roadtally.operators.series import MEAN_COLUMN, filter_non_null_means
from roadtally.operators.timespans import get_time_range
from roadtally.sources.workspace import stage_to_parquet

_ESTIMATES_SCHEMA = "location STRING, start_time TIMESTAMP, district STRING, estimate DOUBLE, peers BIGINT"
_DISTRICT_HOUR_KEY = ["district", "start_time"]


def compute_district_agreement(
    hourly: DataFrame, sites: DataFrame, min_hours: int = 24
) -> DataFrame:
    """Correlate each location's hourly traffic with that of the other locations in its district.

    Hourly means are converted to percent ranks (0 to 1) per location, so a fault code has no more influence
    than a rush hour. The result is the Pearson correlation of that rank with the peers' mean rank, or
    null if either is constant. A high value means the peers are a good proxy for the location.
    Cost scales with the row count rather than quadratically with district size.
    """
    rank = F.percent_rank().over(Window.partitionBy("location").orderBy(MEAN_COLUMN))
    ranked = stage_to_parquet(
        _with_known_district(filter_non_null_means(hourly), sites).withColumn(
            MEAN_COLUMN, rank
        )
    )
    totals = ranked.groupBy(*_DISTRICT_HOUR_KEY).agg(
        F.sum(MEAN_COLUMN).alias("total"), F.count("*").alias("reporting")
    )
    own_rank = F.col(MEAN_COLUMN)
    peer_rank = F.col("others")
    # Subtracting a row from the total leaves floating-point error, which must not count as variance.
    peer_rank_varies = F.stddev_pop(peer_rank) > 1e-9 * F.max(F.abs("total"))
    correlation = F.try_divide(
        F.covar_pop(own_rank, peer_rank),
        F.stddev_pop(own_rank) * F.stddev_pop(peer_rank),
    )
    return (
        ranked.join(totals.filter(F.col("reporting") > 1), _DISTRICT_HOUR_KEY)
        .withColumn("others", (F.col("total") - own_rank) / (F.col("reporting") - 1))
        .groupBy("district", "location")
        .agg(
            F.count("*").alias("common_hours"),
            F.when(peer_rank_varies, correlation).alias("correlation"),
        )
        .filter(F.col("common_hours") >= min_hours)
    )


def estimate_missing_hours(
    hourly: DataFrame,
    sites: DataFrame,
    iterations: int = 10,
    max_cells_per_task: int = 2_000_000,
) -> DataFrame:
    """Impute missing hours after a location's first observation, where its district has data.

    Traffic is modelled as a per-location level times a per-district-hour factor. The two are fitted
    alternately, `iterations` times. `peers` is the number of locations contributing to the hour's factor.

    Districts are fitted independently. If a district's site count times the hours spanned is at most
    `max_cells_per_task`, it is fitted in memory in one task, which needs a single shuffle. Larger districts
    get the same fit through distributed joins and aggregations.
    """
    if iterations < 1:
        raise ValueError("the fit needs at least one sweep")
    positive_means = filter_non_null_means(hourly).filter(F.col(MEAN_COLUMN) > 0)
    first_micros, last_micros = get_time_range(hourly, "start_time")
    num_hours = (
        0
        if first_micros is None
        else (last_micros - first_micros) // to_micros(HOUR) + 1
    )
    district_sizes = (
        sites.filter(F.col("district").isNotNull()).groupBy("district").count()
    )
    large_districts = district_sizes.filter(
        F.col("count") * num_hours > max_cells_per_task
    )
    estimates = (
        _with_known_district(
            positive_means, sites.join(large_districts, "district", "left_anti")
        )
        .groupBy("district")
        .applyInArrow(_make_local_fitter(iterations), _ESTIMATES_SCHEMA)
    )
    if large_districts.isEmpty():
        return estimates
    large_district_means = _with_known_district(
        positive_means, sites.join(large_districts, "district", "left_semi")
    )
    return estimates.unionByName(
        _fit_by_joins(
            stage_to_parquet(large_district_means),
            iterations,
            last_micros // to_micros(DAY),
        )
    )


def _with_known_district(means: DataFrame, sites: DataFrame) -> DataFrame:
    return means.join(
        sites.filter(F.col("district").isNotNull()).select("location", "district"),
        "location",
    )


def _make_local_fitter(iterations: int) -> Callable[[pa.Table], pa.Table]:
    def fit_district(table: pa.Table) -> pa.Table:
        locations = table["location"].combine_chunks().dictionary_encode()
        start_times, hour_idx = np.unique(
            table["start_time"].to_numpy(), return_inverse=True
        )
        site_idx = locations.indices.to_numpy()
        means = table[MEAN_COLUMN].to_numpy()
        site_totals = np.bincount(site_idx, means)
        hour_totals = np.bincount(hour_idx, means)
        factors = np.ones(len(start_times))
        for _ in range(iterations):
            levels = site_totals / np.bincount(site_idx, factors[hour_idx])
            factors = hour_totals / np.bincount(hour_idx, levels[site_idx])
        observed = np.zeros((len(levels), len(factors)), dtype=bool)
        observed[site_idx, hour_idx] = True
        gap_site_idx, gap_hour_idx = np.nonzero(
            np.logical_or.accumulate(observed, axis=1) & ~observed
        )
        return pa.table(
            {
                "location": locations.dictionary.take(gap_site_idx),
                "start_time": pa.array(
                    start_times[gap_hour_idx], pa.timestamp("us", "UTC")
                ),
                "district": pa.repeat(table["district"][0], len(gap_site_idx)),
                "estimate": levels[gap_site_idx] * factors[gap_hour_idx],
                "peers": np.bincount(hour_idx)[gap_hour_idx],
            }
        )

    return fit_district


def _fit_by_joins(means: DataFrame, iterations: int, last_day: int) -> DataFrame:
    """Fit large districts with distributed joins. There are few of them, so the factor table is small.

    The day is part of the join key between levels and factors, so no single task generates all of a district's site-hours.
    """
    factors = stage_to_parquet(
        means.select(*_DISTRICT_HOUR_KEY).distinct().withColumn("factor", F.lit(1.0))
    )
    for _ in range(iterations):
        levels = (
            means.join(factors, _DISTRICT_HOUR_KEY)
            .groupBy("district", "location")
            .agg(
                (F.sum(MEAN_COLUMN) / F.sum("factor")).alias("level"),
                F.min("start_time").alias("first_start"),
            )
        )
        factors = stage_to_parquet(
            means.join(levels, ["district", "location"])
            .groupBy(*_DISTRICT_HOUR_KEY)
            .agg(
                (F.sum(MEAN_COLUMN) / F.sum("level")).alias("factor"),
                F.count("*").alias("peers"),
            )
        )
    return (
        levels.withColumn(
            "day",
            F.explode(F.sequence(period_number("first_start", DAY), F.lit(last_day))),
        )
        .join(
            factors.withColumn("day", period_number("start_time", DAY)),
            ["district", "day"],
        )
        .filter(F.col("start_time") > F.col("first_start"))
        .join(means, ["location", "start_time"], "left_anti")
        .select(
            "location",
            "start_time",
            "district",
            (F.col("level") * F.col("factor")).alias("estimate"),
            "peers",
        )
    )
