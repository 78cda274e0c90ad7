"""Jobs that fit a model to the summaries."""

from pyspark.sql import DataFrame, SparkSession

from roadtally.grains import FIVE_MINUTE, HOURLY
from roadtally.operators import districts, models, smoothing
from roadtally.plans.summary_tables import read_current
from roadtally.sources.tables import read_sites


def seasonal_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each location's level, adjusted for daily seasonality, and the expected value for each hour."""
    return smoothing.apply_seasonal_smoothing(read_current(spark, data_dir, HOURLY))


def impute_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each location's missing hours from its baseline level and its district's traffic in those hours."""
    return districts.estimate_missing_hours(
        read_current(spark, data_dir, HOURLY), read_sites(spark, data_dir)
    )


def cluster_daily_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations by daily traffic profile, such as morning-peak or bimodal."""
    return models.cluster_day_shapes(read_current(spark, data_dir, HOURLY))


def forecast_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a day-ahead forecast model for hourly traffic and backtest it on the last 24 hours."""
    return models.backtest_day_ahead(read_current(spark, data_dir, HOURLY))


def predict_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to predict congestion probability 30 minutes ahead and backtest it on the last 12 hours."""
    return models.backtest_congestion(read_current(spark, data_dir, FIVE_MINUTE))
