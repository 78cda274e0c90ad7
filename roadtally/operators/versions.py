"""Operations on append-only logs, where each micro-batch appends a new version of every window it changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtally.grains import WINDOW_KEY

# Maps each version column to the column that holds its value from the previous version.
_PREVIOUS_COLUMN_NAMES = {
    "batch_id": "previous_batch_id",
    "data_points": "previous_data_points",
    "avg_traffic_count": "previous_avg",
}


def get_latest_versions(
    log: DataFrame,
    key_columns: Sequence[str] = WINDOW_KEY,
    *,
    with_batch_id: bool = False
) -> DataFrame:
    """Return the version with the highest batch_id per key. This also deduplicates replayed batches."""
    columns = [name for name in log.columns if with_batch_id or name != "batch_id"]
    return (
        log.groupBy(*key_columns)
        .agg(*_latest_version_aggregates(log.columns, key_columns))
        .select(*columns)
    )


def compact_log(log: DataFrame) -> DataFrame:
    """Return the latest row per key with its batch_id and the key's `versions` and `stored_rows` counts."""
    versions = log.groupBy(*log.columns).count()
    counts = [F.count("*").alias("versions"), F.sum("count").alias("stored_rows")]
    compacted = versions.groupBy(*WINDOW_KEY).agg(
        *_latest_version_aggregates(log.columns, WINDOW_KEY), *counts
    )
    return compacted.select(*log.columns, "versions", "stored_rows")


def find_count_regressions(log: DataFrame, block_batches: int = 4096) -> DataFrame:
    """Find versions with fewer data points than the previous version, which indicates state loss on restart.

    Versions are compared within blocks of `block_batches` batch ids, then each block's first version is compared
    with the previous block's last. This avoids skew by spreading a window with many versions across tasks.
    """
    block = F.call_function("div", F.col("batch_id"), F.lit(block_batches))
    block_window = Window.partitionBy(*WINDOW_KEY, "block").orderBy("batch_id")
    is_block_start = F.col("previous_batch_id").isNull()
    is_regression = F.col("data_points") < F.col("previous_data_points")
    # Regressions inside a block are already resolved. Partition them by batch_id so only boundary rows are grouped.
    boundary_window = Window.partitionBy(
        *WINDOW_KEY, F.when(~is_block_start & ~F.col("closes"), F.col("batch_id"))
    ).orderBy("batch_id")
    return (
        log.select(*WINDOW_KEY, *_PREVIOUS_COLUMN_NAMES)
        .distinct()
        .withColumn("block", block)
        .withColumns(
            {
                name: F.lag(column).over(block_window)
                for column, name in _PREVIOUS_COLUMN_NAMES.items()
            }
        )
        .withColumn("closes", F.lead("batch_id").over(block_window).isNull())
        .filter(is_block_start | is_regression | F.col("closes"))
        .withColumns(
            {
                name: F.when(
                    is_block_start, F.lag(column).over(boundary_window)
                ).otherwise(F.col(name))
                for column, name in _PREVIOUS_COLUMN_NAMES.items()
            }
        )
        .filter(is_regression)
        .drop("block", "closes")
    )


def _latest_version_aggregates(
    columns: Sequence[str], key_columns: Sequence[str]
) -> list[Column]:
    """Build one max_by per column, since max_by on a struct would force a sort-based aggregation.

    Rows with the same key and batch_id are duplicates, so all columns still come from one version.
    """
    value_aggs = [
        F.max_by(name, "batch_id").alias(name)
        for name in columns
        if name not in (*key_columns, "batch_id")
    ]
    return [*value_aggs, F.max("batch_id").alias("batch_id")]
