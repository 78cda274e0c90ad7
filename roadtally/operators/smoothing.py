"""Exponential smoothing of each location's hourly traffic, with daily seasonality."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.functions.clock import HOURS_OF_DAY, utc_hour
from roadtally.operators.series import MEAN_COLUMN, filter_non_null_means

_SMOOTHED_SCHEMA = f"location STRING, start_micros BIGINT, hour INT, {MEAN_COLUMN} DOUBLE, expected DOUBLE, level DOUBLE"


def apply_seasonal_smoothing(
    hourly: DataFrame, alpha: float = 0.05, gamma: float = 0.3
) -> DataFrame:
    """Add the one-step-ahead forecast (`expected`) and the updated `level` to each current hourly row.

    Each location has a level and a seasonal offset per UTC hour of day. Every observation adjusts the
    level by `alpha` times the forecast error, and that hour's offset by `gamma` times the error.

    The recurrence cannot be expressed as a window function. Rows are instead partitioned by location,
    sorted by time and processed in Arrow batches. Each hour is one vectorised update across all
    locations in the partition, with 25 state values per location.
    """

    def smooth_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_locations = pd.Index([], object)
        levels = np.empty(0)
        offsets = np.empty((0, len(HOURS_OF_DAY)))
        for batch in batches:
            locations, start_micros, hours, means = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            is_new = (seen_locations.get_indexer(locations) < 0) & ~pd.Index(
                locations, object
            ).duplicated()
            if is_new.any():
                seen_locations = seen_locations.append(
                    pd.Index(locations[is_new], object)
                )
                levels = np.append(levels, means[is_new])
                offsets = np.pad(offsets, ((0, is_new.sum()), (0, 0)))
            state_indices = seen_locations.get_indexer(locations)
            expected = np.empty(len(batch))
            updated_levels = np.empty(len(batch))
            for start, end in pairwise(
                [0, *np.flatnonzero(np.diff(start_micros)) + 1, len(batch)]
            ):
                indices = state_indices[start:end]
                hour = hours[start]
                expected[start:end] = levels[indices] + offsets[indices, hour]
                error = means[start:end] - expected[start:end]
                updated_levels[start:end] = levels[indices] = (
                    levels[indices] + alpha * error
                )
                offsets[indices, hour] += gamma * error
            yield batch.append_column("expected", pa.array(expected)).append_column(
                "level", pa.array(updated_levels)
            )

    return (
        filter_non_null_means(hourly)
        .withColumns(
            {
                "start_micros": F.unix_micros("start_time"),
                "hour": utc_hour("start_time"),
            }
        )
        .select("location", "start_micros", "hour", MEAN_COLUMN)
        .repartition("location")
        .sortWithinPartitions("start_micros")
        .mapInArrow(smooth_partition, _SMOOTHED_SCHEMA)
        .select(
            "location",
            F.timestamp_micros("start_micros").alias("start_time"),
            MEAN_COLUMN,
            "expected",
            "level",
        )
    )
