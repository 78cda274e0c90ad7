"""Find runs of equal values in each location's readings, ordered by timestamp and then by value.

Runs are detected within time blocks to spread a busy location across many tasks. Only the segments that
touch a block boundary are then grouped by location and merged with adjacent segments.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtally.functions.clock import period_number

SEGMENT_KEY = ("location", "block", "piece")
RUN_KEY = ("location", "apart", "run")


def with_run_segments(
    readings: DataFrame, block: timedelta, counted_in: str | None = None
) -> DataFrame:
    """Return distinct readings with their `block`, run segment ID (`piece`) and last-in-block flag (`closes`).

    A segment's ID is the number of readings before it in the block. Only its last reading has a non-null
    `size` and `first_seen`, and represents the segment. Readings are deduplicated in the same sort; if
    `counted_in` names a count column, it is summed over the duplicates.
    """
    block_window = Window.partitionBy("location", "block").orderBy("timestamp", "value")
    running_frame = block_window.rowsBetween(Window.unboundedPreceding, 0)
    with_block = readings.withColumn("block", period_number("timestamp", block))
    window_cols = {
        "position": F.dense_rank().over(block_window).cast("long"),
        "previous": F.lag("value").over(block_window),
        "next": F.lead("value").over(block_window),
        "next_time": F.lead("timestamp").over(block_window),
    }
    if counted_in is not None:
        window_cols[counted_in] = F.sum(counted_in).over(
            block_window.rangeBetween(Window.currentRow, Window.currentRow)
        )
    is_segment_start, is_segment_end = (
        ~F.col(name).eqNullSafe(F.col("value")) for name in ("previous", "next")
    )
    return (
        with_block.withColumns(window_cols)
        .withColumns(
            {
                "piece": F.max(F.when(is_segment_start, F.col("position") - 1)).over(
                    running_frame
                ),
                "first_seen": F.max(F.when(is_segment_start, F.col("timestamp"))).over(
                    running_frame
                ),
            }
        )
        .filter(is_segment_end | (F.col("next_time") != F.col("timestamp")))
        .select(
            *with_block.columns,
            F.isnull("next").alias("closes"),
            "piece",
            F.when(is_segment_end, F.col("position") - F.col("piece")).alias("size"),
            F.when(is_segment_end, F.col("first_seen")).alias("first_seen"),
        )
    )


def filter_long_run_segments(segmented: DataFrame, min_readings: int) -> DataFrame:
    """Return the segments of runs with at least `min_readings`, each with its run key and run length (`readings`)."""
    is_at_boundary = (F.col("piece") == 0) | F.col("closes")
    segment_window = Window.partitionBy("location", "apart").orderBy("block", "piece")
    return (
        segmented.filter(
            F.col("size").isNotNull()
            & (is_at_boundary | (F.col("size") >= min_readings))
        )
        .withColumnRenamed("timestamp", "last_seen")
        # An interior segment is a complete run. A separate partition key keeps it out of the boundary segments' task.
        .withColumn("apart", F.when(~is_at_boundary, F.col("last_seen")))
        .withColumn(
            "begins",
            (F.col("piece") > 0)
            | (F.lag("value").over(segment_window) != F.col("value")),
        )
        .withColumn("run", F.count_if("begins").over(segment_window))
        .withColumn("readings", F.sum("size").over(Window.partitionBy(*RUN_KEY)))
        .filter(F.col("readings") >= min_readings)
    )
