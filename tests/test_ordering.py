"""Order-dependent operators return the same rows regardless of range partition and block boundaries."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from roadtally import schemas
from roadtally.functions.clock import DAY, HOUR, MINUTE
from roadtally.grains import FIVE_MINUTE
from roadtally.operators import (
    cleaning,
    effects,
    runs,
    sensor_faults,
    versions,
    volumes,
)
from roadtally.operators.ordering import (
    between,
    with_global_row_number,
    with_time_window_columns,
)
from roadtally.operators.readings import drop_duplicates_per_batch
from roadtally.plans.ingest.jobs import clean_and_resummarise
from roadtally.plans.quality.jobs import state_loss_audit, stuck_sensor_runs
from roadtally.plans.reports.jobs import daily_vehicle_volume, traffic_effects
from roadtally.sources.tables import read_log, read_readings, read_sites
from tests.building import at, make_df, write_tables
from tests.comparing import assert_matches_definition, assert_rows_equal, collect_rows


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Dataset with long runs around midnight, many values per timestamp, many versions per window, and duplicates."""
    rng, rows = random.Random(11), []
    for location in ("", "a", "b"):
        time, value = at("2025-04-01T20:00"), 0
        for _ in range(300):
            time += rng.choice([0, 1, 1, 1, 7]) * MINUTE
            value = rng.randrange(3) if rng.random() < 0.12 else value
            values = range(20) if rng.random() < 0.02 else [value]
            rows += [(time, location, "traffic", v) for v in values] * rng.choice(
                [1, 1, 1, 2, 15]
            )
    rng.shuffle(rows)
    log_rows = []
    for location, batch_id in product((None, "", "a"), range(-1, 150)):
        measures = rng.choice([None, 1.5, 2.5]), 9, 1, rng.randrange(4)
        log_rows += [
            (at("00:00"), at("00:05"), location, *measures, batch_id)
        ] * rng.choice([1, 1, 2, 15])
    rng.shuffle(log_rows)
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        sensor_readings=rows,
        realtime_traffic_summary=log_rows,
    )


def make_skewed_readings(spark):
    """Build 60,000 readings in 30 partitions, where every third row is a duplicate of the same reading."""
    epoch_seconds = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(60_000, numPartitions=30).select(
        F.timestamp_seconds(epoch_seconds).alias("timestamp"),
        F.lit("hot").alias("location"),
        F.lit(1).alias("value"),
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("size", [1, 4, 30, 1440])
def test_results_are_independent_of_block_size(spark, crowded_dir, size):
    def triplicate_rows(df):
        return df.withColumn("copy", F.explode(F.lit([1, 2, 3]))).repartition(5, "copy")

    readings = triplicate_rows(read_readings(spark, crowded_dir))
    log = triplicate_rows(read_log(spark, crowded_dir, FIVE_MINUTE))
    results = {
        stuck_sensor_runs: sensor_faults.detect_stuck_runs(
            readings, block=size * MINUTE
        ),
        daily_vehicle_volume: volumes.estimate_daily_volume(
            readings, block=size * MINUTE
        ),
        state_loss_audit: versions.find_count_regressions(log, block_batches=size),
    }
    for job, result in results.items():
        assert assert_matches_definition(job, result, crowded_dir) > 5


@pytest.mark.parametrize("minutes", [1, 7])
def test_frozen_run_removal_and_flow_lookup_work_across_blocks(
    spark, crowded_dir, sample_dir, minutes
):
    checked_df = cleaning.apply_quality_checks(
        read_readings(spark, crowded_dir),
        read_sites(spark, crowded_dir),
        block=minutes * MINUTE,
    )
    assert_matches_definition(
        clean_and_resummarise,
        cleaning.summarise_hourly_quality(checked_df),
        crowded_dir,
    )
    with_flow_df = effects.with_recent_flow(
        read_readings(spark, sample_dir), block=minutes * MINUTE
    )
    assert_matches_definition(
        traffic_effects, effects.regress_on_flow(with_flow_df), sample_dir
    )


def test_skewed_location_is_deduplicated_and_spread_across_partitions(
    spark, many_partitions
):
    segmented_df = runs.with_run_segments(
        make_skewed_readings(spark).distinct(), 5 * MINUTE
    )
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in collect_rows(
            segmented_df.select(F.spark_partition_id(), "piece")
        )
    ).values()
    assert sum(partition_sizes) == 40_001
    assert max(partition_sizes) < 4000


@pytest.mark.usefixtures("many_partitions", "tiny_batches")
def test_non_adjacent_duplicates_are_counted_together_and_do_not_extend_runs(spark):
    values = [7] * 9 + [8] * 10 + [999]
    rows = [
        (at("06:45") + step * MINUTE, "a", "traffic", value)
        for step, value in enumerate(values)
    ]
    checked_df = cleaning.apply_quality_checks(
        make_df(spark, rows * 3, schemas.READINGS), make_df(spark, [], schemas.SITES)
    )
    assert_rows_equal(
        checked_df.select("value", "data_points", *cleaning.CHECKS),
        [(7, 1, 0, 2, 0)] * 9 + [(8, 0, 0, 2, 1)] * 10 + [(999, 0, 3, 0, 0)],
    )


def test_per_batch_deduplication_keeps_distinct_rows_and_drops_most_duplicates(spark):
    readings = make_skewed_readings(spark)
    assert drop_duplicates_per_batch(readings).count() == 40_000 + 30
    assert_rows_equal(
        drop_duplicates_per_batch(readings).distinct(), readings.distinct()
    )


@pytest.mark.parametrize("size", [0, 3, 1000])
def test_rows_are_numbered_in_order_across_partitions(spark, many_partitions, size):
    numbered_df = with_global_row_number(
        spark.range(size).repartition(4), [F.desc("id")], "position"
    )
    assert collect_rows(numbered_df) == [
        (size - position, position) for position in range(1, size + 1)
    ]


def test_blockwise_time_window_matches_window_partitioned_by_location(spark):
    def build_rolling_sum(window_spec):
        return {"nearby": F.sum("n").over(between(window_spec, -3 * HOUR, HOUR))}

    rng = random.Random(2)
    start_times = {
        at("1970-01-01") - 5 * DAY + rng.randrange(480) * 30 * MINUTE
        for _ in range(400)
    }
    rows = [
        (rng.choice("ab"), start, rng.randrange(99)) for start in sorted(start_times)
    ]
    df = make_df(spark, rows, "location STRING, start_time TIMESTAMP, n INT")
    location_window = Window.partitionBy("location").orderBy(
        F.unix_micros("start_time")
    )
    assert_rows_equal(
        with_time_window_columns(df, build_rolling_sum, behind=3 * HOUR, ahead=HOUR),
        df.withColumns(build_rolling_sum(location_window)),
    )
