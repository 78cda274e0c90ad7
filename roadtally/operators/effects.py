"""Relate a site's other sensor readings to its traffic flow."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtally.functions.clock import HOUR, MINUTE, period_number, add_duration
from roadtally.operators.readings import TRAFFIC_SENSOR_TYPE, is_plausible

RESPONSE_SENSOR_TYPES = ("speed", "air_quality", "noise")


def with_recent_flow(
    readings: DataFrame,
    sensor_types: Sequence[str] = RESPONSE_SENSOR_TYPES,
    max_age: timedelta = 5 * MINUTE,
    block: timedelta = HOUR,
) -> DataFrame:
    """Return distinct plausible readings of `sensor_types` with their location's latest `flow` within `max_age`, if any.

    A flow is the mean of the distinct traffic values at a timestamp. The as-of join uses window functions: traffic and
    other readings are sorted together per time block, and each flow is replicated to every block it is still valid in.
    """
    is_flow = F.col("sensor_type") == TRAFFIC_SENSOR_TYPE
    valid_until = F.when(is_flow, add_duration("timestamp", max_age)).otherwise(
        F.col("timestamp")
    )
    # The default frame includes ties with the current row, so a flow also matches readings with the same timestamp.
    block_window = Window.partitionBy("location", "block").orderBy("timestamp")
    current_flow = F.avg(F.when(is_flow, F.col("value"))).over(
        block_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    is_recent = F.max(F.when(is_flow, valid_until)).over(block_window) >= F.col(
        "timestamp"
    )
    return (
        readings.filter(
            F.col("sensor_type").isin(TRAFFIC_SENSOR_TYPE, *sensor_types)
            & is_plausible()
        )
        .dropna(subset=["timestamp", "location"])
        .distinct()
        .withColumn(
            "block",
            F.explode(
                F.sequence(
                    period_number("timestamp", block), period_number(valid_until, block)
                )
            ),
        )
        .withColumn("flow", current_flow)
        .withColumn(
            "flow",
            F.when(is_recent, F.last("flow", ignorenulls=True).over(block_window)),
        )
        .filter(~is_flow)
        .drop("block")
    )


def regress_on_flow(readings_with_flow: DataFrame) -> DataFrame:
    """Compute the least-squares fit of value on flow and their correlation per location and sensor type, null if undefined."""
    flow = F.col("flow")
    value = F.when(F.col("flow").isNotNull(), F.col("value"))
    flows_vary = F.min(flow) < F.max(flow)
    values_vary = F.min(value) < F.max(value)
    slope = F.when(flows_vary, F.try_divide(F.covar_pop(value, flow), F.var_pop(flow)))
    return readings_with_flow.groupBy("location", "sensor_type").agg(
        F.count("*").alias("readings"),
        F.count(flow).alias("pairs"),
        slope.alias("slope"),
        (F.avg(value) - slope * F.avg(flow)).alias("intercept"),
        F.when(
            values_vary, F.try_divide(slope * F.stddev_pop(flow), F.stddev_pop(value))
        ).alias("correlation"),
    )
