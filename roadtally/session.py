"""SparkSession configuration and concurrent execution of Spark actions."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Spark's default INT96 timestamps have no statistics, which prevents data skipping on time filters.
PARQUET_DEFAULTS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
# Readings compress to a few bytes each, so 1 MB of input is enough to justify a task.
SCAN_DEFAULTS = {"spark.sql.files.openCostInBytes": "1m"}

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the call site of every expression more than doubles the time to build a micro-batch's plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **SCAN_DEFAULTS,
}


class MissingSettingError(ValueError):
    """Raised when a session setting with no safe default is missing."""


def build_session(
    app_name: str = "roadtally", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession; the master and resource sizing come from spark-submit or `settings`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")


@contextmanager
def session_defaults(
    spark: SparkSession,
    defaults: Mapping[str, str],
    required: Mapping[str, str] | None = None,
) -> Iterator[None]:
    """Temporarily apply all `required` settings and any `defaults` not already set on the session."""
    required = dict(required or {})
    previous = {key: spark.conf.get(key, None) for key in (*defaults, *required)}
    settings = {
        key: value for key, value in defaults.items() if previous[key] is None
    } | required
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            if previous[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous[key])


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run a Spark action per item concurrently so that short or low-parallelism stages share the cluster."""
    # Apply the defaults outside the pool so that one thread cannot unset them while another is still writing.
    with session_defaults(spark, PARQUET_DEFAULTS), ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
