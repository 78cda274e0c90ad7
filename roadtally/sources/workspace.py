"""Shared working directory for data that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from roadtally.session import MissingSettingError, is_local, session_defaults
from roadtally.sources.files import write_parquet

# Without this, even a small cached DataFrame keeps all its shuffle partitions, as does every downstream step.
_CACHE_DEFAULTS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out, and then gets a temporary folder. On a cluster
    that would be a different folder on every machine.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not is_local(spark):
            raise MissingSettingError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="roadtally-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return `output_dir` if given, otherwise a unique path under the shared directory."""
    return (
        str(output_dir).rstrip("/")
        if output_dir
        else f"{get_shared_dir(spark)}/roadtally/{uuid.uuid4().hex}"
    )


def materialize_checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame, preserving its partitioning and ordering."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stage_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame as Parquet in the shared directory and read it back.

    Downstream steps benefit from column pruning. Spark also gets accurate size statistics, so a
    join broadcasts the table if it is under the broadcast threshold and shuffles it otherwise.
    """
    staging_dir = resolve_output_dir(rows.sparkSession)
    write_parquet(rows, staging_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(staging_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the block. Partitions lost with an executor are recomputed."""
    with session_defaults(rows.sparkSession, _CACHE_DEFAULTS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
