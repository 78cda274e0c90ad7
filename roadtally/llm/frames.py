"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtally.session import session_defaults
from roadtally.sources.workspace import stage_to_parquet

# Spark's default batch sizes assume small rows; a batch of 10,000 documents can take gigabytes.
_TEXT_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def limit_text_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Parquet and Arrow batches to a few megabytes, unless the session already configures them."""
    return session_defaults(spark, _TEXT_BATCH_CONF)


def materialise(df: DataFrame) -> DataFrame:
    """Stage a DataFrame that contains or derives from long texts to shared storage, so it is computed only once.

    The staged table survives executor loss. Spark knows its size and only broadcasts it below the threshold.
    """
    with limit_text_batch_size(df.sparkSession):
        return stage_to_parquet(df)


def total_bytes(df: DataFrame, column: str) -> int:
    """Return the total size of a text column in bytes."""
    with limit_text_batch_size(df.sparkSession):
        return df.agg(F.sum(F.octet_length(column))).first()[0] or 0


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping only the left side's key columns."""
    existing_columns = [*left.columns, *right.columns]
    aliases = {key: unique_column_name(key, existing_columns) for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def exclude_doc_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop every row whose doc_id appears in `excluded`. Null ids match each other."""
    return null_safe_join(
        docs,
        stage_to_parquet(excluded.select("doc_id").distinct()),
        ["doc_id"],
        "left_anti",
    )


def unique_column_name(candidate: str, existing_columns: Sequence[str]) -> str:
    """Prefix `candidate` with underscores until it collides with no existing column, ignoring case."""
    lowercase_names = {name.lower() for name in existing_columns}
    while candidate.lower() in lowercase_names:
        candidate = f"_{candidate}"
    return candidate


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], amount: Column, output_col: str
) -> DataFrame:
    """Add the global running total of `amount`, including the current row. `order_by` must define a total order.

    Rows are range-partitioned, and each partition offsets its local running total by the totals of the
    preceding partitions. Only one row per partition is sent to a single task or broadcast.
    """
    partitioned = stage_to_parquet(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy("_range")
        .agg(F.sum(amount).alias("_total"))
        .select(
            "_range",
            F.coalesce(F.sum("_total").over(preceding_window), F.lit(0)).alias(
                "_carried"
            ),
        )
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(F.broadcast(offsets), "_range")
        .withColumn(output_col, F.col("_carried") + F.sum(amount).over(running_window))
        .drop("_range", "_carried")
    )
