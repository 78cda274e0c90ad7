"""Reader for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from roadtally.sources.tables import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the documents, labels, benchmark, pages or embeddings table, inferring the schema from its files."""
    return spark.read.parquet(table_path(data_dir, name))
