"""Corpus pipeline: quality filtering, near-deduplication, decontamination, source mixing and tokenisation.

Each stage consumes the previous stage's output, and all but the last preserve the input schema.
The first stage drops null and empty texts. Rows with the same doc_id, including null, are kept or dropped
together, and the second stage deduplicates them. Extra columns pass through, and empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.llm import jobs
from roadtally.llm.frames import materialise, exclude_doc_ids
from roadtally.llm.minhash import MinHash
from roadtally.llm.near_dedup import drop_near_duplicates
from roadtally.llm.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or that the quality classifier flags as junk or toxic."""
    return exclude_doc_ids(
        docs, jobs.document_quality(spark, sf_dir, docs=docs).filter(~F.col("kept"))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, linked by 80% similarity of five-word shingles."""
    return drop_near_duplicates(docs, MinHash(shingle_words=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return exclude_doc_ids(
        docs,
        jobs.benchmark_contamination(spark, sf_dir, docs=docs).filter("contaminated"),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the training mix, so that each appears zero, one or two times."""
    return jobs.build_training_mix(docs).apply(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write a token record for every row, and return each record's doc_id, start, n_tokens and ids_crc32."""
    return jobs.token_files(spark, sf_dir, docs=docs, out_dir=out_dir)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", drop_near_copies),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, *, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each result as Parquet in the shared directory.

    Token files are written to `out_dir`, which defaults to a new subdirectory of the shared directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        options = {"out_dir": out_dir} if stage is write_tokens else {}
        docs = materialise(stage(spark, docs, sf_dir, **options))
    return docs
