"""Prefix filtering for set similarity joins, bucketing documents by rare shingles (Xiao, Wang, Lin and Yu, 2008).

With shingles sorted by ascending frequency, the overlap of two sets is bounded by the suffixes starting at their
first shared shingle. Similar sets must therefore share a shingle in their prefixes, and documents that share only
boilerplate never become candidates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtally.llm.frames import materialise
from roadtally.llm.minhash import MinHash


def rare_shingle_buckets(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Assign documents (doc_id, n_shingles, text) to candidate buckets keyed by rare shingles.

    Returns rows of (bucket, leader, doc_id), where `leader` is the bucket's document with the fewest shingles.
    Two documents that meet the similarity threshold always share a bucket. To limit skew, frequencies use partial
    aggregation and a join that Spark can split, and each window partition holds only one document.
    """
    size = F.col("n_shingles")
    suffix_length = F.col("rest")
    numerator, denominator = minhash.threshold.as_integer_ratio()

    def can_meet_threshold(other_size: Column) -> Column:
        return (
            suffix_length * (numerator + denominator) >= (size + other_size) * numerator
        )

    shingles = (
        docs.select("doc_id", "n_shingles", "text")
        .mapInArrow(
            minhash.list_shingles, "doc_id long, n_shingles long, shingles array<long>"
        )
        .select("doc_id", "n_shingles", F.explode("shingles").alias("bucket"))
    )
    shared_counts = materialise(
        shingles.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("count"), "bucket")
    prefixes = materialise(
        shingles.join(shared_counts, "bucket")
        .withColumn("rest", F.row_number().over(frequency_window).cast("long"))
        .filter(suffix_length * denominator >= size * numerator)
    )
    leaders = materialise(
        prefixes.filter(can_meet_threshold(size))
        .groupBy("bucket")
        .agg(F.min(F.struct(size, "doc_id")).alias("smallest"))
    )
    return materialise(
        prefixes.join(leaders, "bucket")
        .filter(can_meet_threshold(F.col("smallest.n_shingles")))
        .select("bucket", F.col("smallest.doc_id").alias("leader"), "doc_id")
    )
