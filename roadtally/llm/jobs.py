"""Jobs that run each corpus operator with production settings on a full table in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.llm import mixing, token_records, warc
from roadtally.llm.decontamination import find_contamination
from roadtally.llm.frames import materialise
from roadtally.llm.main_text import extract_main_text, fit_block_model
from roadtally.llm.minhash import MinHash
from roadtally.llm.near_dedup import find_near_duplicate_groups
from roadtally.llm.permutation_index import build_index
from roadtally.llm.quality import score_documents
from roadtally.llm.substring_dedup import remove_repeated_passages
from roadtally.llm.tables import read_table
from roadtally.llm.text_classifier import fit_classifier
from roadtally.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from roadtally.sources.workspace import resolve_output_dir

REQUIRED_LABELS = {"quality": True, "toxic": False}
SOURCE_WEIGHTS = (3, 1, 2)
TOKENIZER_NAME = "byte_bpe_50k.json"
URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components at 80% Jaccard similarity of word bigrams."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        MinHash(shingle_words=2, threshold=0.8),
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents; return word counts and a hash of the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window_words=13
    )
    normalised_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def web_archive(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, deduplicating payloads of 1000 bytes or more, and list the records read back."""
    archive_dir = resolve_output_dir(spark, out_dir)
    warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, revisit_bytes=1000
    )
    payload_summary = F.struct(
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    records = materialise(
        warc.read_archives(spark, archive_dir)
        .withColumn("payload", payload_summary)
        .drop("url")
    )
    responses = records.filter(F.col("record_type") == "response")
    originals = responses.select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        "payload",
    )
    revisits = records.drop("payload").join(originals.distinct(), "refers_to_record")
    resolved = responses.unionByName(revisits, allowMissingColumns=True)
    return resolved.select("page_id", "payload.*", "record_type", "refers_to")


def document_quality(
    spark: SparkSession, data_dir: str, *, docs: DataFrame | None = None
) -> DataFrame:
    """Train on `labels` and return each document's quality and toxicity probabilities and whether it is kept.

    Documents have no URL, so `source` is used as the host and `lang` as the path.
    """
    training_docs = read_table(spark, data_dir, "documents")
    classifier = fit_classifier(
        training_docs, read_table(spark, data_dir, "labels"), list(REQUIRED_LABELS)
    )
    docs_to_score = _load_documents(spark, data_dir, docs)
    return score_documents(
        docs_to_score,
        classifier,
        REQUIRED_LABELS,
        host=F.col("source"),
        path=F.col("lang"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix, with its source's size and target."""
    return build_training_mix(read_table(spark, data_dir, "documents")).report()


def build_training_mix(docs: DataFrame) -> mixing.Mix:
    """Plan a mix with round-robin source weights of 3, 1, 2, a budget of 150% of all words and at most two epochs."""
    sizes = mixing.compute_document_sizes(docs)
    return mixing.plan_mix(
        sizes,
        mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS),
        budget_share=1.5,
        max_epochs=2,
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    *,
    docs: DataFrame | None = None,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write documents as token records terminated by id 0, then read back each record's offset, length and CRC.

    The tokenizer is loaded from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
    """
    docs = _load_documents(spark, data_dir, docs)
    records_dir = resolve_output_dir(spark, out_dir)
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    token_records.write_token_records(docs, records_dir, tokenizer_file, end_id=0)
    n_tokens = F.shiftright(F.octet_length("ids"), 2).cast("long")
    records = token_records.read_token_records(spark, records_dir)
    return records.select(
        "doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, *, docs: DataFrame | None = None
) -> DataFrame:
    """Count each document's words in 10-word windows shared with benchmark items, and summarise the matched items."""
    docs = _load_documents(spark, data_dir, docs)
    contamination = find_contamination(
        docs, read_table(spark, data_dir, "benchmark"), window_words=10
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, fit_block_model(pages)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL. Unmatched URLs are allowed."""
    rules = spark.createDataFrame(
        list(URL_RULES.items()), "rule string, verdict string"
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate neighbours by inner product for each vector whose id is divisible by 20, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return build_index(vectors).search(
        vectors.filter(F.col("vec_id") % 20 == 0), k=20, skip_own_id=True
    )


def _load_documents(
    spark: SparkSession, data_dir: str, given: DataFrame | None
) -> DataFrame:
    return read_table(spark, data_dir, "documents") if given is None else given
