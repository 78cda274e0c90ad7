"""Helpers for building small test corpora. All texts, pages and vectors are synthetic, including malformed ones."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.building import make_arrow_table, make_df

TABLE_SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "One",
    "ÉTÉ été",
    "a\u00a0b c\x0bd\x1ce",
    "\x00 \U0001f6a6",
    "x" * 5000,
    "the " * 40,
]
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = """
    _range _carried bucket copies count epoch evidence hits host kept key match n n_words origin original pivots
    rank row size spans start target text_hash tile weight _doc_id _source
""".split()

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wa xe zo".split()
_STOP_WORDS = "the of and a to in".split()


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate synthetic words, about a quarter of which are stop words."""
    return [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def prose(rng: random.Random, num_sentences: int) -> str:
    """Generate synthetic text with the given number of sentences."""
    return " ".join(
        " ".join(generate_words(rng, rng.randint(6, 14))).capitalize() + "."
        for _ in range(num_sentences)
    )


def make_texts_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of doc_id and text, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        make_df(spark, rows, "doc_id BIGINT, text STRING")
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each of the operators' internal column names."""
    return df.withColumns({name: F.lit(name) for name in INTERNAL_COLUMN_NAMES})


def write_corpus(folder: Path, **rows_by_table: Iterable[tuple]) -> str:
    """Write every corpus table to `folder` as Parquet. Tables with no rows provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.pop(name, []), StructType.fromDDL(ddl)),
            folder / f"{name}.parquet",
        )
    assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
    return str(folder)
