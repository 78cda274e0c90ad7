"""Tests that each corpus pipeline stage removes exactly the bad documents injected for it."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from roadtally.llm.frames import materialise
from roadtally.llm.tables import read_table
from roadtally.llm.token_records import read_manifest
from tests.building import make_df
from tests.llm.corpus import (
    TABLE_SCHEMAS,
    prose,
    with_conflicting_columns,
    write_corpus,
)

# Made-up words used as placeholders for insults.
INSULTS = ["grobnik", "snerv", "plonkish"]
CLEAN = range(150)
JUNK = range(150, 180)
TOXIC = range(180, 210)
COPIES = range(210, 220)
LEAKS = range(220, 225)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    rng = random.Random(12)
    texts = [prose(rng, rng.randint(12, 30)) for _ in range(LEAKS.stop)]
    benchmark_items = [prose(rng, 3) for _ in LEAKS]
    for doc_id in JUNK:
        texts[doc_id] = texts[doc_id].replace(" ", rng.choice(["### ", " | "]))
    for doc_id in TOXIC:
        texts[doc_id] = texts[doc_id].replace(
            ". ", f" {' '.join(rng.sample(INSULTS, 2))}. ", 2
        )
    for doc_id in COPIES:
        texts[doc_id] = texts[doc_id % 3] + " Once more." * (doc_id % 2)
    for doc_id, item in zip(LEAKS, benchmark_items, strict=True):
        texts[doc_id] += f" {item}"
    return write_corpus(
        tmp_path_factory.mktemp("planted"),
        documents=[
            (doc_id, text, "en", f"source{doc_id % 4}", len(text))
            for doc_id, text in enumerate(texts)
        ],
        labels=[
            (doc_id, int(doc_id not in JUNK), int(doc_id in TOXIC))
            for doc_id in range(TOXIC.stop)
            if doc_id % 3
        ],
        benchmark=enumerate(benchmark_items),
    )


def test_each_stage_returns_expected_rows_and_preserves_schema(spark, planted_dir):
    source_df = read_table(spark, planted_dir, "documents")
    edge_cases_df = make_df(
        spark,
        [
            (900, None, None, None, None),
            (None, prose(random.Random(1), 20), None, None, None),
        ],
        TABLE_SCHEMAS["documents"],
    )
    docs_df, stage_id_counts = (
        with_conflicting_columns(
            source_df.union(edge_cases_df).union(source_df.filter("doc_id = 7"))
        ),
        [],
    )
    expected_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = materialise(stage(spark, docs_df, planted_dir))
        stage_id_counts.append(
            Counter(doc_id for (doc_id,) in docs_df.select("doc_id").collect())
        )
    filtered, deduplicated, decontaminated, mixed, encoded = stage_id_counts
    assert filtered == Counter([*CLEAN, None, *LEAKS, *COPIES, 7])
    assert deduplicated == Counter([*CLEAN, None, *LEAKS])
    assert decontaminated == Counter([*CLEAN, None])
    assert mixed.keys() < decontaminated.keys() and set(mixed.values()) == {1, 2}
    assert encoded == mixed


def test_token_manifest_totals_match_pipeline_output(spark, odd_corpus_dir, out_dir):
    totals_df = corpus_pipeline.run(spark, odd_corpus_dir, out_dir=out_dir).selectExpr(
        "count(*)", "max(start + n_tokens)"
    )
    assert (
        totals_df.first()
        == read_manifest(spark, out_dir)
        .selectExpr("sum(n_records)", "sum(n_tokens)")
        .first()
    )


def test_empty_corpus_returns_no_rows(spark, no_corpus_dir):
    assert corpus_pipeline.run(spark, no_corpus_dir).collect() == []
