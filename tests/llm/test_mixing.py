"""Tests for source mixing against a reference water-filling allocation and fair queueing guarantees."""

import random
import re
from collections import Counter
from itertools import accumulate, cycle

import pytest

from roadtally.llm import jobs, mixing
from tests.building import make_df
from tests.comparing import assert_rows_equal, get_physical_plan, collect_rows, run_sql
from tests.llm.corpus import with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id BIGINT, source STRING, text STRING"
WEIGHTS_SCHEMA = "source STRING, weight DOUBLE"


def compute_expected_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)),
            cycle([3, 1, 2]),
            strict=False,
        )
    )
    targets, budget = {}, 1.5 * sum(sizes.values())
    while capped_sources := [
        source
        for source in weights
        if budget * weights[source] / sum(weights.values()) > 2 * sizes[source]
    ]:
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]
    return targets | {
        source: budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }


def assert_meets_targets(report_df, docs):
    doc_sizes = {doc_id: len((text or "").encode().split()) for doc_id, _, text in docs}
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for doc_id, source, _ in docs:
        source_sizes[source] += doc_sizes[doc_id]
        max_doc_sizes[source] = max(max_doc_sizes[source], doc_sizes[doc_id])
    targets = compute_expected_targets(source_sizes)
    expected = [
        (doc_id, doc_sizes[doc_id], source_sizes[source], float(targets[source]))
        for doc_id, source, _ in docs
    ]
    assert_rows_equal(
        report_df.select("doc_id", "size", "source_size", "target"), expected
    )
    for row in report_df.collect():
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_sizes[source]
        for source, target in targets.items()
    )
    assert (
        0
        <= 1.5 * source_sizes.total() - sampled_sizes.total()
        <= max(max_doc_sizes.values())
    )


@pytest.fixture(scope="module")
def uneven_docs():
    """Return documents skewed to one source. The last two names sort differently by code point than by UTF-16 unit."""
    rng = random.Random(9)
    sources = rng.choices(
        ["hot", "Hot", "", None, "\uff5e", "\U0001f6a6"], [30, 8, 1, 5, 9, 3], k=600
    )
    return [
        *(
            (doc_id, source, "w " * rng.randrange(40))
            for doc_id, source in enumerate(sources)
        ),
        (600, "blank", None),
    ]


def test_sample_mix_meets_targets_without_python_on_executors(
    spark, sample_dir, monkeypatch
):
    def write_parquet_spy(df, path):
        plans.append(get_physical_plan(df))
        df.write.parquet(path)

    plans = []
    monkeypatch.setattr("roadtally.sources.workspace.write_parquet", write_parquet_spy)
    report_df = jobs.source_mix(spark, sample_dir)
    assert_meets_targets(
        report_df,
        collect_rows(run_sql("SELECT doc_id, source, text FROM documents", sample_dir)),
    )
    assert plans
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD", get_physical_plan(report_df) + "".join(plans)
    )


def test_redistributes_exhausted_source_budget_regardless_of_partitioning(
    spark, uneven_docs, many_partitions
):
    docs_df = make_df(spark, uneven_docs, DOCUMENTS_SCHEMA)
    report_df = jobs.build_training_mix(docs_df).report()
    assert_meets_targets(report_df, uneven_docs)
    assert_rows_equal(
        jobs.build_training_mix(docs_df.repartition(7)).report(), report_df
    )


def test_every_stream_prefix_has_target_proportions(spark, uneven_docs):
    weights_df = make_df(
        spark,
        [("hot", 3.0), (None, 1.0), ("Hot", -1.0), ("unknown", 9.0)],
        WEIGHTS_SCHEMA,
    )
    mix = mixing.plan_mix(
        mixing.compute_document_sizes(make_df(spark, uneven_docs, DOCUMENTS_SCHEMA)),
        weights_df,
        budget_share=0.6,
        max_epochs=3,
    )
    stream = mix.stream.sort("reached").collect()
    sampled_sizes = Counter()
    assert [row.reached for row in stream] == list(
        accumulate(row.size for row in stream)
    )
    for row in stream:
        sampled_sizes[row.source] += row.size
        assert abs(sampled_sizes["hot"] / 3 - sampled_sizes[None]) <= 40
    assert sampled_sizes.keys() == {"hot", None}
    epochs = [row.epoch for row in stream if row.source is None]
    assert epochs == sorted(epochs) and epochs[-1] == 1


def test_applying_mix_repeats_whole_rows(spark):
    rows = [(1, "a", "x y"), (1, "a", "x y"), (None, None, "z"), (2, "a", None)]
    docs_df = with_conflicting_columns(make_df(spark, rows, DOCUMENTS_SCHEMA))
    sizes_df = mixing.compute_document_sizes(docs_df)
    mixed_df = mixing.plan_mix(
        sizes_df,
        mixing.assign_cyclic_weights(sizes_df, (1,)),
        budget_share=9,
        max_epochs=2,
    ).apply(docs_df)
    assert mixed_df.columns == docs_df.columns
    assert_rows_equal(mixed_df, 2 * collect_rows(docs_df.dropna(subset="text")))
