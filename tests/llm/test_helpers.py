"""Tests for helpers shared by the corpus operators."""

import random
import re
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadtally.llm.batches import slices_by_weight, rebatch_by_group
from roadtally.llm.components import connected_components
from roadtally.llm.frames import with_running_total, exclude_doc_ids
from roadtally.llm.logistic import fit_logistic
from roadtally.llm.words import HashedWords, normalise_text, word_count
from tests.building import make_df
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_texts_df


def test_slices_fill_to_weight_limit_and_isolate_oversized_items():
    weights = np.array([2, 3, 9, 0, 5, 1])
    assert [
        weights[batch_slice].tolist() for batch_slice in slices_by_weight(weights, 5)
    ] == [[2, 3], [9], [0, 5], [1]]


@pytest.mark.parametrize("size", [1, 2, 3, 100])
def test_rebatching_preserves_rows_without_splitting_groups(size):
    keys = [1, 1, 1, 1, 1, 2, 3, 3, 4, 4, 4, 5]
    batches = [
        pa.record_batch({"key": keys[start : start + size]})
        for start in range(0, len(keys), size)
    ]
    rebatched_keys = [
        batch["key"].to_pylist() for batch in rebatch_by_group(batches, "key")
    ]
    assert sum(rebatched_keys, []) == keys
    assert all(
        previous[-1] != current[0] for previous, current in pairwise(rebatched_keys)
    )


def test_spark_and_python_tokenisation_match(spark):
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        "".join(f"a{chr(code_point)}" for code_point in range(300)),
    ]
    counts = HashedWords(text.encode() for text in texts).counts.tolist()
    assert collect_rows(
        make_df(spark, zip(texts), "text STRING").select(word_count("text"))
    ) == list(zip(counts))
    for text in map(str.encode, texts):
        assert normalise_text(text).split() == re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower()
        )


def test_ngram_hashes_match_iff_words_match():
    rng = random.Random(4)
    texts = [
        rng.choices([b"a", b"b", b"ab"], k=length) for length in (0, 3, 4, 60, 200)
    ]
    hashed_words = HashedWords(map(b" ".join, texts))
    words = sum(texts, [])
    _, starts = hashed_words.windows(4)
    pairs = {
        (ngram_hash, *words[start : start + 4])
        for ngram_hash, start in zip(
            hashed_words.rabin_karp(starts, 4), starts, strict=True
        )
    }
    assert len(starts) == 1 + 57 + 197
    assert (
        len(pairs)
        == len({pair[0] for pair in pairs})
        == len({pair[1:] for pair in pairs})
    )


def test_running_total_accumulates_across_range_partitions(spark, many_partitions):
    totals = with_running_total(
        spark.range(500).repartition(4), [F.desc("id")], F.col("id"), "total"
    )
    assert_rows_equal(
        totals, zip(range(499, -1, -1), accumulate(range(499, -1, -1)), strict=True)
    )


def test_exclude_doc_ids_matches_duplicate_and_null_ids(spark):
    docs = make_texts_df(
        spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (None, "e")]
    )
    filtered_df = exclude_doc_ids(
        docs, make_df(spark, [(1,), (None,)], "doc_id BIGINT")
    )
    assert filtered_df.columns == docs.columns
    assert_rows_equal(filtered_df.select("doc_id", "text"), [(2, "c")])


def test_connected_components_handles_shuffled_path_large_star_and_self_loop(spark):
    path_nodes = random.Random(3).sample(range(-20, 80), 100)
    edges = [
        *pairwise(path_nodes),
        *((900, leaf) for leaf in range(500, 800)),
        (1000, 1000),
    ]
    expected = [
        *((node, -20) for node in range(-19, 80)),
        *((node, 500) for node in (*range(501, 800), 900)),
    ]
    assert_rows_equal(
        connected_components(make_df(spark, edges, "a BIGINT, b BIGINT")), expected
    )


def test_logistic_regression_recovers_weights_and_returns_prior_for_empty_input():
    rng = np.random.default_rng(0)
    weights = np.array([1.5, -2.0, 0.0])
    features = rng.normal(size=(20_000, 3))
    labels = rng.random(20_000) < 1 / (1 + np.exp(-features @ weights))
    assert fit_logistic(features, labels, ridge=1.0) == pytest.approx(weights, abs=0.1)
    assert fit_logistic(features[:0], labels[:0], 1.0, weights) == pytest.approx(
        weights
    )
