"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadtally.llm import near_dedup
from roadtally.llm.minhash import MinHash
from roadtally.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from roadtally.llm.prefix_filter import rare_shingle_buckets
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, make_texts_df, generate_words


def brute_force_clusters(texts, width):
    shingles = []
    for text in texts:
        words = re.findall(
            r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        )
        shingles.append(
            {
                tuple(words[i : i + width])
                for i in range(max(len(words) - width + 1, bool(words)))
            }
        )
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            shingles[a]
            and labels[a] != labels[b]
            and 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def apply_random_edits(rng, words, n_edits):
    edited = list(words)
    for position in rng.sample(range(len(edited)), n_edits):
        edited[position] = f"edit{rng.random()}"
    return " ".join(edited)


def compute_signatures(minhash, texts):
    sketches = pa.Table.from_batches(
        minhash.sketch([pa.record_batch({"text": [text.encode() for text in texts]})])
    )
    return np.frombuffer(b"".join(sketches["signature"].to_pylist()), np.uint8).reshape(
        len(texts), -1
    )


@pytest.mark.parametrize(("width", "block_shingles"), [(2, 250_000), (5, 2000)])
def test_groups_near_threshold_match_brute_force(spark, width, block_shingles):
    rng = random.Random(width)
    texts = [
        apply_random_edits(rng, base, rng.randint(0, 22 // width))
        for base in [generate_words(rng, 100) for _ in range(4)] * 40
    ]
    chain_words = generate_words(rng, 300)
    texts += [
        " ".join(chain_words[start : start + 100]) for start in range(0, 200, 8)
    ] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    expected = brute_force_clusters(texts, width)
    groups_df = find_near_duplicate_groups(
        make_texts_df(spark, enumerate(texts)),
        MinHash(width),
        block_shingles=block_shingles,
    )
    assert 15 < sum(is_kept for *_, is_kept in expected) < 120
    assert_rows_equal(groups_df.drop("n_rows"), expected)


def test_links_pair_at_threshold_but_not_just_below(spark):
    def make_text(prefix, n_words):
        return " ".join(f"{prefix}{number}" for number in range(n_words))

    docs_df = make_texts_df(
        spark,
        enumerate(
            [
                make_text("a", 1000),
                make_text("a", 800),
                make_text("b", 1000),
                make_text("b", 799),
            ]
        ),
    )
    assert_rows_equal(
        find_near_duplicate_groups(docs_df, MinHash(1)).select(
            "doc_id", "component_id"
        ),
        enumerate([0, 0, 2, 3]),
    )


def test_large_group_avoids_quadratic_edge_count(spark, many_partitions, monkeypatch):
    def components_spy(edges_df):
        edge_counts.append(edges_df.count())
        return original_components(edges_df)

    rng = random.Random(8)
    edge_counts = []
    original_components = near_dedup.connected_components
    monkeypatch.setattr(near_dedup, "connected_components", components_spy)
    base = generate_words(rng, 150)
    groups_df = find_near_duplicate_groups(
        make_texts_df(
            spark,
            (
                (doc_id, apply_random_edits(rng, base, doc_id % 2))
                for doc_id in range(3000)
            ),
        )
    )
    assert_rows_equal(groups_df.groupBy("component_id").count(), [(0, 3000)])
    assert sum(edge_counts) < 10 * 1500


def test_prefix_filtering_oversized_buckets_matches_brute_force(spark):
    rng = random.Random(5)
    template, *bases = (generate_words(rng, 100) for _ in range(3))
    suffixes = [generate_words(rng, rng.randint(8, 30)) for _ in range(120)]
    texts = [
        apply_random_edits(rng, template + suffix, rng.randint(0, 2))
        for suffix in suffixes + suffixes[:40]
    ]
    texts += [apply_random_edits(rng, base, rng.randint(5, 9)) for base in bases * 60]
    rng.shuffle(texts)
    expected = brute_force_clusters(texts, 2)
    assert 50 < sum(is_kept for *_, is_kept in expected) < 220
    groups_df = find_near_duplicate_groups(
        make_texts_df(spark, enumerate(texts)), MinHash(2), crowd_size=3
    )
    assert_rows_equal(groups_df.drop("n_rows"), expected)


def test_texts_sharing_only_a_template_avoid_quadratic_comparisons(spark, monkeypatch):
    def tiles_spy(candidates_df, block_shingles):
        pair_counts_df = candidates_df.groupBy("contest").agg(
            (F.count_if("challenges") * F.count("*")).alias("pairs")
        )
        comparison_counts.extend(row.pairs for row in pair_counts_df.collect())
        return original_tiles(candidates_df, block_shingles)

    rng = random.Random(6)
    comparison_counts = []
    original_tiles = near_dedup._tiles
    monkeypatch.setattr(near_dedup, "_tiles", tiles_spy)
    template = generate_words(rng, 150)
    docs_df = make_texts_df(
        spark,
        (
            (doc_id, " ".join(template + generate_words(rng, 28)))
            for doc_id in range(600)
        ),
    )
    assert (
        find_near_duplicate_groups(docs_df, crowd_size=10).filter("kept").count() == 600
    )
    assert sum(comparison_counts) < 600 * MinHash().bands


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_every_similar_pair_shares_a_rare_shingle_bucket(spark, threshold):
    rng = random.Random(7)
    shingles = [
        set(rng.sample("abcdefghijklmn", rng.randint(1, 14))) for _ in range(200)
    ]
    rows = [
        (doc_id, len(letters), " ".join(letters).encode())
        for doc_id, letters in enumerate(shingles)
    ]
    docs_df = make_df(spark, rows, "doc_id BIGINT, n_shingles BIGINT, text BINARY")
    buckets = [set() for _ in shingles]
    for row in rare_shingle_buckets(docs_df, MinHash(1, threshold)).collect():
        buckets[row.doc_id].add(row.bucket)
    pairs = combinations(range(len(shingles)), 2)
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]) >= threshold
    ]
    assert len(similar_pairs) > 100 and all(
        buckets[a] & buckets[b] for a, b in similar_pairs
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  B"),
        (3, "short"),
        (3, "a b c d e f"),
        (4, None),
        (5, None),
        (None, "a b"),
    ]
    docs_df = make_texts_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), [rows[0], *rows[4:]])


@pytest.mark.parametrize(("shared", "least", "most"), [(80, 1.0, 1.0), (54, 0.0, 0.01)])
def test_bayesian_filter_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs(
    shared, least, most
):
    minhash = MinHash(1)
    n_pairs = 2000
    n_unshared = (100 - shared) // 2
    texts = [
        " ".join(f"{pair}/{word}" for word in range(start, start + shared + n_unshared))
        for pair in range(n_pairs)
        for start in (0, n_unshared)
    ]
    signatures = compute_signatures(minhash, texts)
    left = np.arange(0, 2 * n_pairs, 2)
    match_rates = (signatures[left] == signatures[left + 1]).mean(axis=1)
    match_probability = shared / 100 + (1 - shared / 100) / 256
    assert match_rates.mean() == pytest.approx(match_probability, abs=0.003)
    assert match_rates.std() == pytest.approx(
        (match_probability * (1 - match_probability) / 256) ** 0.5, rel=0.1
    )
    assert (
        least <= len(minhash.plausible(signatures, left, left + 1)[0]) / n_pairs <= most
    )


def test_higher_miss_probability_prunes_earlier_and_infeasible_config_raises():
    strict = MinHash(miss_probability=1e-6)
    loose = MinHash(miss_probability=0.05)
    assert strict.band_width < loose.band_width
    assert all(np.less(strict.least_agreements, loose.least_agreements))
    with pytest.raises(ValueError, match="too few"):
        MinHash(threshold=0.01, hashes=32)
