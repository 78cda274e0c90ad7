"""Tests for the permutation index against brute-force inner product search."""

import numpy as np
import pytest

from roadtally.llm import jobs
from roadtally.llm.permutation_index import InvertedIndex, RerankConfig, build_index
from tests.building import make_df
from tests.comparing import assert_rows_equal, collect_rows, run_sql
from tests.llm.corpus import with_conflicting_columns

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def brute_force_knn(vectors, query_ids, k):
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        ranked_ids = [
            int(vec_id)
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1]
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        )


def recall(results, vectors, query_ids):
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_knn(vectors, query_ids, 20)
    }
    assert len(results) == len(expected)
    assert [score for *_, score in results] == pytest.approx(
        [vectors[query_id] @ vectors[vec_id] for query_id, _, vec_id, _ in results]
    )
    return len(
        expected & {(query_id, vec_id) for query_id, _, vec_id, _ in results}
    ) / len(expected)


def test_closeness_ranking_matches_spearman_footrule():
    rng = np.random.default_rng(0)
    rows = np.array([rng.permutation(20)[:5] for _ in range(50)])
    query = rng.permutation(20)[:8]

    def get_pivot_ranks(permutation):
        return np.array(
            [
                [*permutation, pivot].index(pivot) if pivot in permutation else 8
                for pivot in range(20)
            ]
        )

    footrule = np.array(
        [np.abs(get_pivot_ranks(row) - get_pivot_ranks(query)).sum() for row in rows]
    )
    assert len(set(footrule + 2 * InvertedIndex(rows, 20).closeness(query))) == 1


def test_job_reaches_90_percent_recall_on_sample(spark, sample_dir):
    rows = collect_rows(
        run_sql("SELECT embedding FROM embeddings ORDER BY vec_id", sample_dir)
    )
    vectors = np.array([vector for (vector,) in rows])
    assert (
        recall(
            collect_rows(jobs.nearest_neighbours(spark, sample_dir)),
            vectors,
            range(0, len(vectors), 20),
        )
        >= 0.9
    )


@pytest.mark.parametrize(
    "shape", ["sphere", "varied_lengths", "off_centre", "one_dense_cluster"]
)
def test_recall_holds_across_data_distributions(spark, shape):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(9000, 48))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if shape == "varied_lengths":
        vectors *= rng.lognormal(0, 0.5, (9000, 1))
    elif shape == "off_centre":
        vectors += 0.3
    elif shape == "one_dense_cluster":
        vectors[::3] = vectors[0] + 0.02 * vectors[::3]
    vectors_df = make_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    neighbours_df = build_index(vectors_df).search(
        vectors_df.filter("vec_id % 50 = 0"), 20, skip_own_id=True
    )
    assert recall(collect_rows(neighbours_df), vectors, range(0, 9000, 50)) >= 0.9


def test_sharded_batched_search_matches_brute_force_and_breaks_ties_by_lowest_id(
    spark, many_partitions
):
    vectors = np.random.default_rng(2).integers(1, 4, (300, 3)) * np.array(
        [1.0, -1.0, 0.5]
    )
    vectors_df = with_conflicting_columns(
        make_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    )
    index = build_index(vectors_df, shard_values=200)
    neighbours_df = index.search(
        vectors_df.filter("vec_id < 40"),
        7,
        rerank=RerankConfig(at_least=300),
        skip_own_id=True,
        block_queries=9,
    )
    assert index.shards == 5
    assert_rows_equal(neighbours_df, brute_force_knn(vectors, range(40), 7))


def test_ignores_invalid_vectors_and_deduplicates_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [np.nan, 1.0],
        [-np.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-1e-30, 0.0]),
        (3, [1e30, 2.0]),
    ]
    vectors_df = make_df(
        spark,
        [*valid_rows, (None, [5.0, 5.0]), *enumerate(invalid_vectors, 4)],
        VECTORS_SCHEMA,
    )
    neighbours_df = build_index(vectors_df).search(
        vectors_df.filter("vec_id NOT IN (2, 3)"), 20
    )
    assert_rows_equal(
        neighbours_df, [(1, 1, 3, 1e30), (1, 2, 1, 1.0), (1, 3, 2, -1e-30)]
    )
