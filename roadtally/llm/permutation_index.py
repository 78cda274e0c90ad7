"""Approximate maximum inner product search with a permutation index (Amato and Savino, 2008).

Each vector is represented by its nearest pivots, in order, and added to the posting list of each. A query
reads the posting lists of its own nearest pivots to compute its Spearman footrule distance to every vector
in them. The closest candidates are then reranked by exact inner product.

Vectors are hash-partitioned into shards by id, and each shard has its own inverted index. This avoids skew
from hot pivots or heavily duplicated vectors, and each task holds one shard and one block of queries.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtally.llm.batches import to_list_array, lengths_to_offsets, concat_ranges
from roadtally.llm.frames import materialise
from roadtally.llm.words import mix_hashes

_PERMUTATION_SCHEMA = (
    "vec_id long, embedding array<double>, length double, pivots array<int>"
)
_SIMILARITIES_PER_BATCH = 1 << 20
_MAX_PIVOT_SIMILARITY = 0.9


@dataclass(frozen=True)
class RerankConfig:
    """Controls how many of a shard's top candidates by footrule distance are reranked by exact inner product.

    The required depth depends on the data, so it is calibrated: `probes` queries per block are also run by
    brute force to find the depth that reaches the target `recall`, with a minimum of `at_least`. Candidates
    whose estimated score is `within` the given fraction of the k-th best are also reranked, with no limit.
    """

    recall: float = 0.98
    probes: int = 32
    at_least: int = 200
    within: float = 0.1


class Pivots(NamedTuple):
    """Unit pivot directions, and the centre subtracted from the pivots and the indexed vectors.

    Centring shifts all of a query's inner products by the same amount, and spreads out the vectors' directions.
    """

    directions: np.ndarray
    centre: np.ndarray


@dataclass(frozen=True)
class PermutationIndex:
    """The broadcast pivots, and a table of each valid vector with its distance from the centre and nearest pivots."""

    pivots: Broadcast
    entries: DataFrame
    shards: int

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        query_pivots: int = 192,
        rerank: RerankConfig | None = None,
        skip_own_id: bool = False,
        block_queries: int = 8192,
    ) -> DataFrame:
        """Return the approximate top k for each query (vec_id, embedding) as query_id, 1-based rank, vec_id and score.

        The score is the double-precision inner product, with ties broken by the smaller vec_id. If there are fewer
        than k candidates, all are returned. Queries are validated and deduplicated like the indexed vectors.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        query_df = _compute_permutations(
            _get_valid_vectors(queries), self.pivots, query_pivots, centred=False
        )
        n_blocks = max(1, -(-query_df.count() // block_queries))
        query_df = query_df.withColumn(
            "block", _hash_partition_id(n_blocks)
        ).withColumn("shard", _explode_partition_ids(self.shards))
        index_df = self.entries.withColumn(
            "shard", _hash_partition_id(self.shards)
        ).withColumn("block", _explode_partition_ids(n_blocks))
        search_args = (
            len(Pivots(*self.pivots.value).directions),
            k,
            rerank or RerankConfig(),
            skip_own_id,
        )
        shard_results = (
            query_df.groupBy("shard", "block")
            .cogroup(index_df.groupBy("shard", "block"))
            .applyInArrow(
                lambda block, shard: _search_shard(block, shard, *search_args),
                "query_id long, vec_id long, score double",
            )
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return shard_results.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)


def build_index(
    vectors: DataFrame,
    *,
    n_pivots: int = 4096,
    posted_pivots: int = 48,
    shard_values: int = 1 << 20,
    seed: int = 0,
) -> PermutationIndex:
    """Index every row (vec_id, embedding) under its `posted_pivots` nearest pivots by cosine similarity.

    The pivots are at most `n_pivots` vectors, sampled by id hash; no other vectors are collected to the
    driver or broadcast. Each shard holds about `shard_values` scalar values.

    A vector is dropped if it is null or zero, has a null or non-finite component or a null vec_id, or does
    not have the most common dimension. Rows are deduplicated by vec_id, keeping the lexicographically greatest
    vector. Other columns are ignored, and empty input gives an index that returns no results.
    """
    valid_df = materialise(_get_valid_vectors(vectors))
    top_dim_row = (
        valid_df.groupBy(F.size("embedding").alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
        .first()
    )
    dim, count = top_dim_row or (1, 0)
    id_hash = F.xxhash64(F.lit(seed), "vec_id")
    candidates = valid_df.filter(
        (F.size("embedding") == dim)
        & (F.pmod(id_hash, F.lit(count + 1)) < 2 * n_pivots + 20)
    )
    sample = candidates.orderBy(id_hash).limit(n_pivots)
    local_pivots = _choose_pivots(_to_matrix(sample.toArrow()["embedding"], dim))
    # Broadcast a plain tuple, because executors unpickle it without access to this package.
    pivots = vectors.sparkSession.sparkContext.broadcast(tuple(local_pivots))
    entries = _compute_permutations(valid_df, pivots, posted_pivots, centred=True)
    return PermutationIndex(pivots, entries, max(1, -(-count * dim // shard_values)))


def _choose_pivots(sample: np.ndarray) -> Pivots:
    """Centre and normalise the sample, dropping near-duplicate directions that would displace other pivots."""
    centre = sample.sum(axis=0) / max(1, len(sample))
    directions = _normalise_vectors(sample - centre)[0].astype(np.float32)
    is_distinct = [
        (directions[:row] @ directions[row] < _MAX_PIVOT_SIMILARITY).all()
        for row in range(len(directions))
    ]
    return Pivots(directions[is_distinct], centre)


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    embedding = F.col("embedding").cast("array<double>")
    is_finite = F.forall(embedding, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(embedding, lambda value: value != 0)
    )
    return (
        vectors.filter(is_valid)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(embedding).alias("embedding"))
    )


def _compute_permutations(
    vectors: DataFrame, pivots: Broadcast, depth: int, *, centred: bool
) -> DataFrame:
    matching_dim_df = vectors.filter(
        F.size("embedding") == len(Pivots(*pivots.value).centre)
    )
    return materialise(
        matching_dim_df.mapInArrow(
            partial(_add_nearest_pivots, pivots, depth, centred), _PERMUTATION_SCHEMA
        )
    )


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def _to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return (
        pa.chunked_array(list_array)
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(list_array), width)
    )


def _normalise_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit vectors and L2 norms. Zero vectors stay zero."""
    norms = np.hypot.reduce(vectors, axis=1, keepdims=True, initial=0)
    return vectors / np.where(norms > 0, norms, 1), norms.ravel()


def _add_nearest_pivots(
    shared: Broadcast, depth: int, centred: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pivots, centre = shared.value
    depth = min(depth, len(pivots))
    chunk_size = 1 + _SIMILARITIES_PER_BATCH // max(len(pivots), 1)
    for chunk in (
        batch[start : start + chunk_size]
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        directions, norms = _normalise_vectors(
            _to_matrix(chunk["embedding"], len(centre)) - centre * centred
        )
        distances = -(directions.astype(np.float32) @ pivots.T)
        nearest = np.argpartition(distances, depth - 1, axis=1)[:, :depth]
        ordered = np.take_along_axis(
            nearest, np.argsort(np.take_along_axis(distances, nearest, axis=1)), axis=1
        )
        permutations = to_list_array(
            ordered.astype(np.int32).ravel(), np.full(len(chunk), depth)
        )
        yield chunk.append_column("length", pa.array(norms)).append_column(
            "pivots", permutations
        )


class InvertedIndex:
    """Posting lists mapping each pivot to the rows whose permutation contains it, and its rank in each."""

    def __init__(self, permutations: np.ndarray, n_pivots: int):
        self._n_rows, self._depth = permutations.shape
        self._sizes = np.bincount(permutations.ravel(), minlength=n_pivots)
        self._starts = lengths_to_offsets(self._sizes)
        self._rows, self._places = np.divmod(
            np.argsort(permutations.ravel(), kind="stable"), self._depth
        )

    def closeness(self, permutation: np.ndarray) -> np.ndarray:
        """Return, for each row, half the reduction in footrule distance relative to a row with no shared pivots.

        A pivot missing from a list gets `missing_rank`, just past the end of the longer list. A shared pivot at
        ranks a and b contributes |a - b| instead of (missing_rank - a) + (missing_rank - b), which reduces the
        distance by 2 * (missing_rank - max(a, b)).
        """
        missing_rank = max(self._depth, len(permutation))
        sizes = self._sizes[permutation]
        postings = concat_ranges(self._starts[permutation], sizes)
        max_ranks = np.maximum(
            self._places[postings], np.repeat(np.arange(len(permutation)), sizes)
        )
        return np.bincount(self._rows[postings], missing_rank - max_ranks, self._n_rows)


class _Shard:
    """A shard's vectors, sorted by id, and their inverted index."""

    def __init__(self, entries: pa.Table, n_pivots: int):
        entries = entries.sort_by("vec_id")
        self.ids = entries["vec_id"].to_numpy()
        self._lengths = entries["length"].to_numpy()
        self._vectors = _to_matrix(entries["embedding"], -1)
        self._files = InvertedIndex(_to_matrix(entries["pivots"], -1), n_pivots)

    def estimates(self, permutation: np.ndarray) -> np.ndarray:
        """Estimate each vector's score. Closeness grows roughly as cosine squared; equal norms give footrule order."""
        return self._lengths * np.sqrt(1 + self._files.closeness(permutation))

    def nearest(
        self, query: np.ndarray, rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top k of `rows` by inner product, and their scores. Identical vectors get identical scores."""
        scores = (self._vectors[rows] * query).sum(axis=1)
        top_k = np.argsort(-scores, kind="stable")[:k]
        return rows[top_k], scores[top_k]

    def depths_needed(
        self, query: np.ndarray, permutation: np.ndarray, k: int
    ) -> np.ndarray:
        """Return the 1-based rank by estimated score of each of the query's k exact nearest neighbours."""
        estimates = self.estimates(permutation)
        exact_top_k = np.argpartition(-(self._vectors @ query), k - 1)[:k]
        return (estimates > estimates[exact_top_k, None]).sum(axis=1) + 1


def _search_shard(
    query_block: pa.Table,
    entries: pa.Table,
    n_pivots: int,
    k: int,
    rerank: RerankConfig,
    skip_own_id: bool,
) -> pa.Table:
    results = {
        "query_id": [np.empty(0, np.int64)],
        "vec_id": [np.empty(0, np.int64)],
        "score": [np.empty(0)],
    }
    if len(query_block) and len(entries):
        shard = _Shard(entries, n_pivots)
        effective_k = min(k + skip_own_id, len(entries))
        # Sort by id hash so that the first queries form a reproducible random sample.
        query_block = query_block.take(
            np.argsort(mix_hashes(query_block["vec_id"].to_numpy().astype(np.uint64)))
        )
        queries = list(
            zip(
                _to_matrix(query_block["embedding"], -1),
                _to_matrix(query_block["pivots"], -1),
                strict=True,
            )
        )
        required_depth = np.quantile(
            [
                shard.depths_needed(*probe, effective_k)
                for probe in queries[: rerank.probes]
            ],
            rerank.recall,
        )
        depth = min(
            max(effective_k, rerank.at_least, round(required_depth)), len(entries)
        )
        for query_id, (query, permutation) in zip(
            query_block["vec_id"].to_numpy(), queries, strict=True
        ):
            estimates = shard.estimates(permutation)
            top_estimates = np.sort(np.partition(estimates, -depth)[-depth:])
            rows = np.flatnonzero(
                estimates
                >= min(
                    top_estimates[0], (1 - rerank.within) * top_estimates[-effective_k]
                )
            )
            rows, scores = shard.nearest(
                query, rows[shard.ids[rows] != query_id] if skip_own_id else rows, k
            )
            results["query_id"].append(np.full(len(rows), query_id))
            results["vec_id"].append(shard.ids[rows])
            results["score"].append(scores)
    return pa.table({name: np.concatenate(chunks) for name, chunks in results.items()})
