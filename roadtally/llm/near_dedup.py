"""Near-duplicate detection: MinHash LSH candidates, pruned by a Bayesian test and verified on full shingle sets.

Duplicate groups can be arbitrarily large, so candidate pairs are never materialised as rows:

1. Documents with identical shingle sets are deduplicated.
2. Each member of a band bucket is compared with the bucket's leader, which connects most of a group in linear time.
3. If a bucket still spans several components, the members outside its largest component are compared
   with all others. Every pair that shares a band is therefore either tested or already connected.
4. Templated texts can skew a bucket without meeting the similarity threshold. Before step 3, skewed buckets
   are pruned with an exact prefix filter on their rarest shingles, which drops no edges.

Comparisons run in tiles of two size-bounded blocks, first on signatures alone. Text is joined in only for
documents with a surviving pair, and each tile returns only the edges needed to connect them.

Per-bucket aggregates are materialised before they are joined back to the members. Spark would otherwise run
the aggregate and the join in one stage, and could not split a skewed bucket across tasks.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.llm.batches import (
    slices_by_weight,
    concat_ranges,
    run_boundaries,
    rebatch_by_group,
)
from roadtally.llm.components import connected_components
from roadtally.llm.frames import materialise, exclude_doc_ids
from roadtally.llm.minhash import SKETCH_SCHEMA, MinHash
from roadtally.llm.prefix_filter import rare_shingle_buckets
from roadtally.llm.words import utf8_bytes

# A tile compares its left block with its right block, or a single block with itself. Rows are sorted in this order.
_LEFT, _SINGLE, _RIGHT = 0, 1, 2
# Fixed per-document cost, in shingles, so that blocks of short texts are bounded too.
_DOCUMENT_OVERHEAD = 200
_PAIRS_PER_BATCH = 50_000
_MIN_BLOCK_FRACTION = 1 / 8


def find_near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash | None = None,
    *,
    block_shingles: int = 250_000,
    crowd_size: int = 1000,
) -> DataFrame:
    """Return one row per doc_id with n_shingles, component_id (the smallest id in its component), kept and n_rows.

    Text is tokenised on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as one
    shingle. Null or blank texts never match. Rows that share a doc_id are treated as one document,
    represented by the text with the most shingles; n_rows counts them. Rows with a null id form one such
    document, which is kept and never matches. Other columns are ignored, and empty input gives an empty
    result. `block_shingles` bounds memory per task. A bucket is treated as skewed if more than
    `crowd_size` members are outside its largest component. Neither setting drops any matches.
    """
    return _cluster_documents(
        docs, minhash or MinHash(), block_shingles, crowd_size
    ).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash | None = None,
    *,
    block_shingles: int = 250_000,
    crowd_size: int = 1000,
) -> DataFrame:
    """Keep the row with the smallest doc_id in each group from `find_near_duplicate_groups`, with all its columns."""
    groups = _cluster_documents(docs, minhash or MinHash(), block_shingles, crowd_size)
    duplicates = materialise(groups.filter(~F.col("kept") | (F.col("n_rows") > 1)))
    unique_docs = exclude_doc_ids(docs, duplicates)
    repeated_ids = duplicates.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    join_condition = docs["doc_id"].eqNullSafe(repeated_ids["doc_id"]) & (
        _text_hash() == repeated_ids["text_hash"]
    )
    return unique_docs.union(
        docs.join(repeated_ids, join_condition, "left_semi").dropDuplicates(["doc_id"])
    )


def _cluster_documents(
    docs: DataFrame, minhash: MinHash, block_shingles: int, crowd_size: int
) -> DataFrame:
    texts = docs.select(
        F.col("doc_id").cast("long"),
        _text_hash().alias("text_hash"),
        utf8_bytes("text"),
    )
    sketches = materialise(
        texts.mapInArrow(
            minhash.sketch, f"doc_id long, text_hash long, {SKETCH_SCHEMA}"
        )
        .groupBy("doc_id")
        .agg(
            F.max(F.struct("n_shingles", "text_hash", "digest", "signature")).alias(
                "best"
            ),
            F.count("*").alias("n_rows"),
        )
        .select("doc_id", "n_rows", "best.*")
    )
    is_matchable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    distinct_sets = materialise(
        sketches.filter(is_matchable)
        .groupBy("digest")
        .agg(
            F.min(F.struct("doc_id", "text_hash", "n_shingles", "signature")).alias(
                "first"
            )
        )
        .select("digest", "first.*")
    )
    members = materialise(_find_candidate_buckets(distinct_sets, minhash))
    candidate_sets = distinct_sets.drop("digest").join(
        members.select("doc_id").distinct(), "doc_id"
    )
    candidates = materialise(
        texts.join(candidate_sets, ["doc_id", "text_hash"]).dropDuplicates(
            ["doc_id", "text_hash"]
        )
    )

    def find_components(comparisons: DataFrame) -> DataFrame:
        return connected_components(
            _find_verified_edges(comparisons, candidates, minhash, block_shingles)
        )

    merges = [find_components(_build_leader_comparisons(members))]
    non_leaders = _get_non_leader_members(members, merges)
    multi_component_buckets = _find_multi_component_buckets(non_leaders)
    comparisons = _build_cross_component_comparisons(
        non_leaders, multi_component_buckets
    )
    skewed_buckets = multi_component_buckets.filter(
        F.col("challengers") > crowd_size
    ).select("bucket", "challengers")
    if not skewed_buckets.isEmpty():
        skewed_docs = materialise(
            non_leaders.join(skewed_buckets, "bucket")
            .groupBy("doc_id")
            .agg(F.max("challengers").alias("met"))
        )
        shingle_members = rare_shingle_buckets(
            candidates.join(skewed_docs, "doc_id", "left_semi"), minhash
        )
        merges.append(
            find_components(
                _relabel_components(_build_leader_comparisons(shingle_members), merges)
            )
        )
        comparisons = _prune_skewed_comparisons(
            _get_non_leader_members(members, merges),
            skewed_buckets,
            skewed_docs,
            _get_non_leader_members(shingle_members, merges),
        )
    merges.append(find_components(comparisons))
    initial_labels = distinct_sets.select("digest", F.col("doc_id").alias("component"))
    labelled = sketches.filter(is_matchable).join(
        _relabel_components(initial_labels, merges), "digest"
    )
    return labelled.unionByName(
        sketches.filter(~is_matchable).withColumn("component", F.col("doc_id"))
    ).select(
        "doc_id",
        "n_shingles",
        F.col("component").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("component")).alias("kept"),
        "n_rows",
        "text_hash",
    )


def _text_hash() -> Column:
    return F.xxhash64(utf8_bytes("text"))


def _relabel_components(df: DataFrame, merges: Iterable[DataFrame]) -> DataFrame:
    """Update the `component` column by applying each label mapping in `merges` in order."""
    for labels in merges:
        mapping = labels.select(
            F.col("node").alias("component"), F.col("component").alias("merged")
        )
        df = df.join(mapping, "component", "left")
        df = df.withColumn("component", F.coalesce("merged", "component")).drop(
            "merged"
        )
    return df


def _find_candidate_buckets(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the members of each multi-document LSH bucket, with the bucket's band and leader (smallest doc_id)."""
    width = minhash.band_width
    band_bits = minhash.bands.bit_length()
    bands = sketches.select(
        "doc_id",
        "signature",
        F.explode(F.sequence(F.lit(0), F.lit(minhash.bands - 1))).alias("band"),
    )
    band_hash = F.xxhash64(
        F.substring("signature", F.col("band") * width + 1, F.lit(width))
    )
    postings = bands.select(
        (F.shiftleft(band_hash, band_bits) + F.col("band")).alias("bucket"), "doc_id"
    )
    leaders = materialise(
        postings.groupBy("bucket")
        .agg(F.min("doc_id").alias("leader"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    band = F.col("bucket").bitwiseAND(2**band_bits - 1).cast("int")
    return postings.join(leaders, "bucket").select(
        "bucket", band.alias("band"), "leader", "doc_id"
    )


def _build_leader_comparisons(members: DataFrame) -> DataFrame:
    """Build one comparison group per leader, comparing it with the members of every bucket it leads."""
    return members.select(
        F.col("leader").alias("contest"),
        F.lit(0).alias("band"),
        "doc_id",
        F.col("doc_id").alias("component"),
        (F.col("doc_id") == F.col("leader")).alias("challenges"),
    ).distinct()


def _get_non_leader_members(
    members: DataFrame, merges: Iterable[DataFrame]
) -> DataFrame:
    """Return bucket members with their current components, excluding leaders, which have already been compared."""
    non_leaders = members.filter(F.col("doc_id") != F.col("leader")).drop("leader")
    return _relabel_components(
        non_leaders.withColumn("component", F.col("doc_id")), merges
    )


def _find_multi_component_buckets(non_leaders: DataFrame) -> DataFrame:
    """Return buckets that span several components, with the `largest` and counts of `members` and `challengers`.

    `challengers` counts the members outside the largest component.
    """
    return materialise(
        non_leaders.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "component"))["component"].alias("largest"),
            F.sum("count").alias("members"),
            (F.sum("count") - F.max("count")).alias("challengers"),
        )
        .filter(F.col("challengers") > 0)
    )


def _build_cross_component_comparisons(
    non_leaders: DataFrame, multi_component_buckets: DataFrame
) -> DataFrame:
    """Build one comparison group per bucket, using the members outside its largest component as probes."""
    is_probe = (F.col("component") != F.col("largest")).alias("challenges")
    group_id = F.col("bucket").alias("contest")
    return non_leaders.join(multi_component_buckets, "bucket").select(
        group_id, "band", "doc_id", "component", is_probe
    )


def _prune_skewed_comparisons(
    band_members: DataFrame,
    skewed_buckets: DataFrame,
    skewed_docs: DataFrame,
    shingle_members: DataFrame,
) -> DataFrame:
    """Build comparison groups, routing each of `skewed_docs` to its band or shingle buckets, whichever is cheaper.

    A document leaves its skewed band buckets and probes its shingle buckets, unless their total size exceeds its
    band comparison cost (`met`). A similar pair is thus compared in a shingle bucket if either document moved,
    and in a band bucket otherwise.
    """
    shingle_candidates = materialise(
        shingle_members.join(_find_multi_component_buckets(shingle_members), "bucket")
    )
    band_routed_docs = materialise(
        shingle_candidates.groupBy("doc_id")
        .agg(F.sum("members").alias("members"))
        .join(skewed_docs, "doc_id")
        .filter(F.col("members") > F.col("met"))
        .select("doc_id", F.lit(True).alias("stays"))
    )
    shingle_comparisons = shingle_candidates.join(
        band_routed_docs, "doc_id", "left"
    ).select(
        F.col("bucket").alias("contest"),
        F.lit(0).alias("band"),
        "doc_id",
        "component",
        F.col("stays").isNull().alias("challenges"),
    )
    probed_groups = materialise(
        shingle_comparisons.filter("challenges").select("contest").distinct()
    )
    remaining = materialise(
        band_members.join(skewed_buckets, "bucket", "left")
        .join(band_routed_docs, "doc_id", "left")
        .filter(F.col("challengers").isNull() | F.col("stays"))
        .select(band_members.columns)
    )
    return _build_cross_component_comparisons(
        remaining, _find_multi_component_buckets(remaining)
    ).unionByName(shingle_comparisons.join(probed_groups, "contest"))


def _find_verified_edges(
    comparisons: DataFrame, candidates: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    """Find edges between components by comparing each probe row (`challenges`) with the rest of its group (`contest`).

    Which of several equivalent edges a task returns depends on row order. The edges are therefore materialised
    before any shuffle, where mixing partial output from a failed attempt and its retry could lose connectivity.
    """
    entrants = materialise(
        comparisons.join(
            candidates.select("doc_id", "n_shingles", "signature"), "doc_id"
        )
    )
    tiles = _tiles(entrants, block_shingles)
    candidate_rows = _repartition_by_tile(tiles).mapInArrow(
        partial(_filter_candidate_rows, minhash), tiles.schema
    )
    with_texts = candidate_rows.join(candidates.select("doc_id", "text"), "doc_id")
    return materialise(
        _repartition_by_tile(with_texts).mapInArrow(
            partial(_verify_candidate_pairs, minhash), "a long, b long"
        )
    )


def _tiles(entrants: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition each comparison group into blocks, probe blocks first, and replicate each block to its tiles.

    Probes are replicated once per non-probe (target) block, so small target blocks are cheap when probes are few.
    """
    is_probe = F.col("challenges")
    block = F.col("block")
    other_block = F.col("other")

    def estimate_blocks(condition: Column) -> Column:
        return (
            F.sum(
                F.when(condition, F.col("n_shingles") + _DOCUMENT_OVERHEAD).otherwise(0)
            )
            / block_shingles
        )

    target_block_fraction = F.least(
        F.greatest(estimate_blocks(is_probe), F.lit(_MIN_BLOCK_FRACTION)), F.lit(1.0)
    )
    count_exprs = [
        F.ceil(estimate_blocks(is_probe)),
        F.ceil(estimate_blocks(~is_probe) / target_block_fraction),
    ]
    block_counts = materialise(
        entrants.groupBy("contest")
        .agg(*count_exprs)
        .toDF("contest", "active", "passive")
    )
    n_probe_blocks = F.col("active")
    n_target_blocks = F.col("passive")
    id_hash = F.xxhash64("doc_id")
    n_replicas = F.when(is_probe, n_probe_blocks + n_target_blocks).otherwise(
        n_probe_blocks
    )
    return (
        entrants.join(block_counts, "contest")
        .withColumn(
            "block",
            F.when(is_probe, F.pmod(id_hash, n_probe_blocks)).otherwise(
                n_probe_blocks + F.pmod(id_hash, n_target_blocks)
            ),
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_replicas - 1)))
        .select(
            F.xxhash64(
                "contest", F.least(block, other_block), F.greatest(block, other_block)
            ).alias("tile"),
            F.when(block < other_block, _LEFT)
            .when(block > other_block, _RIGHT)
            .otherwise(_SINGLE)
            .alias("side"),
            *("band", "doc_id", "component", "signature"),
        )
    )


def _repartition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition("tile").sortWithinPartitions("tile", "side")


def _iter_candidate_pairs(
    minhash: MinHash, tiles: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield cross-component row pairs that pass the Bayesian test, skipping those covered by an earlier band."""
    side, band, component = (
        tiles[name].to_numpy() for name in ("side", "band", "component")
    )
    signatures = np.frombuffer(
        b"".join(tiles["signature"].to_pylist()), np.uint8
    ).reshape(len(tiles), -1)
    bounds = run_boundaries(tiles["tile"].to_numpy())
    rows = np.arange(len(tiles))
    left_ends = bounds[:-1] + np.add.reduceat(
        side == _LEFT, bounds[:-1], dtype=np.int64
    )
    right_starts = np.maximum(np.repeat(left_ends, np.diff(bounds)), rows + 1)
    pair_counts = np.where(
        side == _RIGHT, 0, np.repeat(bounds[1:], np.diff(bounds)) - right_starts
    )
    for chunk in slices_by_weight(pair_counts, _PAIRS_PER_BATCH):
        left = np.repeat(rows[chunk], pair_counts[chunk])
        right = concat_ranges(right_starts[chunk], pair_counts[chunk])
        is_cross_component = component[left] != component[right]
        left, right = minhash.plausible(
            signatures, left[is_cross_component], right[is_cross_component]
        )
        is_new_pair = minhash.first_shared_band(signatures, left, right) >= band[left]
        yield left[is_new_pair], right[is_new_pair]


def _filter_candidate_rows(
    minhash: MinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep only the rows that appear in at least one candidate pair."""
    for tiles in rebatch_by_group(batches, "tile"):
        is_candidate = np.zeros(len(tiles), bool)
        for left, right in _iter_candidate_pairs(minhash, tiles):
            is_candidate[left] = is_candidate[right] = True
        yield tiles.filter(is_candidate)


def _verify_candidate_pairs(
    minhash: MinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs on their full shingle sets and yield edges, skipping pairs that are already connected."""
    for tiles in rebatch_by_group(batches, "tile"):
        shingle_sets = minhash.full_sets(tiles["text"].to_pylist())
        components, component_index = np.unique(
            tiles["component"].to_numpy(), return_inverse=True
        )
        labels = components.copy()
        for left, right in _iter_candidate_pairs(minhash, tiles):
            for start, stop in pairwise(run_boundaries(left)):
                left_label = labels[component_index[left[start]]]
                candidates = right[start:stop]
                unconnected = candidates[
                    labels[component_index[candidates]] != left_label
                ]
                if len(unconnected) and len(
                    matches := unconnected[
                        shingle_sets.similar(left[start], unconnected)
                    ]
                ):
                    labels_to_merge = np.append(
                        labels[component_index[matches]], left_label
                    )
                    labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        yield pa.record_batch({"a": components, "b": labels}).filter(
            components != labels
        )
