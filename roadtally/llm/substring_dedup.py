"""Cross-document substring deduplication using Rabin-Karp hashes of sliding word windows.

Spark hash-partitions the windows into buckets, finds those that occur in multiple documents, regroups them
by document and merges them into maximal spans. There is one window per word, so windows are shuffled in
compressed binary packs, at about ten bytes per window. When the bucket count would make packs too small,
a multi-stage shuffle is used, with each stage resolving one digit of the bucket id.

Identical windows are combined map-side before every shuffle. One representative goes to the hash bucket and
the rest are partitioned by document, so frequent passages do not cause bucket skew.

The bucket count scales with the corpus, and a second, independent hash selects the bucket. This keeps the
collision probability at about 1e-13 per window, regardless of corpus size.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from roadtally.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    run_boundaries,
    rebatch_by_size,
)
from roadtally.llm.frames import materialise, total_bytes
from roadtally.llm.spans import SPANS_SCHEMA, merge_spans
from roadtally.llm.words import HashedWords, mix_hashes, utf8_bytes

# Base of the bucketing hash: the first 64 fractional bits of the square root of 3.
_BUCKET_BASE = 0xBB67AE8584CAA73B
_BATCH_BYTES = 4 << 20
_WINDOW_DTYPE = np.dtype(
    [
        ("hash", "<u8"),
        ("doc_id", "<i8"),
        ("position", "<i4"),
        ("bucket", "<u4"),
        ("state", "u1"),
    ]
)
# Window states. _OPEN: no match in an earlier document so far. _BEATEN: duplicates a window of an earlier document.
# _ECHO: a repeat within one document, removed only if its representative is. _ECHOED: that representative, still open.
_OPEN, _ECHOED, _ECHO, _BEATEN = range(4)
_METADATA_BYTES = _WINDOW_DTYPE.itemsize - 8
_PACK_SCHEMA = "route long, pack binary"


def remove_repeated_passages(
    docs: DataFrame,
    *,
    window_words: int = 50,
    bucket_bytes: int = 4 << 20,
    fan_out: int = 8192,
) -> DataFrame:
    """Remove passages found in earlier documents, returning doc_id, text, n_words, n_removed and the removed spans.

    A word is removed if it falls in a window whose word sequence also occurs in a document with a smaller
    doc_id. Words are split on ASCII whitespace and matched exactly. Windows are matched against the original
    input, and repeats within a single document are retained. Spans are zero-based, half-open word ranges.

    Null text is treated as empty. Rows that share a doc_id are not deduplicated against each other and have
    the same positions removed. Rows with a null doc_id are excluded from matching. Other columns are ignored,
    and empty input produces an empty result. A task holds the windows for `bucket_bytes` of text, or for one
    document, and partitions them into at most `fan_out` packs; neither setting affects the result. `docs` is
    scanned several times, including after executor loss, so its row order must be deterministic, as in a stored table.
    """
    if window_words < 1 or fan_out < 2:
        raise ValueError("need window_words >= 1 and fan_out >= 2")
    texts = docs.select(F.col("doc_id").cast("long"), utf8_bytes("text"))
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(2 * n_partitions, total_bytes(texts, "text") // bucket_bytes)
    routes = _BucketRouter(buckets, fan_out)
    window_packs = texts.filter(F.col("doc_id").isNotNull()).mapInArrow(
        partial(_hash_and_bucket_windows, window_words, routes), _PACK_SCHEMA
    )
    duplicate_packs = routes.gather(window_packs).applyInArrow(
        lambda bucket: _repeated_windows(bucket, routes), _PACK_SCHEMA
    )
    spans = materialise(
        routes.gather(duplicate_packs)
        .applyInArrow(_duplicate_starts_by_document, "doc_id long, starts array<int>")
        .withColumn("ends", F.transform("starts", lambda start: start + window_words))
        .select("doc_id", merge_spans(F.col("starts"), F.col("ends")).alias("spans"))
    )
    return (
        texts.join(spans, "doc_id", "left")
        .withColumn("spans", F.coalesce("spans", F.array()))
        .mapInArrow(
            _remove_spans_from_batches,
            f"doc_id long, text binary, n_words long, n_removed long, spans {SPANS_SCHEMA}",
        )
        .withColumn("text", F.col("text").cast("string"))
    )


class _BucketRouter:
    """Routes windows to buckets over one or more shuffles. A pack's `route` is bucket id // current stride."""

    def __init__(self, buckets: int, fan_out: int):
        self._buckets = buckets
        self._strides = [1]
        while self._strides[0] * fan_out < buckets:
            self._strides.insert(0, self._strides[0] * fan_out)

    def send(self, windows: np.ndarray, partition_keys: np.ndarray) -> pa.RecordBatch:
        """Assign windows to buckets by hashing `partition_keys`, and pack them for the first shuffle."""
        windows["bucket"] = _hash_to_range(partition_keys, self._buckets)
        return _pack_by_route(windows, self._strides[0])

    def gather(self, packs: DataFrame) -> GroupedData:
        """Group the packs by bucket. Intermediate stages salt a route that covers n buckets into n groups."""
        for stride, next_stride in pairwise(self._strides):
            salted_groups = packs.groupBy(
                "route", F.pmod(F.xxhash64("pack"), F.lit(stride))
            )
            packs = salted_groups.applyInArrow(
                _make_repacker(stride, next_stride), _PACK_SCHEMA
            )
        return packs.groupBy("route")


def _hash_and_bucket_windows(
    width: int, routes: _BucketRouter, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash every window and pack the windows by bucket."""
    for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
        words = HashedWords(batch["text"].to_pylist())
        row_indices, starts = words.windows(width)
        windows = np.zeros(len(row_indices), _WINDOW_DTYPE)
        windows["hash"] = words.rabin_karp(starts, width)
        windows["doc_id"] = batch["doc_id"].to_numpy()[row_indices]
        windows["position"] = starts - words.firsts[row_indices]
        partition_keys = words.rabin_karp(starts, width, _BUCKET_BASE)
        duplicate_indices = _deduplicate_windows(windows)
        partition_keys[duplicate_indices] = windows["doc_id"][duplicate_indices]
        yield routes.send(windows, partition_keys)


def _repeated_windows(bucket: pa.Table, routes: _BucketRouter) -> pa.Table:
    """Find a bucket's cross-document and within-document duplicate windows, and repack them by doc_id."""
    windows = _unpack_sorted_windows(bucket)
    _deduplicate_windows(windows)
    duplicates = windows[windows["state"] >= _ECHO]
    return pa.table(routes.send(duplicates, duplicates["doc_id"]))


def _duplicate_starts_by_document(bucket: pa.Table) -> pa.Table:
    """Return each document's sorted positions of cross-document duplicates and their within-document repeats."""
    windows = _unpack_sorted_windows(bucket)
    remove_mask = windows["state"] == _BEATEN
    keys = windows["hash"] ^ mix_hashes(windows["doc_id"].astype(np.uint64))
    remove_mask[~remove_mask] = np.isin(
        keys[~remove_mask], keys[remove_mask & (windows["hash"] != 0)]
    )
    windows = windows[remove_mask]
    order = np.lexsort((windows["position"], windows["doc_id"]))
    doc_ids = windows["doc_id"][order]
    bounds = run_boundaries(doc_ids)
    return pa.table(
        {
            "doc_id": doc_ids[bounds[:-1]],
            "starts": to_list_array(windows["position"][order], np.diff(bounds)),
        }
    )


def _deduplicate_windows(windows: np.ndarray) -> np.ndarray:
    """Mark duplicates in place, leaving one open window per hash, from the earliest document.

    Returns the indices of the newly marked duplicates.
    """
    hashes, states = windows["hash"], windows["state"]
    candidates = np.flatnonzero(states < _ECHO)
    candidates = candidates[np.argsort(hashes[candidates])]
    group_sizes = np.diff(run_boundaries(hashes[candidates]))
    candidates, group_sizes = (
        candidates[np.repeat(group_sizes > 1, group_sizes)],
        group_sizes[group_sizes > 1],
    )

    def min_per_hash(values: np.ndarray) -> np.ndarray:
        return np.repeat(
            np.minimum.reduceat(values, lengths_to_offsets(group_sizes)[:-1]),
            group_sizes,
        )

    doc_ids = windows["doc_id"][candidates]
    is_later_doc = doc_ids > min_per_hash(doc_ids)
    representatives = min_per_hash(np.where(is_later_doc, len(windows), candidates))
    is_self_repeat = ~is_later_doc & (candidates != representatives)
    # A duplicate's hash is only needed to match within-document repeats. Zero the rest so they compress in the shuffle.
    hashes[candidates[is_later_doc & (states[candidates] == _OPEN)]] = 0
    (
        states[candidates[is_later_doc]],
        states[candidates[is_self_repeat]],
        states[representatives[is_self_repeat]],
    ) = (_BEATEN, _ECHO, _ECHOED)
    return candidates[candidates != representatives]


def _hash_to_range(keys: np.ndarray, choices: int) -> np.ndarray:
    return mix_hashes(keys.astype(np.uint64)) % np.uint64(choices)


def _make_repacker(stride: int, next_stride: int) -> Callable[[pa.Table], pa.Table]:
    """Build the combiner that runs between shuffles. It rebuckets new duplicates by doc_id within their route."""

    def repack(packs: pa.Table) -> pa.Table:
        windows = _unpack_sorted_windows(packs)
        buckets = windows["bucket"]
        duplicate_indices = _deduplicate_windows(windows)
        buckets[duplicate_indices] = buckets[
            duplicate_indices
        ] // stride * stride + _hash_to_range(
            windows["doc_id"][duplicate_indices], stride
        )
        return pa.table(_pack_by_route(windows, next_stride))

    return repack


def _pack_by_route(windows: np.ndarray, stride: int) -> pa.RecordBatch:
    """Pack the windows into one row per non-empty route."""
    routes = windows["bucket"] // stride
    order = np.argsort(
        routes.astype(np.min_scalar_type(routes.max(initial=0))), kind="stable"
    )
    windows, routes, compressor = (
        windows.take(order),
        routes[order],
        zstandard.ZstdCompressor(level=1),
    )
    bounds = run_boundaries(routes)
    packs = [_pack(windows[start:stop], compressor) for start, stop in pairwise(bounds)]
    return pa.record_batch(
        {
            "route": routes[bounds[:-1]].astype(np.int64),
            "pack": pa.array(packs, pa.binary()),
        }
    )


def _unpack_sorted_windows(bucket: pa.Table) -> np.ndarray:
    """Unpack windows in a deterministic order, so that a retried task produces identical packs and routes."""
    decompressor = zstandard.ZstdDecompressor()
    packs = sorted(bucket["pack"].to_pylist())
    return (
        np.concatenate([_unpack(pack, decompressor) for pack in packs])
        .ravel()
        .view(_WINDOW_DTYPE)
    )


def _pack(windows: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Serialise windows as a count, raw hashes, and metadata compressed by byte plane (about two bytes per window)."""
    records = windows.view(np.uint8).reshape(len(windows), -1)
    byte_planes = compressor.compress(records[:, 8:].T.tobytes())
    return len(windows).to_bytes(4, "little") + records[:, :8].tobytes() + byte_planes


def _unpack(pack: bytes, decompressor: zstandard.ZstdDecompressor) -> np.ndarray:
    """Deserialise a pack into a byte matrix with one row per window."""
    count = int.from_bytes(pack[:4], "little")
    records = np.empty((count, _WINDOW_DTYPE.itemsize), np.uint8)
    records[:, :8] = np.frombuffer(pack, np.uint8, 8 * count, 4).reshape(count, 8)
    byte_planes = decompressor.decompress(pack[4 + 8 * count :])
    records[:, 8:] = (
        np.frombuffer(byte_planes, np.uint8).reshape(_METADATA_BYTES, count).T
    )
    return records


def _remove_spans_from_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
        texts, n_words, n_removed = zip(
            *map(_remove_spans, batch["text"].to_pylist(), batch["spans"].to_pylist()),
            strict=True,
        )
        columns = [
            batch["doc_id"],
            pa.array(texts),
            pa.array(n_words),
            pa.array(n_removed),
            batch["spans"],
        ]
        yield pa.record_batch(
            columns, ["doc_id", "text", "n_words", "n_removed", "spans"]
        )


def _remove_spans(text: bytes, spans: list[dict[str, int]]) -> tuple[bytes, int, int]:
    """Remove the spans and their trailing whitespace. Returns the text and its original and removed word counts."""
    if not spans:
        return text, len(text.split()), 0
    codes = np.frombuffer(b" " + text, np.uint8)
    is_whitespace = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    word_starts = np.append(
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text)
    )
    n_words = len(word_starts) - 1
    word_bounds = np.minimum(
        [bound for span in spans for bound in (span["start"], span["end"])], n_words
    )
    byte_bounds = [0, *word_starts[word_bounds].tolist(), len(text)]
    cleaned_text = b"".join(
        text[start:stop]
        for start, stop in zip(byte_bounds[::2], byte_bounds[1::2], strict=True)
    )
    return cleaned_text, n_words, int((word_bounds[1::2] - word_bounds[::2]).sum())
