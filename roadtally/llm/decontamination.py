"""Detect benchmark contamination in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The fingerprint of a window of words is its minimum k-gram hash. Identical windows have the same fingerprint,
so there are no false negatives, and adjacent windows usually share one, so each text has few. Training and
benchmark fingerprints are joined, and each candidate hit is expanded to the windows that produced it,
which are then verified by exact match.

Training fingerprints are prefiltered with a bitmap of benchmark fingerprints to avoid shuffling the corpus.
The bitmap has a fixed size: a larger benchmark causes more false positives but does not affect correctness.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.llm.batches import to_list_array, rebatch_by_size
from roadtally.llm.frames import materialise
from roadtally.llm.spans import count_covered_words, merge_spans
from roadtally.llm.words import HashedWords, normalise_text, mix_hashes, utf8_bytes

_HITS_SCHEMA = (
    "array<struct<fingerprint long, width int, position int, passage binary>>"
)
_BATCH_BYTES = 1 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 13,
    filter_bits: int = 26,
) -> DataFrame:
    """Return doc_id, n_words, n_hit, the merged matching spans and the matching item_ids for each row of `docs`.

    Words are runs of letters and digits, with A-Z lowercased; every non-ASCII character counts as a letter.
    A window is `window_words` consecutive words of a benchmark item, or the entire item if it is shorter.
    n_hit counts the words covered by a matching window. The bitmap filter has 2 ** `filter_bits` bits.

    Null and empty texts have no words in either input. Rows are evaluated independently, including duplicates
    and rows with a null id. Rows with the same item_id form one item; an item with a null id matches but is not
    listed. Other columns are ignored. Empty `docs` produces no rows, and an empty benchmark produces no hits.
    """
    if window_words < 1 or filter_bits < 6:
        raise ValueError("need window_words >= 1 and filter_bits >= 6")
    items = benchmark.select("item_id", utf8_bytes("text"))
    window_schema = f"item_id {dict(items.dtypes)['item_id']}, fingerprint long, width int, words binary"
    windows = materialise(
        items.mapInArrow(
            partial(_extract_benchmark_windows, window_words), window_schema
        )
        .groupBy("fingerprint", "width", F.col("words").cast("string").alias("words"))
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        .withColumn("item_list", F.unhex(F.sha2(F.to_json("item_ids"), 256)))
    )
    fingerprints = materialise(windows.select("fingerprint").distinct())
    widths = sorted(width for (width,) in windows.select("width").distinct().collect())
    bitmap = docs.sparkSession.sparkContext.broadcast(
        _build_bitmap_filter(fingerprints, filter_bits)
    )
    scanned_docs = materialise(
        docs.select(F.col("doc_id").cast("long"), utf8_bytes("text"))
        .mapInArrow(
            partial(_scan_documents, widths, bitmap),
            f"doc_id long, n_words long, hits {_HITS_SCHEMA}",
        )
        .withColumn("row", F.monotonically_increasing_id())
    )
    hits = scanned_docs.select("row", F.inline("hits")).join(
        fingerprints, "fingerprint"
    )
    matches = materialise(
        _expand_hits_to_windows(hits)
        .join(windows, ["fingerprint", "width", "words"])
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_list("start")).alias("starts"),
            F.sort_array(F.collect_list(F.col("start") + F.col("width"))).alias("ends"),
            F.collect_set("item_list").alias("item_lists"),
        )
        .select(
            "row",
            merge_spans(F.col("starts"), F.col("ends")).alias("spans"),
            "item_lists",
        )
    )
    return (
        scanned_docs.join(matches, "row", "left")
        .join(_resolve_item_ids(matches, windows), "row", "left")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")}
        )
        .select(
            "doc_id",
            "n_words",
            count_covered_words("spans").alias("n_hit"),
            "spans",
            "item_ids",
        )
    )


def _resolve_item_ids(matches: DataFrame, windows: DataFrame) -> DataFrame:
    """Look up each row's item_ids. Matches store only a digest of the ids, as thousands of items may share a prompt."""
    item_lookup = materialise(
        windows.select("item_list", "item_ids").dropDuplicates(["item_list"])
    )
    return (
        matches.select("row", F.explode("item_lists").alias("item_list"))
        .join(item_lookup, "item_list")
        .groupBy("row")
        .agg(
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias(
                "item_ids"
            )
        )
    )


def _expand_hits_to_windows(hits: DataFrame) -> DataFrame:
    """Explode each hit into one row per window that produced its fingerprint, with the window's start and words."""
    width, shift = F.col("width"), F.col("shift")
    return (
        hits.withColumn("passage", F.split(F.col("passage").cast("string"), " "))
        .withColumn("shift", F.explode(F.sequence(F.lit(0), F.size("passage") - width)))
        .withColumn("words", F.array_join(F.slice("passage", shift + 1, width), " "))
        .select(
            "row",
            "fingerprint",
            "width",
            "words",
            (F.col("position") + shift).alias("start"),
        )
    )


def _build_bitmap_filter(fingerprints: DataFrame, filter_bits: int) -> np.ndarray:
    """Build a bitmap indexed by each fingerprint's low `filter_bits` bits. Collects at most one row per 64-bit slot."""
    slot = F.shiftright(F.col("fingerprint").bitwiseAND(2**filter_bits - 1), 6).alias(
        "slot"
    )
    bit = F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.col("fingerprint").bitwiseAND(63).cast("int"),
    )
    slot_masks = fingerprints.groupBy(slot).agg(F.bit_or(bit).alias("mask")).toArrow()
    bitmap = np.zeros(2**filter_bits // 64, np.int64)
    bitmap[slot_masks["slot"].to_numpy()] = slot_masks["mask"].to_numpy()
    return bitmap


def _winnow(
    words: HashedWords, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, word position and minimum k-gram hash of every window of `width` words."""
    rows, starts = words.windows(width)
    if not len(rows):
        return rows, starts, np.empty(0, np.int64)
    kgram_size = (width + 1) // 2
    min_hashes = mix_hashes(
        words.rabin_karp(np.arange(len(words.hashes) - kgram_size + 1), kgram_size)
    ).view(np.int64)
    for _ in range(width - kgram_size):
        min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
    return rows, starts - words.firsts[rows], min_hashes[starts]


def _extract_benchmark_windows(
    window_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
        texts = [normalise_text(text).split() for text in batch["text"].to_pylist()]
        widths = np.minimum([len(words) for words in texts], window_words)
        for width in np.unique(widths[widths > 0]).tolist():
            items = np.flatnonzero(widths == width)
            rows, positions, fingerprints = _winnow(
                HashedWords(b" ".join(texts[item]) for item in items), width
            )
            words = [
                b" ".join(texts[item][i : i + width])
                for item, i in zip(items[rows], positions, strict=True)
            ]
            columns = [
                batch["item_id"].take(items[rows]),
                fingerprints,
                np.full(len(rows), width, np.int32),
                words,
            ]
            yield pa.record_batch(columns, ["item_id", "fingerprint", "width", "words"])


def _scan_documents(
    widths: list[int], sieve: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each document's words and list the fingerprints that pass the bitmap filter, with their passages."""
    hit_type = pa.struct(
        {
            "fingerprint": pa.int64(),
            "width": pa.int32(),
            "position": pa.int32(),
            "passage": pa.binary(),
        }
    )
    for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
        texts = [normalise_text(text) for text in batch["text"].to_pylist()]
        hashed_words, runs_by_row = HashedWords(texts), [[] for _ in texts]
        for width in widths:
            for row, fingerprint, first, last in _find_candidate_runs(
                *_winnow(hashed_words, width), sieve.value
            ):
                runs_by_row[row].append((fingerprint, width, first, last + width))
        hits = []
        for text, runs in zip(texts, runs_by_row, strict=True):
            words = text.split() if runs else []
            hits += [
                (fp, width, start, b" ".join(words[start:end]))
                for fp, width, start, end in runs
            ]
        hits_array = to_list_array(
            pa.array(hits, hit_type), [len(runs) for runs in runs_by_row]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": hashed_words.counts,
                "hits": hits_array,
            }
        )


def _find_candidate_runs(
    rows: np.ndarray, positions: np.ndarray, fingerprints: np.ndarray, sieve: np.ndarray
) -> list[tuple[int, int, int, int]]:
    """Find runs of windows sharing a fingerprint in the bitmap, as (row, fingerprint, first and last position)."""
    is_candidate = (
        sieve[(fingerprints >> 6) & (len(sieve) - 1)] >> (fingerprints & 63)
    ) & 1 == 1
    rows = rows[is_candidate]
    positions = positions[is_candidate]
    fingerprints = fingerprints[is_candidate]
    is_head = np.ones(len(rows), bool)
    is_head[1:] = (
        (np.diff(rows) != 0)
        | (np.diff(positions) != 1)
        | (fingerprints[1:] != fingerprints[:-1])
    )
    runs = np.column_stack(
        [
            rows[is_head],
            fingerprints[is_head],
            positions[is_head],
            positions[np.roll(is_head, -1)],
        ]
    )
    return runs.tolist()
