"""MinHash signatures of word shingles, with BayesLSH candidate pruning (Satuluri and Parthasarathy, 2012)."""

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from roadtally.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_boundaries,
    rebatch_by_size,
)
from roadtally.llm.words import HashedWords, mix_hashes

SKETCH_SCHEMA = "n_shingles long, digest binary, signature binary"
# Signatures store one byte per minimum, so two different minima collide with this probability.
_RANDOM_COLLISION_PROB = 1 / 256
# Sized so that a batch's shingles stay in the CPU cache while all hash functions are applied.
_TEXT_BATCH_BYTES = 384 << 10


class MinHash:
    """MinHash signatures, LSH bands and pruning tests for a given Jaccard similarity threshold.

    A pair at the threshold shares no band with probability at most `miss_probability`. A candidate is
    pruned only if its posterior probability of reaching the threshold, across all rounds, is also below that.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        threshold: float = 0.8,
        miss_probability: float = 1e-5,
        hashes: int = 256,
        hashes_per_round: int = 32,
        seed: int = 0,
    ):
        if (
            shingle_words < 1
            or not 0 < threshold < 1
            or not 0 < miss_probability < 1
            or hashes % hashes_per_round
        ):
            raise ValueError(
                "need shingle_words >= 1, probabilities between 0 and 1, and a whole number of looks"
            )
        band_widths = [
            width
            for width in range(1, hashes + 1)
            if (1 - threshold**width) ** (hashes // width) <= miss_probability
        ]
        if not band_widths:
            raise ValueError(
                f"{hashes} hashes are too few for this threshold and miss probability"
            )
        self.shingle_words = shingle_words
        self.threshold = Fraction(threshold).limit_denominator()
        self.band_width = max(band_widths)
        self.bands = hashes // self.band_width
        self.hashes_per_look = hashes_per_round
        hash_counts = range(hashes_per_round, hashes + 1, hashes_per_round)
        self.least_agreements = [
            _min_hash_matches(n, threshold, miss_probability / len(hash_counts))
            for n in hash_counts
        ]
        self._multipliers = np.random.default_rng(seed).integers(
            0, 2**32, hashes, np.uint32
        ) | np.uint32(1)

    def sketch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace `text` with its shingle count, digest and signature. Empty sets get a null digest and signature."""
        for batch in rebatch_by_size(batches, "text", _TEXT_BATCH_BYTES):
            shingle_sets = self._hashed_sets(batch["text"].to_pylist())
            signatures = iter(
                self._signatures(
                    [shingles for shingles in shingle_sets if len(shingles)]
                )
            )
            digests = [
                xxh3_128_digest(shingles.tobytes()) if len(shingles) else None
                for shingles in shingle_sets
            ]
            signature_bytes = [
                next(signatures).tobytes() if len(shingles) else None
                for shingles in shingle_sets
            ]
            yield (
                batch.drop_columns("text")
                .append_column(
                    "n_shingles", pa.array(map(len, shingle_sets), pa.int64())
                )
                .append_column("digest", pa.array(digests, pa.binary()))
                .append_column("signature", pa.array(signature_bytes, pa.binary()))
            )

    def list_shingles(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replace `text` with a `shingles` column of distinct shingle hashes."""
        for batch in rebatch_by_size(batches, "text", _TEXT_BATCH_BYTES):
            shingle_sets = self._hashed_sets(batch["text"].to_pylist())
            shingles = to_list_array(
                np.concatenate(shingle_sets).view(np.int64),
                list(map(len, shingle_sets)),
            )
            yield batch.drop_columns("text").append_column("shingles", shingles)

    def plausible(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row pairs that pass every pruning round. Most dissimilar pairs are pruned in the first."""
        match_counts = np.zeros(len(left), np.int64)
        for round_index, min_matches in enumerate(self.least_agreements):
            hashes = signatures[
                :,
                round_index
                * self.hashes_per_look : (round_index + 1)
                * self.hashes_per_look,
            ]
            match_counts += np.count_nonzero(hashes[left] == hashes[right], axis=1)
            keep_mask = match_counts >= min_matches
            left = left[keep_mask]
            right = right[keep_mask]
            match_counts = match_counts[keep_mask]
        return left, right

    def first_shared_band(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the index of each row pair's first matching band. Every pair must share at least one band."""
        banded = signatures[:, : self.bands * self.band_width].reshape(
            -1, self.bands, self.band_width
        )
        return (banded[left] == banded[right]).all(axis=2).argmax(axis=1)

    def full_sets(self, texts: Iterable[bytes]) -> "ShingleSets":
        """Build exact, unhashed shingle sets. Each text must contain at least one word."""
        return ShingleSets(
            [pa.array(self._shingles(text), pa.large_binary()) for text in texts],
            self.threshold,
        )

    def _shingles(self, text: bytes) -> set[bytes]:
        words = text.lower().split()
        shifted = (
            words[offset:] for offset in range(min(self.shingle_words, len(words)))
        )
        return set(map(b" ".join, zip(*shifted, strict=False)))

    def _hashed_sets(self, texts: list[bytes]) -> list[np.ndarray]:
        words = HashedWords(map(bytes.lower, texts))
        widths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        hashes = mix_hashes(
            words.rabin_karp(
                concat_ranges(words.firsts, counts), np.repeat(widths, counts)
            )
        )
        sorted_hashes = map(np.sort, np.split(hashes, lengths_to_offsets(counts)[1:-1]))
        return [shingles[run_boundaries(shingles)[:-1]] for shingles in sorted_hashes]

    def _signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        minima = np.empty((len(self._multipliers), len(shingle_sets)), np.uint32)
        if shingle_sets:
            # Multiplying by an odd number permutes the odd integers, so the lowest bit carries no information.
            values = np.concatenate(shingle_sets).astype(np.uint32) | np.uint32(1)
            starts = lengths_to_offsets([len(shingles) for shingles in shingle_sets])[
                :-1
            ]
            permuted = np.empty_like(values)
            for multiplier, minima_row in zip(self._multipliers, minima, strict=True):
                np.minimum.reduceat(
                    np.multiply(values, multiplier, out=permuted),
                    starts,
                    out=minima_row,
                )
        return (minima.T >> 1).astype(np.uint8)


class ShingleSets:
    """Shingle sets with a shared dictionary encoding, for vectorised one-to-many comparisons."""

    def __init__(self, shingle_sets: list[pa.Array], threshold: Fraction):
        encoded = pa.concat_arrays(shingle_sets).dictionary_encode()
        self._members = encoded.indices.to_numpy()
        self._sizes = np.fromiter(map(len, shingle_sets), np.int64)
        self._starts = lengths_to_offsets(self._sizes)
        self._is_own = np.zeros(len(encoded.dictionary), bool)
        self._threshold = threshold

    def similar(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return whether each candidate's Jaccard similarity to `query` meets the threshold, using exact arithmetic."""
        query_set = self._members[self._starts[query] : self._starts[query + 1]]
        sizes = self._sizes[candidates]
        self._is_own[query_set] = True
        in_query = self._is_own[
            self._members[concat_ranges(self._starts[candidates], sizes)]
        ]
        self._is_own[query_set] = False
        overlap = np.add.reduceat(
            in_query, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return (
            overlap * self._threshold.denominator
            >= (len(query_set) + sizes - overlap) * self._threshold.numerator
        )


def _min_hash_matches(n_hashes: int, threshold: float, epsilon: float) -> int:
    """Return the fewest matches out of `n_hashes` for which P(similarity >= threshold) is at least `epsilon`.

    The posterior uses a uniform prior on similarity and a binomial likelihood, integrated numerically on a grid.
    """
    similarity = (np.arange(1000) + 0.5) / 1000
    match_prob = similarity + (1 - similarity) * _RANDOM_COLLISION_PROB
    match_counts = np.arange(n_hashes + 1)[:, None]
    log_likelihood = match_counts * np.log(match_prob) + (
        n_hashes - match_counts
    ) * np.log1p(-match_prob)
    posterior = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
    return int(
        np.argmax(
            posterior[:, similarity >= threshold].sum(axis=1)
            >= epsilon * posterior.sum(axis=1)
        )
    )
