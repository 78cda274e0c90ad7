"""Word tokenisation, normalisation and hashing.

Tasks receive text as UTF-8 bytes, where `split` and `lower` only affect ASCII whitespace and A-Z. Results
are therefore independent of the locale and Unicode version.
"""

import string
from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from roadtally.llm.batches import lengths_to_offsets, concat_ranges

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_NORMALISATION_TABLE = bytes(
    code if code > 0x7F or chr(code).isalnum() else 0x20 for code in range(256)
).lower()
# Any odd number works as the polynomial hash base; this is 2**64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15


def utf8_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, keeping its name. Nulls become empty bytes."""
    return (
        F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary").alias(column)
    )


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD_PATTERN)), F.lit(0)).cast("long")


def normalise_text(text: bytes) -> bytes:
    """Lowercase A-Z and replace each non-alphanumeric ASCII character with a space."""
    return text.translate(_NORMALISATION_TABLE)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function to decorrelate the hashes of overlapping windows."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(_HASH_BASE)
    return hashes ^ (hashes >> np.uint64(29))


class HashedWords:
    """The 64-bit word hashes of multiple texts, concatenated into one array."""

    def __init__(self, texts: Iterable[bytes]):
        hashes_per_text = [
            np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
            for text in texts
        ]
        self.hashes = np.concatenate([np.empty(0, np.uint64), *hashes_per_text])
        self.counts = np.fromiter(map(len, hashes_per_text), np.int64)
        self.firsts = lengths_to_offsets(self.counts)[:-1]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start offset in `hashes` of each sliding window of `width` words within a text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(window_counts)), window_counts), concat_ranges(
            self.firsts, window_counts
        )

    def rabin_karp(
        self, starts: np.ndarray, widths: np.ndarray | int, base: int = _HASH_BASE
    ) -> np.ndarray:
        """Compute the polynomial hash, modulo 2**64, of each window of words.

        The rolling hash is computed as the difference of two prefix sums, so it is vectorised
        and its cost is independent of the window width.
        """
        num_words = len(self.hashes)
        prefix_sums = np.zeros(num_words + 1, np.uint64)
        np.cumsum(self.hashes * _powers(base, num_words), out=prefix_sums[1:])
        return (prefix_sums[starts + widths] - prefix_sums[starts]) * _powers(
            pow(base, -1, 2**64), num_words
        )[starts]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
