"""Helpers for splitting a task's Arrow batches into bounded chunks and indexing ragged arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Per-row overhead added to the text size, so that batches of empty texts are also bounded.
_ROW_BYTES = 64


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths of contiguous segments to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_boundaries(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by `len(keys)`."""
    if not len(keys):
        return np.zeros(1, np.int64)
    return np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))


def slices_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with total weight at most `max_weight`; an oversized item gets its own slice."""
    prefix_sums = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + max_weight, "right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to hold at most `max_bytes` of a text column; an oversized row gets its own batch."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + _ROW_BYTES
        )
        for row_slice in slices_by_weight(row_sizes, max_bytes):
            yield batch[row_slice]
        _release_arrow_memory()


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch a partition sorted by `key` so that no group spans batches. Group sizes must be bounded."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = int(run_boundaries(batch[key].to_numpy())[-2])
        if last_group_start or (buffered and buffered[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
            _release_arrow_memory()
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)
        _release_arrow_memory()


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and per-row lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def _release_arrow_memory() -> None:
    """Release unused memory, since Arrow's pool retains hash table allocations and the worker outlives the task."""
    pa.default_memory_pool().release_unused()
