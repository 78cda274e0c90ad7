"""Vectorised CRC-32C for batches of messages, which neither Python nor NumPy provides.

A CRC is linear over GF(2), so advancing its register by any number of zero bytes takes four table
lookups. This allows a tree reduction: groups of words are reduced in parallel, one level at a time.
"""

from collections.abc import Sequence

import numpy as np

from roadtally.llm.batches import lengths_to_offsets, concat_ranges

# The bit-reversed Castagnoli polynomial and the TFRecord checksum masking constant.
_POLYNOMIAL = 0x82F63B78
_MASK_DELTA = 0xA282EAD8
_GROUP_SIZE = 16


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C checksum of each message."""
    # Leading zeros don't change a zero register, so left-pad each message to a multiple of the group size.
    padded = [
        bytes(-(len(message) + 4) % (4 * _GROUP_SIZE)) + _INIT_PREFIX + message
        for message in messages
    ]
    values = np.frombuffer(b"".join(padded), "<u4")
    counts = np.fromiter(map(len, padded), np.int64) // 4
    for table in _SHIFT_TABLES:
        columns = values.reshape(-1, _GROUP_SIZE).T
        values, counts = columns[0], counts // _GROUP_SIZE
        for column in columns[1:]:
            values = _apply_shift_table(table, values) ^ column
        if (counts == 1).all():
            return ~_apply_shift_table(_SHIFT_TABLES[0], values)
        values, counts = _pad_to_group_size(values, counts)
    raise ValueError("a message is too long")


def masked_crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute masked (rotated and offset) checksums, which stay reliable for data with embedded checksums."""
    checksums = crc32c(messages)
    return ((checksums >> 15) | (checksums << 17)) + np.uint32(_MASK_DELTA)


def _pad_to_group_size(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    padded_counts = counts + -counts % _GROUP_SIZE
    padded = np.zeros(padded_counts.sum(), np.uint32)
    padded[concat_ranges(lengths_to_offsets(padded_counts)[1:] - counts, counts)] = (
        values
    )
    return padded, padded_counts


def _apply_shift_table(table: np.ndarray, registers: np.ndarray) -> np.ndarray:
    octets = np.ascontiguousarray(registers, "<u4").view(np.uint8).reshape(-1, 4).T
    return (
        table[0].take(octets[0])
        ^ table[1].take(octets[1])
        ^ table[2].take(octets[2])
        ^ table[3].take(octets[3])
    )


def _build_shift_tables(levels: int) -> list[np.ndarray]:
    """Build one lookup table per level; level i advances a register by `_GROUP_SIZE ** i` zero words."""
    table = (
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    )
    for _ in range(32):
        table = (table >> 1) ^ (table & 1) * np.uint32(_POLYNOMIAL)
    tables = [table]
    while len(tables) < levels:
        for _ in range(_GROUP_SIZE.bit_length() - 1):
            table = _apply_shift_table(table, table.ravel()).reshape(4, 256)
        tables.append(table)
    return tables


def _compute_init_prefix() -> bytes:
    """Compute the four-byte prefix that sets a zero register to the standard initial value, 0xFFFFFFFF."""
    register = 0xFFFFFFFF
    for _ in range(32):
        register = (
            (register ^ _POLYNOMIAL) << 1 | 1 if register >> 31 else register << 1
        )
    return register.to_bytes(4, "little")


_SHIFT_TABLES = _build_shift_tables(8)
_INIT_PREFIX = _compute_init_prefix()
