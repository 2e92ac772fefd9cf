"""Compute the CRC-32 of any substring from the prefix CRCs at its start and end offsets.

A CRC is the remainder of polynomial division over GF(2), so for any strings A and B

    crc(A + B) = crc(A) * x^(8 * len(B))  xor  crc(B).

XORing the longer prefix's CRC with the shorter one's, shifted by the substring length, gives the substring's CRC.
N-grams are never materialised, and the cost per n-gram does not depend on its length.
"""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np

# The text is split into lanes of this many bytes for a vectorised scan.
LANE_BYTES = 128

# Shift lengths are decomposed into digits in this base and applied one digit at a time.
SHIFT_BASE = 64

# Byte-wise CRC lookup table: the value XORed into the register for each byte shifted out.
CRC_TABLE = np.array(
    [zlib.crc32(bytes([byte])) ^ zlib.crc32(b"\0") for byte in range(256)], np.uint32
)


def compute_prefix_crcs(data: np.ndarray) -> np.ndarray:
    """Return an array whose entry `i` is the CRC-32 of the first `i` bytes."""
    lanes = np.pad(data, (0, LANE_BYTES - len(data) % LANE_BYTES)).reshape(
        -1, LANE_BYTES
    )
    lane_start_crcs = accumulate(
        lanes[:-1], lambda crc, lane: zlib.crc32(lane, crc), initial=0
    )
    registers = np.empty((LANE_BYTES, len(lanes)), np.uint32)
    registers[0] = ~np.fromiter(lane_start_crcs, np.uint32)
    for offset, column in enumerate(np.ascontiguousarray(lanes.T[:-1])):
        register = registers[offset]
        registers[offset + 1] = CRC_TABLE.take(register.astype(np.uint8) ^ column) ^ (
            register >> 8
        )
    return ~registers.T.ravel()[: len(data) + 1]


class CrcShifts:
    """Multiplies CRCs by x^(8 * n). The operation is linear, so each of the four CRC bytes has its own lookup table."""

    def __init__(self) -> None:
        self._single_bytes = (
            np.arange(256, dtype=np.uint32) << np.uint32([[0], [8], [16], [24]])
        ).ravel()
        self._next_unit = CRC_TABLE[self._single_bytes & 255] ^ (
            self._single_bytes >> 8
        )
        self._tables: list[np.ndarray] = []

    def between(
        self, prefix_crcs: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the CRC-32 of each byte range [start, end), given the output of `compute_prefix_crcs`."""
        return prefix_crcs[ends] ^ self._shifted(prefix_crcs[starts], ends - starts, 0)

    def _shifted(
        self, crcs: np.ndarray, lengths: np.ndarray, digit_index: int
    ) -> np.ndarray:
        higher_digits = lengths // SHIFT_BASE
        shifted = _apply_shift_table(
            self._table(digit_index), lengths - higher_digits * SHIFT_BASE, crcs
        )
        remaining = np.flatnonzero(higher_digits)
        if len(remaining):
            shifted[remaining] = self._shifted(
                shifted[remaining], higher_digits[remaining], digit_index + 1
            )
        return shifted

    def _table(self, digit_index: int) -> np.ndarray:
        """Return the shift table for all digit values at `digit_index`, building and caching it on first use."""
        while len(self._tables) <= digit_index:
            digit_tables = [self._single_bytes]
            for _ in range(SHIFT_BASE):
                digit_tables.append(
                    _apply_shift_table(self._next_unit, 0, digit_tables[-1])
                )
            self._next_unit = digit_tables.pop()
            self._tables.append(np.concatenate(digit_tables))
        return self._tables[digit_index]


def _apply_shift_table(
    table: np.ndarray, digits: np.ndarray | int, crcs: np.ndarray
) -> np.ndarray:
    row_offsets = digits * 1024
    result = np.zeros_like(crcs)
    for byte_index in range(4):
        result ^= table[256 * byte_index :].take(
            row_offsets + (crcs >> 8 * byte_index & 255)
        )
    return result
