"""Elias-Fano coding of non-decreasing integers.

Each value is split: the low bits stand side by side, the high bits are a row
of ones, one for each value, with a zero for every step of the high part.  That
takes about 2 + log2(largest / count) bits a value and still gives any value
directly, through a sample of the positions of the ones.
"""

from __future__ import annotations

import struct

import numpy as np

_HEADER = struct.Struct("<QBQ")
_SAMPLE = 512


def encode(values: np.ndarray) -> bytes:
    """Code non-decreasing integers from 0 to 2**62."""
    values = np.asarray(values, np.uint64)
    n = len(values)
    largest = int(values[-1]) if n else 0
    low_bits = max(0, (largest // n).bit_length() - 1) if n else 0
    low = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
    ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
    high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
    high[ones] = 1
    return b"".join([_HEADER.pack(n, low_bits, len(high)), ones[::_SAMPLE].astype("<u8").tobytes(),
                     np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(),
                     np.packbits(high, bitorder="little").tobytes()])


class EliasFano:
    """Reads coded values: one with ``select``, or all in order with ``values``."""

    def __init__(self, data: bytes):
        self.n, self.low_bits, high = _HEADER.unpack_from(data)
        samples, low = -(-self.n // _SAMPLE), -(-self.n * self.low_bits // 8)
        at = _HEADER.size
        self.samples = np.frombuffer(data, "<u8", samples, at)
        self.low = np.frombuffer(data, np.uint8, low, at + 8 * samples)
        self.high = np.frombuffer(data, np.uint8, -(-high // 8), at + 8 * samples + low)

    def __len__(self) -> int:
        return self.n

    def _low(self, first: int, count: int) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(count, np.int64)
        start, end = first * self.low_bits, (first + count) * self.low_bits
        bits = np.unpackbits(self.low[start // 8:-(-end // 8)], bitorder="little")
        bits = bits[start % 8:start % 8 + count * self.low_bits].reshape(count, self.low_bits)
        return bits.astype(np.int64) @ (np.int64(1) << np.arange(self.low_bits, dtype=np.int64))

    def select(self, i: int) -> int:
        """Value number ``i``, from the nearest sampled one before it."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        at, left = int(self.samples[i // _SAMPLE]), i % _SAMPLE
        byte, skip = at // 8, at % 8
        while True:
            found = np.flatnonzero(np.unpackbits(self.high[byte:byte + 256], bitorder="little")[skip:])
            if left < len(found):
                one = byte * 8 + skip + int(found[left])
                return ((one - i) << self.low_bits) + int(self._low(i, 1)[0])
            left, byte, skip = left - len(found), byte + 256, 0

    def values(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        return ((ones - np.arange(self.n)) << self.low_bits) + self._low(0, self.n)
