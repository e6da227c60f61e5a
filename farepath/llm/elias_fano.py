"""Elias-Fano coding of ascending integers, with a select structure."""

from __future__ import annotations

import struct
from functools import cached_property

import numpy as np

#: One of so many values has its place in the high bits noted, as a 32-bit integer.
SAMPLE = 256
_HEAD = struct.Struct("<IIB")


def encode(values: np.ndarray) -> bytes:
    """Ascending non-negative integers in about 2 + log2(largest / count) bits each, plus 32 bits per 256 values."""
    values = np.asarray(values, np.uint64)
    n = len(values)
    if not n:
        return _HEAD.pack(0, 0, 0)
    low = max(0, (int(values[-1]) // n).bit_length() - 1)
    places = (values >> np.uint64(low)).astype(np.int64) + np.arange(n)
    high = np.zeros(int(places[-1]) + 1, bool)
    high[places] = True
    bits = (values[:, None] >> np.arange(low, dtype=np.uint64)) & np.uint64(1)
    packed = np.packbits(high)
    return _HEAD.pack(n, len(packed), low) + places[::SAMPLE].astype("<u4").tobytes() + packed.tobytes() + np.packbits(bits.astype(bool)).tobytes()


class Reader:
    """Read access to an encoded list."""

    def __init__(self, data: bytes):
        self.size, width, self.low = _HEAD.unpack_from(data)
        samples = -(-self.size // SAMPLE)
        self.samples = np.frombuffer(data, "<u4", samples, _HEAD.size)
        at = _HEAD.size + 4 * samples
        self.high = np.frombuffer(data, np.uint8, width, at)
        self.lows = np.frombuffer(data, np.uint8, -1, at + width)

    @cached_property
    def values(self) -> np.ndarray:
        """All values."""
        if not self.size:
            return np.empty(0, np.uint64)
        high = np.flatnonzero(np.unpackbits(self.high)) - np.arange(self.size)
        bits = np.unpackbits(self.lows, count=self.size * self.low).reshape(self.size, self.low).astype(np.uint64)
        return (high.astype(np.uint64) << np.uint64(self.low)) + (bits << np.arange(self.low, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)

    def select(self, i: int) -> int:
        """Value number ``i`` from the nearest noted place on, without decoding the list."""
        place, left = int(self.samples[i // SAMPLE]), i % SAMPLE
        at = place // 8
        ones = np.flatnonzero(np.unpackbits(self.high[at : at + 64])) + at * 8
        ones = ones[ones >= place]
        while len(ones) <= left:
            left -= len(ones)
            at += 64
            ones = np.flatnonzero(np.unpackbits(self.high[at : at + 64])) + at * 8
        first = i * self.low
        bits = np.unpackbits(self.lows[first // 8 : (first + self.low + 7) // 8])[first % 8 :][: self.low]
        return ((int(ones[left]) - i) << self.low) + sum(int(b) << k for k, b in enumerate(bits))
