"""A wavelet matrix: a sequence of ids as one compressed file that can be searched.

The ids are kept bit by bit, the highest bit of all ids first. After each bit the sequence is dealt anew, ids with a 0
before those with a 1. Counting ones up to a place then tells where an id goes on the next level, which gives the id at a
place, the number of times an id occurs before a place, and where it occurs for the k-th time.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

_HEAD, _LEVEL = "<4sIQ", "<QQ"
_NAME = b"WVM1"


class WaveletMatrix:
    """Search over the bytes that :meth:`pack` made."""

    def __init__(self, data: bytes):
        name, levels, self.size = struct.unpack_from(_HEAD, data)
        if name != _NAME:
            raise ValueError("not a wavelet matrix")
        self.zeros: list[int] = []
        self.planes: list[np.ndarray] = []
        self._ones: list[np.ndarray] = []
        at, words = struct.calcsize(_HEAD), (self.size + 63) // 64
        for _ in range(levels):
            zeros, length = struct.unpack_from(_LEVEL, data, at)
            at += struct.calcsize(_LEVEL)
            plane = pa.decompress(data[at:at + length], 8 * words, codec="zstd", asbytes=True) if words else b""
            self.zeros.append(zeros)
            self.planes.append(np.frombuffer(plane, dtype="<u8"))
            at += length

    @staticmethod
    def pack(ids: np.ndarray, levels: int) -> bytes:
        """The file for ``ids``, each below ``2 ** levels``."""
        out, rest = [struct.pack(_HEAD, _NAME, levels, len(ids))], ids
        for level in range(levels - 1, -1, -1):
            bits = (rest >> level & 1).astype(bool)
            packed = np.packbits(bits, bitorder="little")
            plane = np.zeros((len(ids) + 63) // 64 * 8, dtype=np.uint8)
            plane[:len(packed)] = packed
            pressed = pa.compress(plane.tobytes(), codec="zstd", asbytes=True) if len(plane) else b""
            zeros = rest.take(np.flatnonzero(~bits))
            out += [struct.pack(_LEVEL, len(zeros), len(pressed)), pressed]
            rest = np.concatenate((zeros, rest.take(np.flatnonzero(bits))))
        return b"".join(out)

    def _bits(self, level: int) -> np.ndarray:
        return np.unpackbits(self.planes[level].view(np.uint8), count=self.size, bitorder="little").view(bool)

    def ids(self) -> np.ndarray:
        """All ids in order, by dealing the levels back from the last to the first."""
        rest = np.zeros(self.size, dtype=np.uint32)
        for k in range(len(self.planes) - 1, -1, -1):
            bits, before = self._bits(k), np.empty_like(rest)
            before[np.flatnonzero(~bits)] = rest[:self.zeros[k]]
            before[np.flatnonzero(bits)] = rest[self.zeros[k]:] | np.uint32(1 << (len(self.planes) - 1 - k))
            rest = before
        return rest

    def _ones_before(self, level: int, place: int) -> int:
        if not self._ones:
            self._ones = [np.concatenate(([0], np.cumsum(np.bitwise_count(p), dtype=np.int64))) for p in self.planes]
        word, bit = divmod(place, 64)
        part = int(self.planes[level][word]) & ((1 << bit) - 1) if bit else 0
        return int(self._ones[level][word]) + part.bit_count()

    def access(self, place: int) -> int:
        """The id at ``place``."""
        if not 0 <= place < self.size:
            raise IndexError(place)
        found = 0
        for k, zeros in enumerate(self.zeros):
            ones = self._ones_before(k, place)
            bit = self._ones_before(k, place + 1) - ones
            found, place = 2 * found + bit, zeros + ones if bit else place - ones
        return found

    def _span(self, value: int, end: int) -> tuple[int, int]:
        start = 0
        if value >> len(self.planes):
            return 0, 0
        for k, zeros in enumerate(self.zeros):
            before, until = self._ones_before(k, start), self._ones_before(k, end)
            if value >> (len(self.planes) - 1 - k) & 1:
                start, end = zeros + before, zeros + until
            else:
                start, end = start - before, end - until
        return start, end

    def rank(self, value: int, end: int) -> int:
        """How often ``value`` occurs before place ``end``."""
        start, stop = self._span(value, end)
        return stop - start

    def count(self, value: int) -> int:
        """How often ``value`` occurs."""
        return self.rank(value, self.size)

    def select(self, value: int, k: int) -> int:
        """The place at which ``value`` occurs for the k-th time, counted from 0."""
        if not 0 <= k < self.count(value):
            raise IndexError(k)
        low, high = 0, self.size
        while low < high:
            middle = (low + high) // 2
            if self.rank(value, middle + 1) > k:
                high = middle
            else:
                low = middle + 1
        return low
