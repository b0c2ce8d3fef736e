"""A wavelet matrix: a token sequence stored as bit planes that answer queries.

Plane by plane from the highest bit, the sequence is split stably into tokens whose
bit is 0 and then those whose bit is 1. With running counts of ones, the planes
alone give a token at a position, its count before a position and the place of its
n-th occurrence, each in one step per plane.
"""

from __future__ import annotations

import struct

import numpy as np

BLOCK = 64  # bytes of a plane between two stored counts of ones


class WaveletMatrix:
    def __init__(self, n: int, planes: list[np.ndarray], zeros: list[int]):
        self.n, self.planes, self.zeros = n, planes, zeros
        self._ones = []
        for plane in planes:
            counts = np.add.reduceat(np.bitwise_count(plane), np.arange(0, len(plane), BLOCK), dtype=np.int64)
            self._ones.append(np.concatenate([[0], np.cumsum(counts)]))

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        if not len(ids):
            return cls(0, [], [])
        top = int(ids.max())
        seq = ids.astype(np.uint16 if top < 1 << 16 else np.uint32)
        planes, zeros = [], []
        for level in reversed(range(max(1, top.bit_length()))):
            ones = (seq & (1 << level)) != 0
            planes.append(np.packbits(ones, bitorder="little"))
            low = np.flatnonzero(~ones)
            zeros.append(len(low))
            seq = seq[np.concatenate([low, np.flatnonzero(ones)])]
        return cls(len(ids), planes, zeros)

    def to_bytes(self) -> bytes:
        head = struct.pack(f"<QI{len(self.zeros)}Q", self.n, len(self.planes), *self.zeros)
        return head + b"".join(p.tobytes() for p in self.planes)

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        n, levels = struct.unpack_from("<QI", data)
        zeros = list(struct.unpack_from(f"<{levels}Q", data, 12))
        size, at = -(-n // 8), 12 + 8 * levels
        return cls(n, [np.frombuffer(data, np.uint8, size, at + k * size) for k in range(levels)], zeros)

    def ids(self) -> np.ndarray:
        """The whole sequence: the splits undone from the lowest plane up."""
        seq = np.zeros(self.n, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros), strict=True)):
            ones = np.unpackbits(plane, count=self.n, bitorder="little").view(bool)
            before = np.empty_like(seq)
            before[np.flatnonzero(~ones)] = seq[:zeros]
            before[np.flatnonzero(ones)] = seq[zeros:] | seq.dtype.type(1 << level)
            seq = before
        return seq.astype(np.uint32)

    def _ones_before(self, k: int, i: int) -> int:
        block, (byte, bit) = i // (8 * BLOCK), divmod(i, 8)
        plane = self.planes[k]
        count = int(self._ones[k][block]) + int(np.bitwise_count(plane[block * BLOCK : byte]).sum())
        return count + (int(plane[byte]) & ((1 << bit) - 1)).bit_count() if bit else count

    def _down(self, k: int, i: int, one: bool) -> int:
        ones = self._ones_before(k, i)
        return self.zeros[k] + ones if one else i - ones

    def access(self, i: int) -> int:
        """The token at position ``i``."""
        token = 0
        for k, plane in enumerate(self.planes):
            one = bool(plane[i // 8] >> (i % 8) & 1)
            token, i = token << 1 | one, self._down(k, i, one)
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        start, levels = 0, len(self.planes)
        if token >> levels:
            return 0, 0
        for k in range(levels):
            one = bool(token >> (levels - 1 - k) & 1)
            start, end = self._down(k, start, one), self._down(k, end, one)
        return start, end

    def rank(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs before position ``end`` (default: anywhere)."""
        start, stop = self._range(token, self.n if end is None else end)
        return stop - start

    def select(self, token: int, nth: int) -> int:
        """The position of occurrence ``nth`` (from 0) of ``token``, or -1."""
        start, stop = self._range(token, self.n)
        if not 0 <= nth < stop - start:
            return -1
        i = start + nth
        for k in reversed(range(len(self.planes))):
            one = i >= self.zeros[k]
            wanted = i - self.zeros[k] if one else i
            low, high = 0, self.n - 1  # the last position with so many equal bits before it
            while low < high:
                mid = (low + high + 1) // 2
                ones = self._ones_before(k, mid)
                low, high = (mid, high) if (ones if one else mid - ones) <= wanted else (low, mid - 1)
            i = low
        return i
