"""Token ids in a wavelet matrix: one bit plane per bit of the ids, each with rank support.

Plane by plane from the highest bit, a stable partition moves the ids whose bit is 0 before
those whose bit is 1. One position can then be followed down the planes to read an id, and one
id to count or find its occurrences, without unpacking the rest.
"""

from __future__ import annotations

import numpy as np

#: Bits between two stored counts of a plane.
BLOCK = 512
MAGIC = b"WMX1"


class WaveletMatrix:
    """Ids packed in bit planes, with access, rank, count and select."""

    def __init__(self, size: int, planes: list[np.ndarray], zeros: list[int]):
        self.size = size
        self.planes = planes  # packed bits, lowest bit first, padded to whole blocks
        self.zeros = zeros
        self.ranks = [
            np.concatenate([[0], np.cumsum(np.bitwise_count(p).reshape(-1, BLOCK // 8).sum(1, dtype=np.int64))])
            for p in planes
        ]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        """Pack unsigned ids that fit in ``bits`` bits."""
        planes, zeros, size = [], [], len(ids)
        for shift in reversed(range(bits)):
            high = (ids >> shift) & 1 != 0
            packed = np.zeros(-(-size // BLOCK) * BLOCK // 8, np.uint8)
            packed[: -(-size // 8)] = np.packbits(high, bitorder="little")
            planes.append(packed)
            low = ids[np.flatnonzero(~high)]  # positions are much faster here than a mask
            zeros.append(len(low))
            ids = np.concatenate([low, ids[np.flatnonzero(high)]])
        return cls(size, planes, zeros)

    def to_bytes(self) -> bytes:
        """The file format: magic, size, number of planes, zeros of each plane, the planes."""
        head = np.array([self.size, len(self.planes), *self.zeros], "<i8").tobytes()
        return b"".join([MAGIC, head, *(p.tobytes() for p in self.planes)])

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        if data[:4] != MAGIC:
            raise ValueError("not a wavelet matrix")
        size, bits = map(int, np.frombuffer(data, "<i8", 2, 4))
        zeros = np.frombuffer(data, "<i8", bits, 20).tolist()
        width, at = -(-size // BLOCK) * BLOCK // 8, 20 + 8 * bits
        return cls(size, [np.frombuffer(data, np.uint8, width, at + k * width) for k in range(bits)], zeros)

    def to_array(self) -> np.ndarray:
        """All ids in their order, undoing the partitions from the lowest plane up."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        ids = np.zeros(self.size, kind)
        for shift, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros), strict=True)):
            high = np.unpackbits(plane, count=self.size, bitorder="little").view(bool)
            upper = np.empty_like(ids)
            upper[np.flatnonzero(~high)] = ids[:zeros]
            upper[np.flatnonzero(high)] = ids[zeros:] | kind(1 << shift)
            ids = upper
        return ids

    def _ones(self, level: int, end: int) -> int:
        """Bits set before ``end`` in one plane."""
        block, rest = divmod(end, BLOCK)
        at = block * BLOCK // 8
        tail = self.planes[level][at : at + -(-rest // 8)]
        if rest % 8:
            tail = np.append(tail[:-1], tail[-1] & ((1 << rest % 8) - 1))
        return int(self.ranks[level][block]) + int(np.bitwise_count(tail).sum())

    def access(self, position: int) -> int:
        """The id at a position."""
        if not 0 <= position < self.size:
            raise IndexError(position)
        value = 0
        for level, zeros in enumerate(self.zeros):
            bit = int(self.planes[level][position // 8]) >> position % 8 & 1
            ones = self._ones(level, position)
            position = zeros + ones if bit else position - ones
            value = value << 1 | bit
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` before ``end`` stand below the last plane."""
        begin, bits = 0, len(self.planes)
        if value >> bits:
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            left, right = self._ones(level, begin), self._ones(level, end)
            if value >> (bits - 1 - level) & 1:
                begin, end = zeros + left, zeros + right
            else:
                begin, end = begin - left, end - right
        return begin, end

    def rank(self, value: int, end: int) -> int:
        """Occurrences of an id before position ``end``."""
        begin, end = self._range(value, end)
        return end - begin

    def count(self, value: int) -> int:
        """Occurrences of an id."""
        return self.rank(value, self.size)

    def select(self, value: int, k: int) -> int:
        """The position of the ``k``-th occurrence of an id, counted from 0."""
        if not 0 <= k < self.count(value):
            raise IndexError(k)
        low, high = 0, self.size - 1
        while low < high:
            middle = (low + high) // 2
            if self.rank(value, middle + 1) > k:
                high = middle
            else:
                low = middle + 1
        return low
