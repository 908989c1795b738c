"""Token sequences as wavelet matrices.

The matrix keeps one plane of bits for each bit of an id, highest first. After
each plane the sequence is split stably: ids with a 0 bit first, then those with
a 1 bit. Ranks on the planes answer access, counting and occurrence lookup
without restoring the sequence.
"""

from __future__ import annotations

import struct

import numpy as np
import zstandard

MAGIC = b"WMX1"
BLOCK_BITS = 512


class WaveletMatrix:
    """Succinct sequence of token ids, with the documents that it holds."""

    def __init__(self, size: int, planes: list[np.ndarray], zeros: list[int], doc_ids: np.ndarray, starts: np.ndarray):
        self.size, self.planes, self.zeros = size, planes, zeros
        self.doc_ids, self.starts = doc_ids, starts
        self._ranks: list[np.ndarray] | None = None

    @classmethod
    def build(cls, ids: np.ndarray, bits: int, doc_ids: np.ndarray, starts: np.ndarray) -> WaveletMatrix:
        """``starts`` has one entry per document and the total size at the end."""
        row = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        planes, zeros = [], []
        for bit in range(bits - 1, -1, -1):
            ones = (row >> bit & 1).astype(bool)
            planes.append(np.packbits(ones))
            left = row[~ones]
            zeros.append(len(left))
            row = np.concatenate([left, row[ones]])
        return cls(len(ids), planes, zeros, doc_ids.astype("<i8"), starts.astype("<i8"))

    def to_bytes(self) -> bytes:
        """One compressed, self-contained file body."""
        pack = zstandard.ZstdCompressor(level=1).compress
        parts = [pack(p.tobytes()) for p in (self.doc_ids, self.starts, *self.planes)]
        head = struct.pack("<4sQI", MAGIC, self.size, len(self.planes))
        head += struct.pack(f"<{len(self.zeros)}Q", *self.zeros) + struct.pack(f"<{len(parts)}Q", *map(len, parts))
        return head + b"".join(parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        magic, size, bits = struct.unpack_from("<4sQI", data)
        if magic != MAGIC:
            raise ValueError("not a wavelet matrix file")
        at = struct.calcsize("<4sQI")
        zeros = list(struct.unpack_from(f"<{bits}Q", data, at))
        lengths = struct.unpack_from(f"<{bits + 2}Q", data, at + 8 * bits)
        at += 8 * (2 * bits + 2)
        unpack, parts, view = zstandard.ZstdDecompressor().decompress, [], memoryview(data)
        for length in lengths:
            parts.append(unpack(view[at : at + length]))
            at += length
        doc_ids, starts = (np.frombuffer(p, "<i8") for p in parts[:2])
        return cls(size, [np.frombuffer(p, np.uint8) for p in parts[2:]], zeros, doc_ids, starts)

    def tokens(self) -> np.ndarray:
        """The whole sequence, restored from the last plane to the first."""
        row = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for bit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            ones = np.unpackbits(plane, count=self.size).astype(bool)
            before = np.empty_like(row)
            before[~ones] = row[:zeros]
            before[ones] = row[zeros:] | row.dtype.type(1 << bit)
            row = before
        return row

    def _rank(self, level: int, at: int) -> int:
        """1 bits before position ``at`` of a plane, by counts at block borders."""
        if self._ranks is None:
            self._ranks = [self._block_counts(p) for p in self.planes]
        block, plane = at // BLOCK_BITS, self.planes[level]
        first = block * BLOCK_BITS // 8
        inside = np.unpackbits(plane[first : first + BLOCK_BITS // 8], count=at - block * BLOCK_BITS)
        return int(self._ranks[level][block]) + int(inside.sum())

    @staticmethod
    def _block_counts(plane: np.ndarray) -> np.ndarray:
        step = BLOCK_BITS // 8
        padded = np.pad(np.bitwise_count(plane), (0, -len(plane) % step))
        return np.concatenate([[0], np.cumsum(padded.reshape(-1, step).sum(1, dtype=np.int64))])

    def _bit(self, level: int, at: int) -> int:
        return int(self.planes[level][at >> 3]) >> (7 - (at & 7)) & 1

    def access(self, at: int) -> int:
        """The token at a position."""
        token = 0
        for level in range(len(self.planes)):
            bit, ones = self._bit(level, at), self._rank(level, at)
            token = token << 1 | bit
            at = self.zeros[level] + ones if bit else at - ones
        return token

    def _interval(self, token: int, start: int, stop: int) -> tuple[int, int]:
        for level in range(len(self.planes)):
            a, b = self._rank(level, start), self._rank(level, stop)
            if token >> (len(self.planes) - 1 - level) & 1:
                start, stop = self.zeros[level] + a, self.zeros[level] + b
            else:
                start, stop = start - a, stop - b
        return start, stop

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """How often a token occurs from ``start`` up to ``stop``."""
        a, b = self._interval(token, start, self.size if stop is None else stop)
        return b - a

    def locate(self, token: int, nth: int) -> int:
        """Position of the nth occurrence of a token, from 0; IndexError if there are fewer."""
        a, b = self._interval(token, 0, self.size)
        if not 0 <= nth < b - a:
            raise IndexError(f"token {token} occurs {b - a} times")
        at = a + nth
        for level in range(len(self.planes) - 1, -1, -1):
            one = token >> (len(self.planes) - 1 - level) & 1
            at = self._select(level, one, at - self.zeros[level] if one else at)
        return at

    def _select(self, level: int, bit: int, nth: int) -> int:
        """Position of the nth bit of a kind in a plane: a search among block counts, then inside one block."""
        self._rank(level, 0)
        ones = self._ranks[level]
        counts = ones if bit else np.arange(len(ones)) * BLOCK_BITS - ones
        block = int(np.searchsorted(counts, nth, side="right")) - 1
        first = block * BLOCK_BITS // 8
        inside = np.unpackbits(self.planes[level][first : first + BLOCK_BITS // 8])
        return block * BLOCK_BITS + int(np.flatnonzero(inside == bit)[nth - int(counts[block])])
