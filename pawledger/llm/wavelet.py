"""Wavelet matrix for storing one shard's token ids.

See Claude, Navarro and Ordóñez, "The wavelet matrix" (Information Systems, 2015). Plane 0 holds the most
significant bit of every id. The ids are then stably partitioned, zeros first, and plane 1 holds their next bit.
The planes use no more space than the ids and support access, rank and select queries in one step per plane.
"""

from __future__ import annotations

import numpy as np

BLOCK_BITS = 512
_CACHE_SPAN = 1 << 16
_ONE = np.uint64(1)


class BitPlane:
    """A bit vector that supports rank and select using one cumulative popcount per block."""

    def __init__(self, packed: np.ndarray):
        self._blocks = packed.view("<u8").reshape(-1, BLOCK_BITS // 64)
        popcounts = np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts
        self.packed = packed
        self.ones = int(popcounts.sum())

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (self.packed[positions >> 3] >> (positions & 7)) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block, bit_offset = np.divmod(positions, BLOCK_BITS)
        mask_widths = np.clip(
            bit_offset[:, None] - np.arange(0, BLOCK_BITS, 64), 0, 64
        ).astype(np.uint64)
        words = self._blocks[block] & ((_ONE << mask_widths) - _ONE)
        return self._ones_before[block] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ``ranks``."""
        block_ranks = (
            self._ones_before
            if bit
            else np.arange(len(self._blocks)) * BLOCK_BITS - self._ones_before
        )
        block = np.searchsorted(block_ranks, ranks, "right") - 1
        ranks = ranks - block_ranks[block]

        words = self._blocks[block] if bit else ~self._blocks[block]
        popcounts = np.bitwise_count(words).astype(np.int64)
        is_skipped = np.cumsum(popcounts, axis=1) <= ranks[:, None]
        ranks = ranks - (popcounts * is_skipped).sum(axis=1)
        word = words[np.arange(len(ranks)), is_skipped.sum(axis=1)]
        positions = block * BLOCK_BITS + is_skipped.sum(axis=1) * 64

        for half_width in (32, 16, 8, 4, 2, 1):
            lower_popcount = np.bitwise_count(word & np.uint64((1 << half_width) - 1))
            in_upper_half = ranks >= lower_popcount
            ranks = ranks - lower_popcount * in_upper_half
            positions = positions + half_width * in_upper_half
            word = np.where(in_upper_half, word >> np.uint64(half_width), word)
        return positions


class WaveletMatrix:
    """A sequence of ``size`` ids, stored as one row of ``packed`` bits per level."""

    def __init__(self, packed: np.ndarray, size: int):
        self.packed = packed
        self.size = size
        self._planes = [BitPlane(row) for row in packed]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        n_levels = max(1, int(ids.max(initial=0)).bit_length())
        packed = np.zeros(
            (n_levels, (len(ids) // BLOCK_BITS + 1) * BLOCK_BITS // 8), np.uint8
        )
        ids, ones_buffer = ids.copy(), np.empty_like(ids)
        for row, shift in zip(packed, reversed(range(n_levels))):
            n_ones = 0
            for start in range(0, len(ids), _CACHE_SPAN):
                chunk = ids[start : start + _CACHE_SPAN]
                bits = (chunk & (1 << shift)) != 0
                row[start // 8 : (start + len(chunk) + 7) // 8] = np.packbits(
                    bits, bitorder="little"
                )
                zero_bit_ids = chunk.compress(~bits)
                one_bit_ids = chunk.compress(bits)
                ids[start - n_ones :][: len(zero_bit_ids)] = zero_bit_ids
                ones_buffer[n_ones:][: len(one_bit_ids)] = one_bit_ids
                n_ones += len(one_bit_ids)
            ids[len(ids) - n_ones :] = ones_buffer[:n_ones]
        return cls(packed, len(ids))

    def decode(self) -> np.ndarray:
        """Return all ids in their original order by inverting each level's partitioning, from last to first."""
        ids, scratch = np.zeros(
            (2, self.size), np.min_scalar_type((1 << len(self._planes)) - 1)
        )
        for shift, plane in enumerate(reversed(self._planes)):
            read_offsets = [0, self.size - plane.ones]
            ids[read_offsets[1] :] |= 1 << shift
            for start in range(0, self.size, _CACHE_SPAN):
                chunk = scratch[start : start + _CACHE_SPAN]
                bits = np.unpackbits(
                    plane.packed[start // 8 :], count=len(chunk), bitorder="little"
                ).view(bool)
                for bit, indices in enumerate(
                    (np.flatnonzero(~bits), np.flatnonzero(bits))
                ):
                    chunk[indices] = ids[
                        read_offsets[bit] : read_offsets[bit] + len(indices)
                    ]
                    read_offsets[bit] += len(indices)
            ids, scratch = scratch, ids
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            bits = plane.at(positions)
            ids = ids << 1 | bits
            positions = self._down(plane, bits, positions)
        return ids

    def count(self, token: int, start: int, end: int) -> int:
        """Count a token's occurrences in positions ``[start, end)``."""
        return len(self._run(token, start, end))

    def select(self, token: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of a token's occurrences with the given zero-based ``ranks``."""
        positions = self._run(token, 0, self.size).start + ranks
        for shift, plane in enumerate(reversed(self._planes)):
            bit = token >> shift & 1
            positions = plane.select(bit, positions - bit * (self.size - plane.ones))
        return positions

    def _run(self, token: int, start: int, end: int) -> range:
        """Return the contiguous range that a token's occurrences in ``[start, end)`` map to after the last plane."""
        if not 0 <= token < 1 << len(self._planes):
            return range(0)
        bounds = np.clip([start, end], 0, self.size)
        for plane, shift in zip(self._planes, reversed(range(len(self._planes)))):
            bounds = self._down(plane, token >> shift & 1, bounds)
        return range(*bounds)

    def _down(
        self, plane: BitPlane, bits: np.ndarray | int, positions: np.ndarray
    ) -> np.ndarray:
        ones_before = plane.rank(positions)
        return np.where(
            bits, self.size - plane.ones + ones_before, positions - ones_before
        )
