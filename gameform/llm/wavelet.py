"""Wavelet matrix: a sequence of ids stored as bit planes that support rank and select queries.

An id's code is its index among the sorted distinct ids. Plane 0 holds every code's highest bit.
Each later plane holds the next bit, after a stable sort of the codes by the previous bit, zeros
first (Claude, Navarro and Ordóñez, "The wavelet matrix", Information Systems 47, 2015).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from gameform.llm.batches import lengths_to_offsets

# 64-bit words per block. The rank directory stores one 32-bit count per block, a 6% overhead.
BLOCK_WORDS = 8
BLOCK_BITS = 64 * BLOCK_WORDS

# Ids per chunk when sorting or restoring a full sequence, sized to fit in the CPU cache.
SUPERBLOCK_BITS = 128 * BLOCK_BITS


@dataclass(frozen=True)
class BitPlane:
    """A bit vector in blocks of `BLOCK_WORDS` words, with the count of ones before each block."""

    blocks: np.ndarray
    directory: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        """Pack a boolean array, with padding so that rank can be queried at `len(bits)`."""
        blocks = np.zeros((len(bits) // BLOCK_BITS + 1, BLOCK_WORDS), "<u8")
        packed = np.packbits(bits, bitorder="little")
        blocks.reshape(-1).view(np.uint8)[: len(packed)] = packed
        return cls(
            blocks,
            lengths_to_offsets(np.bitwise_count(blocks).sum(axis=1)).astype("<u4"),
        )

    @property
    def ones(self) -> int:
        """The number of set bits."""
        return int(self.directory[-1])

    def moves(self, length: int) -> Iterator[tuple[slice, np.ndarray, slice]]:
        """Yield the moves that stably sort a sequence by the first `length` bits.

        Each move is a tuple of (source chunk, indices within the chunk, destination slice).
        """
        bits = np.unpackbits(
            self.blocks.view(np.uint8), count=length, bitorder="little"
        ).view(bool)
        for start in range(0, length, SUPERBLOCK_BITS):
            chunk = slice(start, start + SUPERBLOCK_BITS)
            ones = int(self.directory[start // BLOCK_BITS])
            target_offsets = start - ones, length - self.ones + ones
            for mask, offset in zip((~bits[chunk], bits[chunk]), target_offsets):
                (indices,) = mask.nonzero()
                yield chunk, indices, slice(offset, offset + len(indices))

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at `positions`."""
        return (
            self.blocks.reshape(-1).view(np.uint8)[positions >> 3] >> (positions & 7)
            & 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, bit_offset = np.divmod(positions, BLOCK_BITS)
        num_bits = np.clip(bit_offset[:, None] - 64 * np.arange(BLOCK_WORDS), 0, 64)
        words = np.where(
            num_bits, self.blocks[block] << (-num_bits % 64).astype(np.uint64), 0
        )
        return self.directory[block] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of `bit` for each zero-based k in `ranks`."""
        ones = self.directory.astype(np.int64)
        block_ranks = ones if bit else BLOCK_BITS * np.arange(len(ones)) - ones
        block = np.searchsorted(block_ranks, ranks, "right") - 1
        words = self.blocks[block] if bit else ~self.blocks[block]
        word_index, local_ranks = _locate_ranks(
            np.bitwise_count(words), ranks - block_ranks[block]
        )
        selected = words[np.arange(len(words)), word_index, None]
        bit_offset, _ = _locate_ranks(
            np.unpackbits(selected.view(np.uint8), axis=1, bitorder="little"),
            local_ranks,
        )
        return block * BLOCK_BITS + word_index * 64 + bit_offset


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of `length` ids from a sorted `alphabet`, stored as one bit per id per plane."""

    length: int
    alphabet: np.ndarray
    planes: list[BitPlane]

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Build a matrix from non-negative ids, using the minimum number of planes."""
        is_present = np.bincount(ids, minlength=1) > 0
        max_code = max(np.count_nonzero(is_present) - 1, 1)
        codes = (
            (np.cumsum(is_present) - 1).astype(np.min_scalar_type(max_code)).take(ids)
        )
        planes, sorted_codes = [], np.empty_like(codes)
        for shift in reversed(range(int(max_code).bit_length())):
            planes.append(BitPlane.of(codes & (1 << shift) != 0))
            for chunk, indices, target in planes[-1].moves(len(codes)):
                sorted_codes[target] = codes[chunk].take(indices)
            codes, sorted_codes = sorted_codes, codes
        return cls(len(ids), np.flatnonzero(is_present).astype("<u4"), planes)

    @classmethod
    def from_bytes(
        cls, length: int, alphabet: bytes, bits: bytes, directories: bytes
    ) -> "WaveletMatrix":
        """Deserialize the output of `to_bytes` without copying the buffers."""
        num_blocks = length // BLOCK_BITS + 1
        blocks = np.frombuffer(bits, "<u8").reshape(-1, num_blocks, BLOCK_WORDS)
        counts = np.frombuffer(directories, "<u4").reshape(-1, num_blocks + 1)
        return cls(
            length, np.frombuffer(alphabet, "<u4"), list(map(BitPlane, blocks, counts))
        )

    def to_bytes(self) -> tuple[bytes, bytes, bytes]:
        """Serialize the alphabet, bit planes and rank directories as little-endian buffers."""
        return (
            self.alphabet.tobytes(),
            b"".join(plane.blocks.tobytes() for plane in self.planes),
            b"".join(plane.directory.tobytes() for plane in self.planes),
        )

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at `positions`."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.get(positions)
            codes = codes << 1 | bits
            positions = self._descend(plane, bits, positions)
        return self.alphabet[codes].astype(np.int64)

    def count(self, ids: np.ndarray) -> np.ndarray:
        """Count the occurrences of each id in `ids`."""
        starts, ends = self._last_ranges(ids)
        return ends - starts

    def locate(self, token_id: int) -> np.ndarray:
        """Return all positions of `token_id` in ascending order."""
        (start,), (end,) = self._last_ranges(np.array([token_id]))
        positions = np.arange(start, end)
        code = np.searchsorted(self.alphabet, [token_id])[0]
        for shift, plane in enumerate(reversed(self.planes)):
            bit = code >> shift & 1
            positions = plane.select(bit, positions - bit * (self.length - plane.ones))
        return positions

    def decode(self) -> np.ndarray:
        """Decode all ids by inverting each plane's sort, which is much faster than `access`."""
        codes, sorted_codes = np.zeros(
            (2, self.length), np.min_scalar_type((1 << len(self.planes)) - 1)
        )
        for shift, plane in enumerate(reversed(self.planes)):
            codes, sorted_codes = sorted_codes, codes
            sorted_codes[self.length - plane.ones :] |= 1 << shift
            for chunk, indices, source in plane.moves(self.length):
                codes[chunk][indices] = sorted_codes[source]
        return self.alphabet.take(codes)

    def _descend(
        self, plane: BitPlane, bits: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Map `positions` to the next plane, for codes with the given `bits` in this plane."""
        ones = plane.rank(positions)
        return np.where(bits, self.length - plane.ones + ones, positions - ones)

    def _last_ranges(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each id's range after the last plane's sort, where equal codes are contiguous."""
        codes = np.searchsorted(self.alphabet, ids)
        starts = np.zeros(len(ids), np.int64)
        ends = np.where(np.isin(ids, self.alphabet), self.length, 0)
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            bits = codes >> shift & 1
            starts = self._descend(plane, bits, starts)
            ends = self._descend(plane, bits, ends)
        return starts, ends


def _locate_ranks(
    counts: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each row of `counts`, return the column containing its rank and the rank within it."""
    cumulative = np.cumsum(counts, axis=1, dtype=np.int16)
    column = (cumulative <= ranks[:, None]).sum(axis=1)
    return column, ranks - (cumulative - counts)[np.arange(len(counts)), column]
