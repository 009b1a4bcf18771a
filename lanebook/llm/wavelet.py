"""Wavelet matrix that stores the tokens of one shard.

Tokens are mapped to dense codes in descending order of frequency. There is one bit plane per code bit, most
significant first, and after each plane the sequence is stably partitioned with zeros first. Rank and select on the
planes can then read, count and locate tokens without decoding the whole sequence. Position queries are vectorized.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(65)], np.uint64)


class BitPlane:
    """Bit vector stored in 512-bit blocks with cumulative popcounts. Padding always extends past the last bit."""

    def __init__(self, blocks: np.ndarray, length: int):
        self.blocks = blocks
        self.length = length

    @classmethod
    def pack(cls, bits: np.ndarray) -> "BitPlane":
        packed = np.packbits(bits, bitorder="little")
        padded = np.pad(
            packed, (0, (len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8 - len(packed))
        )
        return cls(padded.view("<u8").reshape(-1, _BLOCK_WORDS), len(bits))

    @cached_property
    def ones_before(self) -> np.ndarray:
        return np.concatenate(
            [[0], np.bitwise_count(self.blocks).sum(axis=1, dtype=np.int64).cumsum()]
        )

    @property
    def zeros(self) -> int:
        return self.length - int(self.ones_before[-1])

    def unpack(self) -> np.ndarray:
        return np.unpackbits(
            self.blocks.view(np.uint8), count=self.length, bitorder="little"
        ).view(bool)

    def access(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.blocks.view(np.uint8).ravel()[positions >> 3] >> (positions & 7) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block_idx, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        masks = _LOW_BIT_MASKS[
            np.clip(bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64)
        ]
        return self.ones_before[block_idx] + np.bitwise_count(
            self.blocks[block_idx] & masks
        ).sum(axis=1, dtype=np.int64)

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of ``bit`` for each zero-based n in ``ranks``."""
        block_ranks = (
            self.ones_before
            if bit
            else _BLOCK_BITS * np.arange(len(self.ones_before)) - self.ones_before
        )
        block_idx = block_ranks.searchsorted(ranks, "right") - 1
        unique_blocks, inverse = np.unique(block_idx, return_inverse=True)
        offsets = np.flatnonzero(
            np.unpackbits(self.blocks[unique_blocks].view(np.uint8), bitorder="little")
            == bit
        )
        counts = block_ranks[unique_blocks + 1] - block_ranks[unique_blocks]
        return (
            block_idx * _BLOCK_BITS
            + offsets[
                (counts.cumsum() - counts)[inverse] + ranks - block_ranks[block_idx]
            ]
            % _BLOCK_BITS
        )

    def down(self, bits: np.ndarray | bool, positions: np.ndarray) -> np.ndarray:
        """Map positions with the given bit values to their positions in the next plane."""
        ranks = self.rank(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)


@dataclass(frozen=True)
class WaveletMatrix:
    """A token sequence encoded as bit planes. ``alphabet`` maps each code to its token id."""

    alphabet: np.ndarray
    planes: list[BitPlane]

    @classmethod
    def build(cls, tokens: np.ndarray) -> "WaveletMatrix":
        counts = np.bincount(tokens)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        token_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        token_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = token_to_code[tokens], []
        for shift in reversed(range(max(1, (len(alphabet) - 1).bit_length()))):
            bits = codes & (1 << shift) != 0
            planes.append(BitPlane.pack(bits))
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(alphabet.astype("<u4"), planes)

    @classmethod
    def from_bytes(cls, alphabet: bytes, planes: bytes, length: int) -> "WaveletMatrix":
        plane_blocks = np.frombuffer(planes, "<u8").reshape(
            -1, length // _BLOCK_BITS + 1, _BLOCK_WORDS
        )
        return cls(
            np.frombuffer(alphabet, "<u4"),
            [BitPlane(blocks, length) for blocks in plane_blocks],
        )

    def to_bytes(self) -> tuple[bytes, bytes]:
        return self.alphabet.tobytes(), b"".join(
            plane.blocks.tobytes() for plane in self.planes
        )

    def __len__(self) -> int:
        return self.planes[0].length

    def tokens(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's permutation, starting from the last plane."""
        codes = np.zeros(len(self), np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.unpack()
            restored_codes = np.empty_like(codes)
            restored_codes[np.flatnonzero(~bits)] = codes[: plane.zeros]
            restored_codes[np.flatnonzero(bits)] = codes[plane.zeros :] | (1 << shift)
            codes = restored_codes
        return self.alphabet[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.access(positions)
            codes = 2 * codes + bits
            positions = plane.down(bits, positions)
        return self.alphabet[codes]

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of a token in ``[start, end)``."""
        return len(self._bottom_range(token, start, len(self) if end is None else end))

    def occurrences(self, token: int) -> np.ndarray:
        """Return all positions of a token in ascending order."""
        bottom_range = self._bottom_range(token, 0, len(self))
        positions = np.arange(bottom_range.start, bottom_range.stop)
        for plane, bit in reversed(self._path(token)):
            positions = plane.select(bit, positions - plane.zeros * bit)
        return positions

    def _path(self, token: int) -> list[tuple[BitPlane, bool]]:
        """Return the ``(plane, bit)`` pairs for a token's code, or an empty list if the token never occurs."""
        codes = np.flatnonzero(self.alphabet == token)
        max_depth = len(self.planes) - 1
        return [
            (plane, bool(code >> max_depth - depth & 1))
            for code in codes
            for depth, plane in enumerate(self.planes)
        ]

    def _bottom_range(self, token: int, start: int, end: int) -> range:
        bounds = np.array([start, end])
        path = self._path(token)
        for plane, bit in path:
            bounds = plane.down(bit, bounds)
        return range(*bounds.tolist()) if path else range(0)
