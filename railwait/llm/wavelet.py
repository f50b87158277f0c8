"""Wavelet matrix representation of one shard of token ids.

Based on "The wavelet matrix", Information Systems 47, 2015. Each level is a bit plane holding one
bit of every token, most significant bit first. Tokens are stably partitioned by that bit, zeros
first, to form the next level, so a rank query is enough to map a position between levels.
"""

from dataclasses import dataclass

import numpy as np

from railwait.llm.tokens import ID_TYPE

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS


@dataclass(frozen=True)
class WaveletMatrix:
    """A token sequence, dictionary-encoded against the shard's ``alphabet`` to use fewer planes.

    ``planes`` is indexed by level, block and 64-bit word. ``ranks`` stores the number of set bits
    before each block, at a space overhead of 1/16.
    """

    length: int
    alphabet: np.ndarray
    planes: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray) -> "WaveletMatrix":
        is_present = np.zeros(int(ids.max(initial=0)) + 1, bool)
        is_present[ids] = True
        alphabet = np.flatnonzero(is_present).astype(ID_TYPE)
        codes = (np.cumsum(is_present) - 1).astype(np.min_scalar_type(len(alphabet)))[
            ids
        ]
        num_levels = max(1, (len(alphabet) - 1).bit_length())
        planes = np.zeros(
            (num_levels, len(ids) // _BLOCK_BITS + 1, _BLOCK_WORDS), "<u8"
        )
        for level, plane in enumerate(planes):
            bits = codes & (1 << num_levels - 1 - level) != 0
            packed = np.packbits(bits, bitorder="little")
            plane.reshape(-1).view(np.uint8)[: len(packed)] = packed
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        popcounts = np.bitwise_count(planes).sum(axis=2)
        return cls(
            len(ids),
            alphabet,
            planes,
            (popcounts.cumsum(axis=1) - popcounts).astype("<u4"),
        )

    @classmethod
    def from_fields(cls, fields: dict) -> "WaveletMatrix":
        num_blocks = fields["n_tokens"] // _BLOCK_BITS + 1
        return cls(
            fields["n_tokens"],
            np.frombuffer(fields["alphabet"], ID_TYPE),
            np.frombuffer(fields["planes"], "<u8").reshape(
                -1, num_blocks, _BLOCK_WORDS
            ),
            np.frombuffer(fields["ranks"], "<u4").reshape(-1, num_blocks),
        )

    def to_fields(self) -> dict:
        arrays = {
            name: getattr(self, name).tobytes()
            for name in ("alphabet", "planes", "ranks")
        }
        return {"n_tokens": self.length, **arrays}

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for level, plane in enumerate(self.planes):
            bits = plane.reshape(-1).view(np.uint8)[positions // 8] >> positions % 8 & 1
            codes = 2 * codes + bits
            positions = self._down(level, bits, positions)
        return self.alphabet[codes]

    def rank(self, token: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``token`` before each position."""
        if token not in self.alphabet:
            return np.zeros(len(positions), np.int64)
        leaf_positions = self._to_bottom(token, np.append(positions, 0))
        return leaf_positions[:-1] - leaf_positions[-1]

    def count(self, token: int) -> int:
        return int(self.rank(token, np.array([self.length]))[0])

    def select(self, token: int, occurrences: np.ndarray) -> np.ndarray:
        """Return the positions of the given occurrences of ``token``, indexed in [0, count)."""
        positions = self._to_bottom(token, np.array([0])) + occurrences
        for level, bit in reversed(self._path(token)):
            positions = self._up(level, bit, positions)
        return positions

    def tokens(self) -> np.ndarray:
        """Decode all tokens in order by inverting each level's permutation in a single pass."""
        codes = np.zeros(self.length, np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(self.planes[::-1]):
            packed = plane.reshape(-1).view(np.uint8)
            bits = np.unpackbits(packed, count=self.length, bitorder="little").view(
                bool
            )
            num_zeros = self.length - np.count_nonzero(bits)
            parent_codes = np.empty_like(codes)
            parent_codes[np.flatnonzero(~bits)] = codes[:num_zeros]
            parent_codes[np.flatnonzero(bits)] = codes[num_zeros:] | 1 << shift
            codes = parent_codes
        return self.alphabet[codes]

    def _path(self, token: int) -> list[tuple[int, int]]:
        code = int(np.searchsorted(self.alphabet, token))
        num_levels = len(self.planes)
        return [
            (level, code >> num_levels - 1 - level & 1) for level in range(num_levels)
        ]

    def _to_bottom(self, token: int, positions: np.ndarray) -> np.ndarray:
        for level, bit in self._path(token):
            positions = self._down(level, bit, positions)
        return positions

    def _ones_before(self, level: int, positions: np.ndarray) -> np.ndarray:
        block, bit_offset = np.divmod(positions, _BLOCK_BITS)
        widths = np.clip(
            bit_offset[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        masked_words = self.planes[level, block] & ~(~np.uint64(0) << widths)
        return self.ranks[level, block] + np.bitwise_count(masked_words).sum(
            axis=1, dtype=np.int64
        )

    def _zeros(self, level: int) -> int:
        return self.length - int(self._ones_before(level, np.array([self.length]))[0])

    def _down(
        self, level: int, bits: np.ndarray | int, positions: np.ndarray
    ) -> np.ndarray:
        ones = self._ones_before(level, positions)
        return np.where(bits, self._zeros(level) + ones, positions - ones)

    def _up(self, level: int, bit: int, positions: np.ndarray) -> np.ndarray:
        """Select on one plane: find the block in the rank directory, then binary search it."""
        target_ranks = positions - bit * self._zeros(level)
        ones = self.ranks[level].astype(np.int64)
        block_ranks = ones if bit else _BLOCK_BITS * np.arange(len(ones)) - ones
        offsets = _BLOCK_BITS * (
            np.searchsorted(block_ranks, target_ranks, "right") - 1
        )
        step = _BLOCK_BITS
        while step := step // 2:
            ones = self._ones_before(level, offsets + step)
            offsets += step * ((ones if bit else offsets + step - ones) <= target_ranks)
        return offsets
