"""An FM-index (Ferragina and Manzini) over the words of one shard, with vectorised batch search."""

from __future__ import annotations

import numpy as np

from lendtally.llm.suffix_array import build_suffix_array

SAMPLE_RATE = 16
# Padding value for phrases shorter than the others in a batch.
NO_SYMBOL = -1


class BitVector:
    """A packed bit vector that stores the number of set bits before each 64-bit word, for rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._before = np.cumsum(popcounts) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions >> 6] & self._bit(positions) != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        lower_bits = self._words[positions >> 6] & (self._bit(positions) - np.uint64(1))
        return self._before[positions >> 6] + np.bitwise_count(lower_bits)

    @staticmethod
    def _bit(positions: np.ndarray) -> np.ndarray:
        return np.uint64(1) << (positions & 63).astype(np.uint64)


class WaveletTree:
    """A wavelet tree in wavelet matrix layout (one bit vector per level, left children first), for large alphabets.

    Levels run from the least to the most significant bit, so the leaves are sorted by symbol. Descending from
    a position therefore yields the number of smaller symbols plus the symbol's rank at that position.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        self._levels = []
        for level in range(alphabet_size.bit_length()):
            goes_right = symbols & (1 << level) != 0
            self._levels.append(BitVector(goes_right))
            symbols = np.concatenate(
                (symbols.compress(~goes_right), symbols.compress(goes_right))
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus equal ones before each position. ``symbols`` defaults to the stored ones."""
        for level, bits in enumerate(self._levels):
            goes_right = (
                bits.at(positions) if symbols is None else symbols & (1 << level) != 0
            )
            ones_before = bits.rank(positions)
            positions = np.where(
                goes_right, bits.zeros + ones_before, positions - ones_before
            )
        return positions


class FmIndex:
    """Stores only the Burrows-Wheeler transform, as a wavelet tree, and every ``sample_rate``-th suffix position.

    Text and phrase symbols must be between 0 and ``alphabet_size`` - 1.
    """

    def __init__(
        self, symbols: np.ndarray, alphabet_size: int, sample_rate: int = SAMPLE_RATE
    ) -> None:
        with_sentinel = np.append(symbols + 1, 0).astype(np.int32)
        suffix_array = build_suffix_array(with_sentinel)
        is_sampled = suffix_array % sample_rate == 0
        self._rows = len(with_sentinel)
        self._transform = WaveletTree(
            with_sentinel[suffix_array - 1], alphabet_size + 1
        )
        self._sampled_rows = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search and return the start and size of the suffix array range for each row of ``phrases``."""
        ranges = np.repeat([[0], [self._rows]], len(phrases), axis=1)
        for symbols in phrases.T[::-1]:
            active = np.flatnonzero((ranges[0] < ranges[1]) & (symbols != NO_SYMBOL))
            ranges[:, active] = self._transform.sorted_rank(
                ranges[:, active], symbols[active] + 1
            )
        return ranges[0], ranges[1] - ranges[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by following the LF mapping to a sampled row."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        while len(pending):
            is_sampled = self._sampled_rows.at(rows)
            positions[pending[is_sampled]] += self._samples[
                self._sampled_rows.rank(rows[is_sampled])
            ]
            pending = pending[~is_sampled]
            rows = self._transform.sorted_rank(rows[~is_sampled])
            positions[pending] += 1
        return positions
