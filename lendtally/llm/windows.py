"""Compute the size of the sliding window that starts at each byte of a text."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np

from lendtally.llm.arrays import find_true_runs

IS_WORD_BYTE = np.array([chr(byte) not in string.whitespace for byte in range(256)])


@dataclass(frozen=True)
class WindowLength:
    """A window ends after ``min_bytes`` bytes, or earlier once it overlaps ``min_words`` words.

    The end depends only on the window's own bytes, so the same bytes form the same window wherever they occur.
    """

    min_bytes: int
    min_words: int | None = None

    def __post_init__(self) -> None:
        if self.min_bytes < 1:
            raise ValueError("min_bytes must be positive")
        if self.min_words is not None and self.min_words < 1:
            raise ValueError("min_words must be positive")

    @property
    def least_size(self) -> int:
        return (
            self.min_bytes
            if self.min_words is None
            else min(self.min_bytes, 2 * self.min_words - 1)
        )

    def sizes(self, data: np.ndarray) -> np.ndarray:
        """Return the window size at each offset. Trailing windows extend past ``data``; end offsets never decrease."""
        if self.min_words is None:
            return np.full(len(data), self.min_bytes, np.int32)
        word_starts, word_ends = find_true_runs(
            IS_WORD_BYTE.take(data), np.array([0, len(data)])
        )
        last_word_starts = word_starts[self.min_words - 1 :]
        window_ends_by_word = np.full(
            len(word_starts) + 1, len(data) + self.min_bytes, np.int32
        )
        window_ends_by_word[: len(last_word_starts)] = last_word_starts + 1
        window_ends = np.repeat(
            window_ends_by_word, np.diff(word_ends, prepend=0, append=len(data))
        )
        return np.clip(
            window_ends - np.arange(len(data), dtype=np.int32), 1, self.min_bytes
        )
