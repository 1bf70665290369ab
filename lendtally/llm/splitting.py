"""Pre-tokenization: split texts into *pieces* (regex matches) whose boundaries BPE merges never cross.

The default pattern depends on only a few characters around each boundary, so it is vectorized over a whole batch
with NumPy. Any other pattern falls back to the ``tokenizers`` library, one text at a time.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.normalizers import Replace
from tokenizers.pre_tokenizers import Split

from lendtally.llm import arrays

# The split pattern that the public byte-level vocabularies were trained with, and the contractions it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)

Splitter = Callable[[pa.Array], pa.Array]


def make_splitter(pattern: str = SPLIT_PATTERN) -> Splitter:
    """Return a function that splits an array of non-null, valid UTF-8 texts into a flat, ordered array of pieces."""
    if pattern == SPLIT_PATTERN:
        return partial(_split_by_char_class, _char_class_table())
    return partial(_split_by_pattern, pattern)


def _split_by_pattern(pattern: str, texts: pa.Array) -> pa.Array:
    pre_tokenize = Split(Regex(pattern), "isolated").pre_tokenize_str
    return pa.array(
        (piece for text in texts.to_pylist() for piece, _ in pre_tokenize(text)),
        pa.string(),
    )


def _split_by_char_class(character_kinds: np.ndarray, texts: pa.Array) -> pa.Array:
    """Return the ``SPLIT_PATTERN`` matches: runs of one character class, special-casing whitespace and contractions."""
    data, offsets = arrays.flatten_binary_array(texts)
    char_classes = _byte_char_classes(data, character_kinds)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = char_classes[1:] != char_classes[:-1]
    is_boundary[offsets] = False

    # Split the last character off a whitespace run if text follows. A space joins the next piece; others form their own.
    last_spaces = np.flatnonzero((char_classes == _SPACE) & is_boundary[1:])
    is_boundary[last_spaces + 1] = data[last_spaces] != ord(" ")
    while (is_continuation := is_continuation_byte(data[last_spaces])).any():
        last_spaces -= is_continuation
    is_boundary[last_spaces] = is_boundary[offsets] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    bytes_left = offsets[arrays.row_indices_at(offsets, apostrophes) + 1] - apostrophes
    for contraction in _CONTRACTIONS:
        starts = apostrophes[bytes_left >= len(contraction)]
        starts = starts[
            (
                data[starts[:, None] + np.arange(len(contraction))] == list(contraction)
            ).all(axis=1)
        ]
        is_boundary[starts + 1], is_boundary[starts + len(contraction)] = False, True
    return arrays.binary_array(data, np.flatnonzero(is_boundary)).view(pa.string())


def is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 continuation bytes (10xxxxxx)."""
    return data & 0xC0 == 0x80


def _byte_char_classes(data: np.ndarray, character_kinds: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    char_classes = character_kinds[data]
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    code_points = _code_points(data[non_ascii_indices].tobytes().decode())
    char_classes[non_ascii_indices] = character_kinds[code_points][
        np.cumsum(~is_continuation_byte(data[non_ascii_indices])) - 1
    ]
    return char_classes


def _char_class_table() -> np.ndarray:
    """Build a lookup table from code point to class. Uses ``tokenizers``, since Python's Unicode version may differ."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", errors="ignore")
    )
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, negated_pattern in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_SPACE, r"\S+"),
    ):
        char_classes[
            _code_points(Replace(Regex(negated_pattern), "").normalize_str(all_chars))
        ] = char_class
    return char_classes


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
