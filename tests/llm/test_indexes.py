"""Tests for the per-shard suffix array and FM-index."""

from __future__ import annotations

from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lendtally.llm.fm_index import NO_SYMBOL, FmIndex
from lendtally.llm.suffix_array import build_lcp_array, occurs, build_suffix_array

repetitive_bytes = st.builds(
    lambda unit, repeat_count, tail: bytes(unit * repeat_count + tail),
    st.lists(st.sampled_from([0, 1, 255]), max_size=25),
    st.integers(1, 6),
    st.lists(st.sampled_from([0, 1, 255]), max_size=40),
)
fast_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@fast_settings
@given(repetitive_bytes, repetitive_bytes)
def test_suffix_array_lcp_and_search_match_brute_force(text, pattern):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    suffixes = [text[start:] for start in suffix_array]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    expected_lcp = [
        len(commonprefix(pair))
        for pair in zip([b"", *suffixes], suffixes, strict=False)
    ]
    assert build_lcp_array(data, suffix_array).tolist() == expected_lcp
    assert not pattern or occurs(text, suffix_array, pattern[:6]) == (
        pattern[:6] in text
    )


def test_sorts_shard_too_large_for_packed_keys():
    text = (
        np.random.default_rng(1).integers(250, 256, 2**21 + 5, dtype=np.uint8).tobytes()
    )
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8))
    prefixes = [text[start : start + 40] for start in suffix_array[::7]]
    assert prefixes == sorted(prefixes) and np.bincount(suffix_array).max() == 1


@fast_settings
@given(
    st.lists(st.integers(0, 3), max_size=200),
    st.lists(st.integers(0, 4), min_size=1, max_size=4),
    st.integers(1, 20),
)
def test_backward_search_locates_every_occurrence(text, pattern, sample_rate):
    index = FmIndex(np.array(text, np.int32), 5, sample_rate)
    (first,), (count,) = index.search(np.array([pattern + [NO_SYMBOL] * 2]))
    expected = [i for i in range(len(text)) if text[i : i + len(pattern)] == pattern]
    assert sorted(index.locate(np.arange(first, first + count))) == expected
