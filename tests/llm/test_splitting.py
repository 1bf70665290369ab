from __future__ import annotations

import sys

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from lendtally.llm.splitting import SPLIT_PATTERN, make_splitter

TEXT_FRAGMENTS = [*"stmdrevlSé日🙂1²٣.' \n\t\x1c\x85\xa0　́", "'s", "'re", "'ll", "  "]


@pytest.fixture(scope="module")
def by_kinds():
    return make_splitter()


@pytest.fixture(scope="module")
def by_library():
    """Return a splitter for the default pattern, wrapped in a group to force use of the library's regex engine."""
    return make_splitter(f"(?:{SPLIT_PATTERN})")


@settings(max_examples=500, deadline=None)
@given(texts=st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)))
@example(texts=["it'", "s", "we'r", "", "e ", "a", "　　b  "])
def test_split_boundaries_match_regex(by_kinds, by_library, texts):
    batch = pa.array(["before", *texts], pa.string())[1:]
    assert by_kinds(batch) == by_library(batch)


def test_character_classes_match_regex_for_all_code_points(by_kinds, by_library):
    characters = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    )
    assert by_kinds(pa.array([characters])) == by_library(pa.array([characters]))


def test_splits_contractions_and_whitespace(by_kinds):
    pretokens = [
        "We",
        "'ll",
        "go",
        " '",
        "s",
        " ",
        " 12",
        "\n",
        "\n",
        "'d",
        "!'",
        "t",
        "  ",
    ]
    assert by_kinds(pa.array(["".join(pretokens)])).to_pylist() == pretokens


def test_custom_pattern_keeps_unmatched_text_as_pretoken():
    assert make_splitter(r"\d{1,3}")(pa.array(["12345 ab", "6"])).to_pylist() == [
        "123",
        "45",
        " ab",
        "6",
    ]
