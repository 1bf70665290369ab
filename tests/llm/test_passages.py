"""Tests for repeated passage removal. All texts are synthetic."""

from __future__ import annotations

from random import Random
from string import ascii_letters

import pyarrow as pa
import pytest

from lendtally.llm.passages import fill_words, remove_repeated_passages
from tests.compare import collect_rows
from tests.llm.samples import EDGE_CASE_ROWS, generate_text


def generate_single_letter_words(seed: int, count: int, blanks: str = " ") -> str:
    """Return ``count`` random single-letter words, separated by characters drawn from ``blanks``."""
    rng = Random(seed)
    return "".join(rng.choice("abcdefgh") + rng.choice(blanks) for _ in range(count))[
        :-1
    ]


def test_pads_short_words_within_document_boundaries():
    texts = pa.array([b"", b"a", b"b cdefg\thi", b"", b" ", "é".encode()])
    expected = [b"", b"a___", b"b___ cdefg\thi__", b"", b" ", "é__".encode()]
    assert [
        text.replace(b"\xff", b"_") for text in fill_words(texts).to_pylist()
    ] == expected


def test_thresholds_are_exact_for_any_word_length(docs_of):
    removed = [
        generate_single_letter_words(1, 51),
        generate_single_letter_words(2, 51, blanks=" \t\n"),
        generate_text(3, 200).replace(" ", "")[:400],
    ]
    retained = [
        generate_single_letter_words(4, 50),
        generate_text(5, 50),
        generate_text(6, 200).replace(" ", "")[:397],
    ]
    texts = [
        f"{marker} {passage} {marker}"
        for passage in removed + retained
        for marker in "<>"
    ]
    expected = ["<<", ">>"] * len(removed) + texts[2 * len(removed) :]
    assert collect_rows(remove_repeated_passages(docs_of(texts))) == list(
        enumerate(expected)
    )


@pytest.mark.parametrize("shard_bytes", [3000, 2**19])
def test_removes_widely_shared_passage_for_any_shard_size(docs_of, shard_bytes):
    shared_passage = generate_single_letter_words(1, 60)
    texts = [f"é{marker} {shared_passage} {marker} a" for marker in ascii_letters] + [
        shared_passage
    ]
    deduplicated_df = remove_repeated_passages(docs_of(texts), shard_bytes=shard_bytes)
    assert collect_rows(deduplicated_df) == list(
        enumerate(f"é{marker}{marker} a" for marker in ascii_letters)
    )


def test_handles_edge_case_rows(odd_docs):
    deduplicated_df = remove_repeated_passages(odd_docs)
    rows = deduplicated_df.collect()
    assert deduplicated_df.dtypes == odd_docs.dtypes and all(
        set(row[2:]) == {"extra"} for row in rows
    )
    unchanged = [
        *EDGE_CASE_ROWS[:5],
        (6, generate_text(2, 120)),
        (None, None),
        (2**62, generate_text(4, 60_000)),
    ]
    shortened = [
        (None, generate_text(3, 120).removeprefix(generate_text(3, 100) + " ")),
        (None, "ÉTÉ"),
    ]
    assert sorted((row[:2] for row in rows), key=repr) == sorted(
        unchanged + shortened, key=repr
    )
    assert remove_repeated_passages(odd_docs.limit(0)).collect() == []
