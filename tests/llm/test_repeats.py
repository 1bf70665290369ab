from __future__ import annotations

from hashlib import sha256
from random import Random

import pytest

from lendtally.llm import repeats
from lendtally.llm.queries import repeated_spans
from lendtally.llm.repeats import mark_repeats, remove_repeats
from tests.compare import collect_rows
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_ROWS, generate_text, read_table_rows


def collect_spans(marked_df, column: str = "repeats") -> list[list[tuple]]:
    return [
        list(map(tuple, spans))
        for _, spans in collect_rows(marked_df, "doc_id", column)
    ]


def generate_shared_passage_texts() -> list[str]:
    """Return texts that embed the same passage between random prefixes and suffixes.

    The surrounding text matches by chance for a few bytes, which only a cross-shard merge can detect.
    """
    rng, passage = Random(1), generate_text(1, 25)
    return [
        "".join(rng.choices("xyz", k=30)) + passage + "".join(rng.choices("xyz", k=30))
        for _ in range(150)
    ]


def test_byte_threshold_is_exact_and_matches_do_not_cross_documents(docs_of):
    long_enough = generate_text(1, 99)[:400]
    too_short = generate_text(2, 99)[:399]
    split_text = generate_text(3, 120)[:500]
    texts = [
        f"<{long_enough}>",
        f"[{long_enough}]",
        f"<{too_short}>",
        f"[{too_short}]",
        split_text[:250],
        split_text[250:],
    ]
    texts += [split_text, "z" * 400, "y" * 401]
    assert collect_spans(mark_repeats(docs_of(texts))) == [
        [(1, 401)],
        [(1, 401)],
        [],
        [],
        [],
        [],
        [],
        [],
        [(0, 401)],
    ]


@pytest.mark.parametrize(
    ("min_bytes", "shard_bytes"), [(1, 4000), (13, 1500), (60, 2500), (60, 2**20)]
)
def test_matches_reference_for_any_shard_size(docs_of, min_bytes, shard_bytes):
    rng = Random(min_bytes)
    texts = generate_shared_passage_texts() + [
        "".join(rng.choices("ab", k=rng.randint(0, 90))) for _ in range(60)
    ]
    texts += [
        generate_text(5, 3) * 9 + "!",
        "é" * 50,
        texts[0],
        generate_text(6, 30) + "|" + generate_text(6, 30),
    ]
    marked_df = mark_repeats(
        docs_of(texts), min_bytes=min_bytes, shard_bytes=shard_bytes
    )
    assert collect_spans(marked_df) == plain.find_repeated_spans(texts, min_bytes)


def test_shared_passage_requires_cross_shard_merge(docs_of, monkeypatch):
    texts = generate_shared_passage_texts()
    route_probes = repeats._route_probes
    monkeypatch.setattr(
        repeats, "_route_probes", lambda *args: route_probes(*args).limit(0)
    )
    assert collect_spans(
        mark_repeats(docs_of(texts), min_bytes=60, shard_bytes=2500)
    ) != plain.find_repeated_spans(texts, 60)


def test_merges_consecutive_windows_into_one_cross_shard_probe(docs_of, monkeypatch):
    texts = generate_shared_passage_texts() * 2
    route_probes = repeats._route_probes
    probe_dfs = []
    monkeypatch.setattr(
        repeats,
        "_route_probes",
        lambda *args: probe_dfs.append(route_probes(*args)) or probe_dfs[0],
    )
    assert collect_spans(
        mark_repeats(docs_of(texts), min_bytes=60, shard_bytes=2500)
    ) == plain.find_repeated_spans(texts, 60)
    windows_per_probe = [size - 59 for (size,) in collect_rows(probe_dfs[0], "size")]
    assert sum(windows_per_probe) > 5 * len(windows_per_probe) > 0


def test_handles_edge_case_rows(odd_docs):
    marked_df = mark_repeats(odd_docs)
    expected = dict(
        zip(
            EDGE_CASE_ROWS,
            plain.find_repeated_spans([text for _, text in EDGE_CASE_ROWS], 400),
            strict=True,
        )
    )
    rows = marked_df.collect()
    assert marked_df.columns == odd_docs.columns and len(rows) == len(EDGE_CASE_ROWS)
    assert all(
        list(map(tuple, row["repeats"])) == expected[row[:2]] and row["doc"] == "extra"
        for row in rows
    )
    assert mark_repeats(odd_docs.limit(0)).collect() == []


@pytest.mark.parametrize(
    ("min_bytes", "min_words", "shard_bytes"),
    [(5, 1, 4000), (20, 6, 1500), (60, 9, 2500), (60, 11, 2**20)],
)
def test_single_search_matches_reference_repeats_and_passages(
    docs_of, min_bytes, min_words, shard_bytes
):
    rng = Random(min_words)
    texts = generate_shared_passage_texts() + [
        "".join(rng.choices("a \n", k=rng.randint(0, 300))) for _ in range(90)
    ]
    texts += [generate_text(7, 30)[:size] for size in range(40, 110, 3)] + [
        generate_text(5, 3) * 9,
        "é" * 50,
        " " * 70,
        texts[0],
        None,
    ]
    marked_df = mark_repeats(
        docs_of(texts).coalesce(1),
        min_bytes=min_bytes,
        min_words=min_words,
        shard_bytes=shard_bytes,
    )
    assert collect_spans(marked_df) == plain.find_repeated_spans(texts, min_bytes)
    assert collect_spans(marked_df, "passages") == plain.find_repeated_passages(
        texts, min_bytes, min_words
    )


def test_marks_passages_in_edge_case_rows(odd_docs):
    expected = dict(
        zip(
            EDGE_CASE_ROWS,
            plain.find_repeated_passages([text for _, text in EDGE_CASE_ROWS], 400, 51),
            strict=True,
        )
    )
    rows = mark_repeats(odd_docs, min_words=51).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        list(map(tuple, row["passages"])) == expected[row[:2]] for row in rows
    )
    assert mark_repeats(odd_docs.limit(0), min_words=51).collect() == []


def test_repeat_meeting_only_word_threshold_is_counted_but_not_removed(
    spark, docs_of, tmp_path
):
    enough_words = generate_text(1, 50) + " a"
    too_few_words = generate_text(2, 50)
    enough_bytes = generate_text(3, 99)[:400]
    texts = [
        f"{marker}{passage}{marker}"
        for passage in (enough_words, too_few_words, enough_bytes)
        for marker in "<>"
    ]
    docs_of(texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_rows(
        repeated_spans(spark, str(tmp_path)), "doc_id", "n_removed", "n_passage_bytes"
    )
    assert [row[1:] for row in rows] == [(0, len(enough_words))] * 2 + [(0, 0)] * 2 + [
        (400, 400)
    ] * 2


def test_removal_respects_utf8_boundaries_and_drops_emptied_documents(docs_of):
    # In UTF-8, é and è share their first byte, and é and ĩ share their last byte.
    texts = ["1é0123456789é2", "3ĩ0123456789è4", "0123456789", "", None]
    deduplicated_df = remove_repeats(docs_of(texts), min_bytes=10)
    assert collect_rows(deduplicated_df, "doc_id", "text") == [
        (0, "12"),
        (1, "34"),
        (3, ""),
        (4, None),
    ]


def test_query_matches_reference(spark, small_dir):
    docs, expected = read_table_rows(small_dir, "documents", "doc_id", "text"), []
    for (doc_id, text), spans in zip(
        docs, plain.find_repeated_spans([text for _, text in docs], 400), strict=True
    ):
        remaining = bytearray(original := plain.as_bytes(text))
        for start, end in reversed(spans):
            del remaining[start:end]
        expected.append(
            (
                doc_id,
                len(original),
                len(original) - len(remaining),
                len(spans),
                sha256(remaining).hexdigest(),
            )
        )
    passages = plain.find_repeated_passages([text for _, text in docs], 400, 51)
    expected = [
        (*row, sum(end - start for start, end in spans))
        for row, spans in zip(expected, passages, strict=True)
    ]
    assert collect_rows(repeated_spans(spark, small_dir)) == sorted(expected)
