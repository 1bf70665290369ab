from __future__ import annotations

from hashlib import sha256
from random import Random

import pytest

from lendtally.llm.decontamination import mark_contamination
from lendtally.llm.queries import benchmark_overlap
from lendtally.llm.spans import remove_spans
from tests.compare import get_physical_plan, collect_rows
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_ROWS, generate_text, read_table_rows


@pytest.fixture
def benchmark_of(spark):
    return lambda items: spark.createDataFrame(
        items, "item_id long, text string"
    ).coalesce(1)


def findings(marked_df) -> list[tuple]:
    return [
        (row.n_words, row.n_hit, list(map(tuple, row.hit_spans)), row.item_ids)
        for row in marked_df.collect()
    ]


def test_matches_13_grams_and_flags_five_percent_overlap(docs_of, benchmark_of):
    words = [f"w{i}" for i in range(20)]
    ngram = ", ".join(words[2:15]).upper()
    texts = [
        ngram + " x" * 247,
        ngram + " x" * 248,
        " ".join(words[:12]),
        " ".join(words[12:]),
    ]
    marked_df = mark_contamination(
        docs_of(texts), benchmark_of([(9, " ".join(words)), (10, " ".join(words[1:]))])
    )
    assert collect_rows(
        marked_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == [
        (0, 260, 13, ["10", "9"], True),
        (1, 261, 13, ["10", "9"], False),
        (2, 12, 0, [], False),
        (3, 8, 0, [], False),
    ]
    assert remove_spans(marked_df, "hit_spans").first()["text"] == " x" * 247
    assert "Exchange" not in get_physical_plan(marked_df)


@pytest.mark.parametrize(("shard_bytes", "block_bytes"), [(2**20, 2**20), (150, 250)])
def test_matches_reference_for_any_shard_and_block_size(
    docs_of, benchmark_of, shard_bytes, block_bytes
):
    rng = Random(2)

    def generate_words(count: int) -> str:
        return "".join(
            rng.choice(["a", "B", "b", "É", "é", "7"]) + rng.choice(" _-\n")
            for _ in range(count)
        )

    texts = [generate_words(rng.randint(0, 60)) for _ in range(80)]
    items = [(item_id, generate_words(rng.randint(3, 9))) for item_id in range(25)]
    items += [
        (None, "7 7 7"),
        (30, None),
        (31, "?!"),
        (32, "unseen a"),
        items[0],
        (3, "a 7 a"),
    ]
    settings = {
        "window_words": 4,
        "shard_bytes": shard_bytes,
        "block_bytes": block_bytes,
    }
    marked_df = mark_contamination(docs_of(texts), benchmark_of(items), **settings)
    assert findings(marked_df.orderBy("doc_id")) == plain.find_contamination(
        texts, items, window=4
    )


@pytest.mark.parametrize(
    "items",
    [
        [],
        [(1, None)],
        [(1, generate_text(4, 50)), (2, "AB"), (3, generate_text(1, 20))],
    ],
)
def test_handles_edge_case_rows(odd_docs, benchmark_of, items):
    marked_df = mark_contamination(odd_docs, benchmark_of(items), shard_bytes=8)
    assert findings(marked_df) == plain.find_contamination(
        [text for _, text in EDGE_CASE_ROWS], items
    )
    assert marked_df.columns == [*odd_docs.columns, "n_hit"]
    assert mark_contamination(odd_docs.limit(0), benchmark_of(items)).collect() == []


def test_query_matches_reference(spark, medium_dir):
    doc_ids, texts = zip(
        *read_table_rows(medium_dir, "documents", "doc_id", "text"), strict=True
    )
    reference = plain.find_contamination(
        texts, read_table_rows(medium_dir, "benchmark", "item_id", "text")
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0 and 20 * n_hit >= n_words,
        )
        for doc_id, (n_words, n_hit, _, item_ids) in zip(
            doc_ids, reference, strict=True
        )
    ]
    assert collect_rows(benchmark_overlap(spark, medium_dir)) == sorted(expected)
    assert any(row[-1] for row in expected)
