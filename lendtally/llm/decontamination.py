"""Detect evaluation benchmark contamination in training documents, using one FM-index per shard.

Each task indexes the words of its documents, a few megabytes at a time, and searches the index for all the
benchmark's phrases. The corpus is never shuffled. The benchmark is sent to the tasks in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, length, lit, octet_length

from lendtally.functions.running import with_running_aggregates
from lendtally.llm import arrays
from lendtally.llm.columns import quoted_col, utf8_bytes, with_arrow_columns
from lendtally.llm.fm_index import NO_SYMBOL, FmIndex
from lendtally.llm.spans import SPANS_TYPE, merge_spans, build_span_lists
from lendtally.sources.scratch import materialize

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD = Fraction(1, 20)
SHARD_BYTES = 2_500_000
BLOCK_BYTES = 2**22

# Translation table: keeps digits and non-ASCII bytes, lowercases ASCII letters, and maps all other bytes to 0.
_WORD_BYTES = bytes(
    byte if byte >= 0x80 or bytes([byte]).isalnum() else 0 for byte in range(256)
).lower()


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    contamination_threshold: Fraction = CONTAMINATION_THRESHOLD,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
    text_column: str = "text",
    item_columns: tuple[str, str] = ("item_id", "text"),
) -> DataFrame:
    """Add columns describing each document's n-gram overlap with the items of ``benchmark``.

    A phrase is an n-gram of ``window_words`` words from an item, or the whole item if it is shorter. A word is a hit
    if it lies within a phrase match. The new columns are ``n_words``; ``n_hit``; ``hit_spans``, the maximal runs of
    hits, suitable for ``spans.remove_spans``; ``item_ids``, as sorted distinct strings; and ``contaminated``, which
    is true if there are any hits and they make up at least ``contamination_threshold`` of the words.

    Null and empty texts have no words in either input. Items with a null id produce hits but are not listed.
    Duplicate items count once; duplicate documents each get a result. An empty benchmark produces no hits. A text
    larger than ``shard_bytes`` gets its own shard. Each ``block_bytes`` of benchmark costs one pass over the corpus.
    """
    marked = docs.withColumns(
        {
            "hit_spans": array().cast(SPANS_TYPE),
            "item_ids": array().cast("array<string>"),
        }
    )
    for block_index, items in enumerate(
        _iter_benchmark_blocks(benchmark, item_columns, block_bytes)
    ):
        marked = with_arrow_columns(
            materialize(marked) if block_index else marked,
            [utf8_bytes(text_column), col("hit_spans"), col("item_ids")],
            partial(_search_shard, _PhraseTable.of(items, window_words)),
            f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, item_ids array<string>",
            shard_bytes,
        )
    n_hit, n_words = col("n_hit"), col("n_words")
    meets_threshold = (
        n_hit * contamination_threshold.denominator
        >= n_words * contamination_threshold.numerator
    )
    return marked.withColumn("contaminated", (n_hit > 0) & meets_threshold)


def _iter_benchmark_blocks(
    benchmark: DataFrame, item_columns: tuple[str, str], block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the deduplicated benchmark in one or more blocks, each at most ``block_bytes`` plus one item in size."""
    id_column, text_column = item_columns
    items = benchmark.select(
        quoted_col(id_column).cast("string").alias("id"),
        utf8_bytes(text_column).alias("text"),
    ).distinct()
    item_bytes = length("text") + coalesce(octet_length("id"), lit(0)) + 8
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= block_bytes:
        yield items.toArrow()
        return
    items_with_offsets = materialize(
        with_running_aggregates(items, [], ["id", "text"], sums={"end": item_bytes})
    )
    for block_start in range(0, total_bytes, block_bytes):
        yield items_with_offsets.filter(
            col("end").between(block_start + 1, block_start + block_bytes)
        ).toArrow()


@dataclass(frozen=True)
class _TokenizedTexts:
    """The flattened words of a batch of texts, with their ids in ``vocabulary`` and their byte ranges."""

    vocabulary: pa.Array
    numbers: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    byte_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _TokenizedTexts:
        data, byte_offsets = arrays.flatten_binary_array(texts)
        normalized = np.frombuffer(data.tobytes().translate(_WORD_BYTES), np.uint8)
        in_word = normalized != 0
        starts, ends = arrays.find_true_runs(in_word, byte_offsets)
        encoded = arrays.binary_array(
            normalized[in_word], arrays.sizes_to_offsets(ends - starts)
        ).dictionary_encode()
        word_offsets = np.searchsorted(starts, byte_offsets)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            starts,
            ends,
            word_offsets,
            byte_offsets,
        )


@dataclass(frozen=True)
class _PhraseTable:
    """The distinct phrases of a block as rows of word ids, with an inverted index from phrases to items."""

    vocabulary: pa.Array
    words: np.ndarray
    item_ids: pa.Array
    holders: np.ndarray
    holder_bounds: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> _PhraseTable:
        words = _TokenizedTexts.of(items["text"].combine_chunks())
        word_counts = np.diff(words.bounds)
        phrase_counts = np.where(
            word_counts > 0, np.maximum(word_counts - window_words + 1, 1), 0
        )
        item_indices = np.repeat(
            np.arange(len(word_counts), dtype=np.int32), phrase_counts
        )
        starts = arrays.concat_ranges(words.bounds[:-1], phrase_counts)
        item_ends = words.bounds[item_indices + 1]
        columns = [
            np.where(
                starts + offset < item_ends,
                words.numbers.take(starts + offset, mode="clip"),
                NO_SYMBOL,
            )
            for offset in range(window_words)
        ]
        distinct_phrases, phrase_ids = np.unique(
            np.column_stack(columns), axis=0, return_inverse=True
        )
        postings = item_indices[np.argsort(phrase_ids)]
        offsets = arrays.sizes_to_offsets(np.bincount(phrase_ids))
        return cls(
            words.vocabulary,
            distinct_phrases,
            items["id"].combine_chunks(),
            postings,
            offsets,
        )

    def spelled_in(self, vocabulary: pa.Array, unk_id: int) -> np.ndarray:
        """Re-encode the phrases with a shard's word ids, using ``unk_id`` for out-of-vocabulary words."""
        word_ids = pc.index_in(self.vocabulary, vocabulary).fill_null(unk_id).to_numpy()
        return np.append(word_ids, NO_SYMBOL).astype(np.int32)[self.words]

    def items_by_row(
        self, rows: np.ndarray, phrases: np.ndarray
    ) -> Iterator[tuple[int, list[str]]]:
        """Group matches of ``phrases`` by ``rows`` and yield each row index with the ids of its matched items."""
        order = np.argsort(rows)
        group_offsets = arrays.run_offsets(rows[order])
        for start, end in zip(group_offsets[:-1], group_offsets[1:], strict=True):
            item_indices, _ = arrays.gather_rows(
                self.holders, self.holder_bounds, np.unique(phrases[order[start:end]])
            )
            yield rows[order[start]], self.item_ids.take(
                np.unique(item_indices)
            ).drop_null().to_pylist()


def _search_shard(
    phrases: _PhraseTable,
    texts: pa.Array,
    earlier_spans: pa.Array,
    earlier_items: pa.Array,
) -> dict:
    """Search one shard for one benchmark block's phrases, and merge the hits with those of earlier blocks."""
    words = _TokenizedTexts.of(texts)
    # A separator follows each text in the index, so a word's position there is shifted by its text's row index.
    separator_id = len(words.vocabulary)
    unk_id = len(words.vocabulary) + 1
    text_offsets = words.bounds + np.arange(len(words.bounds))
    index = FmIndex(
        np.insert(words.numbers, words.bounds[1:], separator_id),
        alphabet_size=unk_id + 1,
    )

    range_starts, match_counts = index.search(
        phrases.spelled_in(words.vocabulary, unk_id)
    )
    matched_phrase_ids = np.repeat(np.arange(len(match_counts)), match_counts)
    starts = index.locate(arrays.concat_ranges(range_starts, match_counts))
    ends = starts + np.count_nonzero(
        phrases.words[matched_phrase_ids] != NO_SYMBOL, axis=1
    )

    item_ids = earlier_items.to_pylist()
    for row, matched_item_ids in phrases.items_by_row(
        arrays.row_indices_at(text_offsets, starts), matched_phrase_ids
    ):
        item_ids[row] = sorted({*item_ids[row], *matched_item_ids})

    rows = arrays.offsets_to_row_indices(arrays.arrow_offsets(earlier_spans))
    earlier_starts, earlier_ends = (
        np.searchsorted(words.starts, words.byte_bounds[rows] + offsets.to_numpy())
        + rows
        for offsets in earlier_spans.flatten().flatten()
    )
    starts, ends = merge_spans(
        np.append(starts, earlier_starts), np.append(ends, earlier_ends)
    )
    rows = arrays.row_indices_at(text_offsets, starts)
    byte_starts = words.starts[starts - rows] - words.byte_bounds[rows]
    byte_ends = words.ends[ends - rows - 1] - words.byte_bounds[rows]
    return {
        "n_words": np.diff(words.bounds),
        "n_hit": np.bincount(rows, ends - starts, len(texts)).astype(np.int64),
        "hit_spans": build_span_lists(rows, byte_starts, byte_ends, len(texts)),
        "item_ids": pa.array(item_ids, pa.list_(pa.string())),
    }
