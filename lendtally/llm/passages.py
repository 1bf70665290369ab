"""Removal of repeated passages by word count, using the suffix arrays from ``repeats``.

The suffix array search takes a minimum length in bytes. A word can be as short as two bytes including its
separator, and a threshold that low would produce far more spurious matches. Short words are therefore padded
before the search: identical words still have identical bytes, and a minimum word count guarantees a minimum
byte length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, size, when

from lendtally.llm import arrays
from lendtally.llm.columns import (
    quoted_col,
    unique_column_name,
    utf8_bytes,
    with_arrow_columns,
)
from lendtally.llm.repeats import MIN_BYTES, SHARD_BYTES, mark_repeats
from lendtally.llm.spans import without_spans
from lendtally.llm.windows import IS_WORD_BYTE

MIN_WORDS = 51
PADDED_WORD_BYTES = 4
# This byte never occurs in valid UTF-8, so it cannot match real text and is dropped during decoding.
_PAD_BYTE = b"\xff"


def remove_repeated_passages(
    docs: DataFrame,
    *,
    min_words: int = MIN_WORDS,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every repeated word sequence that has at least ``min_words`` words or ``min_bytes`` bytes.

    Words are delimited by ASCII whitespace and may be of any length. The entire repeated span containing the
    passage is removed from every occurrence, aligned to character boundaries; spans below both thresholds are kept.
    Documents that become empty are dropped. Null, empty and short texts are unchanged, and long texts are searched
    in full. Duplicate rows count as repeats of each other, and ids may be null or non-unique. Empty input produces
    empty output. The result has the same columns as ``docs``, regardless of their names.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")

    def meets_min_length(padded_passage: bytes) -> bool:
        passage = padded_passage.replace(_PAD_BYTE, b"")
        return (
            len(passage) >= min_bytes
            or len(passage.split(maxsplit=min_words)) >= min_words
        )

    def remove_long_spans(padded_text: bytes, spans: list[dict]) -> bytes | None:
        long_spans = [
            span
            for span in spans
            if meets_min_length(padded_text[span["start"] : span["end"]])
        ]
        return (
            without_spans(padded_text, long_spans, whole_characters=True)
            if long_spans
            else None
        )

    def clean_batch(texts: pa.Array, spans: pa.Array) -> dict:
        return {
            cleaned_column: pa.array(
                map(
                    remove_long_spans, fill_words(texts).to_pylist(), spans.to_pylist()
                ),
                pa.string(),
            )
        }

    spans_column = unique_column_name(docs, "found")
    cleaned_column = unique_column_name(docs, "rest")
    marked = mark_repeats(
        docs,
        min_bytes=min(min_bytes, min_words * (PADDED_WORD_BYTES + 1) - 1),
        shard_bytes=shard_bytes,
        respell=fill_words,
        id_column=id_column,
        text_column=text_column,
        spans_column=spans_column,
    )
    affected_text = when(size(spans_column) > 0, utf8_bytes(text_column)).otherwise(
        lit(b"")
    )
    cleaned = with_arrow_columns(
        marked,
        [affected_text, col(spans_column)],
        clean_batch,
        f"{cleaned_column} string",
    )
    retained = cleaned.filter(~col(cleaned_column).eqNullSafe(""))
    return retained.withColumn(
        text_column, coalesce(cleaned_column, quoted_col(text_column))
    ).drop(spans_column, cleaned_column)


def fill_words(texts: pa.Array) -> pa.Array:
    """Right-pad each word in the byte strings to at least ``PADDED_WORD_BYTES`` bytes."""
    data, offsets = arrays.flatten_binary_array(texts)
    starts, ends = arrays.find_true_runs(IS_WORD_BYTE[data], offsets)
    pad_positions = np.repeat(ends, np.maximum(PADDED_WORD_BYTES - (ends - starts), 0))
    return arrays.binary_array(
        np.insert(data, pad_positions, ord(_PAD_BYTE)),
        offsets + np.searchsorted(pad_positions, offsets, "right"),
    )
