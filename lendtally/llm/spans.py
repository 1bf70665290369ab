"""Utilities for text spans, represented as half-open ``[start, end)`` ranges of UTF-8 byte offsets."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from lendtally.llm.arrays import list_array
from lendtally.llm.columns import (
    quoted_col,
    unique_column_name,
    utf8_bytes,
    with_arrow_columns,
)

SPANS_TYPE = "array<struct<start:bigint,end:bigint>>"


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping and adjacent spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def build_span_lists(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray, row_count: int
) -> pa.Array:
    """Build one list of spans per row. The input must be sorted by ``row_indices``."""
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return list_array(spans, np.searchsorted(row_indices, np.arange(row_count + 1)))


def collect_merged_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``start`` and ``end`` rows into one ``spans`` array per key, merged as in ``merge_spans``."""
    distinct_spans = collect_set(struct("start", "end"))
    endpoints_df = spans.groupBy(*keys).agg(
        *(
            sort_array(distinct_spans[field]).alias(f"{field}s")
            for field in ("start", "end")
        )
    )
    starts = F.filter(
        "starts", lambda start, i: coalesce(start > get("ends", i - 1), lit(True))
    )
    ends = F.filter(
        "ends", lambda end, i: coalesce(get("starts", i + 1) > end, lit(True))
    )
    return endpoints_df.select(
        *keys, arrays_zip(starts, ends).cast(SPANS_TYPE).alias("spans")
    )


def covered_bytes(spans: Column) -> Column:
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )


def with_kept_bytes(
    docs: DataFrame, spans_column: str, text_column: str = "text"
) -> DataFrame:
    """Add ``kept_bytes``: the exact bytes outside the spans, which must be sorted. Nulls are treated as empty."""
    return _with_bytes_outside_spans(
        docs, spans_column, text_column, "kept_bytes", whole_characters=False
    )


def remove_spans(
    docs: DataFrame, spans_column: str, text_column: str = "text"
) -> DataFrame:
    """Remove the spans, which must be sorted, from the text. Partially covered characters are removed entirely.

    Texts without spans, including null texts, are left unchanged.
    """
    remainder_column = unique_column_name(docs, "rest")
    remaining_text = when(
        quoted_col(text_column).isNotNull(), col(remainder_column).cast("string")
    )
    with_remainder_df = _with_bytes_outside_spans(
        docs, spans_column, text_column, remainder_column, whole_characters=True
    )
    return with_remainder_df.withColumn(text_column, remaining_text).drop(
        remainder_column
    )


def without_spans(
    text: bytes, spans: list[dict] | None, whole_characters: bool
) -> bytes:
    """Return ``text`` without the sorted ``spans``. ``whole_characters`` drops invalid UTF-8 from each segment left."""
    if not spans:
        return text
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(text)]
    segments = (text[start:end] for start, end in zip(starts, ends, strict=True))
    return b"".join(
        segment.decode(errors="ignore").encode() if whole_characters else segment
        for segment in segments
    )


def _with_bytes_outside_spans(
    docs: DataFrame,
    spans_column: str,
    text_column: str,
    output_column: str,
    whole_characters: bool,
) -> DataFrame:
    def compute_remainders(texts: pa.Array, spans: pa.Array) -> dict:
        remainders = map(
            partial(without_spans, whole_characters=whole_characters),
            texts.to_pylist(),
            spans.to_pylist(),
        )
        return {output_column: pa.array(remainders, pa.binary())}

    return with_arrow_columns(
        docs,
        [utf8_bytes(text_column), quoted_col(spans_column)],
        compute_remainders,
        f"{output_column} binary",
    )
