"""Document quality scoring with multiple-instance learning over passages.

Each passage is represented by surface features: byte frequencies, character class bigrams, and the fraction
that repeats earlier text. The model learns from document-level labels which passages to attend to, so a single
low-quality passage can determine the score of a long document.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length

from lendtally.llm import arrays
from lendtally.llm.attention import AttentionModel, fit
from lendtally.llm.columns import quoted_col, row_key, utf8_bytes, with_arrow_columns

PASSAGE_BYTES = 512
# Repetition is measured within sections of this size, which bounds memory usage for very long texts.
SECTION_BYTES = 2**17
REPEAT_BYTES = 16
MAX_SAMPLE_DOCS = 8_000
MAX_SAMPLE_BYTES = 2**24

# Character classes. All remaining bytes (symbols) form one additional class.
_KINDS = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".",
    b"!?",
    b",;:'\"()-",
    bytes(range(0x80, 0x100)),
)
_KIND_COUNT = len(_KINDS) + 1
_KIND_OF_BYTE = bytes(
    next((i for i, char_class in enumerate(_KINDS) if byte in char_class), len(_KINDS))
    for byte in range(256)
)
_BYTE_BUCKETS = 128
FEATURE_COUNT = _KIND_COUNT**2 + _BYTE_BUCKETS + 2


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_sample_docs: int = MAX_SAMPLE_DOCS,
    max_sample_bytes: int = MAX_SAMPLE_BYTES,
    id_column: str = "doc_id",
    label_column: str = "quality",
    text_column: str = "text",
) -> AttentionModel:
    """Fit the model on a deterministic sample of the documents labelled 0 or 1 in ``labels``.

    The sample contains up to ``max_sample_docs`` whole documents totalling at most ``max_sample_bytes``. Documents
    larger than a sixteenth of that limit are excluded. Null and unmatched labels are ignored, duplicate rows count
    once, and conflicting labels are averaged. With no labels, the model scores every document 0.5.
    """
    texts = docs.select(
        quoted_col(id_column).alias("id"),
        row_key(id_column, text_column).alias("doc"),
        utf8_bytes(text_column).alias("text"),
    )
    targets = (
        labels.select(
            quoted_col(id_column).alias("id"),
            quoted_col(label_column).cast("double").alias("label"),
        )
        .filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(((F.min("label") + F.max("label")) / 2).alias("label"))
    )
    doc_sizes = texts.select("id", "doc", length("text").alias("size")).filter(
        col("size") <= max_sample_bytes / 16
    )
    # Keys are hashes, so the lowest form a uniform sample. The window and broadcast only process rows within the limit.
    cumulative_window = Window.partitionBy(col("size") >= 0).orderBy("doc")
    sampled_keys = (
        doc_sizes.distinct()
        .join(targets, "id")
        .orderBy("doc")
        .limit(max_sample_docs)
        .withColumn("bytes", F.sum("size").over(cumulative_window))
        .filter(col("bytes") <= max_sample_bytes)
    )
    sample = texts.join(
        broadcast(sampled_keys.select("doc", "label")), "doc"
    ).dropDuplicates(["doc"])
    bags = with_arrow_columns(sample, [col("text")], _pack_features, "features binary")
    bags = bags.select("doc", "label", "features").toArrow().sort_by("doc")

    data, offsets = arrays.flatten_binary_array(bags["features"].combine_chunks())
    features = data.view(np.float16).reshape(-1, FEATURE_COUNT)
    return fit(features, offsets // (2 * FEATURE_COUNT), bags["label"].to_numpy())


def score_quality(
    docs: DataFrame, model: AttentionModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``quality_score``, the probability of label 1, and ``key_passage``, the byte span with the most attention.

    All passages are scored regardless of text length, and ties in attention weight go to the first. A null or empty
    text is treated as one empty passage. Only the text column is read, so duplicate rows get identical results.
    Empty input produces empty output.
    """
    schema = "quality_score double, key_passage struct<start:bigint,end:bigint,weight:double>"
    return with_arrow_columns(
        docs, [utf8_bytes(text_column)], partial(_score_batch, model), schema
    )


def _score_batch(model: AttentionModel, texts: pa.Array) -> dict:
    passages = _Passages(texts)
    pooled = model.pool(
        np.concatenate([model.embed(features) for features in passages.features()]),
        passages.by_text,
    )
    # Round away floating-point noise in the matrix product, which depends on the other rows in the batch.
    scores = pooled.probabilities.round(9)
    weights = pooled.weights.round(9)
    top_indices = np.lexsort(
        (-weights, arrays.offsets_to_row_indices(passages.by_text))
    )[passages.by_text[:-1]]
    text_starts = passages.bounds[passages.by_text[:-1]]
    key_passage = [
        passages.bounds[top_indices] - text_starts,
        passages.bounds[top_indices + 1] - text_starts,
        weights[top_indices],
    ]
    return {
        "quality_score": scores,
        "key_passage": pa.StructArray.from_arrays(
            key_passage, ["start", "end", "weight"]
        ),
    }


def _pack_features(texts: pa.Array) -> dict:
    passages = _Passages(texts)
    features = np.concatenate(list(passages.features())).astype(np.float16)
    return {
        "features": arrays.binary_array(
            features.ravel().view(np.uint8), passages.by_text * 2 * FEATURE_COUNT
        )
    }


class _Passages:
    """Texts split into sections, then passages. ``bounds`` holds byte offsets and ``by_text`` passage offsets."""

    def __init__(self, texts: pa.Array) -> None:
        self._data, text_offsets = arrays.flatten_binary_array(texts)
        self._sections, sections_by_text = _split_evenly(text_offsets, SECTION_BYTES)
        self.bounds, self._by_section = _split_evenly(self._sections, PASSAGE_BYTES)
        self.by_text = self._by_section[sections_by_text]

    def features(self) -> Iterator[np.ndarray]:
        """Yield a feature matrix for each chunk of sections, with one row per passage."""
        for chunk in arrays.iter_row_chunks(self._sections, SECTION_BYTES):
            sections = self._sections[chunk.start : chunk.stop + 1]
            passages = self.bounds[
                self._by_section[chunk.start] : self._by_section[chunk.stop] + 1
            ]
            yield _extract_features(
                self._data[sections[0] : sections[-1]],
                sections - sections[0],
                passages - sections[0],
            )


def _split_evenly(offsets: np.ndarray, max_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Split each row into the fewest equal parts of at most ``max_size``.

    Return the offsets of the parts and each row's offset into the parts.
    """
    sizes = np.diff(offsets)
    part_counts = np.maximum(1, -(-sizes // max_size))
    row_offsets = arrays.sizes_to_offsets(part_counts)
    rows = arrays.offsets_to_row_indices(row_offsets)
    starts = (
        offsets[rows]
        + sizes[rows] * (np.arange(len(rows)) - row_offsets[rows]) // part_counts[rows]
    )
    return np.append(starts, offsets[-1]), row_offsets


def _extract_features(
    data: np.ndarray, section_offsets: np.ndarray, passage_offsets: np.ndarray
) -> np.ndarray:
    """Return per-passage relative frequencies and length, square-root scaled to balance common and rare features."""
    passage_indices = arrays.offsets_to_row_indices(passage_offsets).astype(np.intp)
    sizes = np.diff(passage_offsets)

    def histogram(values: np.ndarray, num_bins: int) -> np.ndarray:
        return np.bincount(
            passage_indices * num_bins + values, minlength=len(sizes) * num_bins
        ).reshape(-1, num_bins)

    char_classes = np.frombuffer(data.tobytes().translate(_KIND_OF_BYTE), np.uint8)
    previous_classes = np.roll(char_classes, 1)
    previous_classes[section_offsets[section_offsets < len(data)]] = _KIND_OF_BYTE[
        ord("\n")
    ]
    counts = [
        histogram(previous_classes * _KIND_COUNT + char_classes, _KIND_COUNT**2),
        histogram(np.minimum(data, _BYTE_BUCKETS - 1), _BYTE_BUCKETS),
        np.bincount(
            passage_indices[_find_repeat_positions(data, section_offsets)],
            minlength=len(sizes),
        ),
    ]
    return np.sqrt(
        np.column_stack(
            [
                np.column_stack(counts) / np.maximum(sizes, 1)[:, None],
                sizes / PASSAGE_BYTES,
            ]
        )
    )


def _find_repeat_positions(data: np.ndarray, section_offsets: np.ndarray) -> np.ndarray:
    """Return the positions whose next ``REPEAT_BYTES`` bytes also occur earlier in the same section."""
    section_indices = arrays.offsets_to_row_indices(section_offsets)
    hashes = arrays.rolling_hashes(data + (section_indices << 8), REPEAT_BYTES)
    starts = np.flatnonzero(
        section_indices[: len(hashes)] == section_indices[REPEAT_BYTES - 1 :]
    )
    # Pack the position into the low bits of the hash, so one sort groups equal strings and orders them by position.
    position_mask = np.uint64(SECTION_BYTES - 1)
    sorted_keys = np.sort(hashes[starts] & ~position_mask | starts.astype(np.uint64))
    return (
        sorted_keys[1:][sorted_keys[1:] ^ sorted_keys[:-1] <= position_mask]
        & position_mask
    ).astype(np.intp)
