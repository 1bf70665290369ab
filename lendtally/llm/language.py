"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share their hash functions and are interleaved, one
bit per language in each cell, so a few lookups return a bitmask of all the languages that contain an n-gram.
A text is assigned the language whose bit is set most often, after correcting for false positives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_or,
    col,
    concat,
    count_if,
    desc,
    get,
    lit,
    pmod,
    split,
    when,
    xxhash64,
)

from lendtally.functions.frames import array_literal
from lendtally.llm import arrays
from lendtally.llm.columns import (
    CHUNK_SIZE,
    quoted_col,
    set_default_arrow_batch_size,
    unique_column_name,
    utf8_bytes,
    with_arrow_columns,
)
from lendtally.session import run_concurrently
from lendtally.sources.scratch import materialize

UNDETERMINED = "und"
NGRAM_ORDERS = (2, 4)
NUM_HASH_FUNCTIONS = 3
CELLS_PER_NGRAM = 8
# Exclude an n-gram from a language if its relative frequency in another is more than this many times higher.
# Otherwise, quotations and mislabelled texts would add every common n-gram to every language of a large corpus.
FOREIGN_RATIO = 4
MAX_FILTER_BYTES = 2**26
MAX_LANGUAGES = 1024
# A text that scores below this threshold matches none of the trained languages.
MIN_SCORE = 0.25
NUM_FOLDS = 4
# Coverage, the fraction of a language's n-grams that occur more than once, estimates the score of an unseen text
# in that language. Below this threshold, there is too little training data to reject a text for a low score.
MIN_COVERAGE = 0.5

_NGRAMS_PER_STEP = 2**16
_COUNTS_PER_FLUSH = 2**20
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class LanguageBloomFilters:
    """Bloom filters, most common language first. ``masks`` has a row per eight ``languages`` and a column per cell."""

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def shares(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated fraction of each text's n-grams found in each language, and its n-gram count."""
        hits = np.zeros((len(texts), len(self.masks), 8))
        ngram_counts = np.zeros(len(texts))
        for rows, ngrams in _iter_ngram_hashes(texts, self.orders):
            start, num_rows = rows[0], rows[-1] - rows[0] + 1
            cells = _bloom_cell_indices(ngrams, self.masks.shape[1])
            ngram_counts[start : start + num_rows] += np.diff(
                np.searchsorted(rows, np.arange(start, start + num_rows + 1))
            )
            for octet, masks in enumerate(self.masks):
                language_masks = np.bitwise_and.reduce(masks[cells])
                # Counting mask values and then expanding their bits gives the popcount of all eight bit slices at once.
                mask_counts = np.bincount(
                    (rows - start) * 256 + language_masks, minlength=num_rows * 256
                )
                hits[start : start + num_rows, octet] += (
                    mask_counts.reshape(num_rows, 256) @ _BYTE_TO_BITS
                )
        hit_rates = (
            hits.reshape(len(texts), -1)[:, : len(self.languages)]
            / np.maximum(ngram_counts, 1)[:, None]
        )
        fp_rates = self.false_positive_rates
        return (hit_rates - fp_rates) / np.maximum(
            1 - fp_rates, np.finfo(float).eps
        ), ngram_counts


def fit_language_filters(
    examples: DataFrame,
    *,
    orders: Sequence[int] = NGRAM_ORDERS,
    max_filter_bytes: int = MAX_FILTER_BYTES,
    label_column: str = "lang",
    text_column: str = "text",
) -> LanguageBloomFilters:
    """Build the filters from all n-grams of the labelled examples that contain a letter, including duplicate rows.

    The filters are sized for the n-grams found, up to ``max_filter_bytes``. Reaching that limit drops no n-grams;
    it raises the false positive rate, which scoring corrects for. Empty input yields filters with no languages.
    """
    if min(orders) != 2:
        raise ValueError(
            "the lowest order must be 2, so that exactly the texts with a letter have n-grams"
        )
    counts = _ngram_counts(
        examples, quoted_col(label_column).cast("string"), text_column, orders
    )
    return _build_bloom_filters(counts, orders, max_filter_bytes, label_column)


def identify_languages(
    docs: DataFrame, filters: LanguageBloomFilters, *, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``, the fraction (0 to 1) of the full text's n-grams found in that language.

    A text that is null or has no letters is labelled ``und`` with a score of 0, as is every text if the filters
    have no languages. Ties go to the language with more training text. Only the text column is read, so duplicate
    rows get identical results. Empty input produces empty output.
    """

    def predict_batch(texts: pa.Array) -> dict:
        if not filters.languages:
            return {
                "lang_pred": pa.repeat(UNDETERMINED, len(texts)),
                "lang_score": np.zeros(len(texts)),
            }
        scores, ngram_counts = filters.shares(texts)
        labels = pa.array([*filters.languages, UNDETERMINED])
        best_indices = np.where(
            ngram_counts > 0, scores.argmax(axis=1), len(filters.languages)
        )
        return {
            "lang_pred": labels.take(best_indices),
            "lang_score": scores.max(axis=1).clip(0, 1),
        }

    return with_arrow_columns(
        docs,
        [utf8_bytes(text_column)],
        predict_batch,
        "lang_pred string, lang_score double",
    )


def keep_known_languages(
    docs: DataFrame,
    filters: LanguageBloomFilters,
    *,
    min_score: float = MIN_SCORE,
    text_column: str = "text",
) -> DataFrame:
    """Run ``identify_languages`` and drop documents that are undetermined or score below ``min_score``."""
    identified = identify_languages(docs, filters, text_column=text_column)
    return identified.filter(
        (col("lang_pred") != UNDETERMINED) & (col("lang_score") >= min_score)
    )


def drop_language_outliers(
    docs: DataFrame,
    *,
    min_score: float = MIN_SCORE,
    max_filter_bytes: int = MAX_FILTER_BYTES,
    label_column: str = "lang",
    text_column: str = "text",
) -> DataFrame:
    """Drop texts that have no letters or score below ``min_score`` in every language of the other documents.

    Scoring a text against filters trained on it would inflate its score. To avoid this leakage, labelled texts
    are hashed into folds, which keeps duplicates together, and scored out of fold; unlabelled texts are scored
    against all folds. A text with letters is always kept if the training folds have insufficient coverage of its
    language or, for an unlabelled text, of every language. ``max_filter_bytes`` applies per fold.
    """
    label = quoted_col(label_column).cast("string")
    fold = when(
        label.isNotNull(), pmod(xxhash64(utf8_bytes(text_column)), lit(NUM_FOLDS))
    ).otherwise(NUM_FOLDS)
    counts = _ngram_counts(
        docs, concat(fold.cast("string"), lit(":"), label), text_column, NGRAM_ORDERS
    )

    def fit_excluding_fold(
        held_out_fold: int,
    ) -> tuple[LanguageBloomFilters, list[str]]:
        fold_and_label = split("language", ":", 2)
        count = col("count")
        train_counts = counts.filter(
            fold_and_label[0] != str(held_out_fold)
        ).withColumn("language", fold_and_label[1])
        train_counts = materialize(
            train_counts.groupBy("language", "ngram").agg(F.sum(count).alias("count"))
        )
        filters = _build_bloom_filters(
            train_counts, NGRAM_ORDERS, max_filter_bytes, label_column
        )
        coverage = train_counts.groupBy("language").agg(
            (1 - count_if(count == 1) / F.sum(count)).alias("coverage")
        )
        return filters, [
            row["language"]
            for row in coverage.filter(col("coverage") >= MIN_COVERAGE).collect()
        ]

    fold_models = run_concurrently(
        docs.sparkSession, fit_excluding_fold, range(NUM_FOLDS + 1)
    )
    keep_column = unique_column_name(docs, "stays")

    def compute_keep_mask(texts: pa.Array, folds: pa.Array, labels: pa.Array) -> dict:
        keep_mask = np.zeros(len(texts), bool)
        for fold_id in folds.unique().to_pylist():
            (filters, covered_languages), rows = fold_models[fold_id], np.flatnonzero(
                folds.to_numpy() == fold_id
            )
            scores, ngram_counts = filters.shares(texts.take(rows))
            has_coverage = [
                bool(covered_languages) if lang is None else lang in covered_languages
                for lang in labels.take(rows).tolist()
            ]
            keep_mask[rows] = (ngram_counts > 0) & ~(
                (scores.max(axis=1, initial=0) < min_score) & has_coverage
            )
        return {keep_column: keep_mask}

    flagged = with_arrow_columns(
        docs,
        [utf8_bytes(text_column), fold, label],
        compute_keep_mask,
        f"{keep_column} boolean",
    )
    return flagged.filter(col(keep_column)).drop(keep_column)


def _ngram_counts(
    examples: DataFrame, label: Column, text_column: str, orders: Sequence[int]
) -> DataFrame:
    """Count the occurrences of each n-gram per label."""
    set_default_arrow_batch_size(examples.sparkSession)
    return materialize(
        examples.select(label.alias("language"), utf8_bytes(text_column).alias("text"))
        .dropna()
        .mapInArrow(
            partial(_count_ngrams, orders=orders),
            "language string, ngram long, count long",
        )
        .groupBy("language", "ngram")
        .agg(F.sum("count").alias("count"))
    )


def _build_bloom_filters(
    counts: DataFrame, orders: Sequence[int], max_filter_bytes: int, label_column: str
) -> LanguageBloomFilters:
    language_stats = counts.groupBy("language").agg(
        F.sum("count").alias("total"), F.count("*").alias("ngrams")
    )
    language_stats = (
        language_stats.orderBy(desc("total"), "language")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(language_stats) > MAX_LANGUAGES:
        raise ValueError(
            f"{label_column} holds more than {MAX_LANGUAGES} values, so they are not languages"
        )

    languages = [row["language"] for row in language_stats]
    num_octets = max(1, ceil(len(language_stats) / 8))
    target_cell_count = CELLS_PER_NGRAM * max(
        (row["ngrams"] for row in language_stats), default=1
    )
    cell_count = min(target_cell_count, max_filter_bytes // num_octets)
    language_index = (
        array_position(array_literal(languages, "array<string>"), col("language")).cast(
            "int"
        )
        - 1
    )
    frequency = col("count") / get(
        array_literal([row["total"] for row in language_stats], "array<bigint>"),
        language_index,
    )
    language_ngrams = (
        counts.select(
            language_index.alias("language"), "ngram", frequency.alias("rate")
        )
        .withColumn("highest", F.max("rate").over(Window.partitionBy("ngram")))
        .filter(col("rate") * FOREIGN_RATIO >= col("highest"))
    )
    masks = _populate_bloom_filters(
        language_ngrams.select("language", "ngram"), num_octets, cell_count
    )
    fill_ratios = (
        np.concatenate(
            [np.bincount(row, minlength=256) @ _BYTE_TO_BITS for row in masks]
        )
        / cell_count
    )
    return LanguageBloomFilters(
        tuple(languages),
        tuple(orders),
        masks,
        fill_ratios[: len(languages)] ** NUM_HASH_FUNCTIONS,
    )


def _normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points and their row indices, with one 0 before, between and after each text's words."""
    padded = [f" {text.decode(errors='replace')} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    offsets = arrays.sizes_to_offsets([len(text) for text in padded])
    lowercase_lookup = np.zeros(code_points.max() + 1, np.uint32)
    for code_point in np.flatnonzero(np.bincount(code_points)):
        if chr(code_point).isalpha():
            lowercase_lookup[code_point] = ord(chr(code_point).lower()[0])
    letters = lowercase_lookup[code_points]
    keep_mask = letters != 0
    keep_mask[1:] |= letters[:-1] != 0
    keep_mask[offsets[:-1]] = True
    return letters[keep_mask], arrays.offsets_to_row_indices(offsets)[keep_mask]


def _iter_ngram_hashes(
    texts: pa.Array, orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index and hash of every n-gram, in chunks of bounded size."""
    letters, rows = _normalize_letters(texts)
    for order in orders:
        for start in range(0, len(letters) - order + 1, _NGRAMS_PER_STEP):
            chunk = slice(start, start + _NGRAMS_PER_STEP + order - 1)
            ngram_rows = rows[chunk][order - 1 :]
            in_same_row = ngram_rows == rows[chunk][: len(ngram_rows)]
            if in_same_row.any():
                yield ngram_rows[in_same_row], arrays.rolling_hashes(
                    letters[chunk], order
                )[in_same_row]


def _bloom_cell_indices(ngrams: np.ndarray, cell_count: int) -> np.ndarray:
    """Return a row of cell indices per hash function, by double hashing with the two halves of each n-gram's hash."""
    mixed = arrays.mix64(ngrams)
    low = mixed.astype(np.uint32)
    high = (mixed >> np.uint64(32)).astype(np.uint32)
    hashes = low + high * np.arange(NUM_HASH_FUNCTIONS, dtype=np.uint32)[:, None]
    return hashes.astype(np.int64) * cell_count >> 32


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], orders: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts per language, pre-aggregated in a bounded buffer."""

    def iter_partial_counts() -> Iterator[pa.Table]:
        for batch in batches:
            for language in batch["language"].unique():
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                for chunk in arrays.iter_row_chunks(
                    arrays.arrow_offsets(texts), CHUNK_SIZE
                ):
                    for _, ngrams in _iter_ngram_hashes(texts[chunk], orders):
                        unique_ngrams, counts = np.unique(
                            ngrams.view(np.int64), return_counts=True
                        )
                        yield pa.table(
                            [pa.repeat(language, len(counts)), unique_ngrams, counts],
                            columns,
                        )

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        groups = pa.concat_tables(tables).group_by(columns[:2], use_threads=False)
        return (
            groups.aggregate([("count", "sum")])
            .rename_columns({"count_sum": "count"})
            .select(columns)
            .to_batches()
        )

    columns = ["language", "ngram", "count"]
    buffer = []
    buffered_rows = 0
    for table in iter_partial_counts():
        buffer.append(table)
        buffered_rows += len(table)
        if buffered_rows >= _COUNTS_PER_FLUSH:
            yield from merge_counts(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield from merge_counts(buffer)


def _populate_bloom_filters(
    language_ngrams: DataFrame, num_octets: int, cell_count: int
) -> np.ndarray:
    """Set the bits for each language's n-grams. Only the filter itself is collected to the driver, as 64-bit words."""

    def compute_bit_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            octet, bit = np.divmod(batch["language"].to_numpy().astype(np.int64), 8)
            cells = _bloom_cell_indices(
                batch["ngram"].to_numpy().view(np.uint64), cell_count
            )
            bit_positions = ((octet * cell_count + cells) * 8 + bit).ravel()
            yield pa.record_batch(
                {
                    "word": (bit_positions // 64).astype(np.int32),
                    "bits": np.int64(1) << bit_positions % 64,
                }
            )

    bit_masks = language_ngrams.mapInArrow(compute_bit_masks, "word int, bits long")
    nonzero_words = (
        bit_masks.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    )
    words = np.zeros(ceil(num_octets * cell_count / 8), "<i8")
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words.view(np.uint8)[: num_octets * cell_count].reshape(
        num_octets, cell_count
    )
