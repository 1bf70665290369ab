"""Five-stage pipeline from raw documents to training token ids. Each stage consumes the previous stage's full output.

A stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All but the last preserve
the input schema. Each result is materialized to Parquet, so losing an executor only triggers recomputation within one
stage. Null, empty, very long and duplicate texts and empty tables are handled as documented by each stage's
operator, and extra columns pass through regardless of their names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from lendtally.llm.bpe import encode_texts
from lendtally.llm.decontamination import mark_contamination
from lendtally.llm.language import drop_language_outliers
from lendtally.llm.passages import remove_repeated_passages
from lendtally.llm.queries import (
    load_multilingual_vocabulary,
    read_corpus_table,
    token_digests,
)
from lendtally.llm.simhash import drop_near_duplicates
from lendtally.sources.scratch import materialize_to_parquet


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that contain no letters or match none of the languages learned from the other documents.

    If there are too few labelled examples to compare against, only texts without letters are dropped.
    """
    return drop_language_outliers(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of 400 bytes or over 50 words, update ``n_chars``, and drop documents left empty."""
    deduped_df = remove_repeated_passages(docs)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the ``benchmark`` table in ``sf_dir`` by 5% or more."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return _apply_preserving_columns(
        docs,
        lambda df: mark_contamination(df, benchmark_df).filter(~col("contaminated")),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, their count and digest, and the digest of the decoded tokens, which matches the text's."""
    tokenized_df = encode_texts(
        docs, load_multilingual_vocabulary(), offsets=False, decode=True
    )
    return tokenized_df.withColumns(token_digests()).drop("packed_ids", "decoded_bytes")


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs


def _apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator to ``doc_id`` and ``text``, temporarily aliasing other columns so it can't overwrite them."""
    aliases = [
        name if name in ("doc_id", "text") else f"other_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return operator(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)
