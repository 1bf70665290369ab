"""Predefined queries that run the corpus operators over a full table, each a function of ``(spark, data_dir)``.

``data_dir`` contains ``documents``, ``benchmark``, ``labels``, ``pages`` and ``embeddings`` as ``<table>.parquet``.
To keep results compact, the texts, spans and files that the operators produce are summarized as counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha1,
    sha2,
    size,
    try_element_at,
)

from lendtally.defaults import DEFAULT_NOW
from lendtally.llm import warc
from lendtally.llm.bpe import Vocabulary, encode_texts
from lendtally.llm.columns import utf8_bytes
from lendtally.llm.decontamination import mark_contamination
from lendtally.llm.language import identify_languages, fit_language_filters
from lendtally.llm.passages import MIN_WORDS
from lendtally.llm.quality import fit_quality_model, score_quality
from lendtally.llm.repeats import mark_repeats
from lendtally.llm.sharding import assign_shards
from lendtally.llm.simhash import near_duplicate_groups
from lendtally.llm.spans import covered_bytes, with_kept_bytes
from lendtally.llm.vector_search import to_fixed_point, top_inner_products
from lendtally.llm.web_archive import archive_pages, read_archive
from lendtally.sources.scratch import new_scratch_path, materialize_to_parquet

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
SHARD_COUNT = 24
SHARD_DIMENSIONS = ("lang", "source", "size")
NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20
FIXED_POINT_SCALE = 64


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the multilingual byte-level vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def token_digests() -> dict[str, Column]:
    """Return the token count and digest columns that summarize an encode/decode round trip."""
    return {
        "n_tokens": size("token_ids").cast("bigint"),
        "ids_sha256": sha2("packed_ids", 256),
        "decoded_sha256": sha2("decoded_bytes", 256),
    }


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document. The decoded digest matches the text's digest if the round trip is lossless."""
    decoded = encode_texts(
        _read_document_texts(spark, data_dir),
        load_multilingual_vocabulary(),
        decode=True,
    )
    chars_covered = coalesce(try_element_at("token_ends", lit(-1)), lit(0))
    summary = {**token_digests(), "n_chars_covered": chars_covered}
    return decoded.withColumns(summary).select("doc_id", *summary)


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 shards with equal row counts, clustered by language, source and size.

    A document's size is its text length in bytes plus 8 for its id. Identical texts are adjacent within a cell of
    the Hilbert curve.
    """
    doc_metadata = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (length(utf8_bytes("text")).cast("bigint") + 8).alias("size"),
        crc32(utf8_bytes("text")).alias("text_crc32"),
    )
    tie_breakers = [col("size"), col("text_crc32"), col("doc_id")]
    # Sharding scans its input several times, so materialize the metadata to read the texts only once.
    return assign_shards(
        materialize_to_parquet(doc_metadata),
        SHARD_DIMENSIONS,
        SHARD_COUNT,
        tie_breakers=tie_breakers,
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps with the benchmark, and which items it matches."""
    marked = mark_contamination(
        _read_document_texts(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on three quarters and holding out the rest to measure accuracy."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_in_fold(2, of=4)
    )
    filters = fit_language_filters(docs.filter(~col("held_out")))
    identified = identify_languages(docs.select("doc_id", "held_out", "text"), filters)
    return identified.select(
        "doc_id", "held_out", "lang_pred", col("lang_score").alias("score")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality, training on two thirds of the labels and holding out the rest to measure accuracy."""
    held_out = _is_in_fold(1, of=3)
    texts = _read_document_texts(spark, data_dir)
    model = fit_quality_model(
        texts, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    score = col("quality_score")
    return score_quality(texts, model).select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all substrings of at least 400 bytes that are repeated in the corpus.

    ``n_passage_bytes`` counts the removed bytes plus shorter repeats of over 50 words, which are not removed.
    """
    return with_kept_bytes(
        mark_repeats(_read_document_texts(spark, data_dir), min_words=MIN_WORDS),
        "repeats",
    ).select(
        "doc_id",
        length(utf8_bytes("text")).cast("bigint").alias("n_bytes"),
        covered_bytes(col("repeats")).alias("n_removed"),
        size("repeats").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        covered_bytes(col("passages")).alias("n_passage_bytes"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a new WARC archive in the shared scratch directory, then read back and list its records."""
    archive_dir = new_scratch_path(spark, "web-archive")
    archive_pages(
        read_corpus_table(spark, data_dir, "pages"), archive_dir, fetched_at=DEFAULT_NOW
    )
    record = col("record")
    return read_archive(spark, archive_dir).select(
        warc.field(record, warc.PAGE_ID_FIELD).cast("bigint").alias("page_id"),
        length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        warc.field(record, "WARC-Type").alias("record_type"),
        warc.field(record, warc.REFERRED_PAGE_ID_FIELD)
        .cast("bigint")
        .alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
owners AS (
    SELECT *, if(strlen(payload) >= 1000, nullif(max(page_id) OVER (PARTITION BY payload), page_id), NULL) AS refers_to
    FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM owners
"""


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = near_duplicate_groups(_read_document_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding by fixed-point inner product, excluding itself."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", to_fixed_point(col("embedding"), FIXED_POINT_SCALE).alias("embedding")
    )
    return top_inner_products(
        vectors, vectors.filter(col("vec_id") % QUERY_STRIDE == 0), NUM_NEIGHBOURS
    )


NEAREST_EMBEDDINGS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, [floor({FIXED_POINT_SCALE} * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % {QUERY_STRIDE} = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= {NUM_NEIGHBOURS}
"""


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % of == fold
