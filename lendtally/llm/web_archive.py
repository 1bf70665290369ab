"""A content-addressed web archive: payloads are deduplicated, and every WARC record can be rebuilt exactly.

An archive is a folder with two Parquet tables. ``payloads`` holds one compressed blob per ``address``, the SHA-256 of
the payload. ``headers`` holds each record's exact header and payload address; it is written last, so its presence
marks the archive as complete. Addresses are always computed from the bytes, never taken from a header.
"""

from __future__ import annotations

from datetime import datetime

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    count,
    first,
    length,
    lit,
    lower,
    sha1,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from lendtally.functions.skew import salted_join
from lendtally.llm import warc
from lendtally.llm.columns import quoted_col, utf8_bytes, with_arrow_columns
from lendtally.sources.scratch import materialize

# Below this payload size, a revisit record's longer header cancels out most of the savings.
MIN_REVISIT_BYTES = 1000


def archive_pages(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime,
    *,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one WARC record per row to a new archive. The payload is the full HTML in UTF-8, or empty if null.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the highest id becomes the
    response and the others become revisits. Rows tied for the highest id, such as duplicate rows, are all responses.
    A null id sorts lowest and is omitted from the header. No other column is read, and empty input produces an
    empty archive.
    """
    payload = utf8_bytes(html_column)
    page_id = quoted_col(id_column)
    uri = warc.target_uri(quoted_col(url_column).cast("string"))
    page_metadata = materialize(
        pages.select(
            page_id.alias("id"),
            uri.alias("uri"),
            _content_address(payload).alias("address"),
            length(payload).alias("size"),
            sha1(payload).alias("sha1"),
        )
    )
    record_id = warc.record_id(
        col("id"), col("uri"), col("sha1"), lit(fetched_at.isoformat())
    )
    page_metadata = page_metadata.withColumn(
        "page", struct("id", "uri", record_id.alias("record_id"))
    ).drop("id", "uri")
    originals = (
        page_metadata.filter(col("size") >= min_revisit_bytes)
        .groupBy("address")
        .agg(F.max("page").alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    original = when(~col("original.id").eqNullSafe(col("page.id")), col("original"))
    header = warc.page_header(
        col("page"), original, col("size"), col("sha1"), fetched_at
    )
    headers = salted_join(
        page_metadata, originals, ["address"], "left", by="page"
    ).select(
        header.alias("header"), "address", original.isNull().alias("holds_payload")
    )
    _write_archive(folder, headers, pages.select(payload.alias("payload")))


def archive_warc_files(spark: SparkSession, path: str, folder: str) -> None:
    """Store records of any type from existing WARC files in a new archive, with their ``file`` and ``number``."""
    records = materialize(warc.read_warc_files(spark, path))
    with_address = records.withColumns(
        {"address": _content_address(col("payload")), "holds_payload": lit(True)}
    )
    _write_archive(folder, with_address.drop("payload"), records.select("payload"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every ``record`` byte for byte and return it with its ``header``, ``address`` and ``payload``.

    For a revisit written by ``archive_pages``, ``payload`` is the full payload that the record refers to. The job
    fails if a payload is missing or its hash no longer matches its address.
    """
    headers, payloads = (
        spark.read.parquet(f"{folder}/{table}") for table in ("headers", "payloads")
    )
    joined = salted_join(headers, payloads, ["address"], "left", by="header")
    decompressed = with_arrow_columns(
        joined, [coalesce("blob", lit(b""))], _decompress, "payload binary"
    )
    hash_matches = _content_address(col("payload")) == col("address")
    verified = decompressed.filter(
        _assert_or_fail(hash_matches, "the archive's payload is missing or damaged: ")
    )
    block = when(col("holds_payload"), col("payload")).otherwise(lit(b""))
    record = concat("header", block, lit(warc.RECORD_END))
    return verified.withColumn("record", record).drop("blob", "holds_payload")


def _content_address(payload: Column) -> Column:
    return unhex(sha2(payload, 256))


def _write_archive(folder: str, headers: DataFrame, payloads: DataFrame) -> None:
    """Write both tables. Payloads are compressed and deduplicated within each task first to keep the shuffle small."""
    checksum = xxhash64("payload", length("payload"))
    with_address = payloads.withColumns(
        {"address": _content_address(col("payload")), "witness": checksum}
    )
    unique_blobs = (
        with_arrow_columns(with_address, [col("payload")], _compress, "blob binary")
        .groupBy("address")
        .agg(
            first("blob").alias("blob"),
            (F.min("witness") == F.max("witness")).alias("all_agree"),
        )
        .filter(
            _assert_or_fail(col("all_agree"), "different payloads have the address ")
        )
    )
    unique_blobs.select("address", "blob").write.parquet(
        f"{folder}/payloads", compression="none"
    )
    headers.write.parquet(f"{folder}/headers", compression="zstd")


def _assert_or_fail(condition: Column, message: str) -> Column:
    """Return a filter predicate that keeps every row or fails the job, so column pruning cannot drop the check."""
    return assert_true(
        condition, concat(lit(message), lower(F.hex("address")))
    ).isNull()


def _compress(payloads: pa.Array) -> dict:
    compressor = zstandard.ZstdCompressor()
    return {
        "blob": pa.array(map(compressor.compress, payloads.to_pylist()), pa.binary())
    }


def _decompress(blobs: pa.Array) -> dict:
    decompressor = zstandard.ZstdDecompressor()
    return {
        "payload": pa.array(
            (blob and decompressor.decompress(blob) for blob in blobs.to_pylist()),
            pa.binary(),
        )
    }
