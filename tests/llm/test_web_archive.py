"""Tests for WARC archiving. All pages and records, including the corrupt ones, are synthetic."""

from __future__ import annotations

import gzip
from datetime import datetime
from hashlib import sha1
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from lendtally.llm import warc
from lendtally.llm.columns import ARROW_BATCH_SETTING
from lendtally.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from lendtally.llm.web_archive import archive_pages, archive_warc_files, read_archive
from tests.compare import assert_matches_sql, collect_rows

FETCHED_AT = datetime(2026, 1, 2, 3, 4, 5)
LARGE = "é" * 500
SMALL = "s" * 999
NESTED = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 1\r\n\r\n"
PAGES = [
    (3, "http://a.example/", LARGE),
    (10, "http://b.example/a b\r\nWARC-Type: forged", LARGE),
    (10, "http://b.example/a b\r\nWARC-Type: forged", LARGE),
    (None, "http://c.example/", LARGE),
    (-4, None, SMALL),
    (5, "", SMALL),
    (6, "http://d.example/", None),
    (7, "http://d.example/", ""),
    (8, "http://e.example/", NESTED * 50_000),
]


def make_warc_record(warc_type: str, content_type: str, block: bytes) -> bytes:
    header_fields = f"WARC/1.0\r\nwarc-type:{warc_type}\r\nX-Folded: a\r\n  b\r\ncontent-type: {content_type}\r\n"
    return (
        f"{header_fields}content-length:  {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


@pytest.fixture
def pages(spark):
    extra_columns = {
        name: lit("extra")
        for name in ("payload", "address", "header", "id", "size", "a.b")
    }
    return (
        spark.createDataFrame(PAGES, "page_id long, url string, html string")
        .withColumns(extra_columns)
        .coalesce(2)
    )


@pytest.fixture
def tiny_limits(spark):
    """Lower Spark's limits so that a few kilobytes exceed the input split, Arrow batch and binary file size limits."""
    config_keys = (
        "spark.sql.files.maxPartitionBytes",
        ARROW_BATCH_SETTING,
        "spark.sql.sources.binaryFile.maxLength",
    )
    for key in config_keys:
        spark.conf.set(key, 1500)
    yield
    for key in config_keys:
        spark.conf.unset(key)


def test_archive_pages_writes_valid_records_and_deduplicates_payloads(
    spark, pages, tmp_path
):
    archive_pages(pages, f"{tmp_path}/archive", FETCHED_AT)
    records_df = read_archive(spark, f"{tmp_path}/archive")
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == 4

    field_names = (
        warc.PAGE_ID_FIELD,
        "WARC-Record-ID",
        "WARC-Refers-To",
        "WARC-Payload-Digest",
        "WARC-Date",
    )
    fields_df = records_df.select(
        *(warc.field(col("record"), name) for name in field_names)
    )
    fields_by_page = {row[0]: row[1:] for row in fields_df.collect()}
    assert fields_by_page["3"][1:] == (
        fields_by_page["10"][0],
        f"sha1:{sha1(LARGE.encode()).hexdigest()}",
        "2026-01-02T03:04:05Z",
    )

    warc.write_warc_files(records_df, f"{tmp_path}/files", records_per_file=3)
    parsed_rows = warc.read_warc_files(spark, f"{tmp_path}/files").collect()
    assert sorted(
        (row.header + row.payload + b"\r\n\r\n",) for row in parsed_rows
    ) == collect_rows(records_df, "record")
    assert sorted(len(row.payload) for row in parsed_rows) == [
        0,
        0,
        0,
        0,
        999,
        999,
        1000,
        1000,
        len(NESTED) * 50_000,
    ]


def test_external_warc_files_round_trip_byte_for_byte(spark, tmp_path):
    image = bytes(range(256)) * 8
    source_records = [
        make_warc_record(
            "warcinfo", "application/warc-fields", b"software: none\r\n\r\n"
        ),
        make_warc_record(
            "response",
            "application/http;msgtype=response",
            b"HTTP/1.0 200 OK\nX: \xff\n\n" + image,
        ),
        make_warc_record("resource", "image/png", image),
        make_warc_record("metadata", "text/plain", b""),
    ]
    (tmp_path / "files").mkdir()
    (tmp_path / "files/a.warc").write_bytes(b"".join(source_records))
    (tmp_path / "files/b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, source_records))
    )
    archive_warc_files(spark, f"{tmp_path}/files", f"{tmp_path}/archive")
    records_df = read_archive(spark, f"{tmp_path}/archive")
    assert [
        row[2] for row in collect_rows(records_df, "file", "number", "record")
    ] == source_records * 2
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == 3

    warc.write_warc_files(
        records_df.orderBy("file", "number").coalesce(1), f"{tmp_path}/again"
    )
    assert gzip.decompress(
        next(tmp_path.glob("again/part-*")).read_bytes()
    ) == b"".join(source_records * 2)


def test_streams_files_that_exceed_spark_size_limits(spark, tiny_limits, tmp_path):
    rng = Random(1)
    fragments = [b"\r", b"\n", b"\r\n", b"\xff\x00", b"\xef\xbb\xbf", NESTED.encode()]
    payloads = [
        b"".join(rng.choices(fragments, k=rng.randint(0, 300))) for _ in range(30)
    ]
    content = b"".join(
        make_warc_record("resource", "text/plain", payload) for payload in payloads
    )
    for name, file_bytes in {
        "a.warc": content,
        "b.warc": content,
        "c.gz": gzip.compress(content),
        "d.warc": b"",
    }.items():
        (tmp_path / name).write_bytes(file_bytes)
    rows = collect_rows(
        warc.read_warc_files(spark, str(tmp_path)), "file", "number", "payload"
    )
    assert [row[1:] for row in rows] == list(enumerate(payloads)) * 3


def test_raises_on_corrupt_payload_or_truncated_record(spark, pages, tmp_path):
    archive_pages(pages, f"{tmp_path}/good", FETCHED_AT)
    payloads_df = spark.read.parquet(f"{tmp_path}/good/payloads")
    payloads_df.withColumn("blob", lit(payloads_df.first().blob)).write.parquet(
        f"{tmp_path}/bad/payloads"
    )
    spark.read.parquet(f"{tmp_path}/good/headers").write.parquet(
        f"{tmp_path}/bad/headers"
    )
    with pytest.raises(Exception, match="missing or damaged"):
        read_archive(spark, f"{tmp_path}/bad").select("header").collect()

    (tmp_path / "cut.warc").write_bytes(
        make_warc_record("resource", "text/plain", b"0123456789")[:-6]
    )
    with pytest.raises(Exception, match="damaged record"):
        warc.read_warc_files(spark, f"{tmp_path}/cut.warc").collect()


def test_archived_pages_matches_reference_sql_on_typical_edge_case_and_empty_tables(
    spark, small_dir, pages, tmp_path
):
    pages.write.parquet(f"{tmp_path}/odd/pages.parquet")
    pages.limit(0).write.parquet(f"{tmp_path}/empty/pages.parquet")
    for data_dir in (small_dir, f"{tmp_path}/odd", f"{tmp_path}/empty"):
        assert_matches_sql(
            archived_pages(spark, data_dir), ARCHIVED_PAGES_SQL, data_dir
        )
