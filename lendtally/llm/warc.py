"""Build headers for web pages, and read and write files, in the WARC format (ISO 28500).

A record consists of a ``header``, a ``payload`` and two CRLFs. In this module the header is everything before the
payload: the WARC fields and, for a record of an HTTP message, the HTTP fields.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator, Mapping
from datetime import datetime
from itertools import groupby, pairwise
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substring,
    substring_index,
    to_json,
    url_encode,
    when,
)

from lendtally.llm import arrays
from lendtally.llm.columns import CHUNK_SIZE, set_default_arrow_batch_size

LINE_END = "\r\n"
RECORD_END = b"\r\n\r\n"
RECORDS_PER_FILE = 10_000

# Standard profile URI for a revisit whose payload digest matches that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Extension fields that link records to their source rows.
PAGE_ID_FIELD = "WARC-Page-ID"
REFERRED_PAGE_ID_FIELD = "WARC-Refers-To-Page-ID"


def target_uri(url: Column) -> Column:
    """Percent-encode whitespace so the URL is safe in a header. A null or empty URL becomes ``about:blank``."""
    for character in "\t\n\r ":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return coalesce(nullif(url, lit("")), lit("about:blank"))


def record_id(*parts: Column) -> Column:
    """Return a deterministic, name-based UUID, so that a retried task writes the same record."""
    digest = md5(to_json(array(*(part.cast("string") for part in parts))))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def page_header(
    page: Column, original: Column, size: Column, sha1: Column, fetched_at: datetime
) -> Column:
    """Build a response header, or a revisit header where ``original`` is not null. ``fetched_at`` is in UTC.

    ``page`` and ``original`` are structs of ``id``, ``uri`` and ``record_id``. ``size`` and ``sha1`` refer to the
    full payload, which a revisit describes but does not contain.
    """
    is_revisit = original.isNotNull()
    date = lit(f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}")
    http_header = _format_header_lines(
        "HTTP/1.1 200 OK",
        {"Content-Type": lit("text/html; charset=utf-8"), "Content-Length": size},
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": page["uri"],
        PAGE_ID_FIELD: url_encode(page["id"].cast("string")),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["uri"],
        "WARC-Refers-To-Date": when(is_revisit, date),
        REFERRED_PAGE_ID_FIELD: url_encode(original["id"].cast("string")),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(size),
    }
    return concat(_format_header_lines("WARC/1.1", fields), http_header).cast("binary")


def field(record: Column, name: str) -> Column:
    """Extract a WARC field from a record or header, or null if it is missing. HTTP fields are ignored."""
    warc_header = substring_index(record.cast("string"), 2 * LINE_END, 1)
    return nullif(
        regexp_extract(warc_header, rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1),
        lit(""),
    )


def write_warc_files(
    records: DataFrame, folder: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write each ``record`` to gzipped WARC files in a new ``folder``. The text sink preserves arbitrary bytes."""
    without_terminator = substring(
        "record", 1, length("record") - len(RECORD_END)
    ).cast("string")
    writer = records.select(without_terminator).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(folder, compression="gzip", lineSep=RECORD_END.decode())


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``file``, ``number``, ``header`` and ``payload`` of every record in plain or ``.gz`` WARC files.

    Files may be any size, since a task buffers only a few megabytes or one record. A corrupt file fails the job.
    """
    set_default_arrow_batch_size(spark)
    is_gzipped = col("_metadata.file_name").endswith(".gz")

    def read_chunks(file_filter: Column, separator: bytes) -> DataFrame:
        """Read files as byte chunks. The text source preserves arbitrary bytes, so only separators need restoring."""
        lines = spark.read.text(path, lineSep=separator.decode()).filter(file_filter)
        return lines.select(
            col("_metadata.file_path").alias("file"),
            concat(col("value").cast("binary"), lit(separator)).alias("bytes"),
            struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
                "place"
            ),
        )

    # A payload may embed a record, so boundaries can only be found by following content lengths from the file's start.
    # A gzipped file is read by one task anyway. Spark splits plain files, which is exact only with a single-byte
    # separator, so their chunks are reassembled in order.
    plain_chunks = (
        read_chunks(~is_gzipped, b"\n")
        .repartition("file")
        .sortWithinPartitions("file", "place")
    )
    ordered_chunks = (
        read_chunks(is_gzipped, RECORD_END).union(plain_chunks).drop("place")
    )
    return ordered_chunks.mapInArrow(
        _parse_files, "file string, number long, header binary, payload binary"
    )


def _format_header_lines(start_line: str, fields: Mapping[str, Column]) -> Column:
    """Format a header as the start line, one line per non-null field, and a blank line."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat(concat_ws(LINE_END, lit(start_line), *lines), lit(2 * LINE_END))


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered_records, buffered_bytes = [], 0
    for file, chunks in groupby(_chunks_by_file(batches), itemgetter(0)):
        stream = io.BufferedReader(_ChunkStream(map(itemgetter(1), chunks)))
        for number, (header, payload) in enumerate(_split_records(stream, file)):
            buffered_records.append(
                {"file": file, "number": number, "header": header, "payload": payload}
            )
            buffered_bytes += len(header) + len(payload)
            if buffered_bytes >= CHUNK_SIZE:
                yield pa.RecordBatch.from_pylist(buffered_records)
                buffered_records, buffered_bytes = [], 0
    if buffered_records:
        yield pa.RecordBatch.from_pylist(buffered_records)


def _chunks_by_file(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Yield the file name and concatenated row bytes for each file in each batch."""
    for batch in batches:
        data, offsets = arrays.flatten_binary_array(batch["bytes"])
        for start, end in pairwise(
            arrays.run_offsets(batch["file"].dictionary_encode().indices.to_numpy())
        ):
            yield batch["file"][start].as_py(), data[
                offsets[start] : offsets[end]
            ].tobytes()


class _ChunkStream(io.RawIOBase):
    """A readable stream over an iterator of non-empty byte chunks."""

    def __init__(self, chunks: Iterator[bytes]) -> None:
        self._chunks, self._rest = chunks, memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        chunk = self._rest or memoryview(next(self._chunks, b""))
        size = min(len(buffer), len(chunk))
        buffer[:size], self._rest = chunk[:size], chunk[size:]
        return size


def _split_records(stream: BinaryIO, file: str) -> Iterator[tuple[bytes, bytes]]:
    while warc_header := stream.readline():
        while (
            not warc_header.endswith(RECORD_END)
            and warc_header.startswith(b"WARC/")
            and (line := stream.readline())
        ):
            warc_header += line
        length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*(\d+)", warc_header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(
                f"{file} holds a damaged record before byte {stream.tell()}"
            )
        is_http = re.search(
            rb"(?i)\r\nContent-Type:[ \t]*application/http", warc_header
        )
        blank_line = is_http and re.search(rb"\r?\n\r?\n", block)
        payload_start = blank_line.end() if blank_line else 0
        yield warc_header + block[:payload_start], block[payload_start:]
