"""Find all long repeated substrings in a corpus, using one suffix array per shard.

A *window* is ``min_bytes`` consecutive bytes of one text. Searching every shard for the windows of every other
shard would be quadratic in the corpus size, so the data is partitioned to co-locate equal windows:

1. A window's *anchor* is its minimizer: the minimum hash over its substrings of a quarter of its length. Equal
   windows have equal anchors. About ``min_bytes / 3`` consecutive windows share an anchor and form a *chunk*.
2. Chunks are partitioned into shards by anchor. A chunk whose anchor occurs only once cannot contain a repeat and
   is filtered out.
3. Each shard builds a suffix array. Adjacent suffixes with a common prefix of ``min_bytes`` are repeated windows.
4. A skewed anchor with too much text for one shard is split across several, and their results are merged: a window
   that is unique within its shard is binary-searched in the suffix array of another shard that has the same hash.

Shorter windows that end after a given number of words are searched in the same suffix arrays. When enabled, they
supply the anchors for both window kinds, because equal full-length windows start with equal short windows.

Hashes are only used to find candidates. Repeats are always verified by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    map_from_entries,
    pmod,
    struct,
    when,
    xxhash64,
)

from lendtally.functions.skew import salted_join
from lendtally.llm import arrays
from lendtally.llm.columns import (
    quoted_col,
    set_default_arrow_batch_size,
    row_key,
    unique_column_name,
    utf8_bytes,
)
from lendtally.llm.spans import (
    SPANS_TYPE,
    collect_merged_spans,
    merge_spans,
    remove_spans,
)
from lendtally.llm.suffix_array import build_lcp_array, occurs, build_suffix_array
from lendtally.llm.windows import WindowLength
from lendtally.session import get_shuffle_partitions
from lendtally.sources.scratch import materialize_to_parquet

MIN_BYTES = 400
SHARD_BYTES = 2**19
# With fewer full shards per task, the load would be unbalanced, so the shard size is reduced (down to MIN_SHARD_BYTES).
SHARDS_PER_TASK = 2
MIN_SHARD_BYTES = 2**16
# Number of windows to compute anchors for at a time. This fits in the CPU cache and bounds the chunk length.
WINDOWS_PER_STEP = 2**15

# One distinct window in a shard: its hash, its first position, and whether it is unique within the shard.
_LISTED_WINDOW = np.dtype(
    [("hash", "u8"), ("doc", "V16"), ("start", "i4"), ("is_alone", "?")]
)

TextNormalizer = Callable[[pa.Array], pa.Array]


def mark_repeats(
    docs: DataFrame,
    *,
    min_bytes: int = MIN_BYTES,
    min_words: int | None = None,
    shard_bytes: int = SHARD_BYTES,
    respell: TextNormalizer = lambda texts: texts,
    id_column: str = "doc_id",
    text_column: str = "text",
    spans_column: str = "repeats",
    passages_column: str = "passages",
) -> DataFrame:
    """Add ``repeats``: the maximal byte spans covered by substrings of ``min_bytes`` that occur more than once.

    Every occurrence is marked, including the first. Occurrences may be in the same text and may overlap, but never
    cross a text boundary. Null, empty and short texts have no repeats. Each row counts as a document, so duplicate
    rows are repeats of each other; ids may be null or non-unique. Empty input produces empty output.
    ``shard_bytes`` bounds task memory (roughly 100 times its value) and does not affect the result.

    Setting ``min_words`` also adds ``passages``: the same spans, merged with the shorter repeated substrings that
    run from any byte to the first byte of their ``min_words``-th word. Words are delimited by ASCII whitespace.

    ``respell`` normalizes an array of text bytes before comparison; span offsets refer to the normalized bytes.
    """
    length_by_column = {spans_column: WindowLength(min_bytes)}
    if min_words is not None:
        if passages_column == spans_column:
            raise ValueError("passages_column and spans_column must differ")
        length_by_column[passages_column] = WindowLength(min_bytes, min_words)
    lengths = list(length_by_column.values())
    set_default_arrow_batch_size(docs.sparkSession)
    key = unique_column_name(docs, "doc")
    keyed_df = docs.withColumn(key, row_key(id_column, text_column))
    # Keep the id so that an input with only id and text columns is shuffled once for all the joins below.
    texts = keyed_df.select(quoted_col(id_column), quoted_col(text_column), key)
    fetch_bytes = partial(_fetch_byte_ranges, texts, respell)

    chunks_df = _assign_chunks_to_shards(
        keyed_df.select(key, utf8_bytes(text_column)).toDF("doc", "text"),
        respell,
        lengths[-1],
        shard_bytes,
    )
    probes_df = _route_probes(fetch_bytes(chunks_df.filter(col("parts") > 1)), lengths)
    matches_df = (
        fetch_bytes(chunks_df.drop("anchor", "parts"))
        .groupBy("shard")
        .cogroup(fetch_bytes(probes_df).groupBy("shard"))
        .applyInArrow(
            lambda chunks, probes: _search_shard(chunks, probes, lengths),
            "doc binary, start long, end long, kind long",
        )
    )
    spans_by_kind = map_from_entries(collect_list(struct("kind", "spans")))
    doc_spans_df = (
        collect_merged_spans(matches_df, "doc", "kind")
        .groupBy("doc")
        .agg(spans_by_kind)
    )

    span_map_column = unique_column_name(keyed_df, "runs")
    marked_df = keyed_df.join(doc_spans_df.toDF(key, span_map_column), key, "left")
    spans = {
        name: coalesce(col(span_map_column)[kind], array().cast(SPANS_TYPE))
        for kind, name in enumerate(length_by_column)
    }
    return marked_df.withColumns(spans).drop(key, span_map_column)


def remove_repeats(
    docs: DataFrame,
    *,
    min_bytes: int = MIN_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Run ``mark_repeats`` and remove the repeats from each text. Drop documents that consist entirely of repeats."""
    marked_df = mark_repeats(
        docs, min_bytes=min_bytes, id_column=id_column, text_column=text_column
    )
    return remove_spans(marked_df, "repeats", text_column).filter(
        (F.size("repeats") == 0) | (quoted_col(text_column) != "")
    )


def _assign_chunks_to_shards(
    texts: DataFrame, respell: TextNormalizer, length: WindowLength, shard_bytes: int
) -> DataFrame:
    """Return each candidate chunk's byte range, its shard, and the number of ``parts`` its anchor is split into."""
    split_batches = partial(_split_into_chunks, respell=respell, length=length)
    all_chunks_df = materialize_to_parquet(
        texts.mapInArrow(
            split_batches, "doc binary, start int, size int, anchor long, sightings int"
        )
    )
    repeated_anchors_df = materialize_to_parquet(
        all_chunks_df.groupBy("anchor")
        .agg(F.sum("sightings").alias("sightings"), F.sum("size").alias("bytes"))
        .filter(col("sightings") > 1)
        .select("anchor", "bytes")
    )
    total_bytes = repeated_anchors_df.agg(F.sum("bytes")).first()[0] or 0
    shard_count = max(
        ceil(total_bytes / shard_bytes),
        SHARDS_PER_TASK * get_shuffle_partitions(texts.sparkSession),
    )
    shard_bytes = min(
        shard_bytes, max(ceil(total_bytes / shard_count), MIN_SHARD_BYTES)
    )

    chunks_df = salted_join(
        all_chunks_df.drop("sightings"), repeated_anchors_df, ["anchor"], by="doc"
    )
    part_count = F.ceil(col("bytes") / shard_bytes)
    salted_hash = xxhash64("anchor", pmod(xxhash64("doc", "start"), part_count))
    # Small anchors share shards. Each large part gets a dedicated shard, since a few together would exceed the size limit.
    shard = when(col("bytes") > shard_bytes / 4, salted_hash).otherwise(
        pmod(salted_hash, lit(shard_count))
    )
    return chunks_df.withColumns({"parts": part_count, "shard": shard}).drop("bytes")


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], respell: TextNormalizer, length: WindowLength
) -> Iterator[pa.RecordBatch]:
    """Split texts into chunks. ``sightings`` is 2 if a chunk contains its anchor more than once, otherwise 1.

    ``size`` allows for a full-length last window, even if that extends past the end of the text.
    """
    min_bytes = length.min_bytes
    # Even a window of one-letter words needs many anchor candidates, or its chunks would be tiny.
    anchor_bytes = ceil(min(min_bytes / 4, length.least_size * 2 / 3))
    for batch in batches:
        data, offsets = arrays.flatten_binary_array(respell(batch["text"]))
        for block_start in range(
            0, len(data) - length.least_size + 1, WINDOWS_PER_STEP
        ):
            block = data[block_start : block_start + WINDOWS_PER_STEP + min_bytes - 1]
            sizes = length.sizes(block)[:WINDOWS_PER_STEP]
            positions = np.arange(len(sizes), dtype=np.int32)
            ends = positions + sizes
            window_count = np.count_nonzero(ends <= len(block))
            hashes = arrays.rolling_hashes(block, anchor_bytes)
            anchors = arrays.sliding_reduce_at(
                hashes,
                positions[:window_count],
                sizes[:window_count] - (anchor_bytes - 1),
                np.minimum,
            )
            text_ends = (
                offsets[
                    slice(
                        *np.searchsorted(
                            offsets, [block_start, block_start + len(block)]
                        )
                    )
                ]
                - block_start
            )
            # These split points isolate the windows that cross a text boundary into chunks that are then dropped.
            split_points = np.concatenate(
                (np.searchsorted(ends, text_ends, "right"), text_ends)
            )
            chunk_offsets = np.union1d(
                arrays.run_offsets(anchors), np.minimum(split_points, window_count)
            )
            row_indices = arrays.row_indices_at(
                offsets, block_start + chunk_offsets[:-1]
            )
            in_bounds = (
                block_start + ends[chunk_offsets[:-1]] <= offsets[row_indices + 1]
            )
            row_indices = row_indices[in_bounds]
            starts = chunk_offsets[:-1][in_bounds]
            windows_per_chunk = np.diff(chunk_offsets)[in_bounds]
            anchor_counts = _count_anchor_occurrences(
                hashes,
                anchors[starts],
                starts,
                ends[starts + windows_per_chunk - 1] - anchor_bytes + 1,
            )
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take(row_indices),
                    "start": (block_start + starts - offsets[row_indices]).astype(
                        np.int32
                    ),
                    "size": (windows_per_chunk + min_bytes - 1).astype(np.int32),
                    "anchor": anchors[starts].view(np.int64),
                    "sightings": np.minimum(anchor_counts, 2).astype(np.int32),
                }
            )


def _count_anchor_occurrences(
    hashes: np.ndarray, anchors: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Count each anchor's occurrences in ``hashes[start:end]``. Anchors are minima, so only the few low hashes are checked."""
    candidates = np.flatnonzero(hashes <= anchors.max(initial=0))
    range_starts = np.searchsorted(candidates, starts)
    counts = np.searchsorted(candidates, ends) - range_starts
    anchor_indices = np.repeat(np.arange(len(anchors)), counts)
    return np.bincount(
        anchor_indices[
            hashes[candidates][arrays.concat_ranges(range_starts, counts)]
            == anchors[anchor_indices]
        ],
        minlength=len(anchors),
    )


def _fetch_byte_ranges(
    texts: DataFrame, respell: TextNormalizer, places: DataFrame
) -> DataFrame:
    """Add the ``bytes`` of each (``doc``, ``start``, ``size``) range, emitted once per matching row of ``texts``."""
    fields = places.drop("doc").columns
    doc_ranges_df = places.groupBy("doc").agg(
        collect_set(struct(*fields)).alias("places")
    )

    def extract_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in arrays.iter_row_chunks(
                arrays.arrow_offsets(batch["text"]), SHARD_BYTES
            ):
                docs = batch[row_slice]
                normalized_texts, ranges = (
                    respell(docs["text"]).to_pylist(),
                    docs["places"].flatten(),
                )
                row_indices = arrays.offsets_to_row_indices(
                    arrays.arrow_offsets(docs["places"])
                )
                starts, sizes = (
                    ranges.field(name).to_numpy().tolist() for name in ("start", "size")
                )
                substrings = [
                    normalized_texts[row][start : start + size]
                    for row, start, size in zip(
                        row_indices.tolist(), starts, sizes, strict=True
                    )
                ]
                columns = [
                    docs["doc"].take(row_indices),
                    *ranges.flatten(),
                    pa.array(substrings, pa.binary()),
                ]
                yield pa.record_batch(columns, ["doc", *fields, "bytes"])

    schema = places.select(
        "doc", *fields, lit(None).cast("binary").alias("bytes")
    ).schema.toNullable()
    key = texts.columns[-1]
    joined_df = texts.join(doc_ranges_df.toDF(key, "places"), key).toDF(
        "doc", "id", "text", "places"
    )
    return joined_df.withColumn("text", utf8_bytes("text")).mapInArrow(
        extract_ranges, schema
    )


class _Shard:
    """The deduplicated chunks of one shard. Each window is weighted by the number of copies of its chunk."""

    def __init__(self, chunks: pa.Table, min_bytes: int) -> None:
        texts = chunks["bytes"].combine_chunks()
        sizes = chunks["size"].to_numpy()
        # Include the size in the key: a chunk at the end of its text can have the same bytes as another but more windows.
        dedup_keys = (
            texts.dictionary_encode().indices.to_numpy().astype(np.int64) << 32 | sizes
        )
        _, self.originals, self.copy_of = np.unique(
            dedup_keys, return_index=True, return_inverse=True
        )
        self.docs = chunks["doc"].combine_chunks()
        self.starts = chunks["start"].to_numpy()
        self.data, self.bounds = arrays.flatten_binary_array(texts.take(self.originals))
        window_counts = sizes[self.originals] - min_bytes + 1
        self.windows = arrays.concat_ranges(self.bounds[:-1], window_counts)
        self.piece_of = arrays.offsets_to_row_indices(
            arrays.sizes_to_offsets(window_counts)
        )
        self.marked_sizes = np.zeros(len(self.windows), np.int32)

    def measure(self, length: WindowLength) -> tuple[np.ndarray, np.ndarray]:
        """Return the size and weight of each window. Windows that extend past the end of their text have weight 0."""
        sizes = length.sizes(self.data)[self.windows]
        in_bounds = self.windows + sizes <= self.bounds[1:].take(self.piece_of)
        return sizes, np.bincount(self.copy_of).take(self.piece_of) * in_bounds

    def mark(self, chosen: np.ndarray, sizes: np.ndarray) -> None:
        """Mark the windows at the ``chosen`` indices as repeated, keeping the largest size seen for each."""
        self.marked_sizes[chosen] = np.maximum(self.marked_sizes, sizes)[chosen]

    def spans_in_docs(self) -> pa.Table:
        """Return the byte spans covered by the marked windows, for every document that has a copy of their chunk."""
        marked = np.flatnonzero(self.marked_sizes)
        # Shift each window by its chunk index so that spans from adjacent chunks are not merged.
        shifted_starts = self.windows[marked] + self.piece_of[marked]
        starts, ends = merge_spans(
            shifted_starts, shifted_starts + self.marked_sizes[marked]
        )
        shifted_offsets = self.bounds + np.arange(len(self.bounds))
        span_indices, span_offsets = arrays.gather_rows(
            np.arange(len(starts)),
            np.searchsorted(starts, shifted_offsets),
            self.copy_of,
        )
        row_indices = arrays.offsets_to_row_indices(span_offsets)
        shifts = (self.starts - shifted_offsets[self.copy_of])[row_indices]
        return pa.table(
            {
                "doc": self.docs.take(row_indices),
                "start": starts[span_indices] + shifts,
                "end": ends[span_indices] + shifts,
            }
        )


def _search_shard(
    chunks: pa.Table, probes: pa.Table, lengths: Sequence[WindowLength]
) -> pa.Table:
    """Return the spans of windows repeated within a shard, and of probe windows from other shards that occur in it.

    The spans of each ``kind`` cover the windows of ``lengths[kind]`` and of all preceding lengths.
    """
    shard = _Shard(chunks, lengths[0].min_bytes)
    probe_shard = _Shard(probes, lengths[0].min_bytes) if len(probes) else None
    order, lcp = _sort_windows(shard)

    def find_spans(length: WindowLength) -> pa.Table:
        sizes, weights = shard.measure(length)
        group_starts = np.flatnonzero(lcp < sizes[order])
        weights = weights[order]
        is_valid = weights > 0
        is_repeated = np.repeat(
            np.add.reduceat(weights, group_starts) > 1,
            np.diff(group_starts, append=len(order)),
        )
        shard.mark(order[is_valid & is_repeated], sizes)
        if probe_shard is None:
            return shard.spans_in_docs()

        occurs_in_shard = partial(
            occurs, shard.data.tobytes(), shard.windows[order[is_valid]]
        )
        sizes, weights = probe_shard.measure(length)
        probe_bytes = probe_shard.data.tobytes()
        unmatched = np.flatnonzero((weights > 0) & (probe_shard.marked_sizes < sizes))
        ranges = zip(
            probe_shard.windows[unmatched].tolist(),
            sizes[unmatched].tolist(),
            strict=True,
        )
        probe_shard.mark(
            unmatched[
                [
                    occurs_in_shard(probe_bytes[start : start + size])
                    for start, size in ranges
                ]
            ],
            sizes,
        )
        return pa.concat_tables([shard.spans_in_docs(), probe_shard.spans_in_docs()])

    spans_by_kind = enumerate(map(find_spans, lengths))
    return pa.concat_tables(
        spans.append_column("kind", pa.repeat(kind, len(spans)))
        for kind, spans in spans_by_kind
    )


def _sort_windows(shard: _Shard) -> tuple[np.ndarray, np.ndarray]:
    """Return the window indices in suffix order, and each window's common prefix length with its predecessor."""
    suffix_array = build_suffix_array(shard.data)
    window_indices = np.full(len(shard.data), -1, np.int32)
    window_indices[shard.windows] = np.arange(len(shard.windows))
    window_indices = window_indices.take(suffix_array)
    window_ranks = np.flatnonzero(window_indices >= 0)
    lcp = build_lcp_array(shard.data, suffix_array)[: window_ranks[-1] + 1]
    return window_indices[window_ranks].astype(np.int64), np.minimum.reduceat(
        lcp, np.concatenate(([0], window_ranks[:-1] + 1))
    )


def _route_probes(
    split_pieces: DataFrame, lengths: Sequence[WindowLength]
) -> DataFrame:
    """Route each window of a split anchor that is unique within its shard to one other shard that may contain it.

    Each shard lists its distinct windows for the anchor and hash-partitions them into one bucket per part and
    length. A bucket is therefore no larger than a part, regardless of how many documents share the anchor.
    Consecutive windows routed to the same shard are merged into one probe, so overlapping bytes are sent once.
    """
    window_lists_df = split_pieces.groupBy("anchor", "shard").applyInArrow(
        lambda chunks: _list_windows(chunks, lengths),
        "anchor long, bucket long, shard long, windows binary",
    )
    windows_df = window_lists_df.groupBy("anchor", "bucket").applyInArrow(
        _build_cross_shard_probes, "shard long, doc binary, start int"
    )
    # Partition by document only, so that fetching the probes' bytes needs no further shuffle.
    merged_df = collect_merged_spans(
        windows_df.repartition("doc").withColumn("end", col("start") + 1),
        "doc",
        "shard",
    )
    range_columns = {
        "start": col("start"),
        "size": col("end") - col("start") + lengths[0].min_bytes - 1,
    }
    probes_df = merged_df.select("doc", "shard", inline("spans"))
    return probes_df.select(
        "doc",
        "shard",
        *(column.cast("int").alias(name) for name, column in range_columns.items()),
    )


def _list_windows(chunks: pa.Table, lengths: Sequence[WindowLength]) -> pa.Table:
    shard = _Shard(chunks, lengths[0].min_bytes)

    def hash_windows(kind: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes, weights = shard.measure(lengths[kind])
        valid_indices = np.flatnonzero(weights)
        starts = shard.windows[valid_indices]
        # Add the kind to the hash so that a window of both kinds is not counted as a duplicate of itself.
        return (
            starts,
            weights[valid_indices],
            arrays.range_hashes(shard.data, starts, sizes[valid_indices])
            + np.uint64(kind),
        )

    all_windows, weights, all_hashes = map(
        np.concatenate, zip(*map(hash_windows, range(len(lengths))), strict=True)
    )
    hashes, first_indices, counts = np.unique(
        all_hashes, return_index=True, return_counts=True
    )
    buckets = (hashes % np.uint64(chunks["parts"][0].as_py() * len(lengths))).astype(
        np.int64
    )
    # Sort each bucket in text order so that adjacent records share a document key and compress well in the shuffle.
    sort_order = np.lexsort((first_indices, buckets))
    windows = all_windows[first_indices[sort_order]]
    buckets = buckets[sort_order]
    chunk_indices = arrays.row_indices_at(shard.bounds, windows)
    row_indices = shard.originals[chunk_indices]

    records = np.empty(len(windows), _LISTED_WINDOW)
    records["hash"] = hashes[sort_order]
    records["doc"] = arrays.flatten_binary_array(shard.docs)[0].view(
        _LISTED_WINDOW["doc"]
    )[row_indices]
    records["start"] = shard.starts[row_indices] + windows - shard.bounds[chunk_indices]
    records["is_alone"] = (counts[sort_order] == 1) & (
        weights[first_indices[sort_order]] == 1
    )
    bucket_offsets = arrays.run_offsets(buckets)
    return pa.table(
        {
            "anchor": pa.repeat(chunks["anchor"][0], len(bucket_offsets) - 1),
            "bucket": buckets[bucket_offsets[:-1]],
            "shard": pa.repeat(chunks["shard"][0], len(bucket_offsets) - 1),
            "windows": arrays.binary_array(
                records.view(np.uint8), bucket_offsets * _LISTED_WINDOW.itemsize
            ),
        }
    )


def _build_cross_shard_probes(lists: pa.Table) -> pa.Table:
    lists = lists.sort_by("shard")
    data, offsets = arrays.flatten_binary_array(lists["windows"].combine_chunks())
    records = data.view(_LISTED_WINDOW)
    shard_ids = np.repeat(
        lists["shard"].to_numpy(), np.diff(offsets) // _LISTED_WINDOW.itemsize
    )
    hash_order = np.argsort(records["hash"], stable=True)
    group_offsets = arrays.run_offsets(records["hash"][hash_order])
    # Shards that share a hash form a ring and each probes the next, so no shard gets more probes than it has windows.
    # Every ring is ordered by shard id, so adjacent windows probe the same shard.
    next_in_ring = np.roll(hash_order, -1)
    next_in_ring[group_offsets[1:] - 1] = hash_order[group_offsets[:-1]]
    needs_probe = records["is_alone"][hash_order] & (next_in_ring != hash_order)
    probes = records[hash_order[needs_probe]]
    docs = pa.array(probes["doc"].tolist(), pa.binary())
    return pa.table(
        {
            "shard": shard_ids[next_in_ring[needs_probe]],
            "doc": docs,
            "start": probes["start"].copy(),
        }
    )
