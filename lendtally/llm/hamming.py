"""Hamming distance self-join of 64-bit fingerprints, using multi-index hashing (Norouzi, Punjani and Fleet).

Fingerprints are split into segments, with one lookup table each. Two close fingerprints must be within a smaller
radius in some segment, so it is enough to probe a small Hamming ball around each segment and verify the candidates.

Each table is partitioned into *cells* by the segment's lowest bits, and oversized cells are split into *blocks*.
The ball is enumerated in two steps: Spark joins each block to the blocks of cells within the radius, and the task
applies the remaining radius to the segment's other bits. A task processes only two blocks at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    col,
    collect_list,
    explode,
    get,
    inline,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from lendtally.functions.frames import array_literal
from lendtally.functions.skew import salted_join
from lendtally.llm import arrays
from lendtally.llm.components import to_star_edges
from lendtally.sources.scratch import materialize

BLOCK_SIZE = 4096
# From this many fingerprints, three segments yield more false positives than two segments' larger balls need probes.
TWO_SEGMENT_THRESHOLD = 2**26
_MATCHES_PER_STEP = 2**19


class Segment(NamedTuple):
    lowest_bit: int
    width: int
    radius: int


def plan_segments(segment_count: int, max_distance: int) -> list[Segment]:
    """Choose segments with sum(radius + 1) > ``max_distance``, so a close pair matches in at least one (pigeonhole)."""
    radius, remainder = divmod(max_distance, segment_count)
    bounds = [64 * index // segment_count for index in range(segment_count + 1)]
    segments = (
        Segment(bounds[n], bounds[n + 1] - bounds[n], radius - (n > remainder))
        for n in range(segment_count)
    )
    return [segment for segment in segments if segment.radius >= 0]


def hamming_ball(width: int, radius: int) -> list[int]:
    """Return all ``width``-bit masks with at most ``radius`` bits set."""
    return [
        sum(1 << bit for bit in bits)
        for count in range(radius + 1)
        for bits in combinations(range(width), count)
    ]


def build_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int,
    *,
    segment_count: int | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return (``node``, ``root``) edges with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must be a materialized table of distinct ``fingerprint`` values. Every pair is found, but each
    task contracts its pairs into stars before emitting them. ``segment_count`` and ``block_size`` affect only cost.
    """
    count = fingerprints.count()
    segments = plan_segments(
        segment_count or (3 if count < TWO_SEGMENT_THRESHOLD else 2), max_distance
    )
    cell_bits = min(
        (count // block_size).bit_length(), *(segment.width for segment in segments)
    )

    def cell_key(segment_index: int, segment: Segment) -> Column:
        cell = shiftrightunsigned("fingerprint", segment.lowest_bit).bitwiseAND(
            2**cell_bits - 1
        )
        return struct(lit(segment_index).alias("segment"), cell.alias("cell"))

    entries = fingerprints.select(
        "fingerprint", inline(array(*(cell_key(*pair) for pair in enumerate(segments))))
    )
    cells = materialize(
        entries.groupBy("segment", "cell").agg(
            ceil(F.count("*") / block_size).alias("blocks")
        )
    )
    blocks = materialize(
        salted_join(entries, cells, ["segment", "cell"], by="fingerprint")
        .groupBy(
            "segment", "cell", pmod(xxhash64("fingerprint"), "blocks").alias("block")
        )
        .agg(collect_list("fingerprint").alias("table"))
    )

    # Hamming distance is symmetric, so pair each block only with itself and later blocks.
    query_blocks = blocks.toDF("segment", "own_cell", "own_block", "queries")
    masks = array_literal(
        [hamming_ball(cell_bits, segment.radius) for segment in segments],
        "array<array<bigint>>",
    )
    block_pairs = (
        query_blocks.select(
            "segment",
            "own_cell",
            "own_block",
            explode(get(masks, "segment")).alias("flipped"),
        )
        .withColumn("cell", col("own_cell").bitwiseXOR(col("flipped")))
        .join(cells, ["segment", "cell"])
        .withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
        .filter(array("own_cell", "own_block") <= array("cell", "block"))
        .join(query_blocks, ["segment", "own_cell", "own_block"])
        .join(blocks, ["segment", "cell", "block"])
        .select("segment", bit_count("flipped").alias("spent"), "queries", "table")
    )
    search = partial(
        _search_blocks,
        segments=segments,
        cell_bits=cell_bits,
        max_distance=max_distance,
    )
    return block_pairs.mapInArrow(search, "node long, root long")


def _search_blocks(
    batches: Iterator[pa.RecordBatch],
    segments: list[Segment],
    cell_bits: int,
    max_distance: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for segment_index, cell_distance, queries, table in zip(
            *batch.columns, strict=True
        ):
            lowest_bit, width, radius = segments[segment_index.as_py()]
            subsegment = Segment(
                lowest_bit + cell_bits,
                width - cell_bits,
                radius - cell_distance.as_py(),
            )
            matches = _find_close_pairs(
                queries.values.to_numpy(),
                table.values.to_numpy(),
                subsegment,
                max_distance,
            )
            stars = np.concatenate([to_star_edges(*pairs) for pairs in matches], axis=1)
            yield pa.record_batch(list(to_star_edges(*stars)), ["node", "root"])


def _find_close_pairs(
    queries: np.ndarray, table: np.ndarray, segment: Segment, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Probe the Hamming ball around each query's segment, and yield pairs within ``max_distance`` over all 64 bits."""

    def extract_keys(fingerprints: np.ndarray) -> np.ndarray:
        return (
            fingerprints.view(np.uint64) >> np.uint64(segment.lowest_bit)
        ) & np.uint64(2**segment.width - 1)

    queries, table = (side[np.argsort(extract_keys(side))] for side in (queries, table))
    keys = extract_keys(table)
    probes = (
        np.array(hamming_ball(segment.width, segment.radius), np.uint64)[:, None]
        ^ extract_keys(queries)
    ).ravel()
    starts = np.searchsorted(keys, probes)
    counts = np.searchsorted(keys, probes, side="right") - starts
    for chunk in arrays.iter_row_chunks(
        arrays.sizes_to_offsets(counts), _MATCHES_PER_STEP
    ):
        repeated_queries = np.repeat(
            queries.take(np.arange(chunk.start, chunk.stop) % len(queries)),
            counts[chunk],
        )
        candidates = table[arrays.concat_ranges(starts[chunk], counts[chunk])]
        distances = np.bitwise_count((repeated_queries ^ candidates).view(np.uint64))
        is_close = (distances > 0) & (distances <= max_distance)
        yield repeated_queries[is_close], candidates[is_close]
