"""Exact top-k search by inner product with vector-approximation files (Weber, Schek and Blott).

The vectors are hash-partitioned into blocks. Within a block, each dimension is quantized into 16 cells, so a vector's
approximation takes 4 bits per component. Scanning the approximations gives bounds on every distance, defined here
as the negated inner product. Exact vectors are then read in order of their lower bounds, until the next bound
exceeds the k-th best distance.

Queries are partitioned into blocks too, and every query block is joined with every vector block, so neither side is
broadcast. Each block is replicated once per block on the other side, so blocks are as large as memory and the
number of tasks allow.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from lendtally.llm.arrays import arrow_offsets
from lendtally.llm.columns import quoted_col, set_default_arrow_batch_size
from lendtally.session import get_shuffle_partitions
from lendtally.sources.scratch import materialize

NUM_CELLS = 16
BLOCK_VALUES = 2**21
# In smaller blocks, the k-th best score is too low to prune most of the vectors.
MIN_BLOCK_VALUES = 2**18
_BOUNDS_PER_STEP = 2**21
# Block pairs are hash-partitioned across tasks. This many tasks per pair makes collisions rare.
_TASKS_PER_PAIR = 4
# Bounds are computed in floating point. Cells are widened by this fraction per dimension to absorb rounding error.
_ROUNDING_EPSILON = 2.0**-50


def to_fixed_point(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, computed in double precision; null if ``x`` is null or not finite."""

    def scale_component(component: Column) -> Column:
        value = component.cast("double")
        return when(F.abs(value) < float("inf"), floor(value * scale))

    return transform(vector, scale_component)


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    block_values: int = BLOCK_VALUES,
    query_block_values: int = BLOCK_VALUES,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the ``k`` vectors with the highest inner product for each query, or all of them if there are fewer.

    Both inputs must have integer ids and integer vectors; no other column is read. The result has ``query_id``,
    a 1-based ``rank``, the vector's id and ``score``. Ties go to the lower id, and the vector with the query's own
    id is excluded. Rows with a null id, vector or component are ignored. Duplicate ids keep their greatest vector.
    Shorter vectors, including empty ones, are zero-padded. If either input is empty, so is the result.
    The job fails if components are large enough that a score could overflow 64 bits. Block sizes affect only
    performance.
    """
    if k < 1:
        raise ValueError("k must be positive")
    set_default_arrow_batch_size(vectors.sparkSession)
    files, file_count = _build_blocks(
        vectors, id_column, vector_column, block_values, approximate
    )
    batches, batch_count = _build_blocks(
        queries, id_column, vector_column, query_block_values, lambda _: {}
    )

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0).cast("bigint"), lit(count - 1)))

    # The search is CPU-bound, so set the partition count explicitly; adaptive execution would size it by bytes.
    num_partitions = min(
        get_shuffle_partitions(vectors.sparkSession),
        _TASKS_PER_PAIR * file_count * batch_count,
    )
    join_keys = ["file_no", "batch_no"]
    files = (
        files.toDF("file_no", "file")
        .withColumn("batch_no", explode_range(batch_count))
        .repartition(num_partitions, *join_keys)
    )
    batches = (
        batches.toDF("batch_no", "batch")
        .withColumn("file_no", explode_range(file_count))
        .repartition(num_partitions, *join_keys)
    )
    candidates = files.join(batches, join_keys).mapInArrow(
        partial(_search_files, k=k), "query_id long, id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    ranked = candidates.withColumn("rank", rank).filter(col("rank") <= k)
    return ranked.select("query_id", "rank", col("id").alias(id_column), "score")


class ApproximationFile:
    """Search index for one block: ascending ``ids``, exact ``vectors``, cell ``codes`` and cell ``limits``."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        codes: np.ndarray,
        limits: np.ndarray,
    ) -> None:
        self._ids, self._vectors = ids, vectors
        num_dims = vectors.shape[1]
        cells = np.stack((codes >> 4, codes & 15), axis=2).reshape(len(ids), -1)[
            :, :num_dims
        ]
        lows, highs = (np.take_along_axis(limit, cells, axis=0) for limit in limits)
        self._largest = np.abs(limits).max(axis=(0, 1))
        self._middles, self._reaches = (lows + highs) / 2, (
            highs - lows
        ) / 2 + self._largest * num_dims * _ROUNDING_EPSILON
        self.exact_reads = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ids and scores of the top ``k`` vectors for each query."""
        num_dims = self._vectors.shape[1]
        queries = np.pad(
            queries[:, :num_dims], ((0, 0), (0, max(0, num_dims - queries.shape[1])))
        ).astype(np.int64)
        chunk_size = max(1, _BOUNDS_PER_STEP // len(self._ids))
        for start in range(0, len(queries), chunk_size):
            chunk = queries[start : start + chunk_size].astype(float)
            if (np.abs(chunk) @ self._largest).max() >= 2.0**63:
                raise OverflowError(
                    "inner products of these vectors may not fit into 64 bits"
                )
            estimates = -chunk @ self._middles.T
            margins = np.abs(chunk) @ self._reaches.T
            for index, (estimate, margin) in enumerate(
                zip(estimates, margins, strict=True), start
            ):
                yield self._refine(
                    query_ids[index],
                    queries[index],
                    estimate - margin,
                    estimate + margin,
                    k,
                )

    def _refine(
        self,
        query_id: int,
        query: np.ndarray,
        lower: np.ndarray,
        upper: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        is_self_match = self._ids == query_id
        upper[is_self_match] = np.inf
        kth_upper_bound = (
            np.partition(upper, k - 1)[k - 1] if k <= len(upper) else np.inf
        )
        candidates = np.flatnonzero((lower <= kth_upper_bound) & ~is_self_match)
        candidates = candidates[np.argsort(lower[candidates])]

        top_indices = distances = np.empty(0, np.int64)
        batch_size = k
        # A candidate whose lower bound equals the k-th distance must still be read: it could win the tie on id.
        while len(candidates) and (
            len(top_indices) < k or lower[candidates[0]] <= distances[-1]
        ):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            self.exact_reads += len(batch)
            top_indices = np.append(top_indices, batch)
            distances = np.append(distances, -(self._vectors[batch] @ query))
            nearest = np.lexsort((top_indices, distances))[:k]
            top_indices = top_indices[nearest]
            distances = distances[nearest]
            batch_size += k
        return self._ids[top_indices], -distances


def approximate(vectors: np.ndarray) -> dict[str, np.ndarray]:
    """Quantize vectors into cell codes, packed two per byte, and each cell's lower and upper limit per dimension."""
    sorted_values = np.sort(vectors, axis=0).astype(float)
    quantiles = np.arange(1, NUM_CELLS) / NUM_CELLS
    # Equal-frequency cells are too wide in the tails and equal-width cells too coarse in the middle.
    # Averaging their edges gives tighter bounds.
    equal_frequency_edges = sorted_values[(quantiles * len(vectors)).astype(int)]
    equal_width_edges = sorted_values[0] + np.outer(
        quantiles, sorted_values[-1] - sorted_values[0]
    )
    edges = np.ceil((equal_frequency_edges + equal_width_edges) / 2)
    cells = sum((vectors >= edge).astype(np.uint8) for edge in edges)
    lows = np.vstack((sorted_values[:1], edges))
    highs = np.vstack((lows[1:] - 1, sorted_values[-1:]))
    cells = np.pad(cells, ((0, 0), (0, vectors.shape[1] % 2)))
    return {
        "codes": cells[:, ::2] << 4 | cells[:, 1::2],
        "limits": np.stack((lows, highs)),
    }


def _build_blocks(
    df: DataFrame,
    id_column: str,
    vector_column: str,
    block_values: int,
    build_index: Callable[[np.ndarray], dict],
) -> tuple[DataFrame, int]:
    """Partition vectors into blocks and return the materialized blocks and the block count.

    Each row holds a block number and a NumPy archive of its ids, vectors and the arrays from ``build_index``.
    """
    valid_df = df.select(
        quoted_col(id_column).cast("bigint").alias("id"),
        quoted_col(vector_column).cast("array<bigint>").alias("vector"),
    ).filter(col("id").isNotNull() & forall("vector", isnotnull))
    row_count, num_dims = valid_df.agg(F.count("*"), F.max(size("vector"))).first()
    total_values = row_count * max(num_dims or 0, NUM_CELLS)
    blocks_for_parallelism = min(
        sqrt(get_shuffle_partitions(df.sparkSession)), total_values / MIN_BLOCK_VALUES
    )
    block_count = ceil(
        max(1, min(row_count, total_values / block_values), blocks_for_parallelism)
    )

    def serialize_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        list_array = block["vector"].combine_chunks()
        sizes = np.diff(arrow_offsets(list_array))
        values = list_array.flatten().to_numpy()
        smallest_dtype = np.min_scalar_type(
            min(values.min(initial=-1), -1 - values.max(initial=0))
        )
        vectors = np.zeros((len(sizes), sizes.max(initial=1)), smallest_dtype)
        vectors[np.arange(vectors.shape[1]) < sizes[:, None]] = values
        buffer = io.BytesIO()
        np.savez(
            buffer, ids=block["id"].to_numpy(), vectors=vectors, **build_index(vectors)
        )
        return pa.table({"block": block["block"][:1], "content": [buffer.getvalue()]})

    deduplicated_df = valid_df.groupBy("id").agg(F.max("vector").alias("vector"))
    bucketed_df = deduplicated_df.withColumn(
        "block", pmod(xxhash64("id"), lit(block_count))
    )
    return (
        materialize(
            bucketed_df.groupBy("block").applyInArrow(
                serialize_block, "block long, content binary"
            )
        ),
        block_count,
    )


def _search_files(pairs: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for record_batch in pairs:
        for serialized_pair in zip(
            record_batch["file"], record_batch["batch"], strict=True
        ):
            file, batch = (
                dict(np.load(io.BytesIO(content.as_py())))
                for content in serialized_pair
            )
            ids, scores = zip(
                *ApproximationFile(**file).search(batch["ids"], batch["vectors"], k),
                strict=True,
            )
            query_ids = np.repeat(batch["ids"], [len(match_ids) for match_ids in ids])
            yield pa.record_batch(
                {
                    "query_id": query_ids,
                    "id": np.concatenate(ids),
                    "score": np.concatenate(scores),
                }
            )
