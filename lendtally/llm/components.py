"""Distributed connected components for graphs with 64-bit node ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_set, count, lit

from lendtally.functions.skew import salted_join
from lendtally.llm.arrays import arrow_offsets
from lendtally.sources.scratch import materialize_to_parquet

EDGES_PER_STEP = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (``node``, ``root``) edges, map each node to the minimum node of its component, omitting the minimums.

    Each iteration groups edges by their higher endpoint, contracts each task's edges into stars, and then repoints
    each edge to its root's root (pointer jumping), which halves path lengths. A hub's edges are keyed by their other
    endpoints, so they do not skew a single task. Each iteration is materialized to shared scratch storage.
    """
    stars = _contract_edges(edges.select("node", array("root").alias("roots")))
    while True:
        stars = materialize_to_parquet(
            _contract_edges(
                stars.groupBy("node").agg(collect_set("root").alias("roots"))
            )
        )
        endpoints = stars.union(stars.select("root", lit(None).cast("bigint")))
        is_root = F.max(col("root").isNull().cast("int"))
        unconverged = materialize_to_parquet(
            endpoints.groupBy("node")
            .agg(F.min("root").alias("above"), (count("root") + is_root).alias("roles"))
            .filter(col("roles") > 1)
            .select(col("node").alias("root"), "above")
        )
        if unconverged.isEmpty():
            return stars
        joined = salted_join(stars, unconverged, ["root"], "left", by="node")
        stars = joined.select("node", coalesce("above", "root").alias("root"))


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set with the same components, linking each node to its component's minimum node."""
    nodes, edges = np.unique(np.stack((src, dst)), return_inverse=True)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = nodes != nodes[roots]
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _contract_edges(adjacency_lists: DataFrame) -> DataFrame:
    """Contract (``node``, ``roots``) adjacency lists into stars, buffering a bounded number of edges at a time."""

    def build_star_batch(edge_buffer: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(to_star_edges(*np.concatenate(edge_buffer, axis=1))), ["node", "root"]
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_buffer = []
        for batch in batches:
            nodes = np.repeat(
                batch["node"].to_numpy(), np.diff(arrow_offsets(batch["roots"]))
            )
            edge_buffer.append(np.stack((nodes, batch["roots"].flatten().to_numpy())))
            if sum(edges.shape[1] for edges in edge_buffer) >= EDGES_PER_STEP:
                yield build_star_batch(edge_buffer)
                edge_buffer = []
        if edge_buffer:
            yield build_star_batch(edge_buffer)

    return adjacency_lists.mapInArrow(contract_partition, "node long, root long")
