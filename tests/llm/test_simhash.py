from __future__ import annotations

from random import Random

import pytest

from lendtally.llm.components import connected_components
from lendtally.llm.hamming import build_similarity_edges
from lendtally.llm.queries import simhash_groups
from lendtally.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.compare import sort_rows, collect_rows
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_ROWS, generate_text, read_table_rows


@pytest.mark.parametrize(
    ("max_distance", "segment_count", "block_size"),
    [(4, 3, 4096), (4, 3, 40), (4, 2, 90), (1, 3, 99)],
)
def test_similarity_edges_match_brute_force_clustering(
    spark, max_distance, segment_count, block_size
):
    rng = Random(segment_count)

    def flip_bits(value: int, distance: int, bits: int = 64) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(bits), distance))

    seeds = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(500))]
    dense_cluster = [
        flip_bits(seeds[2], rng.randint(1, 9), bits=20) for _ in range(300)
    ]
    boundary_values = [
        flip_bits(seed, max_distance + i % 2) for i, seed in enumerate(seeds)
    ]
    values = [value - 2**63 for value in {*seeds, *boundary_values, *dense_cluster}]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    ).coalesce(2)
    edges_df = build_similarity_edges(
        fingerprints_df,
        max_distance,
        segment_count=segment_count,
        block_size=block_size,
    )
    expected = [
        (value, root)
        for value, root in plain.cluster_fingerprints(values, max_distance).items()
        if value != root
    ]
    assert collect_rows(connected_components(edges_df)) == sorted(expected)


def test_connects_path_and_star_graphs_across_partitions(spark, unmerged_partitions):
    path_nodes = Random(1).sample(range(300), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:], strict=False),
        *((5000, leaf) for leaf in range(1000, 2000)),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "node long, root long").repartition(16)
    )
    assert collect_rows(components_df) == [(node, 0) for node in range(1, 300)] + [
        (node, 1000) for node in [*range(1001, 2000), 5000]
    ]


def test_deduplication_keeps_lowest_id_per_group(docs_of):
    text = generate_text(1, 3000)
    texts = [
        generate_text(2, 50),
        text + " more",
        text,
        text.upper().replace(" ", "\n\t"),
        "a b",
        "A  B",
        "b a",
    ]
    assert collect_rows(drop_near_duplicates(docs_of(texts)), "doc_id") == [
        (0,),
        (1,),
        (4,),
        (6,),
    ]


def test_handles_edge_case_rows(odd_docs):
    actual = [
        (doc_id, value % 2**64, group_id)
        for doc_id, value, group_id in near_duplicate_groups(odd_docs).collect()
    ]
    expected = plain.group_by_simhash(EDGE_CASE_ROWS)
    assert sort_rows(actual) == sort_rows(expected)
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert deduplicated_df.count() == len(
        set(plain.cluster_fingerprints([value for _, value, _ in expected], 4).values())
    )
    assert near_duplicate_groups(odd_docs.limit(0)).collect() == []


def test_query_matches_reference(spark, medium_dir):
    groups = plain.group_by_simhash(
        read_table_rows(medium_dir, "documents", "doc_id", "text")
    )
    expected = [
        (doc_id, f"{value:016x}", group_id) for doc_id, value, group_id in groups
    ]
    assert collect_rows(simhash_groups(spark, medium_dir)) == sorted(expected)
