from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from lendtally.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from lendtally.llm.vector_search import (
    ApproximationFile,
    approximate,
    to_fixed_point,
    top_inner_products,
)
from tests.compare import assert_matches_sql, get_physical_plan, collect_rows


def brute_force_search(
    vectors: list[tuple], queries: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in vectors
        ]
        top_k = sorted(pair for pair in scores if pair[1] != query_id)[:k]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return results


@pytest.fixture
def vectors_of(spark):
    return lambda vectors: spark.createDataFrame(
        vectors, "vec_id long, embedding array<bigint>"
    ).coalesce(2)


@pytest.mark.parametrize(
    ("lowest", "highest"), [(-1, 2), (-128, 129), (2**29, 2**29 + 3)]
)
def test_multi_block_search_matches_brute_force_with_ties_and_duplicates(
    vectors_of, lowest, highest
):
    matrix = np.random.default_rng(1).integers(lowest, highest, (400, 7))
    matrix[::3] = matrix[0]
    vectors = list(enumerate(matrix.tolist()))
    block_sizes = {"block_values": 1600, "query_block_values": 200}
    result_df = top_inner_products(
        vectors_of(vectors), vectors_of(vectors[::10]), 5, **block_sizes
    )
    assert collect_rows(result_df) == brute_force_search(vectors, vectors[::10], 5)
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Cartesian", "NestedLoop")
    )


def test_score_bounds_prune_most_exact_reads():
    vectors = np.random.default_rng(2).normal(scale=8, size=(8000, 64)).astype(np.int8)
    index = ApproximationFile(np.arange(8000), vectors, **approximate(vectors))
    assert all(
        len(ids) == 20 for ids, _ in index.search(np.arange(50), vectors[:50], 20)
    )
    assert index.exact_reads < 0.1 * 50 * 8000


def test_handles_invalid_duplicate_and_empty_inputs(spark):
    nan, infinity = float("nan"), float("inf")
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [nan, 1.0]),
        (8, [-infinity, 1.0]),
        (None, [9.0, 9.0]),
    ]
    valid_rows = [
        (1, [0.5, -0.01]),
        (1, [0.5, -0.01]),
        (2, []),
        (3, [1.0, 1.0, 1.0]),
        (4, [0.0]),
        (4, [-1.0]),
    ]
    df = spark.createDataFrame(
        invalid_rows + valid_rows, "vec_id long, embedding array<float>"
    ).coalesce(2)
    extra_columns = {
        name: lit("extra") for name in ("id", "vector", "score", "rank", "block", "a.b")
    }
    df = df.withColumns(
        {"embedding": to_fixed_point(col("embedding"), 64), **extra_columns}
    )
    quantized = [(1, [32, -1]), (2, []), (3, [64, 64, 64]), (4, [0])]
    for block_size in (1, 1000):
        assert collect_rows(
            top_inner_products(df, df, 20, block_values=block_size)
        ) == brute_force_search(quantized, quantized, 20)
    assert top_inner_products(df.limit(0), df, 3).collect() == []
    assert top_inner_products(df, df.limit(0), 3).collect() == []


def test_raises_on_potential_score_overflow(vectors_of):
    large_values_df = vectors_of([(1, [2**40]), (2, [2**40])])
    with pytest.raises(Exception, match="64 bits"):
        top_inner_products(large_values_df, large_values_df, 1).collect()


def test_nearest_embeddings_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        nearest_embeddings(spark, small_dir), NEAREST_EMBEDDINGS_SQL, small_dir
    )
