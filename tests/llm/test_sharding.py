from __future__ import annotations

from collections import Counter
from itertools import product
from zlib import crc32

import numpy as np
import pytest

from lendtally.llm.queries import hilbert_shards
from lendtally.llm.sharding import (
    assign_shards,
    hilbert_index,
    read_shards,
    write_shards,
)
from tests.compare import collect_rows
from tests.llm.samples import EDGE_CASE_ROWS, read_table_rows


def assert_balanced_contiguous_shards(sharded_df, shard_count: int) -> None:
    assignments = collect_rows(sharded_df, "shard", "slot", "curve_index")
    counts = Counter(shard for shard, _, _ in assignments)
    sizes = [counts[shard] for shard in range(shard_count)]
    assert max(sizes) - min(sizes) <= 1
    expected_slots = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert [row[:2] for row in assignments] == expected_slots
    assert [row[2] for row in assignments] == sorted(row[2] for row in assignments)


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)]
)
def test_hilbert_curve_visits_every_cell_in_adjacent_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_filter_on_either_dimension_prunes_to_quarter_of_shards(spark, tmp_path):
    grid_df = spark.range(64 * 64).selectExpr(
        "id", "exp(id % 64) AS x", "format_string('s%02d', id div 64) AS y"
    )
    write_shards(
        assign_shards(grid_df, ["x", "y"], 16),
        ["x", "y"],
        str(tmp_path),
        rows_per_file=100,
    )
    ranges_by_predicate = {
        "x BETWEEN 2 AND 500": {"x": (2.0, 500.0)},
        "y IN ('s40', 's41')": {"y": ("s40", "s41")},
    }
    for predicate, ranges in ranges_by_predicate.items():
        result_df = read_shards(spark, str(tmp_path), ranges)
        assert collect_rows(result_df, "id") == collect_rows(
            grid_df.filter(predicate), "id"
        )
        assert result_df.select("shard").distinct().count() == 4
    assert read_shards(spark, str(tmp_path), {"y": ("t", "u")}).isEmpty()


def test_splits_skewed_cell_regardless_of_input_partitioning(
    spark, unmerged_partitions
):
    skewed_df = spark.range(1003).selectExpr(
        "id", "if(id % 5 = 0, id, 7) AS x", "if(id % 9 = 0, double('nan'), NULL) AS y"
    )
    sharded_df = assign_shards(skewed_df, ["x", "y"], 10)
    assert_balanced_contiguous_shards(sharded_df, 10)
    assert collect_rows(sharded_df.drop("y")) == collect_rows(
        assign_shards(skewed_df.repartition(3), ["x", "y"], 10).drop("y")
    )


def test_handles_edge_case_rows(spark, odd_docs, tmp_path):
    sharded_df = assign_shards(odd_docs, ["doc_id", "a.b", "count"], 20)
    assert_balanced_contiguous_shards(sharded_df, 20)
    assert collect_rows(sharded_df, "doc_id", "text", "rank") == collect_rows(
        odd_docs, "doc_id", "text", "rank"
    )
    assert sharded_df.count() == len(EDGE_CASE_ROWS)
    write_shards(
        assign_shards(odd_docs.select("doc_id").limit(0), ["doc_id"], 3),
        ["doc_id"],
        str(tmp_path),
    )
    assert read_shards(spark, str(tmp_path), {}).isEmpty()


def test_query_assigns_every_document_to_a_shard(spark, small_dir):
    sharded_df = hilbert_shards(spark, small_dir)
    docs = read_table_rows(small_dir, "documents", "doc_id", "text")
    assert_balanced_contiguous_shards(sharded_df, 24)
    expected = [
        (doc_id, len(text.encode()) + 8, crc32(text.encode()), "rows", None)
        for doc_id, text in docs
    ]
    assert collect_rows(
        sharded_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == sorted(expected)
