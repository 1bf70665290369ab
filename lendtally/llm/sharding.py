"""Shard data along a Hilbert curve so that a filter on any of several columns can skip most files.

Each dimension is quantized into cells with roughly equal row counts. The curve traverses the resulting grid through
adjacent cells, so a contiguous range of it covers a compact region. Each shard is one such range.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    from_json,
    get,
    inline,
    lit,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from lendtally.functions.running import with_row_numbers, with_running_aggregates
from lendtally.functions.timeline import bisect_array
from lendtally.llm.columns import quoted_col, with_arrow_columns

CELL_BITS = 8
ROWS_PER_FILE = 250_000


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``cells`` (Skilling, "Programming the Hilbert curve")."""
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_reflected = axis >> level & 1 == 1
            swap_mask = np.where(is_reflected, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_reflected, low_mask, swap_mask)
    # The interleaved bits now form the Gray code of the index.
    index = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    shard_count: int,
    *,
    tie_breakers: Sequence[Column] = (),
    bits: int = CELL_BITS,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot`` (the position within the shard). Shards and slots count up from 0.

    Shard row counts differ by at most one, even if the data is skewed towards one value or cell. ``dimensions``
    may be of any sortable type; nulls go in the lowest cell. Rows within a cell are ordered by ``tie_breakers`` and
    then by row hash, and duplicate rows get adjacent slots. With fewer rows than shards, some shards are empty.
    Empty input produces empty output. Text length does not matter, since row contents are passed through unchanged.
    """
    if shard_count < 1 or not 1 <= bits <= 16 or not 1 <= bits * len(dimensions) <= 63:
        raise ValueError(
            "needs a shard, a dimension, 1 to 16 bits for each and at most 63 for all"
        )
    row_count = df.count()
    cells = _quantise(df, dimensions, bits, row_count)
    packed_df = df.select(
        struct("*").alias("row"),
        array(*cells).alias("cells"),
        struct(*tie_breakers, xxhash64(struct("*").cast("string"))).alias("tie"),
    )

    def compute_curve_index(cell_lists: pa.Array) -> dict:
        return {
            "curve_index": hilbert_index(
                cell_lists.flatten().to_numpy().reshape(len(cell_lists), -1), bits
            )
        }

    indexed_df = with_arrow_columns(
        packed_df, [col("cells")], compute_curve_index, "curve_index long"
    ).drop("cells")
    ranked_df = with_row_numbers(indexed_df, ["curve_index", "tie"], "rank", first=0)
    shard_expr = f"(rank * {shard_count} div {max(row_count, 1)})"
    shard_columns = {
        "curve_index": col("curve_index"),
        "shard": expr(shard_expr).cast("int"),
        "slot": expr(
            f"rank - ({shard_expr} * {row_count} + {shard_count - 1}) div {shard_count}"
        ),
    }
    passthrough_columns = (
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in shard_columns
    )
    return ranked_df.select(
        *passthrough_columns,
        *(column.alias(name) for name, column in shard_columns.items()),
    )


def write_shards(
    sharded_df: DataFrame,
    dimensions: Sequence[str],
    path: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Write the result of ``assign_shards`` to a new directory, followed by each shard's min/max per dimension.

    Large shards are written by multiple tasks. Each file is also a contiguous range of the curve, so Parquet
    statistics allow further pruning.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(f"{path}/rows")
    sharded_df.limit(0).write.parquet(f"{path}/columns")
    min_values, max_values = (
        struct(*(agg_func(quoted_col(name)).alias(name) for name in dimensions))
        for agg_func in (F.min, F.max)
    )
    sharded_df.groupBy("shard").agg(
        min_values.alias("lowest"), max_values.alias("highest")
    ).write.parquet(f"{path}/ranges")


def read_shards(
    spark: SparkSession, path: str, bounds: Mapping[str, tuple]
) -> DataFrame:
    """Read the rows within the inclusive ``(min, max)`` ``bounds`` of each dimension, pruning non-overlapping shards."""
    overlap_conditions = [
        (col("lowest")[name] <= high) & (col("highest")[name] >= low)
        for name, (low, high) in bounds.items()
    ]
    matching_shards_df = spark.read.parquet(f"{path}/ranges").filter(
        reduce(and_, overlap_conditions, lit(True))
    )
    partition_filter = col("shard").isin(
        [row["shard"] for row in matching_shards_df.select("shard").collect()]
    )
    df = spark.read.schema(spark.read.parquet(f"{path}/columns").schema).parquet(
        f"{path}/rows"
    )
    return df.filter(
        reduce(
            and_,
            (quoted_col(name).between(*limits) for name, limits in bounds.items()),
            partition_filter,
        )
    )


def _quantise(
    df: DataFrame, dimensions: Sequence[str], bits: int, row_count: int
) -> list[Column]:
    """Return one column per dimension that maps a value to its cell: its exact midrank, scaled to ``bits`` bits.

    All dimensions are counted in one pass. Only the minimum value of each cell is collected to the driver.
    """

    def build_dimension_struct(index: int) -> Column:
        fields = (
            when(lit(i == index), quoted_col(name)).alias(f"d{i}")
            for i, name in enumerate(dimensions)
        )
        return struct(lit(index).alias("dimension"), struct(*fields).alias("value"))

    counts_df = (
        df.select(inline(array(*map(build_dimension_struct, range(len(dimensions))))))
        .groupBy("dimension", "value")
        .count()
    )
    cumulative_df = with_running_aggregates(
        counts_df, ["dimension"], ["value"], sums={"up_to": col("count")}
    )
    cell = floor(
        (col("up_to") - col("count") / 2) * 2**bits / max(row_count, 1)
    ).cast("int")
    boundaries_df = cumulative_df.groupBy("dimension", cell.alias("cell")).agg(
        F.min("value").alias("value")
    )
    boundaries_json = to_json(sort_array(collect_list(struct("cell", "value"))))
    boundaries_by_dimension = dict(
        boundaries_df.groupBy("dimension").agg(boundaries_json).collect()
    )

    def lookup_cell(index: int, name: str) -> Column:
        boundaries = from_json(
            lit(boundaries_by_dimension.get(index, "[]")),
            ArrayType(boundaries_df.drop("dimension").schema),
        )

        def is_at_or_below_value(boundary: Column) -> Column:
            lower_bound = boundary["value"][f"d{index}"]
            return boundary.isNotNull() & (
                lower_bound.isNull() | (lower_bound <= quoted_col(name))
            )

        matched_cell = get(
            boundaries, bisect_array(boundaries, is_at_or_below_value) - 1
        )["cell"]
        return coalesce(when(quoted_col(name).isNotNull(), matched_cell), lit(0))

    return [lookup_cell(index, name) for index, name in enumerate(dimensions)]
