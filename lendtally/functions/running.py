"""Exact running totals, row numbers and ranks over groups of any size.

A plain window sorts each group in a single task, which fails for a loan that holds a third of the ledger, or for
a whole table. Instead, one shuffle range-partitions the data into slices of roughly equal size, which are
materialized to shared storage. Each slice is processed independently, and a join adds the carry-over from the
preceding slices. Nothing is collected to the driver, and the query plan is the same for any number of slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from lendtally.functions.frames import MAX_BROADCAST_KEYS
from lendtally.session import get_shuffle_partitions
from lendtally.sources.scratch import materialize

# `monotonically_increasing_id` stores the row index in this many low bits, and the partition id in the bits above.
ROW_BITS = 33


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running ``sums`` and ``maxima`` per group of ``keys``, up to and including the current row.

    Key values must not be null; empty ``keys`` means a single group. ``order_by`` lists ascending sort columns that
    uniquely identify a row within its group. Null values are ignored. ``df`` is scanned twice, as for any sort.
    """
    sums, maxima = sums or {}, maxima or {}
    aggregates = {
        **{name: (F.sum, coalesce(expr, lit(0))) for name, expr in sums.items()},
        **{name: (F.max, expr) for name, expr in maxima.items()},
    }
    sliced_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )

    # Only the first and last groups of a slice can cross a slice boundary.
    group_struct = struct(*keys, *aggregates)
    carry_df = (
        sliced_df.groupBy("_slice", *keys)
        .agg(*(agg_fn(expr).alias(name) for name, (agg_fn, expr) in aggregates.items()))
        .groupBy("_slice")
        .agg(
            array_distinct(array(F.min(group_struct), F.max(group_struct))).alias(
                "_outer"
            )
        )
        .select("_slice", inline("_outer"))
        .select(
            "_slice",
            *keys,
            struct(
                *(
                    agg_fn(name).over(_preceding_slices_window(keys)).alias(name)
                    for name, (agg_fn, _) in aggregates.items()
                )
            ).alias("_carried"),
        )
    )

    slice_window = (
        Window.partitionBy("_slice", *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    slice_aggregates = {
        name: agg_fn(expr).over(slice_window)
        for name, (agg_fn, expr) in aggregates.items()
    }
    # Use no more partitions than slices. Before a broadcast join, Spark gives each task an equal range of partitions
    # regardless of their size, so trailing empty partitions would leave all rows in the first task.
    num_slices = max(sliced_df.rdd.getNumPartitions(), 1)
    return (
        sliced_df.repartitionById(num_slices, "_slice")
        .withColumns(slice_aggregates)
        .join(_broadcast_if_few_slices(carry_df), ["_slice", *keys], "left")
        .select(
            *df.columns,
            *(
                (col(name) + coalesce(f"_carried.{name}", lit(0))).alias(name)
                for name in sums
            ),
            *(greatest(name, f"_carried.{name}").alias(name) for name in maxima),
        )
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, first: int = 1
) -> DataFrame:
    """Add global row numbers in ``order_by`` order, starting at ``first``, with one shuffle. Ties get distinct numbers.

    If ``order_by`` is empty, rows are numbered in their existing order without a shuffle.
    """
    sorted_df = (
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
        if order_by
        else df
    )
    materialized_df = materialize(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    sliced_df = materialized_df.withColumn("_slice", shiftright(output_col, ROW_BITS))
    preceding_count = coalesce(
        F.sum("count").over(_preceding_slices_window([])), lit(0)
    )
    offsets_df = (
        sliced_df.groupBy("_slice")
        .count()
        .select("_slice", preceding_count.alias("_carried"))
    )
    row_number = col("_carried") + col(output_col) % 2**ROW_BITS + first
    return sliced_df.join(_broadcast_if_few_slices(offsets_df), "_slice").select(
        *df.columns, row_number.alias(output_col)
    )


def rank_tiers(
    counts_df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Rank the result of ``groupBy(...).count()``. Each rank is 1 plus the total count of all preceding groups."""
    cumulative_df = with_running_aggregates(
        counts_df, [], order_by, sums={output_col: col("count")}
    )
    return cumulative_df.withColumn(
        output_col, col(output_col) - col("count") + 1
    ).drop("count")


def join_overlapping_spans(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join overlapping intervals that share one axis per key, such as a running total.

    Both sides have ``keys`` and a ``span`` struct whose first fields are ``start`` and ``end``; spans on the same
    side must be non-empty and disjoint. Returns ``keys``, ``left``, ``right`` and ``overlap``. Every overlap begins
    at the start of one of its two spans, so one sweep over the start points finds them all without a pairwise join.
    """
    start_dfs = [
        df.select(
            *keys,
            col("span.start"),
            lit(side).alias("side"),
            col("span").alias(f"own_{side}"),
        )
        for side, df in (("left", left), ("right", right))
    ]
    sweep_df = with_running_aggregates(
        start_dfs[0].unionByName(start_dfs[1], allowMissingColumns=True),
        keys,
        ["start", "side"],
        maxima={"left": col("own_left"), "right": col("own_right")},
    )
    start = col("start")
    return sweep_df.filter(
        (col("left.end") > start) & (col("right.end") > start)
    ).select(
        *keys,
        "left",
        "right",
        (least("left.end", "right.end") - start).alias("overlap"),
    )


def _preceding_slices_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over the preceding slices, for DataFrames with one or two rows per slice.

    If ``keys`` is empty, a dummy partition key avoids Spark's warning about unpartitioned windows.
    """
    group_window = Window.partitionBy(*(keys or [col("_slice") >= 0]))
    return group_window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)


def _broadcast_if_few_slices(carry_df: DataFrame) -> DataFrame:
    """Broadcast ``carry_df`` if it is small.

    It has at most two rows per slice, so the number of shuffle partitions bounds its size without running a count.
    """
    return (
        broadcast(carry_df)
        if 2 * get_shuffle_partitions(carry_df.sparkSession) <= MAX_BROADCAST_KEYS
        else carry_df
    )
