"""Per-loan timelines for as-of lookups of running totals without a range join.

A timeline is a date-ordered array with at most one element per calendar day, so its size is bounded by the
date range regardless of how many ledger entries the loan has. Lookups use binary search.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    collect_list,
    get,
    greatest,
    lit,
    log2,
    sort_array,
    struct,
    try_element_at,
    when,
)

from lendtally.functions.frames import array_literal
from lendtally.functions.money import TOTAL_TYPE, amount_or_zero

_DESCENDING_POWERS_OF_TWO = [2**bit for bit in reversed(range(31))]


def running_total_window(key: str, *order_by: str | Column) -> WindowSpec:
    """Return a running-total window. Use only on data already aggregated to one row per key and day or month."""
    return (
        Window.partitionBy(key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def collect_sorted_by_date(*fields: str | Column) -> Column:
    """Aggregate daily rows into an array of structs sorted by the first field, which must be the date."""
    return sort_array(collect_list(struct(*fields)))


def bisect_array(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the items that satisfy ``predicate`` using binary search. All matching items must come first.

    ``predicate`` must not be true for null, which is what out-of-bounds lookups return.
    """

    def advance(acc: Column, step: Column) -> Column:
        return when(predicate(try_element_at(items, acc + step)), acc + step).otherwise(
            acc
        )

    bits = log2(greatest(array_size(items), lit(1)) + 0.5).cast("int") + 1
    return aggregate(
        F.slice(array_literal(_DESCENDING_POWERS_OF_TWO, "array<int>"), -bits, bits),
        lit(0),
        advance,
    )


def build_cash_timelines(entries_df: DataFrame, output_col: str) -> DataFrame:
    """Return one row per loan with a timeline of ``(day, total)``, where ``total`` is the end-of-day running sum."""
    daily_df = entries_df.groupBy("loan_id", col("txn_date").alias("day")).agg(
        F.sum("amount").alias("amount")
    )
    running_df = daily_df.withColumn(
        "total",
        F.sum("amount").over(running_total_window("loan_id", "day")).cast(TOTAL_TYPE),
    )
    return running_df.groupBy("loan_id").agg(
        collect_sorted_by_date("day", "total").alias(output_col)
    )


def total_as_of(timeline: Column, day: Column) -> Column:
    """Return the total at the end of ``day``, or 0.00 if the timeline is null or starts after that day."""
    position = bisect_array(timeline, lambda entry: entry["day"] <= day)
    return amount_or_zero(get(timeline, position - 1)["total"])


def final_total(timeline: Column) -> Column:
    """Return the timeline's last total, or 0.00 if the timeline is null."""
    return amount_or_zero(try_element_at(timeline, lit(-1))["total"])
