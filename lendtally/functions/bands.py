"""Bucketed range joins on date columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    sequence,
    unix_date,
)


def join_within_days(
    df: DataFrame,
    anchors_df: DataFrame,
    on: Sequence[str],
    *,
    day: str,
    anchor_day: str,
    days_before: int = 0,
    days_after: int = 0,
) -> DataFrame:
    """Inner join where ``day`` is between ``anchor_day - days_before`` and ``anchor_day + days_after``, inclusive.

    Dates are bucketed into bands as wide as that range, and the band is added to the join key. Each anchor
    spans at most two bands, so rows are compared only with nearby dates rather than with their whole group.
    """

    def to_band(date: Column | str) -> Column:
        return floor(unix_date(date) / (days_before + days_after + 1))

    anchor_bands = sequence(
        to_band(date_sub(anchor_day, days_before)),
        to_band(date_add(anchor_day, days_after)),
    )
    return (
        df.withColumn("_band", to_band(day))
        .join(anchors_df.withColumn("_band", explode(anchor_bands)), [*on, "_band"])
        .filter(datediff(day, anchor_day).between(-days_before, days_after))
        .drop("_band")
    )
