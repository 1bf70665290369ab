"""General-purpose DataFrame helpers."""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, from_json, lit

MAX_BROADCAST_KEYS = 500_000


def union_all(dfs: Iterable[DataFrame], *, fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_missing``, missing columns are filled with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=fill_missing),
        dfs,
    )


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its row count is small; otherwise leave it to a shuffle join.

    Adaptive query execution would also detect this, but only after shuffling the large side.
    """
    return broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df


def filter_by_key_range(keys_df: DataFrame, df: DataFrame) -> DataFrame:
    """Filter ``df`` to the min/max range of each column of ``keys_df``, using literals to enable file skipping."""
    bounds = keys_df.agg(
        *(
            array(F.min(name), F.max(name)).cast("array<string>")
            for name in keys_df.columns
        )
    ).first()
    for field, min_max in zip(keys_df.schema, bounds, strict=True):
        df = df.filter(
            col(field.name).between(
                *(lit(bound).cast(field.dataType) for bound in min_max)
            )
        )
    return df


def array_literal(values: list, type_name: str) -> Column:
    """Build an array literal. Passing it as JSON takes one JVM call, whereas ``lit`` makes one per element."""
    return from_json(lit(json.dumps(values)), type_name)
