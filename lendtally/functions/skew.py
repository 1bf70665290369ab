"""Skew-resistant joins and counts for when one loan, company or reference accounts for a large share of the rows.

Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle, which rules
out joins to aggregates. These helpers salt the hot keys explicitly and leave all other keys unchanged.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    lit,
    map_from_entries,
    pmod,
    sequence,
    try_element_at,
    when,
    xxhash64,
)

from lendtally.functions.frames import array_literal
from lendtally.session import get_shuffle_partitions

PIECES_PER_TASK = 4
PROFILE_FRACTION = 0.02
# Keys with fewer occurrences than this in the sample are too small to be worth salting.
MIN_SIGHTINGS = 20
KEYS_PER_TASK = 500_000

# Maps the hash of each hot key to its number of salt buckets.
HotKeys = Mapping[int, int]


def key_hash_sql(columns: Sequence[str]) -> str:
    """Return a SQL expression for the 64-bit hash of key columns of any type."""
    return f"xxhash64({', '.join(columns) or 0})"


def is_in_values(expression: str, values: Collection[int]) -> Column:
    """Check whether a SQL expression is in ``values``. Passing them as SQL text takes one JVM call for any number."""
    return expr(
        f"{expression} IN ({', '.join(map(str, sorted(values)))})"
        if values
        else "false"
    )


def find_hot_keys(df: DataFrame, *keys: Sequence[str], num_tasks: int = 1) -> HotKeys:
    """Find the values of each key that would overload a task, in a single pass.

    The result size is bounded because only a fixed number of values can each exceed a fixed share of the rows.
    It is estimated from a sample and affects only how a join is balanced, never the join's output.
    Pass ``num_tasks`` if the rows may be spread over more tasks than the session has shuffle partitions.
    """
    num_buckets = (
        PIECES_PER_TASK
        * max(num_tasks, get_shuffle_partitions(df.sparkSession))
        * len(keys)
    )
    hashes_df = df.select(
        array(*(expr(key_hash_sql(key)) for key in keys)).alias("hashes")
    )
    counts_df = (
        hashes_df.sample(PROFILE_FRACTION, seed=1)
        .select(explode("hashes").alias("hash"))
        .rollup("hash")
        .count()
        .filter(col("count") >= MIN_SIGHTINGS)
        .orderBy(desc("count"))
        .limit(num_buckets + 1)
    )
    counts = dict(counts_df.collect())
    total = counts.pop(None, 0)
    return {
        key: ceil(count * num_buckets / total)
        for key, count in counts.items()
        if count * num_buckets > total
    }


def salt_rows(df: DataFrame, on: Sequence[str], hot: HotKeys, by: str) -> DataFrame:
    """Add ``_salt``, distributing each hot key's rows across its salt buckets by the hash of column ``by``."""
    return df.withColumn(
        "_salt", pmod(xxhash64(by), _salt_bucket_count(on, hot)).cast("int")
    )


def salt_lookup(lookup_df: DataFrame, on: Sequence[str], hot: HotKeys) -> DataFrame:
    """Add ``_salt``, replicating each hot key's rows once per salt bucket."""
    return lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), _salt_bucket_count(on, hot) - 1))
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    by: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run ``df.join(lookup_df, on, how)``, salting the hot keys of ``df`` to spread them across tasks.

    ``by`` is a column of ``df`` with high cardinality per key, such as its id. Pass ``hot`` to reuse a skew profile,
    or to supply one from a cheaper source than ``df``. Spark may still broadcast a small lookup table.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the repeated lookup rows")
    hot = find_hot_keys(df, on) if hot is None else hot
    if not hot:
        return df.join(lookup_df, list(on), how)
    # Equal join keys only hash to the same value if their types match.
    lookup_df = lookup_df.withColumns(
        {key: col(key).cast(df.schema[key].dataType) for key in on}
    )
    return (
        salt_rows(df, on, hot, by)
        .join(salt_lookup(lookup_df, on, hot), [*on, "_salt"], how)
        .drop("_salt")
    )


def count_high_cardinality_keys(
    df: DataFrame, keys: Sequence[str], expected_rows: int
) -> DataFrame:
    """Compute ``df.groupBy(keys).count()`` for mostly distinct keys, with about ``KEYS_PER_TASK`` keys per task.

    Adaptive query execution would size tasks by compressed bytes, and such keys are 20 times larger in memory.
    Only hot keys benefit from partial aggregation before the shuffle, so it is skipped for the rest.
    """
    is_hot = is_in_values(key_hash_sql(keys), find_hot_keys(df, keys))
    num_partitions = max(ceil(expected_rows / KEYS_PER_TASK), 1)
    cold_keys_df = df.filter(~is_hot).select(*keys).repartition(num_partitions, *keys)
    return (
        cold_keys_df.groupBy(*keys)
        .count()
        .unionByName(df.filter(is_hot).groupBy(*keys).count())
    )


def _salt_bucket_count(on: Sequence[str], hot: HotKeys) -> Column:
    entries = [{"key": key, "value": count} for key, count in hot.items()]
    bucket_counts = map_from_entries(
        array_literal(entries, "array<struct<key:bigint,value:int>>")
    )
    return when(
        is_in_values(key_hash_sql(on), hot),
        try_element_at(bucket_counts, expr(key_hash_sql(on))),
    ).otherwise(1)
