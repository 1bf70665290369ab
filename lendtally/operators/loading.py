"""Validate raw input rows before they are loaded into the book."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, inline, lit, when

from lendtally.functions.skew import salted_join
from lendtally.operators.constraints import (
    cell_violations,
    check_foreign_keys,
    key_texts,
    parent_links,
    repeated_keys,
)
from lendtally.schema import Table
from lendtally.sources.scratch import materialize

LOADED = "LOADED"


def validate_raw_rows(
    raw_df: DataFrame, table: Table, parents: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return ``raw_df`` with an ``outcome`` column set to the first of these that applies.

    * BAD_VALUE: a value violates its column's constraints.
    * ORPHAN: the row references a company or loan missing from ``parents``, the previously loaded rows.
    * DUPLICATE: an earlier row that passed both checks has the same id or unique key.
    * LOADED.

    The checks carry only each row's line number, foreign keys and unique keys. The full rows are joined once, to
    the rejections.
    """
    has_bad_value = coalesce(*cell_violations(raw_df, table).values()).isNotNull()
    rows = raw_df.select(
        "line_no",
        key_texts(raw_df, table).alias("keys"),
        has_bad_value.alias("is_faulty"),
    )
    outcome = when(col("is_faulty"), "BAD_VALUE")
    if table.foreign_keys:
        orphans = (
            check_foreign_keys(parent_links(raw_df, table), parents)
            .select("row_id")
            .distinct()
        )
        rows = rows.join(orphans, col("line_no") == col("row_id"), "left")
        outcome = outcome.when(col("row_id").isNotNull(), "ORPHAN")
    rows = materialize(rows.select("line_no", "keys", outcome.alias("outcome")))

    is_valid = col("outcome").isNull()
    keys = (
        rows.filter(is_valid)
        .select("line_no", inline("keys"))
        .filter(col("key").isNotNull())
    )
    key_conflicts = salted_join(
        keys, repeated_keys(keys), ["key_name", "key"], by="line_no"
    )
    duplicates = key_conflicts.filter(col("line_no") > col("first_line_no")).select(
        "line_no", lit("DUPLICATE")
    )
    rejections = (
        rows.filter(~is_valid).select("line_no", "outcome").union(duplicates.distinct())
    )
    return materialize(
        raw_df.join(rejections, "line_no", "left").fillna({"outcome": LOADED})
    )
