"""Fuzzy name matching to detect companies registered under multiple spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode_outer,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    lower,
    overlay,
    regexp_replace,
    sequence,
    shiftright,
    trim,
    xxhash64,
)

from lendtally.functions.skew import find_hot_keys, salted_join
from lendtally.session import get_shuffle_partitions
from lendtally.sources.scratch import materialize

# Shorter names produce too many false positives.
MIN_MATCH_LENGTH = 6


def normalize_company_name(name: Column) -> Column:
    """Drop the last word (the legal form), lowercase the name and keep only letters and digits."""
    stem = regexp_replace(trim(name), r" [^ ]*\z", "")
    return regexp_replace(lower(stem), r"[^\p{L}\p{Nd}]", "")


def match_company_names(companies: DataFrame) -> DataFrame:
    """Return all pairs of companies whose normalized names have an edit distance of at most 1.

    Matching runs on distinct names. Companies are joined back only to confirmed matches, so the cost scales
    with the output size, and salting spreads very common names across tasks.
    """
    normalized = companies.select(
        "company_id", "role", normalize_company_name(col("name")).alias("text")
    )
    normalized = normalized.filter(length("text") >= MIN_MATCH_LENGTH)
    # Repartition explicitly: Spark sizes tasks by input and can't predict that each name explodes into dozens of rows.
    name_counts = materialize(
        normalized.groupBy("text")
        .count()
        .repartition(get_shuffle_partitions(companies.sparkSession))
    )
    exact_matches = name_counts.filter(col("count") > 1).select(
        "text", col("text").alias("other_text")
    )
    matches = materialize(
        exact_matches.unionByName(_find_single_edit_pairs(name_counts.select("text")))
    )

    hot_keys = find_hot_keys(normalized, ["text"])
    left = salted_join(normalized, matches, ["text"], by="company_id", hot=hot_keys)
    right = normalized.toDF("other_id", "other_role", "other_text")
    pairs = salted_join(left, right, ["other_text"], by="company_id", hot=hot_keys)
    names_differ = col("text") != col("other_text")
    return pairs.filter(names_differ | (col("company_id") < col("other_id"))).select(
        least("company_id", "other_id").alias("company_a"),
        greatest("company_id", "other_id").alias("company_b"),
        names_differ.cast("int").alias("edit_distance"),
        (col("role") == col("other_role")).alias("same_role"),
    )


def _find_single_edit_pairs(names: DataFrame) -> DataFrame:
    """Return the pairs of names that differ by exactly one insertion, deletion or substitution.

    The blocking keys are all patterns formed by substituting or inserting a wildcard at one position. Names
    share a pattern only if they are one edit apart, so the alphabet size bounds the number of names per key.
    """
    text, position = col("text"), col("place")
    # Even positions insert the wildcard between characters; odd positions replace a character.
    pattern = overlay(
        text, lit("*"), shiftright(position, 1) + 1, position.bitwiseAND(1)
    )
    positions = explode_outer(sequence(lit(0), 2 * length(text)))
    blocking_keys = names.withColumn("place", positions).select(
        text, xxhash64(pattern).alias("pattern")
    )
    # Rename after the self-join so both sides have identical plans and Spark reuses the shuffle exchange.
    return (
        blocking_keys.alias("one")
        .join(blocking_keys.alias("other").hint("merge"), "pattern")
        .select("one.text", col("other.text").alias("other_text"))
        .filter(
            (text < col("other_text")) & (levenshtein("text", "other_text", 1) == 1)
        )
        .distinct()
    )
