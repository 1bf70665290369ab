"""Anomaly scores for ledger entries, relative to other entries of the same transaction type.

The model is one histogram per transaction type and feature (Goldstein and Dengel, "Histogram-based outlier score").
It is fitted on the whole ledger in one aggregation, has a fixed size, and identifies the most anomalous feature.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    datediff,
    get,
    greatest,
    hour,
    lit,
    signum,
    try_divide,
    when,
)

from lendtally.book import Book
from lendtally.functions.frames import array_literal
from lendtally.functions.labels import first_matching_label
from lendtally.functions.money import instalment_amount
from lendtally.functions.skew import salted_join
from lendtally.models import traits
from lendtally.models.traits import FEATURE_CARDINALITY
from lendtally.schema import TXN_TYPES
from lendtally.sources.scratch import materialize

# Minimum surprisal for a feature to be reported as the reason. 5 bits is 32 times rarer than the most common value.
MIN_REASON_BITS = 5.0


def ledger_anomaly_scores(book: Book) -> DataFrame:
    """Return every ledger entry with its ``anomaly_score`` in bits (0 is most typical) and its ``main_reason``."""
    avg_instalments = (
        book.schedule.filter(instalment_amount() > 0)
        .groupBy("loan_id")
        .agg(avg(instalment_amount()).alias("usual_instalment"))
    )
    instalment = coalesce(
        "usual_instalment", try_divide("principal_amount", "term_months")
    )
    loan_terms = book.loans.join(avg_instalments, "loan_id", "left").select(
        *traits.loan_feature_columns(), instalment.cast("double").alias("instalment")
    )
    entry_columns = ["txn_id", "loan_id", "txn_date", "txn_type", "amount"]
    type_offset = (
        array_position(lit(list(TXN_TYPES)), col("txn_type")).cast("int") - 1
    ) * FEATURE_CARDINALITY
    feature_bins = {
        name: type_offset + feature for name, feature in _anomaly_features().items()
    }
    joined = salted_join(book.ledger, loan_terms, ["loan_id"], "left", by="txn_id")
    binned_df = materialize(
        joined.select(
            *entry_columns,
            *(bin_index.alias(name) for name, bin_index in feature_bins.items()),
        )
    )

    surprisal_tables = _fit_surprisal_tables(binned_df, list(feature_bins))
    max_surprisal = greatest(*feature_bins, lit(MIN_REASON_BITS))
    return binned_df.withColumns(
        {name: get(surprisal_tables[name], name) for name in feature_bins}
    ).select(
        *entry_columns,
        sum(col(name) for name in feature_bins).alias("anomaly_score"),
        first_matching_label(
            {name: col(name) == max_surprisal for name in feature_bins}
        ).alias("main_reason"),
    )


def _anomaly_features() -> dict[str, Column]:
    reference_amount = when(
        col("txn_type") == "REPAYMENT", col("instalment")
    ).otherwise(col("principal"))
    return {
        "PARTIES": traits.payment_route(),
        "SIZE": traits.magnitude_bucket(reference_amount),
        "SIGN": traits.bucketize(signum("amount"), (0, 1)),
        "LOAN_AGE": traits.loan_age_bucket(),
        "ENTRY_LAG": traits.bucketize(
            datediff(col("created_at").cast("date"), "txn_date"), (0, 4, 11, 32, 93)
        ),
        "ENTRY_HOUR": traits.bucketize(hour("created_at"), (6, 20)),
    }


def _fit_surprisal_tables(
    binned_df: DataFrame, feature_names: list[str]
) -> dict[str, Column]:
    """Return an array literal per feature with each bin's surprisal in bits, relative to its type's most common bin."""
    counts = {
        name: [1] * (len(TXN_TYPES) * FEATURE_CARDINALITY) for name in feature_names
    }
    histogram = (
        binned_df.unpivot([], feature_names, "trait", "cell")
        .groupBy("trait", "cell")
        .count()
    )
    for name, bin_index, entry_count in histogram.collect():
        counts[name][bin_index] += entry_count

    def compute_surprisals(bin_counts: list[int]) -> list[float]:
        counts_by_type = (
            bin_counts[start : start + FEATURE_CARDINALITY]
            for start in range(0, len(bin_counts), FEATURE_CARDINALITY)
        )
        return [
            log2(max(type_counts) / entry_count)
            for type_counts in counts_by_type
            for entry_count in type_counts
        ]

    return {
        name: array_literal(compute_surprisals(bin_counts), "array<double>")
        for name, bin_counts in counts.items()
    }
