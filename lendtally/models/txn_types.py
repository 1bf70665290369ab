"""Predict the transaction type of posting requests with a classifier trained on ledger entries."""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    count,
    element_at,
    exp,
    explode,
    explode_outer,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from lendtally.functions.parsing import parse_choice
from lendtally.functions.skew import salted_join
from lendtally.models import traits
from lendtally.schema import TXN_TYPES
from lendtally.sources.scratch import materialize


def suggest_txn_type(
    requests: DataFrame, ledger: DataFrame, loans: DataFrame
) -> DataFrame:
    """Return each distinct request with its ``declared_type``, ``suggested_type`` and ``confidence``.

    Uses a naive Bayes model over note tokens, payment route, amount magnitude and loan age. The declared
    type is not a feature, and out-of-vocabulary tokens are ignored. Token counts stay in a DataFrame
    that is joined to the requests, so there is no limit on vocabulary size.
    """
    request_features = _extract_features(requests, loans, "seq").dropDuplicates(["seq"])
    declared_type = parse_choice(col("txn_type"), TXN_TYPES).alias("declared_type")
    # Collapse entries with identical features and type into one weighted training example.
    entries = (
        _extract_features(ledger, loans, "txn_id")
        .drop("txn_id")
        .filter(col("txn_type").isin(*TXN_TYPES))
    )
    examples = materialize(entries.groupBy(*entries.columns).count())
    class_counts = dict(examples.groupBy("txn_type").sum("count").collect())
    if not class_counts:
        fallback_cols = lit("REPAYMENT").alias("suggested_type"), lit(
            1 / len(TXN_TYPES)
        ).alias("confidence")
        return request_features.select("seq", declared_type, *fallback_cols)

    labels = sorted(class_counts)
    token_counts = (
        examples.withColumn("token", explode(_tokens()))
        .groupBy("token")
        .pivot("txn_type", labels)
        .sum("count")
    )
    token_counts = materialize(token_counts.fillna(0))
    totals = token_counts.agg(
        count("*").alias("vocabulary"), *(F.sum(label).alias(label) for label in labels)
    ).first()

    def log_score(label: str) -> Column:
        log_likelihoods = F.log(
            (col(label) + 1) / ((totals[label] or 0) + max(totals["vocabulary"], 1))
        )
        # Decimal sums are order-independent, which keeps scores and tie-breaking deterministic.
        return coalesce(F.sum(log_likelihoods.cast("decimal(18,12)")), lit(0)) + log(
            class_counts[label]
        )

    tokens = materialize(
        request_features.select(
            "seq", declared_type, explode_outer(_tokens()).alias("token")
        )
    )
    scored = (
        salted_join(tokens, token_counts, ["token"], "left", by="seq")
        .groupBy("seq", "declared_type")
        .agg(array(*map(log_score, labels)).alias("scores"))
    )
    max_score = array_max("scores")
    softmax_denominator = aggregate(
        "scores", lit(0.0), lambda acc, score: acc + exp(score - max_score)
    )
    return scored.select(
        "seq",
        "declared_type",
        element_at(lit(labels), array_position("scores", max_score).cast("int")).alias(
            "suggested_type"
        ),
        F.round(1 / softmax_denominator, 6).alias("confidence"),
    )


def _extract_features(
    transactions: DataFrame, loans: DataFrame, id_col: str
) -> DataFrame:
    """Extract features from ledger entries or requests. Loan-dependent features are null for unknown loans."""
    has_loan = col("principal").isNotNull()
    return salted_join(
        transactions,
        loans.select(*traits.loan_feature_columns()),
        ["loan_id"],
        "left",
        by=id_col,
    ).select(
        id_col,
        "txn_type",
        lower("notes").alias("notes"),
        when(has_loan, traits.payment_route()).alias("route"),
        when(has_loan, traits.magnitude_bucket(col("principal"))).alias("share"),
        traits.magnitude_bucket(lit(10_000)).alias("size"),
        when(has_loan, traits.loan_age_bucket()).alias("stage"),
    )


def _tokens() -> Column:
    words = regexp_extract_all(coalesce("notes", lit("")), lit(r"\p{L}+"), 0)
    feature_tokens = (
        concat(lit(f"{name}="), col(name).cast("string"))
        for name in ("route", "share", "size", "stage")
    )
    return array_distinct(concat(array_compact(array(*feature_tokens)), words))
