"""Predict the default probability of recent loans from their terms and their first 90 days of activity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, datediff, lit, when

from lendtally.book import Book
from lendtally.functions.money import is_underpaid, instalment_amount
from lendtally.models.linear import (
    Features,
    fit_logistic_regression,
    log1p_amount,
    clipped_ratio,
)
from lendtally.operators.matching import cash_totals
from lendtally.sources.scratch import materialize

OBSERVATION_DAYS = 90


def default_risk_scores(book: Book, scored_from: date) -> DataFrame:
    """Train on closed or defaulted loans started before ``scored_from``, and score every loan started since.

    To avoid leakage, scores use neither activity after a loan's first 90 days nor the status of any scored loan.
    """
    profiles = materialize(
        book.loans.join(_early_repayment_history(book), "loan_id", "left")
    )
    is_scored = col("start_date") >= scored_from
    training_df = profiles.filter(~is_scored & col("status").isin("CLOSED", "DEFAULT"))
    probability = fit_logistic_regression(
        training_df, _default_risk_features(), col("status") == "DEFAULT"
    )
    return profiles.filter(is_scored).select(
        "loan_id", probability.alias("default_probability")
    )


def _default_risk_features() -> Features:
    return {
        "rate": col("interest_rate_annual") * 10,
        "size": log1p_amount("principal_amount") / 10,
        "term": log1p_amount("term_months"),
        "repaid_share": clipped_ratio("repaid", "due", otherwise=1.0),
        "short_share": clipped_ratio("short_instalments", "instalments", otherwise=0.0),
        "unpaid_share": clipped_ratio(
            "unpaid_instalments", "instalments", otherwise=0.0
        ),
        "passed_share": clipped_ratio("passed", "disbursed", otherwise=1.0),
        "penalty_days": log1p_amount("penalty_days"),
        "silence": 1
        - clipped_ratio("last_repaid_at_age", lit(OBSERVATION_DAYS), otherwise=0.0),
        "never_disbursed": coalesce(col("disbursed") <= 0, lit(True)),
    }


def _early_repayment_history(book: Book) -> DataFrame:
    """Aggregate each loan's amounts due and cash flows up to 90 days after its start date."""
    amounts_due = book.schedule.select(
        "loan_id", col("due_date").alias("txn_date"), instalment_amount().alias("due")
    )
    repaid, due = col("total_repaid"), col("due")
    return (
        book.ledger.unionByName(amounts_due, allowMissingColumns=True)
        .groupBy("loan_id", "txn_date")
        .agg(*cash_totals(), F.sum("due").alias("due"))
        .join(book.loans.select("loan_id", "start_date"), "loan_id")
        .withColumn("age", datediff("txn_date", "start_date"))
        .filter(col("age") <= OBSERVATION_DAYS)
        .groupBy("loan_id")
        .agg(
            F.sum(due).alias("due"),
            F.sum(repaid).alias("repaid"),
            F.sum("total_disbursed").alias("disbursed"),
            F.sum("total_passed_through").alias("passed"),
            count(due).alias("instalments"),
            count_if(is_underpaid(repaid, due)).alias("short_instalments"),
            count_if((due > 0) & (repaid <= 0)).alias("unpaid_instalments"),
            count_if(col("total_penalties") > 0).alias("penalty_days"),
            F.max(when(repaid > 0, col("age"))).alias("last_repaid_at_age"),
        )
    )
