"""Reconcile actual against expected activity. These transformations are shared by rules, views and streams.

The ledger is always aggregated to one row per loan, or per loan and day, before it is joined to another table.
Partial aggregation does most of that in the scan tasks, which limits skew: even a high-volume loan contributes at
most one row per day.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_sub,
    datediff,
    explode,
    lit,
    sequence,
    when,
)

from lendtally.functions.bands import join_within_days
from lendtally.functions.dates import month_of
from lendtally.functions.money import (
    CENT,
    amount_if_type,
    is_underpaid,
    instalment_amount,
    monthly_interest,
    amount_or_zero,
    sum_amount,
)
from lendtally.period import Period

DUPLICATE_KEY = ["loan_id", "txn_date", "amount"]


def filter_entries(
    ledger: DataFrame, *txn_types: str, period: Period | None = None
) -> DataFrame:
    """Filter the ledger to the given transaction types and, optionally, to dates in ``period``."""
    entries = ledger.filter(col("txn_type").isin(*txn_types))
    return entries if period is None else entries.filter(period.contains("txn_date"))


def cash_totals() -> list[Column]:
    """Return aggregate expressions for the signed total of each transaction type, excluding adjustments."""
    return [
        sum_amount(amount_if_type("DISBURSEMENT")).alias("total_disbursed"),
        sum_amount(amount_if_type("PASS_THROUGH")).alias("total_passed_through"),
        sum_amount(amount_if_type("REPAYMENT")).alias("total_repaid"),
        sum_amount(amount_if_type("PENALTY")).alias("total_penalties"),
    ]


def pass_through_gaps(
    ledger: DataFrame, period: Period, by_month: bool = False
) -> DataFrame:
    """Return loans that passed through less than was disbursed in the period, or per month if ``by_month`` is set."""
    disbursed_on = when(col("txn_type") == "DISBURSEMENT", col("txn_date"))
    return (
        filter_entries(ledger, "DISBURSEMENT", "PASS_THROUGH", period=period)
        .groupBy("loan_id", *([month_of("txn_date")] if by_month else []))
        .agg(
            F.sum(amount_if_type("DISBURSEMENT")).alias("disbursed"),
            sum_amount(amount_if_type("PASS_THROUGH")).alias("passed"),
            F.max(disbursed_on).alias("last_disbursed_on"),
        )
        .filter(col("passed") < col("disbursed"))
    )


def daily_repayments(ledger: DataFrame, period: Period | None = None) -> DataFrame:
    """Aggregate repayments per loan and day into the signed sum ``actual_paid`` and the count ``payments``."""
    return (
        filter_entries(ledger, "REPAYMENT", period=period)
        .groupBy("loan_id", "txn_date")
        .agg(F.sum("amount").alias("actual_paid"), count("*").alias("payments"))
    )


def instalments_with_paid(
    schedule: DataFrame, ledger: DataFrame, period: Period | None = None
) -> DataFrame:
    """Return instalments with ``expected_due`` and ``actual_paid``, counting only repayments on the due date."""
    instalments = (
        schedule if period is None else schedule.filter(period.contains("due_date"))
    )
    repayments = daily_repayments(ledger, period).select(
        "loan_id", col("txn_date").alias("due_date"), "actual_paid"
    )
    return instalments.join(repayments, ["loan_id", "due_date"], "left").withColumns(
        {
            "expected_due": instalment_amount(),
            "actual_paid": amount_or_zero("actual_paid"),
        }
    )


def is_short(tolerance: Decimal = CENT) -> Column:
    """Check whether a row of ``instalments_with_paid`` is underpaid by more than ``tolerance``."""
    return is_underpaid(col("actual_paid"), col("expected_due"), tolerance)


def is_past_grace() -> Column:
    """Check whether ``txn_date`` is past the instalment's grace period.

    ``grace_days`` may be negative, but a payment before the due date is never late.
    """
    delay = datediff("txn_date", "due_date")
    return (delay >= 0) & (delay > col("grace_days"))


def repayment_days(
    ledger: DataFrame, penalty_days: int, period: Period | None = None
) -> DataFrame:
    """Return each loan and repayment date, with ``days_to_penalty`` if a penalty follows within ``penalty_days``.

    Each penalty is exploded to every date it could apply to, which replaces a range join with a single aggregation.
    This also works on a stream, regardless of whether the repayment or the penalty arrives first.
    """
    is_penalty = col("txn_type") == "PENALTY"
    days = (
        filter_entries(
            ledger,
            "REPAYMENT",
            "PENALTY",
            period=period and period.widened(days_after=penalty_days),
        )
        .withColumn(
            "lead",
            explode(sequence(lit(0), when(is_penalty, penalty_days).otherwise(0))),
        )
        .groupBy("loan_id", date_sub("txn_date", "lead").alias("txn_date"))
        .agg(
            bool_or(~is_penalty).alias("has_repayment"),
            F.min(when(is_penalty, col("lead"))).alias("days_to_penalty"),
        )
        .filter("has_repayment")
        .drop("has_repayment")
    )
    return days if period is None else days.filter(period.contains("txn_date"))


def match_late_repayments(
    repayment_dates: DataFrame,
    schedule: DataFrame,
    lookback_days: int,
    period: Period | None = None,
) -> DataFrame:
    """Join repayment dates to each instalment due in the previous ``lookback_days`` whose grace period had expired.

    Payments are not allocated to instalments, so an on-time payment also matches the previous instalment.
    """
    if period is not None:
        schedule = schedule.filter(
            period.widened(days_before=lookback_days).contains("due_date")
        )
    instalments = schedule.select("loan_id", "due_date", "grace_days")
    return (
        join_within_days(
            repayment_dates,
            instalments,
            ["loan_id"],
            day="txn_date",
            anchor_day="due_date",
            days_after=lookback_days,
        )
        .filter(is_past_grace())
        .withColumn("days_after_due", datediff("txn_date", "due_date"))
    )


def find_duplicate_repayments(
    ledger: DataFrame, period: Period, *extra_aggs: Column
) -> DataFrame:
    """Return each loan, date and amount repaid more than once, with a ``copies`` count and any ``extra_aggs``."""
    return (
        filter_entries(ledger, "REPAYMENT", period=period)
        .groupBy(*DUPLICATE_KEY)
        .agg(count("*").alias("copies"), *extra_aggs)
        .filter(col("copies") > 1)
    )


def recompute_interest(
    accruals: DataFrame, loans: DataFrame, period: Period
) -> DataFrame:
    """Join stored accruals to their loans and add ``expected_interest`` and ``interest_error``.

    Interest is recomputed from the stored opening principal. Both period bounds are truncated to the first day of
    their month.
    """
    expected_interest = monthly_interest(
        col("opening_principal"), col("interest_rate_annual")
    )
    return (
        accruals.filter(period.at_month_starts().contains("accrual_month"))
        .join(loans, "loan_id")
        .withColumn("expected_interest", expected_interest)
        .withColumn(
            "interest_error", F.abs(col("expected_interest") - col("interest_accrued"))
        )
    )
