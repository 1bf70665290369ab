"""Arrears and delinquency reports based on cumulative amounts due and repaid rather than individual due dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    get,
    greatest,
    lag,
    last_day,
    lead,
    least,
    lit,
    when,
)

from lendtally.book import Book
from lendtally.functions.dates import month_sequence, month_end
from lendtally.functions.labels import first_matching_label
from lendtally.functions.money import (
    CENT,
    TOTAL_TYPE,
    ZERO,
    is_underpaid,
    instalment_amount,
    amount_or_zero,
    sum_amount,
)
from lendtally.functions.timeline import (
    build_cash_timelines,
    bisect_array,
    collect_sorted_by_date,
    total_as_of,
    running_total_window,
)
from lendtally.operators.matching import filter_entries, instalments_with_paid, is_short
from lendtally.period import Period

# Inclusive upper bound on days past due for each bucket. Anything older is OVER_90.
AGING_BUCKETS = {"CURRENT": 0, "DAYS_1_30": 30, "DAYS_31_60": 60, "DAYS_61_90": 90}


def arrears_aging(book: Book, as_of: date) -> DataFrame:
    """Return end-of-day arrears and aging as of ``as_of`` for every loan started by that date."""
    repaid_by_loan = (
        filter_entries(book.ledger, "REPAYMENT", period=Period(None, as_of))
        .groupBy("loan_id")
        .agg(F.sum("amount").alias("repaid"))
    )
    positions = (
        _loans_with_dues(book, as_of)
        .join(repaid_by_loan, "loan_id", "left")
        .withColumns({"as_of": lit(as_of), "repaid_to_date": amount_or_zero("repaid")})
    )
    return _with_arrears_aging(positions).select(
        "loan_id",
        "due_to_date",
        "repaid_to_date",
        "arrears",
        "oldest_unpaid_date",
        "days_past_due",
        "aging_bucket",
    )


def delinquency_roll_rates(book: Book, last_month: date) -> DataFrame:
    """Compute roll rates between aging buckets for consecutive month ends through ``last_month``."""
    end_date = month_end(last_month)
    repayments = filter_entries(book.ledger, "REPAYMENT", period=Period(None, end_date))
    receipts = build_cash_timelines(
        repayments.withColumn("txn_date", last_day("txn_date")), "receipts"
    )
    positions = (
        _loans_with_dues(book, end_date)
        .join(receipts, "loan_id", "left")
        .withColumn("month", explode(month_sequence(col("start_date"), lit(end_date))))
        .withColumn("as_of", last_day("month"))
        .withColumn("repaid_to_date", total_as_of(col("receipts"), col("as_of")))
    )
    from_bucket_total = F.sum("loan_count").over(
        Window.partitionBy("month_end", "from_bucket")
    )
    return (
        _with_arrears_aging(positions)
        .withColumn(
            "from_bucket",
            lag("aging_bucket").over(Window.partitionBy("loan_id").orderBy("as_of")),
        )
        .filter(col("from_bucket").isNotNull())
        .groupBy(
            col("as_of").alias("month_end"),
            "from_bucket",
            col("aging_bucket").alias("to_bucket"),
        )
        .agg(count("*").alias("loan_count"), sum_amount("arrears").alias("arrears"))
        .withColumn("roll_rate", col("loan_count") / from_bucket_total)
    )


def shortfall_triage(
    schedule: DataFrame, ledger: DataFrame, period: Period, as_of: date
) -> DataFrame:
    """Classify the period's underpaid instalments by when cumulative repayments covered the cumulative amount due.

    TIMING: by the end of the grace period. CAUGHT_UP: later, but by ``as_of``. UNPAID: still outstanding.
    """

    def paid_as_of(day: Column) -> Column:
        return total_as_of(col("receipts"), day)

    def covers_total_due(paid_col: str) -> Column:
        return ~is_underpaid(col(paid_col), col("due_to_date"))

    due_date = col("due_date")
    grace_days = least(
        greatest("grace_days", lit(0)), datediff(lit(date.max), due_date)
    )
    return (
        _with_total_due(schedule, period.end)
        .filter(period.contains("due_date"))
        .join(
            build_cash_timelines(filter_entries(ledger, "REPAYMENT"), "receipts"),
            "loan_id",
            "left",
        )
        .select(
            "loan_id",
            "due_date",
            (
                instalment_amount()
                - paid_as_of(due_date)
                + paid_as_of(date_sub(due_date, 1))
            )
            .cast(TOTAL_TYPE)
            .alias("shortfall"),
            col("total").alias("due_to_date"),
            paid_as_of(date_add(due_date, grace_days)).alias("paid_by_grace_end"),
            paid_as_of(lit(as_of)).alias("paid_to_date"),
        )
        .filter(col("shortfall") > lit(CENT))
        .withColumn(
            "verdict",
            first_matching_label(
                {
                    "TIMING": covers_total_due("paid_by_grace_end"),
                    "CAUGHT_UP": covers_total_due("paid_to_date"),
                },
                "UNPAID",
            ),
        )
    )


def missed_instalment_streaks(
    schedule: DataFrame, ledger: DataFrame, as_of: date, min_length: int = 2
) -> DataFrame:
    """Find each loan's streaks of consecutive instalments that were not paid in full on their due dates."""
    loan_window = Window.partitionBy("loan_id").orderBy("due_date", "schedule_id")
    return (
        instalments_with_paid(schedule, ledger, Period(None, as_of))
        .withColumns(
            {
                # Gaps and islands: the running count of paid instalments is constant within a streak.
                "streak": count_if(~is_short()).over(
                    running_total_window("loan_id", "due_date", "schedule_id")
                ),
                "is_latest": lead("due_date").over(loan_window).isNull(),
            }
        )
        .filter(is_short())
        .groupBy("loan_id", "streak")
        .agg(
            F.min("due_date").alias("first_due_date"),
            F.max("due_date").alias("last_due_date"),
            count("*").alias("instalments"),
            sum_amount(col("expected_due") - col("actual_paid")).alias(
                "total_shortfall"
            ),
            bool_or("is_latest").alias("ongoing"),
        )
        .filter(col("instalments") >= min_length)
        .drop("streak")
    )


def _with_total_due(schedule: DataFrame, end_date: date) -> DataFrame:
    """Return the instalments due by ``end_date``, with each loan's cumulative amount due as ``total``."""
    running_window = running_total_window("loan_id", "due_date")
    return schedule.filter(col("due_date") <= end_date).withColumn(
        "total", F.sum(instalment_amount()).over(running_window).cast(TOTAL_TYPE)
    )


def _loans_with_dues(book: Book, end_date: date) -> DataFrame:
    """Return the loans started by ``end_date``, with ``dues``, a timeline of the cumulative amount due.

    Negative instalments can lower the total. Its running maximum, ``peak``, never decreases and first exceeds
    any given amount on the same day as the total, so that day can be found by binary search.
    """
    dues = (
        _with_total_due(book.schedule, end_date)
        .withColumn(
            "peak", F.max("total").over(running_total_window("loan_id", "due_date"))
        )
        .groupBy("loan_id")
        .agg(
            collect_sorted_by_date(col("due_date").alias("day"), "total", "peak").alias(
                "dues"
            )
        )
    )
    return book.loans.filter(col("start_date") <= end_date).join(
        dues, "loan_id", "left"
    )


def _with_arrears_aging(positions: DataFrame) -> DataFrame:
    """Add arrears and aging columns. Requires ``dues``, ``as_of`` and ``repaid_to_date``."""
    dues = col("dues")
    repaid = col("repaid_to_date")
    as_of = col("as_of")
    first_unpaid_date = get(
        dues, bisect_array(dues, lambda entry: ~is_underpaid(repaid, entry["peak"]))
    )["day"]
    bucket_conditions = {
        bucket: col("days_past_due") <= max_days
        for bucket, max_days in AGING_BUCKETS.items()
    }
    return (
        positions.withColumn("due_to_date", total_as_of(dues, as_of))
        .withColumn(
            "arrears", greatest(col("due_to_date") - repaid, lit(ZERO)).cast(TOTAL_TYPE)
        )
        .withColumn(
            "first_uncovered", when(col("arrears") > lit(CENT), first_unpaid_date)
        )
        .withColumn(
            "oldest_unpaid_date",
            when(col("first_uncovered") <= as_of, col("first_uncovered")),
        )
        .withColumn(
            "days_past_due", coalesce(datediff(as_of, "oldest_unpaid_date"), lit(0))
        )
        .withColumn(
            "aging_bucket", first_matching_label(bucket_conditions, otherwise="OVER_90")
        )
    )
