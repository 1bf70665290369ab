"""Forecast next month's missed instalments and each lender's collections.

Both models train on earlier months, using point-in-time features as of the first day of each month. To avoid
leakage, they never use loan status, which is set retrospectively, or any entry dated in or after the forecast month.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from lendtally.book import Book
from lendtally.functions.dates import (
    month_end,
    month_of,
    month_start,
    calendar_months_between,
)
from lendtally.functions.money import is_underpaid, instalment_amount, sum_amount
from lendtally.models.linear import (
    Features,
    fit_linear_regression,
    fit_logistic_regression,
    log1p_amount,
    clipped_ratio,
)
from lendtally.operators.matching import filter_entries, instalments_with_paid, is_short
from lendtally.period import Period
from lendtally.sources.scratch import materialize

# A loan with nothing due or paid for longer than this is considered dormant.
RECENT_MONTHS = 2


def instalment_miss_forecast(book: Book, month: date) -> DataFrame:
    """Return each instalment due in ``month`` with its probability of being underpaid when due, and the outcome."""
    panel = _loan_months(book, month).filter(col("instalments") > 0)
    past_instalments = panel.filter(col("offset") < 0).withColumn(
        "nth", explode(sequence(lit(1), col("instalments")))
    )
    probability = fit_logistic_regression(
        past_instalments, _miss_features(), col("nth") <= col("short")
    )
    predictions = panel.filter(col("offset") == 0).select(
        "loan_id", probability.alias("short_probability")
    )
    return (
        instalments_with_paid(book.schedule, book.ledger, Period.month_of(month))
        .join(predictions, "loan_id")
        .select(
            "loan_id",
            "due_date",
            "expected_due",
            "short_probability",
            is_short().alias("was_short"),
        )
    )


def collections_forecast(book: Book, month: date) -> DataFrame:
    """Return forecast and actual repayments per lender in ``month``, for loans started before that month."""
    first_day = month_start(month)
    panel = _loan_months(book, month).filter(col("start_date") < first_day)
    # Normalise amounts by each loan's own scale so that the largest loans do not dominate the fit.
    scale = greatest(
        F.abs("due"), F.abs("recent_due"), F.abs("recent_paid"), lit(1)
    ).cast("double")
    features = {name: amount / scale for name, amount in _collection_features().items()}
    scaled_forecast = fit_linear_regression(
        panel.filter(col("offset") < 0), features, col("paid") / scale
    )
    forecast = (
        col("due").cast("double")
        if scaled_forecast is None
        else scaled_forecast * scale
    )
    predictions = panel.filter(col("offset") == 0).select(
        "loan_id", "due", "last_paid", forecast.alias("forecast")
    )
    actuals = (
        filter_entries(book.ledger, "REPAYMENT", period=Period.month_of(month))
        .groupBy("loan_id")
        .agg(F.sum("amount").alias("collected"))
    )
    return (
        book.loans.filter(col("start_date") < first_day)
        .join(predictions, "loan_id", "left")
        .join(actuals, "loan_id", "left")
        .groupBy("lender_company_id")
        .agg(
            sum_amount("due").alias("scheduled_amount"),
            sum_amount("last_paid").alias("previous_amount"),
            F.round(greatest(F.sum("forecast"), lit(0.0)), 2).alias("forecast_amount"),
            sum_amount("collected").alias("actual_amount"),
        )
    )


def _miss_features() -> Features:
    return {
        "short_rate": (col("ever_short") + 1) / (col("ever_instalments") + 3),
        "recent_short_rate": clipped_ratio(
            "recent_short", "recent_instalments", otherwise=1 / 3
        ),
        "repaid_share": clipped_ratio("ever_paid", "ever_due", otherwise=1.0),
        "recent_repaid_share": clipped_ratio(
            "recent_paid", "recent_due", otherwise=1.0
        ),
        "has_stopped": (col("recent_due") > 0) & (col("recent_paid") <= 0),
        "paid_ahead": clipped_ratio(
            col("ever_paid") - col("ever_due"), col("due") * 3, otherwise=0.0
        ),
        "experience": log1p_amount("ever_instalments"),
        "rate": _coalesce_zero(col("interest_rate_annual")) * 10,
        "asks_nothing": col("due") <= 0,
    }


def _collection_features() -> Features:
    """Build features for the sources of a month's repayments, weighted by the loan's repayment rates."""
    due = col("due").cast("double")
    recent_repayment_rate = clipped_ratio("recent_paid", "recent_due", otherwise=1.0)
    last_month_repayment_rate = clipped_ratio("last_paid", "last_due", otherwise=1.0)
    arrears = (col("ever_due") - col("ever_paid")).cast("double")
    new_arrears = greatest(least(arrears, col("last_due").cast("double")), lit(0.0))
    return {
        "due": due,
        "due_if_paying": due * recent_repayment_rate,
        "due_if_paid_last_month": due * last_month_repayment_rate,
        "due_if_reliable": due * clipped_ratio("ever_paid", "ever_due", otherwise=1.0),
        "due_but_paid_ahead": due * clipped_ratio(-arrears, due * 3, otherwise=0.0),
        "fresh_arrears": new_arrears,
        "fresh_arrears_if_paying": new_arrears * recent_repayment_rate,
        "unscheduled_habit": when(
            col("recent_due") == 0, col("last_paid").cast("double")
        ).otherwise(0.0),
    }


def _loan_months(book: Book, month: date) -> DataFrame:
    """Build a panel with one row per loan and non-dormant month; ``offset`` counts months from ``month``.

    Each row has the month's ``due``, ``paid``, ``instalments`` and ``short`` (underpaid instalments), their sums over
    the recent prior months (``recent_``) and all prior months (``ever_``), and the previous month's amounts (``last_``).
    """
    first_day = month_start(month)
    payments = filter_entries(book.ledger, "REPAYMENT").filter(
        col("txn_date") < first_day
    )
    instalments = book.schedule.filter(col("due_date") <= month_end(month))
    daily = (
        payments.select(
            "loan_id", col("txn_date").alias("day"), col("amount").alias("paid")
        )
        .unionByName(
            instalments.select(
                "loan_id",
                col("due_date").alias("day"),
                instalment_amount().alias("due"),
            ),
            allowMissingColumns=True,
        )
        .groupBy("loan_id", "day")
        .agg(F.sum("due").alias("due"), sum_amount("paid").alias("paid"))
    )
    measures = {
        "due": sum_amount("due"),
        "paid": sum_amount("paid"),
        "instalments": count("due"),
        "short": count_if(is_underpaid(col("paid"), col("due"))),
    }
    is_active = col("offset") == col("active")
    # All remaining steps are per loan, so repartitioning by loan_id once avoids further shuffles.
    monthly = (
        daily.repartition("loan_id")
        .groupBy(
            "loan_id",
            calendar_months_between(month_of("day"), lit(first_day)).alias("active"),
        )
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .withColumn(
            "offset",
            explode(sequence("active", least(col("active") + RECENT_MONTHS, lit(0)))),
        )
        .groupBy("loan_id", "offset")
        .agg(
            *(
                _coalesce_zero(F.max(when(is_active, col(name)))).alias(name)
                for name in measures
            )
        )
    )
    loan_window = Window.partitionBy("loan_id").orderBy("offset")
    last_month_window = loan_window.rangeBetween(-1, -1)
    frame_starts = {"recent": -RECENT_MONTHS, "ever": Window.unboundedPreceding}
    history_columns = {
        f"last_{name}": _coalesce_zero(F.max(name).over(last_month_window))
        for name in ("due", "paid")
    } | {
        f"{prefix}_{name}": _coalesce_zero(
            F.sum(col(name).cast("double")).over(loan_window.rangeBetween(start, -1))
        )
        for prefix, start in frame_starts.items()
        for name in measures
    }
    loan_terms = book.loans.select("loan_id", "start_date", "interest_rate_annual")
    return materialize(
        monthly.withColumns(history_columns).join(loan_terms, "loan_id", "left")
    )


def _coalesce_zero(value: Column) -> Column:
    return coalesce(value, lit(0))
