"""Compute, upsert and validate monthly simple-interest accruals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_list,
    dayofmonth,
    explode,
    greatest,
    lag,
    lit,
    map_from_entries,
    max_by,
    struct,
    try_element_at,
)

from lendtally.functions.dates import (
    month_sequence,
    month_end,
    month_of,
    month_start,
    calendar_months_between,
)
from lendtally.functions.labels import all_matching_labels, first_matching_label
from lendtally.functions.money import ZERO, as_money, monthly_interest, amount_or_zero
from lendtally.functions.timeline import running_total_window
from lendtally.operators.ids import fill_missing_ids, highest_id
from lendtally.period import Period
from lendtally.schema import ACCRUALS, MONEY_TYPE
from lendtally.sources.scratch import materialize

ACCRUAL_KEY = list(ACCRUALS.unique_key)


def filter_active_loans(loans: DataFrame) -> DataFrame:
    """Return the ACTIVE loans, which are the only ones that accrue interest."""
    return loans.filter(col("status") == "ACTIVE")


def accrue_month(
    loans: DataFrame, schedule: DataFrame, accruals: DataFrame, month: date
) -> DataFrame:
    """Compute accruals for all ACTIVE loans for the calendar month containing the date ``month``."""
    return accrue_range(loans, schedule, accruals, month, month)


def accrue_range(
    loans: DataFrame,
    schedule: DataFrame,
    accruals: DataFrame,
    first_month: date,
    last_month: date,
) -> DataFrame:
    """Compute accruals for all ACTIVE loans from ``first_month`` through ``last_month``.

    Loan start dates and terms are ignored. The first opening balance is the stored closing balance of the
    immediately preceding month. If there is none, even because that month was skipped, it falls back to the
    full principal. The result is equivalent to accruing each month sequentially.
    """
    period = Period(month_start(first_month), month_end(last_month))
    prior_month_accruals = accruals.filter(
        col("accrual_month") == month_start(first_month, -1)
    )
    opening_balances = (
        filter_active_loans(loans)
        .join(prior_month_accruals, "loan_id", "left")
        .select(
            "loan_id",
            "interest_rate_annual",
            lit(period.start).alias("first_month"),
            coalesce("closing_principal", "principal_amount").alias("first_opening"),
        )
    )
    return _roll_forward(opening_balances, schedule, period)


def upsert_accruals(accruals: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the accrual table with ``updates`` upserted by loan and month.

    Matched rows keep their ID and have all four amounts overwritten; new rows get IDs above the current maximum.
    Only existing rows within the month range of ``updates`` are joined.
    """
    updates = materialize(updates)
    first_month, last_month = updates.agg(
        F.min("accrual_month"), F.max("accrual_month")
    ).first()
    if first_month is None:
        return accruals
    in_update_range = Period(first_month, last_month).contains("accrual_month")
    existing = accruals.filter(in_update_range)
    with_existing_ids = updates.join(
        existing.select(*ACCRUAL_KEY, "accrual_id"), ACCRUAL_KEY, "left"
    )
    upserted = fill_missing_ids(
        materialize(with_existing_ids),
        "accrual_id",
        after=highest_id(accruals, "accrual_id"),
    )
    return (
        accruals.filter(~in_update_range)
        .unionByName(existing.join(updates, ACCRUAL_KEY, "left_anti"))
        .unionByName(upserted)
    )


def accrual_restatement(
    loans: DataFrame, schedule: DataFrame, accruals: DataFrame, last_month: date
) -> DataFrame:
    """Recompute each ACTIVE loan's accruals from the month after its start and return MISSING or DIFFERENT rows."""
    opening_balances = filter_active_loans(loans).select(
        "loan_id",
        "interest_rate_annual",
        add_months(month_of("start_date"), 1).alias("first_month"),
        col("principal_amount").alias("first_opening"),
    )
    amount_cols = ["opening_principal", "interest_accrued", "closing_principal"]
    stored = accruals.select(*ACCRUAL_KEY, struct(*amount_cols).alias("stored"))
    issue = first_matching_label(
        {
            "MISSING": col("stored").isNull(),
            "DIFFERENT": struct(*amount_cols) != col("stored"),
        }
    )
    interest_change = col("interest_accrued") - amount_or_zero(
        "stored.interest_accrued"
    )
    return (
        _roll_forward(opening_balances, schedule, Period(None, month_end(last_month)))
        .join(stored, ACCRUAL_KEY, "left")
        .select(
            *ACCRUAL_KEY,
            issue.alias("issue"),
            *amount_cols,
            col("stored.interest_accrued").alias("stored_interest"),
            interest_change.cast("decimal(15,2)").alias("interest_change"),
        )
        .filter(col("issue").isNotNull())
    )


def accrual_continuity(accruals: DataFrame) -> DataFrame:
    """Return continuity issues in the stored accruals, one row per accrual and issue.

    OFF_MONTH: not dated on the first of a month, and excluded from the other checks. GAP: follows one or
    more skipped months. BALANCE_BREAK: the opening balance differs from the previous row's closing balance.
    """
    is_month_start = dayofmonth("accrual_month") == 1
    loan_window = Window.partitionBy("loan_id").orderBy("accrual_month")
    previous_month = lag("accrual_month").over(loan_window)
    issues = all_matching_labels(
        {"GAP": col("missing_months") > 0, "BALANCE_BREAK": col("balance_jump") != 0}
    )
    continuity_issues = (
        accruals.filter(is_month_start)
        .withColumns(
            {
                "previous_month": previous_month,
                "missing_months": calendar_months_between(
                    "accrual_month", previous_month
                )
                - 1,
                "balance_jump": col("opening_principal")
                - lag("closing_principal").over(loan_window),
            }
        )
        .select(
            "accrual_id",
            explode(issues).alias("issue"),
            *ACCRUAL_KEY,
            "previous_month",
            "missing_months",
            "balance_jump",
        )
    )
    off_month_issues = accruals.filter(~is_month_start).select(
        "accrual_id", lit("OFF_MONTH").alias("issue"), *ACCRUAL_KEY
    )
    return continuity_issues.unionByName(off_month_issues, allowMissingColumns=True)


def _roll_forward(
    opening_balances: DataFrame, schedule: DataFrame, period: Period
) -> DataFrame:
    """Roll each loan's ``first_opening`` balance forward from its ``first_month`` to the end of ``period``.

    The closing balance is the opening balance minus the principal of the month's latest instalment only,
    floored at zero. With S as the running sum of that principal, the recurrence has the closed form
    ``max(first_opening, running max of S) - S``, which avoids iterating over months.
    """
    principal_by_month = (
        schedule.filter(period.contains("due_date"))
        .groupBy("loan_id", month_of("due_date").alias("month"))
        .agg(max_by("expected_principal_due", "due_date").alias("principal"))
        .groupBy("loan_id")
        .agg(
            map_from_entries(collect_list(struct("month", "principal"))).alias(
                "principal_by_month"
            )
        )
    )
    running_window = running_total_window("loan_id", "accrual_month")
    loan_window = Window.partitionBy("loan_id").orderBy("accrual_month")
    return (
        opening_balances.join(principal_by_month, "loan_id", "left")
        .withColumn(
            "accrual_month",
            explode(month_sequence(col("first_month"), lit(period.end))),
        )
        .withColumn(
            "repaid",
            F.sum(
                amount_or_zero(try_element_at("principal_by_month", "accrual_month"))
            ).over(running_window),
        )
        .withColumn(
            "closing",
            greatest("first_opening", F.max("repaid").over(running_window))
            - col("repaid"),
        )
        .withColumn(
            "opening",
            as_money(coalesce(lag("closing").over(loan_window), "first_opening")),
        )
        .select(
            *ACCRUAL_KEY,
            col("opening").alias("opening_principal"),
            as_money(
                monthly_interest(col("opening"), col("interest_rate_annual"))
            ).alias("interest_accrued"),
            lit(ZERO).cast(MONEY_TYPE).alias("penalty_accrued"),
            as_money(col("closing")).alias("closing_principal"),
        )
    )
