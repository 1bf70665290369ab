"""Repayment schedule generation from contract terms, so that loans delivered without a schedule can be audited."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    explode,
    expr,
    lit,
    sequence,
    when,
)

from lendtally.functions.dates import month_of
from lendtally.functions.money import CENT, as_money, monthly_interest

DUE_DAY = 5
GRACE_DAYS = 5


def generate_schedules(
    loans: DataFrame, due_day: int = DUE_DAY, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Generate monthly instalments over each loan's term, regardless of status, from the month after it starts.

    Principal is split equally and truncated to whole cents; the last instalment absorbs the remainder so the total
    is exact. Interest is one month's interest on the opening principal. Terms shorter than a month produce no rows.
    """
    if not 1 <= due_day <= 28:
        raise ValueError("due_day must be a day that every month has")
    instalment_no = col("instalment_no")
    term = col("term_months")
    opening_principal = col("opening_principal")
    monthly_principal = as_money(expr("principal_amount * 100 div term_months") * CENT)
    return (
        loans.filter(term >= 1)
        .withColumn("instalment_no", explode(sequence(lit(1), term)))
        .withColumn(
            "opening_principal",
            as_money(col("principal_amount") - monthly_principal * (instalment_no - 1)),
        )
        .select(
            "loan_id",
            "instalment_no",
            date_add(
                add_months(month_of("start_date"), instalment_no), due_day - 1
            ).alias("due_date"),
            "opening_principal",
            when(instalment_no == term, opening_principal)
            .otherwise(monthly_principal)
            .alias("expected_principal_due"),
            as_money(
                monthly_interest(opening_principal, col("interest_rate_annual"))
            ).alias("expected_interest_due"),
            lit(grace_days).alias("grace_days"),
        )
    )
