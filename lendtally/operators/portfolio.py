"""Portfolio return and risk metrics: income, concentration, recovery, yield and payoff amounts."""

from __future__ import annotations

from datetime import date
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    max_by,
    min_by,
    sequence,
    struct,
    transform,
    try_divide,
    try_element_at,
    unix_date,
    when,
)

from lendtally.book import Book
from lendtally.functions.dates import (
    month_sequence,
    month_end,
    month_of,
    calendar_months_between,
)
from lendtally.functions.frames import union_all
from lendtally.functions.money import (
    TOTAL_TYPE,
    ZERO,
    amount_if_type,
    monthly_interest,
    amount_or_zero,
    sum_amount,
)
from lendtally.functions.timeline import collect_sorted_by_date, running_total_window
from lendtally.operators.matching import filter_entries
from lendtally.period import Period

# Yields are reported only within this range of annual growth factors.
MIN_GROWTH, MAX_GROWTH = 0.01, 100.0
# Enough iterations to reduce the error in log growth to about 1e-14.
BISECTION_ITERATIONS = 48


def interest_income_by_lender(book: Book, last_month: date) -> DataFrame:
    """Compare accrued with scheduled interest, and accrued with posted penalties, per lender and month."""

    def select_amounts(
        df: DataFrame, date_column: str, **amount_columns: str
    ) -> DataFrame:
        renamed = (col(column).alias(name) for name, column in amount_columns.items())
        in_scope = df.filter(col(date_column) <= month_end(last_month))
        return in_scope.select(
            "loan_id", month_of(date_column).alias("income_month"), *renamed
        )

    sources = [
        select_amounts(
            book.accruals,
            "accrual_month",
            interest_accrued="interest_accrued",
            penalty_accrued="penalty_accrued",
        ),
        select_amounts(
            book.schedule, "due_date", interest_scheduled="expected_interest_due"
        ),
        select_amounts(
            filter_entries(book.ledger, "PENALTY"), "txn_date", penalty="amount"
        )
        .groupBy("loan_id", "income_month")
        .agg(F.sum("penalty").alias("penalties_posted")),
    ]
    return (
        union_all(sources, fill_missing=True)
        .join(book.loans, "loan_id")
        .groupBy("lender_company_id", "income_month")
        .agg(
            sum_amount("interest_accrued").alias("interest_accrued"),
            sum_amount("interest_scheduled").alias("interest_scheduled"),
            (sum_amount("interest_accrued") - sum_amount("interest_scheduled"))
            .cast(TOTAL_TYPE)
            .alias("interest_gap"),
            sum_amount("penalty_accrued").alias("penalty_accrued"),
            sum_amount("penalties_posted").alias("penalties_posted"),
        )
    )


def get_outstanding_balances(
    loans: DataFrame, accruals: DataFrame, as_of: date
) -> DataFrame:
    """Return ACTIVE loans with principal outstanding on ``as_of``, taking ``balance`` from the latest accrual."""
    latest_balances = (
        accruals.filter(col("accrual_month") <= as_of)
        .groupBy("loan_id")
        .agg(max_by("closing_principal", "accrual_month").alias("balance"))
    )
    return (
        loans.filter((col("status") == "ACTIVE") & (col("start_date") <= as_of))
        .join(latest_balances, "loan_id", "left")
        .withColumn("balance", coalesce("balance", "principal_amount"))
        .filter(col("balance") > 0)
    )


def lender_concentration(
    loans: DataFrame, accruals: DataFrame, as_of: date
) -> DataFrame:
    """Compute the largest borrower's share of total exposure and the Herfindahl index for each lender."""
    exposure = col("exposure")
    total_exposure = F.sum("exposure").cast("double")
    return (
        get_outstanding_balances(loans, accruals, as_of)
        .groupBy("lender_company_id", "borrower_company_id")
        .agg(count("*").alias("loans"), F.sum("balance").alias("exposure"))
        .groupBy("lender_company_id")
        .agg(
            F.sum("loans").alias("loan_count"),
            count("*").alias("borrower_count"),
            sum_amount(exposure).alias("total_exposure"),
            min_by(
                "borrower_company_id", struct(-exposure, "borrower_company_id")
            ).alias("top_borrower_id"),
            (F.max(exposure).cast("double") / total_exposure).alias("top_share"),
            (F.sum(exposure.cast("double") ** 2) / total_exposure**2).alias(
                "concentration_index"
            ),
        )
    )


def vintage_recovery(
    loans: DataFrame, ledger: DataFrame, last_month: date
) -> DataFrame:
    """Compute cumulative repayments as a share of principal, by origination month and months on book."""
    cutoff = month_end(last_month)
    started_loans = loans.filter(col("start_date") <= cutoff).withColumn(
        "vintage_month", month_of("start_date")
    )
    repayments = (
        filter_entries(ledger, "REPAYMENT", period=Period(None, cutoff))
        .groupBy("loan_id", month_of("txn_date").alias("month"))
        .agg(F.sum("amount").alias("repaid"))
        .join(started_loans, "loan_id")
        .groupBy(
            "vintage_month",
            greatest(calendar_months_between("month", "vintage_month"), lit(0)).alias(
                "months_on_book"
            ),
        )
        .agg(sum_amount("repaid").alias("repaid"))
    )
    recovery_ratio = try_divide(
        col("repaid_to_date").cast("double"), col("total_principal").cast("double")
    )
    return (
        started_loans.groupBy("vintage_month")
        .agg(
            count("*").alias("loan_count"),
            sum_amount("principal_amount").alias("total_principal"),
        )
        .withColumn(
            "months_on_book",
            explode(
                sequence(lit(0), calendar_months_between(lit(cutoff), "vintage_month"))
            ),
        )
        .join(repayments, ["vintage_month", "months_on_book"], "left")
        .withColumn(
            "repaid_to_date",
            amount_or_zero(
                F.sum("repaid").over(
                    running_total_window("vintage_month", "months_on_book")
                )
            ),
        )
        .withColumn("recovery_ratio", recovery_ratio)
        .drop("repaid")
    )


def loan_realised_yield(loans: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute the annual growth factor (1 + internal rate of return) of each closed or defaulted loan.

    The factor is null unless all outflows precede all inflows, which guarantees a unique solution.
    """
    finished_loans = loans.filter(col("status").isin("CLOSED", "DEFAULT")).select(
        "loan_id"
    )
    flow, day = col("flow"), col("day")
    cash_flows = (
        filter_entries(ledger, "DISBURSEMENT", "REPAYMENT", "PENALTY")
        .groupBy("loan_id", unix_date("txn_date").alias("day"))
        .agg(F.sum(coalesce(-amount_if_type("DISBURSEMENT"), "amount")).alias("flow"))
        .filter(flow != 0)
        .groupBy("loan_id")
        .agg(
            count("*").alias("flow_days"),
            F.sum(flow).alias("net_cash"),
            F.max(when(flow < 0, day)).alias("last_out"),
            F.min(when(flow > 0, day)).alias("first_in"),
            collect_sorted_by_date(day, flow.cast("double").alias("flow")).alias(
                "flows"
            ),
        )
    )
    growth = when(
        col("last_out") < col("first_in"),
        _solve_growth_factor(col("flows"), col("last_out")),
    )
    return finished_loans.join(cash_flows, "loan_id", "left").select(
        "loan_id",
        coalesce("flow_days", lit(0)).alias("flow_days"),
        amount_or_zero("net_cash").alias("net_cash"),
        growth.alias("annual_growth"),
    )


def payoff_balances(loans: DataFrame, ledger: DataFrame, last_month: date) -> DataFrame:
    """Compute each loan's payoff amount at the end of ``last_month`` from its actual cash flows.

    Monthly interest is rounded and depends on the previous balance, so the months are folded in order with an
    array aggregate per loan. Entries dated before a loan's first month are assigned to that month.
    """
    cutoff = month_end(last_month)
    started_loans = loans.filter(col("start_date") <= cutoff).select(
        "loan_id", "start_date", "interest_rate_annual"
    )
    cash_by_month = (
        filter_entries(ledger, "DISBURSEMENT", "REPAYMENT", period=Period(None, cutoff))
        .groupBy("loan_id", month_of("txn_date").alias("month"))
        .agg(
            F.sum(amount_if_type("DISBURSEMENT")).alias("disbursed"),
            F.sum(amount_if_type("REPAYMENT")).alias("repaid"),
        )
    )
    cash_histories = (
        started_loans.join(cash_by_month, "loan_id", "left")
        .groupBy(
            *started_loans.columns,
            greatest("month", month_of("start_date")).alias("month"),
        )
        .agg(
            struct(
                sum_amount("disbursed").alias("disbursed"),
                sum_amount("repaid").alias("repaid"),
            ).alias("cash")
        )
        .groupBy(*started_loans.columns)
        .agg(
            map_from_entries(collect_list(struct("month", "cash"))).alias(
                "cash_by_month"
            )
        )
    )
    monthly_flows = transform(
        month_sequence(col("start_date"), lit(cutoff)),
        lambda month: try_element_at("cash_by_month", month),
    )
    opening_balances = _balance_struct(lit(ZERO), lit(ZERO), lit(ZERO))
    return (
        cash_histories.select(
            "loan_id",
            aggregate(monthly_flows, opening_balances, _settle_month).alias("balances"),
        )
        .select("loan_id", "balances.*")
        .withColumn(
            "payoff_amount",
            (col("principal_balance") + col("unpaid_interest")).cast(TOTAL_TYPE),
        )
    )


def _balance_struct(
    principal: Column, unpaid_interest: Column, interest_charged: Column
) -> Column:
    return struct(
        principal.cast(TOTAL_TYPE).alias("principal_balance"),
        unpaid_interest.cast(TOTAL_TYPE).alias("unpaid_interest"),
        interest_charged.cast(TOTAL_TYPE).alias("interest_charged"),
    )


def _settle_month(before: Column, cash: Column) -> Column:
    """Charge a month's interest, apply repayments to interest before principal, then add disbursements."""
    principal = before["principal_balance"]
    repaid = amount_or_zero(cash["repaid"])
    interest_charge = monthly_interest(
        greatest(principal, lit(ZERO)), col("interest_rate_annual")
    )
    interest_due = before["unpaid_interest"] + interest_charge
    interest_paid = greatest(least(repaid, interest_due), lit(ZERO))
    return _balance_struct(
        principal - (repaid - interest_paid) + amount_or_zero(cash["disbursed"]),
        interest_due - interest_paid,
        before["interest_charged"] + interest_charge,
    )


def _solve_growth_factor(flows: Column, last_outflow_day: Column) -> Column:
    """Solve for the growth factor by bisection on its logarithm; return null if it is out of range.

    With flows valued as of the last outflow, the net present value (NPV) decreases monotonically as growth rises,
    so it has a single root, and an overflow on one side still gives the correct sign.
    """

    def npv(log_growth: Column) -> Column:
        def add_discounted_flow(acc: Column, cash_flow: Column) -> Column:
            return acc + cash_flow["flow"] * exp(
                log_growth * (last_outflow_day - cash_flow["day"]) / 365.0
            )

        return aggregate(flows, lit(0.0), add_discounted_flow)

    # Widen the bounds slightly so that floating-point error doesn't exclude a root that lies exactly on one.
    low = log(MIN_GROWTH) - 1e-12
    high = log(MAX_GROWTH) + 1e-12
    steps = lit(
        [
            (high - low) / 2**iteration
            for iteration in range(1, BISECTION_ITERATIONS + 1)
        ]
    )
    root = aggregate(
        steps,
        lit(low),
        lambda acc, step: when(npv(acc + step) >= 0, acc + step).otherwise(acc),
    )
    in_range = (npv(lit(low)) >= 0) & (npv(lit(high)) <= 0)
    return when(in_range, least(greatest(exp(root), lit(MIN_GROWTH)), lit(MAX_GROWTH)))
