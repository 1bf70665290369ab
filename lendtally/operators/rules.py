"""The five audit rules.

Each rule returns ``FINDING_COLUMNS`` plus the finding's ``business_date``. Rules ignore loan status, payer and
payee, and no rule suppresses another's findings.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, dayofmonth, lit

from lendtally.book import Book
from lendtally.functions.frames import union_all
from lendtally.functions.labels import format_message
from lendtally.functions.money import as_money
from lendtally.operators import matching
from lendtally.period import Period
from lendtally.schema import FINDINGS, MONEY_TYPE

FINDING_COLUMNS = [
    name for name in FINDINGS.columns if name not in ("finding_id", "created_at")
]
FINDING_DDL = ", ".join(
    f"{name} {FINDINGS.field(name).type}" for name in FINDING_COLUMNS
)


@dataclass(frozen=True)
class Thresholds:
    """Amount tolerances and date windows for the audit rules."""

    shortfall_tolerance: Decimal = Decimal("0.01")
    lookback_days: int = 45
    penalty_days: int = 3
    accrual_tolerance: Decimal = Decimal("0.50")

    def __post_init__(self) -> None:
        if min(vars(self).values()) < 0:
            raise ValueError(f"thresholds can't be negative: {self}")

    def ledger_reach(self, period: Period) -> Period:
        """Return the ledger date range needed to audit ``period``, extended to cover penalties posted after its end."""
        return period.widened(days_after=self.penalty_days)


DEFAULT_THRESHOLDS = Thresholds()


@dataclass(frozen=True)
class Rule:
    """A rule's metadata and message template. The last three fields are column names in the rule's input."""

    code: str
    severity: str
    details: str
    business_date: str
    expected: str | None = None
    actual: str | None = None

    def columns(self) -> list[Column]:
        """Return the column expressions that turn an input row into a finding."""
        amounts = [lit(None).cast(MONEY_TYPE)] * 3
        if self.expected and self.actual:
            expected = col(self.expected)
            actual = col(self.actual)
            amounts = [
                as_money(amount) for amount in (expected, actual, expected - actual)
            ]
        columns = [
            col("loan_id"),
            lit(self.code),
            lit(self.severity),
            *amounts,
            format_message(self.details),
        ]
        aliased = [
            column.alias(name)
            for column, name in zip(columns, FINDING_COLUMNS, strict=True)
        ]
        return [*aliased, col(self.business_date).alias("business_date")]


# The code, severity and message template of each rule.
PASS_THROUGH_SHORTFALL = Rule(
    "R001",
    "HIGH",
    "Pass-through shortfall. Disbursed={disbursed}, Passed={passed}",
    business_date="last_disbursed_on",
    expected="disbursed",
    actual="passed",
)
REPAYMENT_SHORTFALL = Rule(
    "R002",
    "HIGH",
    "Repayment shortfall on {due_date}. Expected={expected_due}, Paid={actual_paid}",
    business_date="due_date",
    expected="expected_due",
    actual="actual_paid",
)
LATE_WITHOUT_PENALTY = Rule(
    "R003",
    "MEDIUM",
    "Late repayment on {txn_date} for due {due_date} (grace {grace_days}d) but no penalty posted near repayment.",
    business_date="txn_date",
)
DUPLICATE_REPAYMENT = Rule(
    "R004",
    "MEDIUM",
    "Duplicate repayment detected on {txn_date} amount={amount} count={copies}",
    business_date="txn_date",
)
ACCRUAL_MISMATCH = Rule(
    "R005",
    "LOW",
    "Interest accrual mismatch for {accrual_month}. Expected={expected_interest}, Actual={interest_accrued}",
    business_date="accrual_month",
    expected="expected_interest",
    actual="interest_accrued",
)
RULES = (
    PASS_THROUGH_SHORTFALL,
    REPAYMENT_SHORTFALL,
    LATE_WITHOUT_PENALTY,
    DUPLICATE_REPAYMENT,
    ACCRUAL_MISMATCH,
)


def find_pass_through_shortfalls(
    ledger: DataFrame, period: Period, by_month: bool = False
) -> DataFrame:
    """R001: Flag loans with less passed through than disbursed, with no tolerance. Both legs must be in the period."""
    return matching.pass_through_gaps(ledger, period, by_month).select(
        PASS_THROUGH_SHORTFALL.columns()
    )


def find_repayment_shortfalls(
    schedule: DataFrame,
    ledger: DataFrame,
    period: Period,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """R002: Flag instalments not paid in full on their due date. Early and grace-period payments don't count."""
    return (
        matching.instalments_with_paid(schedule, ledger, period)
        .filter(matching.is_short(thresholds.shortfall_tolerance))
        .select(REPAYMENT_SHORTFALL.columns())
    )


def find_late_without_penalty(
    schedule: DataFrame,
    ledger: DataFrame,
    period: Period,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """R003: Flag repayments made after a recent instalment's grace period with no subsequent penalty.

    Only the repayment must fall within the period. A penalty of any amount satisfies the rule.
    """
    repayment_days = matching.repayment_days(ledger, thresholds.penalty_days, period)
    without_penalty = repayment_days.filter(col("days_to_penalty").isNull())
    return matching.match_late_repayments(
        without_penalty, schedule, thresholds.lookback_days, period
    ).select(LATE_WITHOUT_PENALTY.columns())


def duplicate_repayments(ledger: DataFrame, period: Period) -> DataFrame:
    """R004: Flag duplicate repayments, with one finding per loan, date and amount. Bank references are ignored."""
    return matching.find_duplicate_repayments(ledger, period).select(
        DUPLICATE_REPAYMENT.columns()
    )


def find_accrual_mismatches(
    accruals: DataFrame,
    loans: DataFrame,
    period: Period,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """R005: Flag stored interest outside the tolerance of the recomputed amount. Missing rows are not detected."""
    return (
        matching.recompute_interest(accruals, loans, period)
        .filter(col("interest_error") > lit(thresholds.accrual_tolerance))
        .select(ACCRUAL_MISMATCH.columns())
    )


def audit_ledger(
    schedule: DataFrame,
    ledger: DataFrame,
    period: Period,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    by_month: bool = False,
) -> DataFrame:
    """Return the findings of the four rules that depend on the ledger."""
    return union_all(
        [
            find_pass_through_shortfalls(ledger, period, by_month),
            find_repayment_shortfalls(schedule, ledger, period, thresholds),
            find_late_without_penalty(schedule, ledger, period, thresholds),
            duplicate_repayments(ledger, period),
        ]
    )


def audit_book(
    book: Book,
    period: Period,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    by_month: bool = False,
) -> DataFrame:
    """Return the findings of all five rules.

    With ``by_month``, the result is equivalent to auditing each calendar month separately: funds must be passed
    through in the month they were disbursed, and only accruals dated on the first of a month are checked.
    """
    accruals = (
        book.accruals.filter(dayofmonth("accrual_month") == 1)
        if by_month
        else book.accruals
    )
    return audit_ledger(
        book.schedule, book.ledger, period, thresholds, by_month
    ).unionByName(find_accrual_mismatches(accruals, book.loans, period, thresholds))
