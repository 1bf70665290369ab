"""Test the boundary conditions of the five audit rules. Each case uses a separate loan."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from lendtally import Period
from lendtally.defaults import AUDIT_PERIOD
from lendtally.operators import rules
from lendtally.queries.audit_summaries import top_shortfalls_per_lender
from tests.builders import make_accrual, add_days, entry, make_instalment, loan
from tests.compare import get_physical_plan, collect_rows

DUE_DATE = "2025-11-05"


def test_pass_through_must_cover_disbursement_within_period(book_of):
    pass_throughs = {
        1: (DUE_DATE, "99.99"),
        2: ("2026-02-01", "100.00"),
        3: (DUE_DATE, "100.01"),
        4: (DUE_DATE, "-5.00"),
    }
    book = book_of(
        loan_transactions=[
            entry(loan_id, DUE_DATE, "DISBURSEMENT") for loan_id in (1, 2, 3)
        ]
        + [
            entry(loan_id, txn_date, "PASS_THROUGH", amount)
            for loan_id, (txn_date, amount) in pass_throughs.items()
        ]
    )
    assert collect_rows(
        rules.find_pass_through_shortfalls(book.ledger, AUDIT_PERIOD),
        "loan_id",
        "details",
    ) == [
        (1, "Pass-through shortfall. Disbursed=100.00, Passed=99.99"),
        (2, "Pass-through shortfall. Disbursed=100.00, Passed=0.00"),
    ]


def test_repayment_shortfall_counts_only_due_date_payments_with_one_cent_tolerance(
    book_of,
):
    book = book_of(
        loan_schedule=[make_instalment(loan_id, DUE_DATE) for loan_id in range(1, 6)],
        loan_transactions=[
            entry(1, DUE_DATE, amount="99.99"),
            entry(2, DUE_DATE, amount="99.98"),
            entry(3, DUE_DATE, amount="60.00"),
            entry(3, DUE_DATE, amount="40.00"),
            entry(4, add_days(DUE_DATE, -1)),
            entry(5, DUE_DATE, from_company_id=1, to_company_id=3),
        ],
    )
    assert collect_rows(
        rules.find_repayment_shortfalls(book.schedule, book.ledger, AUDIT_PERIOD),
        "loan_id",
        "details",
    ) == [
        (2, "Repayment shortfall on 2025-11-05. Expected=100.00, Paid=99.98"),
        (4, "Repayment shortfall on 2025-11-05. Expected=100.00, Paid=0.00"),
    ]


def test_penalty_matches_within_three_days_even_after_period_end(book_of):
    payment_date = "2026-01-30"
    day_offsets = (-1, 0, 3, 4)
    book = book_of(
        loan_schedule=[make_instalment(offset, "2026-01-05") for offset in day_offsets],
        loan_transactions=[entry(offset, payment_date) for offset in day_offsets]
        + [
            entry(offset, add_days(payment_date, offset), "PENALTY", "0.00")
            for offset in day_offsets
        ],
    )
    assert collect_rows(
        rules.find_late_without_penalty(book.schedule, book.ledger, AUDIT_PERIOD),
        "loan_id",
    ) == [(-1,), (4,)]
    relaxed_thresholds = rules.Thresholds(penalty_days=4)
    assert collect_rows(
        rules.find_late_without_penalty(
            book.schedule, book.ledger, AUDIT_PERIOD, relaxed_thresholds
        ),
        "loan_id",
    ) == [(-1,)]


def test_on_time_payment_is_flagged_late_for_previous_instalment(book_of):
    due_dates = ("2025-11-01", "2025-12-01")
    book = book_of(
        loan_schedule=[make_instalment(1, day) for day in due_dates],
        loan_transactions=[entry(1, day) for day in due_dates],
    )
    assert collect_rows(
        rules.find_late_without_penalty(book.schedule, book.ledger, AUDIT_PERIOD),
        "details",
    ) == [
        (
            "Late repayment on 2025-12-01 for due 2025-11-01 (grace 5d) but no penalty posted near repayment.",
        )
    ]


def test_duplicate_repayments_produce_one_finding(book_of):
    book = book_of(
        loan_transactions=[
            entry(1, DUE_DATE, amount=amount)
            for amount in ("-0.05", "-0.05", "-0.05", "0.05")
        ]
    )
    assert collect_rows(
        rules.duplicate_repayments(book.ledger, AUDIT_PERIOD), "details", "delta_value"
    ) == [("Duplicate repayment detected on 2025-11-05 amount=-0.05 count=3", None)]


def test_accrual_check_has_fifty_cent_tolerance_and_truncates_period_to_months(book_of):
    stored_interest = {1: "10.50", 2: "10.51", 3: "9.49"}
    book = book_of(
        loans=[loan(loan_id, status="CLOSED") for loan_id in stored_interest],
        accruals_monthly=[
            make_accrual(loan_id, "2025-11-01", interest=interest)
            for loan_id, interest in stored_interest.items()
        ]
        + [make_accrual(1, "2025-12-10", interest="99.00")],
    )
    findings_df = rules.find_accrual_mismatches(
        book.accruals, book.loans, Period(date(2025, 11, 15), date(2025, 12, 20))
    )
    assert collect_rows(findings_df, "loan_id", "delta_value") == [
        (2, Decimal("-0.51")),
        (3, Decimal("0.51")),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decimal_overflow_in_finding_fails_job(spark, book_of, ansi):
    book = book_of(
        loan_transactions=[
            entry(1, DUE_DATE, "DISBURSEMENT", "999999999999.99") for _ in range(2)
        ]
    )
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(PySparkException, match="does not fit"):
            rules.find_pass_through_shortfalls(book.ledger, AUDIT_PERIOD).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_period_and_type_filters_are_pushed_down_to_scan(book_of):
    plan = get_physical_plan(rules.duplicate_repayments(book_of().ledger, AUDIT_PERIOD))
    assert "EqualTo(txn_type,REPAYMENT)" in plan and "IsNotNull(txn_date)" in plan
    assert (
        "struct<loan_id:bigint,txn_date:date,txn_type:string,amount:decimal(14,2)>"
        in plan
    )
    assert plan.count("Exchange") == 1


def test_top_shortfalls_applies_window_group_limit_before_shuffle(spark, small_dir):
    assert "row_number(), 10, Partial" in get_physical_plan(
        top_shortfalls_per_lender(spark, small_dir)
    )


def test_invalid_period_and_thresholds_raise_value_error():
    with pytest.raises(ValueError):
        Period(date(2026, 1, 2), date(2026, 1, 1))
    with pytest.raises(ValueError):
        rules.Thresholds(penalty_days=-1)
