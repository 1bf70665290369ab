from __future__ import annotations

from datetime import date

import pytest

from lendtally.operators.accrual import accrue_month
from lendtally.plans.accrual import accrue
from tests.builders import make_accrual, make_instalment, loan
from tests.compare import collect_rows

JANUARY = date(2026, 1, 20)


def test_accrue_month_computes_interest_and_balances(book_of):
    book = book_of(
        loans=[
            loan(1, "150.00", "0.0100", start_date="2030-01-01"),
            loan(2, "9876543.21", "0.0700"),
            loan(3, "50.00"),
            *(loan(loan_id) for loan_id in (4, 5, 6)),
            loan(7, status="CLOSED"),
        ],
        loan_schedule=[
            make_instalment(3, "2026-01-31", "80.00"),
            make_instalment(4, "2026-01-20", "300.00"),
            make_instalment(4, "2026-01-05", "100.00"),
        ],
        accruals_monthly=[
            make_accrual(5, "2025-12-01"),
            make_accrual(6, "2025-11-01"),
            make_accrual(6, "2025-12-02"),
        ],
    )
    accruals_df = accrue_month(book.loans, book.schedule, book.accruals, JANUARY)
    rows = collect_rows(
        accruals_df,
        "loan_id",
        "opening_principal",
        "interest_accrued",
        "closing_principal",
    )
    expected_by_case = {
        "half a cent is rounded up, and the start date is ignored": "1 150.00 0.13 150.00",
        "the rate is not rounded before multiplying": "2 9876543.21 57613.17 9876543.21",
        "the balance stops at zero": "3 50.00 0.50 0.00",
        "the month's latest instalment counts alone": "4 1000.00 10.00 700.00",
        "last month's closing is carried forward": "5 900.00 9.00 900.00",
        "a skipped month resets the balance": "6 1000.00 10.00 1000.00",
    }
    assert (
        dict(
            zip(
                expected_by_case, (" ".join(map(str, row)) for row in rows), strict=True
            )
        )
        == expected_by_case
    )
