"""Root cause tests that inject one fault per loan. The expected evidence transaction has txn_id = -loan_id."""

from __future__ import annotations

from collections import defaultdict

import pytest

from lendtally import read_book
from lendtally.defaults import AUDIT_PERIOD, DEFAULT_NOW
from lendtally.operators.arrears import shortfall_triage
from lendtally.operators.causes import _movements, explain_findings
from lendtally.operators.rules import FINDING_COLUMNS, audit_book
from tests.builders import (
    BORROWER,
    make_accrual,
    add_days,
    entry,
    make_instalment,
    loan,
)
from tests.compare import collect_rows

DUE_DATE = "2025-11-05"


def evidence(loan_id: int, *args, booked_on: int | None = None, **changes) -> dict:
    return entry(booked_on or loan_id, *args, txn_id=-loan_id, **changes)


def collect_causes(book) -> dict[str, dict[int, tuple[str, bool]]]:
    """Return the cause for each rule and loan, and whether the injected transaction is cited as evidence."""
    causes_df = (
        explain_findings(book, AUDIT_PERIOD)
        .groupBy("rule_code", "loan_id", "cause")
        .min("evidence_txn_id")
    )
    causes_by_rule = defaultdict(dict)
    for rule_code, loan_id, cause, txn_id in collect_rows(causes_df):
        causes_by_rule[rule_code][loan_id] = (cause, txn_id == -loan_id)
    return causes_by_rule


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_every_finding_has_one_cause_and_evidence_exists_in_ledger(
    request, spark, folder
):
    book = read_book(spark, request.getfixturevalue(folder))
    explained_df = explain_findings(book, AUDIT_PERIOD)
    causes_df = (
        explained_df.select(*FINDING_COLUMNS, "cause")
        .distinct()
        .filter("cause IS NOT NULL")
    )
    assert collect_rows(causes_df, *FINDING_COLUMNS) == collect_rows(
        audit_book(book, AUDIT_PERIOD), *FINDING_COLUMNS
    )
    evidence_rows = {
        row[-5:] for row in collect_rows(explained_df) if row[-5] is not None
    }
    assert evidence_rows and evidence_rows <= set(
        collect_rows(book.ledger, "txn_id", "loan_id", "txn_type", "txn_date", "amount")
    )


def test_classifies_instalment_shortfall_causes(book_of):
    book = book_of(
        loans=[loan(loan_id) for loan_id in range(1, 14)],
        loan_schedule=[
            make_instalment(loan_id, DUE_DATE, 100 * loan_id, "7.00")
            for loan_id in range(1, 12)
        ]
        + [
            make_instalment(11, "2025-12-05", 1100, "7.00"),
            make_instalment(12, DUE_DATE, 1100, "7.00"),
            make_instalment(14, DUE_DATE),
        ],
        loan_transactions=[
            evidence(1, add_days(DUE_DATE, -2), amount=107),
            evidence(2, add_days(DUE_DATE, 5), amount=207),
            entry(3, DUE_DATE, amount=50),
            evidence(3, add_days(DUE_DATE, 6), amount=257),
            evidence(4, DUE_DATE, "PENALTY", 407),
            evidence(5, DUE_DATE, amount=507, booked_on=13),
            entry(6, DUE_DATE, amount=607),
            evidence(6, DUE_DATE, amount=-607),
            evidence(7, DUE_DATE, amount="70.70"),
            evidence(8, DUE_DATE, amount="806.98"),
            evidence(9, DUE_DATE, amount=900),
            evidence(10, DUE_DATE, amount=333),
            evidence(11, "2025-12-07", amount=1107),
            entry(12, DUE_DATE, amount=1107),
            entry(11, "2025-12-05", amount=1107),
        ],
    )
    assert collect_causes(book)["R002"] == {
        1: ("PAID_EARLY", True),
        2: ("PAID_IN_GRACE", True),
        3: ("PAID_LATE", True),
        4: ("BOOKED_AS_WRONG_TYPE", True),
        5: ("BOOKED_ON_WRONG_LOAN", True),
        6: ("PAYMENT_REVERSED", True),
        7: ("DECIMAL_SLIP", True),
        8: ("ROUNDING", True),
        9: ("INTEREST_LEFT_OUT", True),
        10: ("PARTLY_PAID", True),
        11: ("PAID_LATE", True),
        14: ("NOT_PAID", False),
    }


def test_matches_split_and_combined_payments_without_a_time_limit(book_of):
    december_due_date = "2025-12-05"
    book = book_of(
        loans=[loan(loan_id) for loan_id in range(1, 12)],
        loan_schedule=[
            make_instalment(loan_id, DUE_DATE, 200) for loan_id in range(1, 8)
        ]
        + [make_instalment(loan_id, december_due_date, 200) for loan_id in (3, 5)]
        + [make_instalment(loan_id, DUE_DATE, 555) for loan_id in (8, 9, 10)],
        loan_transactions=[
            evidence(1, add_days(DUE_DATE, 200), amount=200),
            evidence(2, add_days(DUE_DATE, 1), amount=120),
            entry(2, add_days(DUE_DATE, 1), amount=80),
            evidence(3, december_due_date, amount=400),
            evidence(4, "2025-03-01", amount=900),
            evidence(5, december_due_date, amount=200),
            evidence(6, add_days(DUE_DATE, 20), amount=150),
            entry(6, add_days(DUE_DATE, 90), amount=50),
            entry(7, add_days(DUE_DATE, 10), amount=200),
            evidence(7, add_days(DUE_DATE, 40), "PENALTY", 5),
            *(
                evidence(
                    loan_id, add_days(DUE_DATE, 70), amount=555, booked_on=loan_id + 20
                )
                for loan_id in (8, 9)
            ),
        ],
    )
    causes_by_rule = collect_causes(book)
    assert causes_by_rule["R002"] == {
        1: ("PAID_LATE", True),
        2: ("PAID_IN_PARTS", True),
        3: ("PAID_WITH_OTHER_INSTALMENTS", True),
        4: ("PAID_IN_ADVANCE", True),
        5: ("ROLLED_INTO_LATER_PAYMENTS", True),
        6: ("PAID_IN_PARTS", True),
        7: ("PAID_LATE", False),
        8: ("BOOKED_ON_WRONG_LOAN", True),
        9: ("BOOKED_ON_WRONG_LOAN", True),
        10: ("NOT_PAID", False),
    }
    assert causes_by_rule["R003"][7] == ("PENALTY_POSTED_LATE", True)


def test_matches_misbooked_payments_across_dates_until_candidates_are_exhausted(
    book_of,
):
    delays = {1: 70, 2: 71, 3: 300, 4: -90, 6: 1, 7: -60}
    amounts = dict.fromkeys(range(1, 6), 555) | dict.fromkeys(range(6, 9), 666)
    book = book_of(
        loans=[loan(loan_id, start_date="2025-01-01") for loan_id in range(1, 8)]
        + [loan(8)],
        loan_schedule=[
            make_instalment(loan_id, DUE_DATE, amounts[loan_id])
            for loan_id in range(1, 8)
        ]
        + [make_instalment(8, add_days(DUE_DATE, -1), 666)],
        loan_transactions=[
            evidence(
                loan_id,
                add_days(DUE_DATE, delay),
                amount=amounts[loan_id],
                booked_on=loan_id + 20,
            )
            for loan_id, delay in delays.items()
        ],
    )
    expected_unpaid = dict.fromkeys((5, 8), ("NOT_PAID", False))
    assert (
        collect_causes(book)["R002"]
        == dict.fromkeys(delays, ("BOOKED_ON_WRONG_LOAN", True)) | expected_unpaid
    )


def test_duplicate_entries_each_explain_one_finding_unless_allocated_to_their_own_loan(
    book_of,
):
    december_due_date = "2025-12-05"
    amounts = {
        1: 200,
        2: 200,
        3: 200,
        4: 300,
        5: 400,
        6: 500,
        24: 300,
        25: 400,
        26: 500,
    }
    book = book_of(
        loans=[loan(loan_id, 700) for loan_id in (*range(1, 10), 24, 26, 27)]
        + [loan(25, intermediary_company_id=BORROWER)],
        loan_schedule=[
            make_instalment(loan_id, DUE_DATE, amount)
            for loan_id, amount in amounts.items()
        ]
        + [make_instalment(26, december_due_date, 500)],
        loan_transactions=[
            *(
                evidence(loan_id, DUE_DATE, amount=200, booked_on=21)
                for loan_id in (1, 2)
            ),
            entry(24, DUE_DATE, amount=300, txn_id=-100),
            evidence(4, DUE_DATE, amount=300, booked_on=24),
            entry(25, DUE_DATE, amount=400, from_company_id=BORROWER),
            evidence(5, DUE_DATE, amount=400, booked_on=25),
            *(entry(26, december_due_date, amount=500) for _ in range(2)),
            *(
                entry(loan_id, DUE_DATE, "DISBURSEMENT", 700)
                for loan_id in (7, 8, 9, 27, 27)
            ),
            *(entry(27, DUE_DATE, "PASS_THROUGH", 700) for _ in range(2)),
            *(
                evidence(
                    loan_id,
                    add_days(DUE_DATE, loan_id),
                    "PASS_THROUGH",
                    700,
                    booked_on=21,
                )
                for loan_id in (7, 8)
            ),
        ],
    )
    misbooked_df = explain_findings(book, AUDIT_PERIOD).filter(
        "cause = 'BOOKED_ON_WRONG_LOAN'"
    )
    assert collect_rows(misbooked_df, "loan_id", "evidence_txn_id") == [
        (1, -2),
        (2, -1),
        (4, -4),
        (5, -5),
        (7, -7),
        (8, -8),
    ]


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_caught_up_instalments_are_not_classified_as_unpaid(request, spark, folder):
    book = read_book(spark, request.getfixturevalue(folder))
    unpaid_df = explain_findings(book, AUDIT_PERIOD).filter(
        "cause IN ('NOT_PAID', 'PARTLY_PAID')"
    )
    unpaid_df = unpaid_df.selectExpr(
        "loan_id", "date(regexp_extract(details, '[0-9-]{10}', 0)) AS due_date"
    )
    classified_df = unpaid_df.join(
        shortfall_triage(book.schedule, book.ledger, AUDIT_PERIOD, DEFAULT_NOW.date()),
        unpaid_df.columns,
    )
    assert set(collect_rows(classified_df, "verdict")) == {("UNPAID",)}


def test_classifies_pass_through_shortfall_causes(book_of):
    book = book_of(
        loans=[loan(loan_id, 100 * loan_id) for loan_id in range(1, 7)],
        loan_transactions=[
            entry(1, "2026-01-31", "DISBURSEMENT", 100),
            evidence(1, "2026-02-01", "PASS_THROUGH", 100),
            *(
                entry(2, DUE_DATE, txn_type, 200)
                for txn_type in ("DISBURSEMENT", "PASS_THROUGH")
            ),
            evidence(2, DUE_DATE, "DISBURSEMENT", 200),
            entry(3, DUE_DATE, "DISBURSEMENT", 300),
            evidence(3, add_days(DUE_DATE, 1), "PASS_THROUGH", 300, booked_on=6),
            evidence(4, DUE_DATE, "DISBURSEMENT", 400),
            entry(4, DUE_DATE, "PASS_THROUGH", 350),
            evidence(5, DUE_DATE, "DISBURSEMENT", 500),
        ],
    )
    expected_causes = [
        "PASSED_OUTSIDE_PERIOD",
        "PAID_OUT_TOO_MUCH",
        "BOOKED_ON_WRONG_LOAN",
        "PARTLY_PASSED",
        "NEVER_PASSED",
    ]
    assert collect_causes(book)["R001"] == {
        loan_id: (cause, True) for loan_id, cause in enumerate(expected_causes, 1)
    }


def test_classifies_missing_penalty_duplicate_repayment_and_accrual_causes(book_of):
    book = book_of(
        loans=[loan(loan_id, 20_000) for loan_id in range(1, 11)],
        loan_schedule=[make_instalment(loan_id, DUE_DATE) for loan_id in (1, 2, 3)]
        + [make_instalment(1, "2025-12-05")],
        loan_transactions=[
            evidence(1, "2025-12-05"),
            entry(2, "2025-11-15"),
            evidence(2, "2025-11-20", "PENALTY", 5),
            evidence(3, "2025-11-15"),
            *(
                builder(4, DUE_DATE, external_ref=builder.__name__)
                for builder in (entry, evidence)
            ),
            *(builder(5, DUE_DATE) for builder in (entry, evidence)),
        ],
        accruals_monthly=[
            make_accrual(loan_id, "2025-12-01", "10010.00", interest)
            for loan_id, interest in enumerate(
                ["102.02", "200.00", "110.10", "77.77", "95.93"], 6
            )
        ],
    )
    causes_by_rule = collect_causes(book)
    assert causes_by_rule["R003"] == {
        1: ("ON_TIME_FOR_ANOTHER_INSTALMENT", True),
        2: ("PENALTY_POSTED_LATE", True),
        3: ("PENALTY_NOT_CHARGED", True),
    }
    assert causes_by_rule["R004"] == {
        4: ("PAID_TWICE", True),
        5: ("ENTERED_TWICE", True),
    }
    expected_causes = [
        "ACTUAL_365_DAY_COUNT",
        "ON_ORIGINAL_PRINCIPAL",
        "KEYING_ERROR",
        "UNEXPLAINED",
        "RATE_CHANGED",
    ]
    assert causes_by_rule["R005"] == {
        loan_id: (cause, False) for loan_id, cause in enumerate(expected_causes, 6)
    }


def test_only_candidate_payments_are_matched_to_obligations(book_of, monkeypatch):
    matched_payments = set()

    def spy_on_movements(*args):
        movements_df = _movements(*args)
        matched_payments.update(collect_rows(movements_df, "loan_id", "amount"))
        return movements_df

    monkeypatch.setattr("lendtally.operators.causes._movements", spy_on_movements)
    book = book_of(
        loans=[loan(1), loan(2), loan(3), loan(4)],
        loan_schedule=[
            make_instalment(1, DUE_DATE, 555),
            make_instalment(3, DUE_DATE, 555),
            make_instalment(4, DUE_DATE, 70),
        ],
        loan_transactions=[
            evidence(1, add_days(DUE_DATE, 40), amount=555, booked_on=2),
            entry(2, DUE_DATE, amount=31),
            entry(3, DUE_DATE, amount=555),
            entry(4, DUE_DATE, amount=70),
        ],
    )
    assert collect_causes(book)["R002"] == {1: ("BOOKED_ON_WRONG_LOAN", True)}
    assert matched_payments == {(2, 555), (3, 555)}
