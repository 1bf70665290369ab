"""A small synthetic loan book with a learnable signal: one in four borrowers often misses payments and defaults.

It also includes edge cases that a model must still score: loans with no schedule, entries or principal, and
requests with null fields, an unknown loan or very long notes.
"""

from __future__ import annotations

from datetime import date
from random import Random

from lendtally.defaults import DEFAULT_NOW
from lendtally.functions.dates import month_start
from tests.builders import INTERMEDIARY, LENDER, add_days, entry, make_instalment, loan

NOTES_BY_TXN_TYPE = {
    "DISBURSEMENT": "Paid out",
    "PASS_THROUGH": "Sent on",
    "REPAYMENT": "Monthly debit",
    "PENALTY": "Late fee",
}


def generate_training_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    loans, schedule, ledger = [], [], []
    for loan_id in range(1200):
        borrower_id = 100 + int(rng.triangular(0, 200, 0))
        is_high_risk = borrower_id % 4 == 0
        instalment_amount = 100 * rng.randint(1, 1 + borrower_id % 7 * 10)
        start_date = month_start(date(2024, 1, 1), loan_id % 25)
        outcome = (
            "DEFAULT" if rng.random() < (0.7 if is_high_risk else 0.03) else "CLOSED"
        )
        status = "ACTIVE" if start_date > date(2025, 7, 1) else outcome
        overrides = {
            "borrower_company_id": borrower_id,
            "start_date": start_date,
            "status": status,
        }
        loans.append(
            loan(
                loan_id,
                6 * instalment_amount,
                "0.15" if borrower_id % 2 else "0.05",
                **overrides,
            )
        )
        ledger.append(
            entry(
                loan_id,
                start_date,
                "DISBURSEMENT",
                6 * instalment_amount,
                to_company_id=borrower_id,
            )
        )
        ledger.append(
            entry(
                loan_id,
                start_date,
                "PASS_THROUGH",
                6 * instalment_amount,
                from_company_id=borrower_id,
            )
        )
        for due_date in (month_start(start_date, months) for months in range(1, 7)):
            schedule.append(make_instalment(loan_id, due_date, instalment_amount))
            if rng.random() < (0.3 if is_high_risk else 0.95):
                ledger.append(entry(loan_id, due_date, amount=instalment_amount))
            else:
                ledger.append(
                    entry(
                        loan_id,
                        add_days(due_date, 9),
                        "PENALTY",
                        instalment_amount // 50,
                    )
                )

    ledger = [
        row
        | {
            "txn_id": txn_id,
            "notes": rng.choice([None, NOTES_BY_TXN_TYPE[row["txn_type"]]]),
        }
        for txn_id, row in enumerate(ledger)
        if row["txn_date"] <= DEFAULT_NOW.date()
    ]
    _distribute_across_lenders(loans, ledger)
    requests = [
        row | {"seq": row["txn_id"], "submitted_at": DEFAULT_NOW}
        for row in ledger[::20]
    ]
    requests += [
        {"seq": -1, "submitted_at": DEFAULT_NOW},
        requests[0]
        | {"seq": -2, "loan_id": -9, "amount": "0", "notes": "unheard of 🧾 " * 500},
        requests[1],
    ]
    loans += [
        loan(-1, "0.00", "0.0000", term_months=0),
        loan(-2, "-5.00", borrower_company_id=INTERMEDIARY),
    ]
    return {
        "loans": loans,
        "loan_schedule": [*schedule, make_instalment(-2, "2026-01-31", "-5.00")],
        "loan_transactions": [row for index, row in enumerate(ledger) if index % 20],
        "posting_requests": requests,
    }


def _distribute_across_lenders(loans: list[dict], ledger: list[dict]) -> None:
    for row in loans + ledger:
        for column in ("lender_company_id", "from_company_id", "to_company_id"):
            if row.get(column) == LENDER:
                row[column] = 1000 + row["loan_id"] % 100
