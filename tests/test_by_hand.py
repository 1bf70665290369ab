"""Boundary tests for queries on minimal loan books. Expected rows were calculated by hand; "-" represents null."""

from __future__ import annotations

import pytest

from lendtally.queries.catalog import discover_queries
from tests.builders import (
    PARTIES,
    make_accrual,
    add_days,
    entry,
    make_finding,
    make_instalment,
    loan,
)
from tests.compare import collect_rows

DUE = "2025-11-05"
END = "2026-01-31"
NOON = "2025-09-01 12:00:00"
BOOK_WITH_FINDINGS = {
    "companies": PARTIES,
    "loans": [
        loan(1),
        loan(2, 500),
        loan(3, intermediary_company_id=4),
        loan(4, intermediary_company_id=5),
    ],
    "loan_schedule": [make_instalment(1, DUE), make_instalment(2, DUE, 60)],
    "loan_transactions": [
        entry(1, "2025-10-01", "DISBURSEMENT", 30),
        entry(2, add_days(DUE, 27)),
    ],
    "accruals_monthly": [make_accrual(1, "2025-11-01", interest=15)],
}


@pytest.fixture
def run(spark, folder_of):
    def format_value(value: object) -> str:
        return (
            "-"
            if value is None
            else f"{value:.3f}" if isinstance(value, float) else str(value)
        )

    def run_query(name: str, columns: str = "", **tables) -> list[str]:
        result_df = discover_queries()[name](spark, folder_of(**tables))
        return [
            " ".join(map(format_value, row))
            for row in collect_rows(result_df, *columns.split())
        ]

    return run_query


def make_transfer(
    payer: int, payee: int, amount: int = 100, txn_date: str = DUE, **overrides
) -> dict:
    return (
        entry(1, txn_date, amount=amount, from_company_id=payer, to_company_id=payee)
        | overrides
    )


def test_compact_findings_history(run):
    findings = [
        make_finding(n, 1, NOON, details="on 2025-02-28", delta_value=delta)
        for n, delta in ((1, 5), (2, None))
    ]
    findings.append(make_finding(3, 1, NOON, details="on 2025-02-29 or 2025-03-01"))
    columns = "finding_id delta_value business_date times_reported"
    assert run("compact_findings_history", columns, audit_findings=findings) == [
        "2 - 2025-02-28 2",
        "3 - - 1",
    ]


def test_arrears_aging(run):
    ages = (0, 1, 30, 31, 90, 91)
    assert run(
        "arrears_aging",
        "loan_id arrears days_past_due aging_bucket",
        loans=[*map(loan, ages), loan(99, start_date="2026-02-01")],
        loan_schedule=[make_instalment(age, add_days(END, -age)) for age in ages],
        loan_transactions=[
            entry(1, END, amount="99.99"),
            entry(30, END, amount="99.98"),
            entry(31, "2026-02-01"),
        ],
    ) == [
        "0 100.00 0 CURRENT",
        "1 0.01 0 CURRENT",
        "30 0.02 30 DAYS_1_30",
        "31 100.00 31 DAYS_31_60",
        "90 100.00 90 DAYS_61_90",
        "91 100.00 91 OVER_90",
    ]


def test_delinquency_roll_rates(run):
    assert run(
        "delinquency_roll_rates",
        loans=[loan(n, start_date="2025-12-01") for n in (1, 2, 3)],
        loan_schedule=[make_instalment(n, "2025-12-30") for n in (1, 2)],
        loan_transactions=[entry(1, END)],
    ) == [
        f"{END} CURRENT CURRENT 1 0.00 1.000",
        f"{END} DAYS_1_30 CURRENT 1 0.00 0.500",
        f"{END} DAYS_1_30 DAYS_31_60 1 100.00 0.500",
    ]


def test_shortfall_triage(run):
    assert run(
        "shortfall_triage",
        "loan_id verdict",
        loan_schedule=[make_instalment(n, DUE) for n in (1, 2, 3, 4)],
        loan_transactions=[
            entry(n, day)
            for n, day in enumerate(["2025-11-10", "2025-11-11", "2026-02-06", DUE], 1)
        ],
    ) == ["1 TIMING", "2 CAUGHT_UP", "3 UNPAID"]


def test_missed_instalment_streaks(run):
    schedule = [make_instalment(1, f"2025-{month:02}-05") for month in range(1, 8)]
    ledger = [
        entry(1, "2025-03-05", amount="99.99"),
        entry(1, "2025-05-05"),
        entry(1, "2025-06-05", amount="99.98"),
    ]
    assert run(
        "missed_instalment_streaks", loan_schedule=schedule, loan_transactions=ledger
    ) == [
        "1 2025-01-05 2025-02-05 2 200.00 False",
        "1 2025-06-05 2025-07-05 2 100.02 True",
    ]


def test_payoff_balances_apply_payments_to_interest_first_without_compounding(run):
    ledger = [
        entry(1, "2025-09-30", "DISBURSEMENT", 1000),
        entry(1, DUE, amount=4),
        entry(1, "2025-12-05", amount=116),
    ]
    assert run(
        "payoff_balances", loans=[loan(1), loan(2)], loan_transactions=ledger
    ) == [
        "1 900.00 9.00 29.00 909.00",
        "2 0.00 0.00 0.00 0.00",
    ]


def test_loan_realised_yield(run):
    ledger = [entry(n, "2025-01-01", "DISBURSEMENT") for n in (1, 2)] + [
        entry(1, "2026-01-01", amount=108)
    ]
    loans = [loan(1, status="CLOSED"), loan(2, status="DEFAULT"), loan(3)]
    assert run("loan_realised_yield", loans=loans, loan_transactions=ledger) == [
        "1 2 8.00 1.080",
        "2 1 -100.00 -",
    ]


def test_vintage_recovery(run):
    loans = [loan(1, start_date="2025-12-31")]
    ledger = [entry(1, DUE), entry(1, END, amount=1000)]
    assert run("vintage_recovery", loans=loans, loan_transactions=ledger) == [
        "2025-12-01 0 1 1000.00 100.00 0.100",
        "2025-12-01 1 1 1000.00 1100.00 1.100",
    ]


def test_lender_income_and_concentration(run):
    tables = {
        "loans": [
            loan(1),
            loan(2, 300, borrower_company_id=7),
            loan(3, status="CLOSED"),
        ],
        "loan_schedule": [make_instalment(1, "2025-12-05", interest=12)],
        "accruals_monthly": [
            make_accrual(1, "2025-12-01"),
            make_accrual(1, "2025-12-31", closing=100),
            make_accrual(1, "2026-02-01"),
        ],
        "loan_transactions": [entry(3, "2025-12-09", "PENALTY", 3)],
    }
    assert run("interest_income_by_lender", **tables) == [
        "1 2025-12-01 20.00 12.00 8.00 0.00 3.00"
    ]
    assert run("lender_concentration", **tables) == ["1 2 2 400.00 7 0.750 0.625"]


def test_accrual_restatement_and_continuity(run):
    tables = {
        "loans": [loan(1, start_date="2025-09-30")],
        "loan_schedule": [make_instalment(1, "2025-10-05")],
        "accruals_monthly": [
            make_accrual(1, day, accrual_id=n)
            for n, day in enumerate(["2025-10-01", DUE, "2025-12-01"])
        ],
    }
    assert run("accrual_restatement", **tables) == [
        "1 2025-11-01 MISSING 900.00 9.00 900.00 - 9.00",
        "1 2025-12-01 DIFFERENT 900.00 9.00 900.00 10.00 -1.00",
    ]
    assert run("accrual_continuity", **tables) == [
        f"1 OFF_MONTH 1 {DUE} - - -",
        "2 BALANCE_BREAK 1 2025-12-01 2025-10-01 1 100.00",
        "2 GAP 1 2025-12-01 2025-10-01 1 100.00",
    ]


def test_generate_schedules(run):
    loans = [
        loan(1, "100.01", term_months=3),
        loan(2, "-1.01", term_months=2, start_date=END),
        loan(3, term_months=0),
    ]
    assert run("generate_schedules", loans=loans) == [
        "1 1 2025-11-05 100.01 33.33 1.00 5",
        "1 2 2025-12-05 66.68 33.33 0.67 5",
        "1 3 2026-01-05 33.35 33.35 0.33 5",
        "2 1 2026-02-05 -1.01 -0.50 -0.01 5",
        "2 2 2026-03-05 -0.51 -0.51 -0.01 5",
    ]


def test_payment_direction_check(run):
    ledger = [
        make_transfer(*parties, txn_id=n)
        for n, parties in enumerate([(3, 1), (1, 3), (2, 3), (2, 1), (3, 2)])
    ]
    ledger.append(make_transfer(8, 9, txn_type="ADJUSTMENT"))
    actual = run(
        "payment_direction_check",
        "txn_id issue",
        loans=[loan(1)],
        loan_transactions=ledger,
    )
    assert actual == ["1 REVERSED", "2 WRONG_BOTH", "3 WRONG_PAYER", "4 WRONG_PAYEE"]


def test_loan_setup_check(run):
    assert run(
        "loan_setup_check",
        companies=PARTIES,
        loans=[loan(1, "200.01", term_months=2), loan(2, 100, borrower_company_id=1)],
        loan_schedule=[make_instalment(1, DUE), make_instalment(1, "2025-11-30")],
        loan_transactions=[entry(2, DUE, "DISBURSEMENT")],
    ) == [
        "1 PAYOUT_MISMATCH 200.01 0.00",
        "1 PRINCIPAL_MISMATCH 200.01 200.00",
        "1 TERM_MISMATCH 2.00 1.00",
        "2 NO_SCHEDULE - -",
        "2 SAME_COMPANY 3.00 2.00",
        "2 WRONG_ROLE 3.00 2.00",
    ]


def test_surplus_and_near_duplicate_repayments(run):
    ledger = [
        entry(1, DUE, txn_id=1, created_at=f"{DUE} 12:00:09"),
        entry(1, DUE, txn_id=2),
        entry(1, DUE, txn_id=3),
    ]
    ledger += [
        entry(1, add_days(DUE, 3), txn_id=4),
        entry(1, add_days(DUE, 7), txn_id=5),
    ]
    columns = "txn_id kept_txn_id copy_no seconds_after_kept"
    assert run("surplus_repayment_entries", columns, loan_transactions=ledger) == [
        "1 2 3 9",
        "3 2 2 0",
    ]
    assert run("near_duplicate_repayments", loan_transactions=ledger) == [
        "4 1 2025-11-08 100.00 3 1 3"
    ]


def test_unexplained_penalties(run):
    ledger = [entry(1, add_days(DUE, days)) for days in (45, 60)]
    ledger += [
        entry(1, add_days(DUE, days), "PENALTY", txn_id=-days)
        for days in (44, 48, 49, 60)
    ]
    tables = {"loan_schedule": [make_instalment(1, DUE)], "loan_transactions": ledger}
    actual = run("unexplained_penalties", "txn_id last_repayment_date", **tables)
    assert actual == ["-60 2026-01-04", "-49 2025-12-20", "-44 -"]


def test_shared_payment_refs(run):
    refs = [
        (1, " Wire"),
        (2, "WIRE "),
        (1, "own"),
        (1, "own "),
        (1, " "),
        (2, ""),
        (2, "wiré"),
    ]
    ledger = [entry(loan_id, DUE, external_ref=ref) for loan_id, ref in refs]
    assert run("shared_payment_refs", loan_transactions=ledger) == [
        f"wire 2 2 1 200.00 {DUE} {DUE}"
    ]


def test_backdated_entries(run):
    ledger = [
        entry(1, DUE, created_at=timestamp)
        for timestamp in ("2025-11-30 23:59:59", "2025-12-01 00:00:00", NOON)
    ]
    assert run("backdated_entries", loan_transactions=ledger) == [
        "2025-11-01 2025-12-01 REPAYMENT 1 1 100.00 26 0.333"
    ]


def test_monetary_unit_sample(run):
    ledger = [
        entry(1, DUE, amount=amount, txn_id=n)
        for n, amount in enumerate(["124999.99", "0.01", 0, -500_000])
    ]
    actual = run(
        "monetary_unit_sample", "txn_id running_total hits", loan_transactions=ledger
    )
    assert actual == ["1 125000.00 1", "3 625000.00 2"]


def test_first_digit_screen(run):
    amounts = [*["-0.07"] * 40, *[100] * 10, 0]
    ledger = [
        make_transfer(payer, 9, amount)
        for payer in (0, 1)
        for amount in amounts[payer:]
    ]
    actual = run(
        "first_digit_screen",
        "from_company_id entries digit_counts round_share",
        loan_transactions=ledger,
    )
    assert actual == ["0 50 [10, 0, 0, 0, 0, 0, 40, 0, 0] 0.200"]


def test_findings_rollup(run):
    assert run("findings_rollup", **BOOK_WITH_FINDINGS) == [
        "LENDER 1 - - 5 2 1500.00 195.00",
        "RULE 1 HIGH R001 1 1 1000.00 30.00",
        "RULE 1 HIGH R002 2 2 1500.00 160.00",
        "RULE 1 LOW R005 1 1 1000.00 5.00",
        "RULE 1 MEDIUM R003 1 1 500.00 0.00",
        "SEVERITY 1 HIGH - 3 2 1500.00 190.00",
        "SEVERITY 1 LOW - 1 1 1000.00 5.00",
        "SEVERITY 1 MEDIUM - 1 1 500.00 0.00",
        "TOTAL - - - 5 2 1500.00 195.00",
    ]


def test_top_shortfalls_and_intermediary_scorecard(run):
    assert run("top_shortfalls_per_lender", **BOOK_WITH_FINDINGS) == [
        "1 1 1 Mill Works Ltd 30.00 100.00 130.00",
        "1 2 2 Mill Works Ltd 0.00 60.00 60.00",
    ]
    assert run("intermediary_scorecard", **BOOK_WITH_FINDINGS) == [
        "3 Harbour Clearing Ltd 2 1 2 1 0 1 2 1.000 1",
        "4 - 1 0 0 0 0 0 0 0.000 2",
        "5 - 1 0 0 0 0 0 0 0.000 2",
    ]


def test_audit_threshold_sweep(run):
    counts = [
        line.split()[2] for line in run("audit_threshold_sweep", **BOOK_WITH_FINDINGS)
    ]
    accrual_tolerance = "1100"
    lookback_days = "0111"
    penalty_days = "1111"
    shortfall_tolerance = "2220"
    assert (
        "".join(counts)
        == accrual_tolerance + lookback_days + penalty_days + shortfall_tolerance
    )


def test_match_company_names(run):
    names = [
        "Mill-Works Ltd",
        "MILL WORKS GmbH",
        "Millwork SA",
        "Milwork SA",
        "Short Ltd",
        "Short SA",
    ]
    companies = [
        {"company_id": n, "name": name, "role": "LENDER" if n else "BORROWER"}
        for n, name in enumerate(names)
    ]
    assert run("match_company_names", companies=companies) == [
        "0 1 0 False",
        "0 2 1 False",
        "1 2 1 True",
        "2 3 1 True",
    ]


def test_funds_flow_rank(run):
    # The payer's PageRank score x solves x = 0.075 + 0.425 (1 - x).
    assert run(
        "funds_flow_rank", loan_transactions=[make_transfer(1, 2), make_transfer(3, 3)]
    ) == ["1 0.351", "2 0.649"]


def test_delay_quantiles_and_busiest_accounts(run):
    ledger = [
        entry(1, add_days(DUE, delay))
        for delay in [-1, *[0] * 198, *[3] * 90, *[40] * 10]
    ] + [entry(2, DUE)]
    tables = {
        "loans": [loan(1), loan(2)],
        "loan_schedule": [make_instalment(1, DUE)],
        "loan_transactions": ledger,
    }
    assert run("approx_payment_delay_quantiles", **tables) == ["3 298 0 3 40 40"]
    assert run("approx_busiest_accounts", **tables) == [
        "LOAN 1 299 300",
        "PAYEE 1 300 300",
        "PAYER 3 300 300",
    ]
