"""Generate a small loan book of edge cases. All data, including the malformed text, is synthetic.

Values are sampled from short lists so that ties, duplicates and boundary values are common. The data is also
skewed: one loan has a third of the ledger rows, half of which are duplicates of one repayment, and one company
holds a third of the loans.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

from lendtally.defaults import DEFAULT_NOW
from lendtally.functions.dates import month_start
from lendtally.schema import (
    DELIVERED_TABLES,
    LOAN_STATUSES,
    PARTY_COLUMNS,
    ROLES,
    SEVERITIES,
    TXN_TYPES,
    Table,
)
from tests.builders import (
    make_accrual,
    add_days,
    entry,
    make_finding,
    make_instalment,
    loan,
)

HOT_LOAN_ID = 2**40

AMOUNTS = ["100.00"] * 4 + [
    "99.99",
    "99.98",
    "50.00",
    "0.00",
    "0.01",
    "-0.05",
    "-100.00",
    "1000.00",
    "125000.00",
]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "NULL",
    ' "a", b ',
    "back\\",
    "x\ny",
    "x\r\ny",
    "\r",
    "\t",
    "é🧾",
    "#1",
]
BANK_REFS = ["", " ", "wire-1", "WIRE-1", " wire-1", "réf", "ref", "RÉF", "🧾" * 80]
NAME_STEMS = [
    "Alder Mill",
    "alder-mill",
    "Aldar Mill",
    "Alder Mills",
    "lder Mill",
    "Álder Mill",
    "Aldre Mill",
]
NAME_STEMS += [
    "Abcde",
    "Abcdef",
    "Abcdeff",
    "商事 𠮷田 Co1",
    "商事 吉田 Co1",
    "商事 田 Co1",
    "Стекло²",
    "СТЕКЛО",
]
MALFORMED_VALUES = [
    None,
    "",
    "  ",
    "\t1",
    "1\n",
    "1e3",
    "1,5",
    ".5",
    "5.",
    "+007",
    "-0",
    "1.005",
    "-1.005",
    "٣",
    "NaN",
]
MALFORMED_VALUES += [
    "999999999999.995",
    "999.99995",
    "2147483648",
    "2025-02-29",
    "2025-1-5",
    "0000-01-01",
    "x" * 256,
]
MALFORMED_VALUES += [
    "2025-01-05 24:00:00",
    "2025-01-05T10:00:00",
    "2025-03-09 02:30:00",
    " closed ",
    "penalty",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    companies = [
        {
            "company_id": 7 * index - 14,
            "name": f" {stem} F{index} ",
            "role": rng.choice(ROLES),
        }
        for index, stem in enumerate(NAME_STEMS * 3)
    ]
    company_ids = [company["company_id"] for company in companies]
    loans = [
        _generate_loan(rng, loan_id, company_ids)
        for loan_id in (HOT_LOAN_ID, *range(-1, 38))
    ]
    ledger = _generate_ledger(rng, loans, company_ids)
    tables = {
        "companies": companies,
        "loans": loans,
        "loan_schedule": [
            row for loan_row in loans[:-4] for row in _generate_schedule(rng, loan_row)
        ],
        "loan_transactions": ledger,
        "accruals_monthly": [
            row for loan_row in loans[:-6] for row in _generate_accruals(rng, loan_row)
        ],
        "audit_findings": [
            _generate_finding(rng, 3 * index, loans) for index in range(90)
        ],
        "posting_requests": _requests(rng, ledger),
    }
    return tables | {
        table.raw_name: _generate_raw_rows(rng, table, tables[table.name])
        for table in DELIVERED_TABLES
    }


def _generate_date(rng: Random) -> date:
    first_day = month_start(date(2025, 8, 1), rng.randrange(7))
    return add_days(first_day, rng.choice([-1, 0, 0, 0, 1, 3, 4, 5, 6, 9, 14, 15]))


def _generate_loan(rng: Random, loan_id: int, company_ids: list[int]) -> dict:
    group_start = rng.randrange(0, len(company_ids) - 5, 4)
    parties = {
        column: rng.choice(company_ids[group_start : group_start + 4])
        for column in PARTY_COLUMNS.values()
    }
    if group_start < len(company_ids) / 3:
        parties["lender_company_id"] = company_ids[0]
    return loan(
        loan_id,
        rng.choice(["1000.00", "150.00", "0.00", "-150.00", "9876543.21"]),
        rng.choice(["0.1200", "0.0100", "0.0000", "-0.0100", "0.0700"]),
        start_date=add_days(_generate_date(rng), rng.choice([0, -60, -400])),
        term_months=rng.choice([0, -1, 3, 6]),
        status=rng.choice(("ACTIVE", *LOAN_STATUSES)),
        external_ref=rng.choice([None, f'L,"{loan_id}"\n', f"L{loan_id}"]),
        **parties,
    )


def _generate_schedule(rng: Random, loan_row: dict) -> list[dict]:
    return [
        make_instalment(
            loan_row["loan_id"],
            due_date,
            rng.choice(AMOUNTS),
            rng.choice(["0.00", "0.01"]),
            grace_days,
        )
        for due_date in sorted(
            {_generate_date(rng) for _ in range(rng.randrange(1, 12))}
        )
        for grace_days in [rng.choice([5, 5, 0, -5, 45])]
    ]


def _generate_ledger(
    rng: Random, loans: list[dict], company_ids: list[int]
) -> list[dict]:
    txn_specs = [(loans[0], "2025-11-01", "REPAYMENT", "0.01")] * 150
    for loan_row in [loans[0]] * 150 + rng.choices(loans[1:-12], k=550):
        txn_type = rng.choice(("REPAYMENT", "REPAYMENT", *TXN_TYPES))
        txn_specs.append((loan_row, _generate_date(rng), txn_type, rng.choice(AMOUNTS)))
    for loan_row in loans[-12:-2]:
        txn_specs.append((loan_row, "2025-01-01", "DISBURSEMENT", "100.00"))
        txn_specs.append(
            (loan_row, _generate_date(rng), "REPAYMENT", rng.choice(AMOUNTS))
        )

    rows, seen_keys = [], set()
    for txn_id, (loan_row, *txn_args) in zip(
        rng.sample(range(2**33, 2**34), len(txn_specs)), txn_specs, strict=True
    ):
        ref = rng.choice(BANK_REFS)
        unique_key = (loan_row["loan_id"], txn_args[1], ref.lower())
        parties = [loan_row[column] for column in PARTY_COLUMNS.values()] + [
            rng.choice(company_ids)
        ]
        created_at = datetime.fromisoformat(f"{txn_args[0]} 00:00:00") + timedelta(
            days=rng.choice([0, 0, 1, 2, -40, 80])
        )
        overrides = {
            "txn_id": txn_id,
            "from_company_id": rng.choice(parties),
            "to_company_id": rng.choice(parties),
            "external_ref": None if unique_key in seen_keys else ref,
            "notes": rng.choice(EDGE_CASE_STRINGS),
            "created_at": created_at,
        }
        rows.append(entry(loan_row["loan_id"], *txn_args, **overrides))
        seen_keys.add(unique_key)
    return rows


def _generate_accruals(rng: Random, loan_row: dict) -> list[dict]:
    accrual_dates = {month_start(_generate_date(rng)) for _ in range(5)} | {
        _generate_date(rng)
    }
    balances = ["1000.00", "150.00", "0.00", "-150.00"]
    interest = ["10.00", "10.50", "10.51", "9.49", "0.13"]
    return [
        make_accrual(
            loan_row["loan_id"],
            day,
            *map(rng.choice, (balances, interest, balances)),
            penalty_accrued="9.00",
        )
        for day in sorted(accrual_dates)
    ]


def _generate_finding(rng: Random, finding_id: int, loans: list[dict]) -> dict:
    return make_finding(
        finding_id,
        rng.choice([loans[0], loans[-1], rng.choice(loans)])["loan_id"],
        DEFAULT_NOW - timedelta(days=1, seconds=rng.choice([-3600, 0, 1, 86400])),
        rule_code=rng.choice(["R001", "R003"]),
        severity=rng.choice(SEVERITIES),
        delta_value=rng.choice([None, "-0.05"]),
        details=rng.choice(
            ["", "due 2025-02-30 or 2025-03-01", "12025-03-011", "Late", "late "]
        ),
    )


def _requests(rng: Random, ledger: list[dict]) -> list[dict]:
    edge_case_values = {
        "loan_id": [None, 999],
        "txn_date": [None],
        "txn_type": [None, "", "repayment", " REPAYMENT", "REFUND"],
        "from_company_id": [None, 999],
        "to_company_id": [None, 999],
        "amount": [
            None,
            "0.0049",
            "0.0050",
            "999999999999.9950",
            "-9999999999999.0000",
        ],
        "external_ref": [None, "🧾" * 81, *BANK_REFS],
        "notes": ["é" * 255, "é" * 256],
    }
    requests = []
    for seq in rng.sample(range(1000), 300):
        base_row = rng.choice(
            [
                rng.choice(ledger),
                ledger[0] | {"external_ref": rng.choice(["new", "NEW"])},
            ]
        )
        submitted_at = datetime(2025, 11, 1) + timedelta(
            minutes=15 * rng.randrange(200), seconds=rng.choice([0, 1])
        )
        overrides = {
            name: rng.choice(values)
            for name, values in edge_case_values.items()
            if rng.random() < 0.08
        }
        requests.append(
            base_row | overrides | {"seq": seq, "submitted_at": submitted_at}
        )
    return requests + rng.choices(requests, k=40)


def _generate_raw_rows(rng: Random, table: Table, rows: list[dict]) -> list[dict]:
    raw_rows = []
    for line_no, row in enumerate(rows + rng.choices(rows, k=len(rows) // 4)):
        raw_row = row | {"line_no": 2 * line_no}
        for field in table.fields:
            if (
                rng.random() < (0.1 if field.name == table.id_column else 0.03)
                and line_no > 3
            ):
                raw_row[field.name] = rng.choice(
                    [None, None, 999] if field.type == "bigint" else MALFORMED_VALUES
                )
        raw_rows.append(raw_row)
    return raw_rows
