"""Test data builders for small loan books. Amounts, dates and timestamps are given as strings."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lendtally.schema import BOOK_TABLES, DELIVERED_TABLES, ID_TYPE, REQUESTS

LENDER, BORROWER, INTERMEDIARY = 1, 2, 3
PARTIES = [
    {"company_id": LENDER, "name": "North Bank Ltd", "role": "LENDER"},
    {"company_id": BORROWER, "name": "Mill Works Ltd", "role": "BORROWER"},
    {
        "company_id": INTERMEDIARY,
        "name": "Harbour Clearing Ltd",
        "role": "INTERMEDIARY",
    },
]
DEFAULT_PAYER_PAYEE = {
    "DISBURSEMENT": (LENDER, BORROWER),
    "PASS_THROUGH": (BORROWER, INTERMEDIARY),
}

COLUMN_TYPES = {
    table.name: {field.name: field.type for field in table.fields}
    for table in (*BOOK_TABLES, REQUESTS)
}
COLUMN_TYPES |= {
    table.raw_name: {"line_no": ID_TYPE}
    | {
        field.name: ID_TYPE if field.type == ID_TYPE else "string"
        for field in table.fields
    }
    for table in DELIVERED_TABLES
}

_ARROW_TYPES = {
    "bigint": (pa.int64(), int),
    "int": (pa.int32(), int),
    "string": (pa.string(), str),
    "date": (pa.date32(), date.fromisoformat),
    "timestamp_ntz": (pa.timestamp("us"), datetime.fromisoformat),
    "decimal(14,2)": (pa.decimal128(14, 2), Decimal),
    "decimal(7,4)": (pa.decimal128(7, 4), Decimal),
    "decimal(20,4)": (pa.decimal128(20, 4), Decimal),
}
_ids = count(1)


def add_days(start_date: str | date, days: int) -> date:
    return date.fromisoformat(str(start_date)) + timedelta(days=days)


def loan(loan_id: int, principal="1000.00", rate="0.1200", **changes) -> dict:
    return {
        "loan_id": loan_id,
        "lender_company_id": LENDER,
        "borrower_company_id": BORROWER,
        "intermediary_company_id": INTERMEDIARY,
        "principal_amount": principal,
        "interest_rate_annual": rate,
        "start_date": "2025-10-01",
        "term_months": 6,
        "status": "ACTIVE",
        "external_ref": f"L{loan_id}",
    } | changes


def make_instalment(
    loan_id: int, due_date, principal="100.00", interest="0.00", grace_days=5
) -> dict:
    return {
        "schedule_id": next(_ids),
        "loan_id": loan_id,
        "due_date": due_date,
        "expected_principal_due": principal,
        "expected_interest_due": interest,
        "grace_days": grace_days,
    }


def entry(
    loan_id: int, txn_date, txn_type="REPAYMENT", amount="100.00", **changes
) -> dict:
    payer, payee = DEFAULT_PAYER_PAYEE.get(txn_type, (INTERMEDIARY, LENDER))
    return {
        "txn_id": next(_ids),
        "loan_id": loan_id,
        "txn_date": txn_date,
        "txn_type": txn_type,
        "from_company_id": payer,
        "to_company_id": payee,
        "amount": amount,
        "created_at": f"{txn_date} 12:00:00",
    } | changes


def make_accrual(
    loan_id: int,
    month,
    opening="1000.00",
    interest="10.00",
    closing="900.00",
    **changes,
) -> dict:
    return {
        "accrual_id": next(_ids),
        "loan_id": loan_id,
        "accrual_month": month,
        "opening_principal": opening,
        "interest_accrued": interest,
        "penalty_accrued": "0.00",
        "closing_principal": closing,
    } | changes


def make_finding(finding_id: int, loan_id: int, created_at, **changes) -> dict:
    row = {"finding_id": finding_id, "loan_id": loan_id, "created_at": created_at}
    return (
        row
        | {"rule_code": "R001", "severity": "HIGH", "details": "an earlier remark"}
        | changes
    )


def make_request(seq: int, **changes) -> dict:
    return (
        entry(1, "2026-01-15")
        | {"seq": seq, "submitted_at": "2026-02-01 10:00:00"}
        | changes
    )


def add_line_numbers(rows: list[dict]) -> list[dict]:
    return [row | {"line_no": line_no} for line_no, row in enumerate(rows)]


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write ``rows`` to a single Parquet file. Missing columns are filled with nulls."""
    columns = {}
    for name, type_name in COLUMN_TYPES[table_name].items():
        arrow_type, convert = _ARROW_TYPES[type_name]
        values = [
            None if row.get(name) is None else convert(str(row[name])) for row in rows
        ]
        columns[name] = pa.array(values, arrow_type)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    assert set(tables) <= set(COLUMN_TYPES)
    for name in COLUMN_TYPES:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)
