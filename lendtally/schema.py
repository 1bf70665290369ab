"""Schemas and constraints for the loan book tables.

Parquet does not enforce these constraints, so the read, conform and validation code applies them based on
these definitions.
"""

from __future__ import annotations

from dataclasses import dataclass

ID_TYPE = "bigint"
MONEY_TYPE = "decimal(14,2)"
RATE_TYPE = "decimal(7,4)"
TIMESTAMP_TYPE = "timestamp_ntz"

# Allowed values for each enum column. Severities are in ascending order.
ROLES = ("LENDER", "BORROWER", "INTERMEDIARY")
LOAN_STATUSES = ("ACTIVE", "CLOSED", "DEFAULT")
TXN_TYPES = ("DISBURSEMENT", "PASS_THROUGH", "REPAYMENT", "PENALTY", "ADJUSTMENT")
SEVERITIES = ("LOW", "MEDIUM", "HIGH")

# Maps each company role to its foreign key column in the loans table.
PARTY_COLUMNS = {role: f"{role.lower()}_company_id" for role in ROLES}


@dataclass(frozen=True)
class Field:
    """A column definition. ``default`` is the string substituted for a value omitted from the raw data."""

    name: str
    type: str
    required: bool = True
    max_length: int | None = None
    choices: tuple[str, ...] = ()
    default: str | None = None
    defaults_to_clock: bool = False
    parent: Table | None = None

    @property
    def is_free_text(self) -> bool:
        """Whether this is a non-enum string column, stored verbatim rather than trimmed and parsed."""
        return self.type == "string" and not self.choices


@dataclass(frozen=True)
class Table:
    """A table definition. The first field is the primary key; ``raw_name`` is the name of the raw input table."""

    name: str
    fields: tuple[Field, ...]
    unique_key: tuple[str, ...] = ()
    raw_name: str | None = None

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def id_column(self) -> str:
        return self.fields[0].name

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def raw_ddl(self) -> str:
        """The raw table's DDL schema, which adds ``line_no`` and types all non-id columns as strings."""
        columns = (
            f"{field.name} {ID_TYPE if field.type == ID_TYPE else 'string'}"
            for field in self.fields
        )
        return ", ".join([f"line_no {ID_TYPE}", *columns])


COMPANIES = Table(
    "companies",
    (
        Field("company_id", ID_TYPE),
        Field("name", "string", max_length=100),
        Field("role", "string", choices=ROLES),
    ),
    unique_key=("name",),
    raw_name="raw_companies",
)

LOANS = Table(
    "loans",
    (
        Field("loan_id", ID_TYPE),
        *(
            Field(column, ID_TYPE, parent=COMPANIES)
            for column in PARTY_COLUMNS.values()
        ),
        Field("principal_amount", MONEY_TYPE),
        Field("interest_rate_annual", RATE_TYPE),
        Field("start_date", "date"),
        Field("term_months", "int"),
        Field("status", "string", choices=LOAN_STATUSES, default="ACTIVE"),
        Field("external_ref", "string", required=False, max_length=50),
    ),
    unique_key=("external_ref",),
    raw_name="raw_loans",
)

SCHEDULE = Table(
    "loan_schedule",
    (
        Field("schedule_id", ID_TYPE),
        Field("loan_id", ID_TYPE, parent=LOANS),
        Field("due_date", "date"),
        Field("expected_principal_due", MONEY_TYPE),
        Field("expected_interest_due", MONEY_TYPE),
        Field("grace_days", "int", default="5"),
    ),
    unique_key=("loan_id", "due_date"),
    raw_name="raw_schedule",
)

LEDGER = Table(
    "loan_transactions",
    (
        Field("txn_id", ID_TYPE),
        Field("loan_id", ID_TYPE, parent=LOANS),
        Field("txn_date", "date"),
        Field("txn_type", "string", choices=TXN_TYPES),
        Field("from_company_id", ID_TYPE, parent=COMPANIES),
        Field("to_company_id", ID_TYPE, parent=COMPANIES),
        Field("amount", MONEY_TYPE),
        Field("external_ref", "string", required=False, max_length=80),
        Field("notes", "string", required=False, max_length=255),
        Field("created_at", TIMESTAMP_TYPE, defaults_to_clock=True),
    ),
    unique_key=("loan_id", "txn_type", "external_ref"),
    raw_name="raw_transactions",
)

ACCRUALS = Table(
    "accruals_monthly",
    (
        Field("accrual_id", ID_TYPE),
        Field("loan_id", ID_TYPE, parent=LOANS),
        Field("accrual_month", "date"),
        Field("opening_principal", MONEY_TYPE),
        Field("interest_accrued", MONEY_TYPE),
        Field("penalty_accrued", MONEY_TYPE, default="0.00"),
        Field("closing_principal", MONEY_TYPE),
    ),
    unique_key=("loan_id", "accrual_month"),
    raw_name="raw_accruals",
)

FINDINGS = Table(
    "audit_findings",
    (
        Field("finding_id", ID_TYPE),
        Field("loan_id", ID_TYPE, parent=LOANS),
        Field("rule_code", "string", max_length=10),
        Field("severity", "string", choices=SEVERITIES),
        Field("expected_value", MONEY_TYPE, required=False),
        Field("actual_value", MONEY_TYPE, required=False),
        Field("delta_value", MONEY_TYPE, required=False),
        Field("details", "string", max_length=500),
        Field("created_at", TIMESTAMP_TYPE, defaults_to_clock=True),
    ),
)

# Transactions waiting to be posted. Only ``seq`` and ``submitted_at`` are trusted; other columns are unvalidated.
REQUESTS = Table(
    "posting_requests",
    (
        Field("seq", ID_TYPE),
        Field("loan_id", ID_TYPE, required=False),
        Field("txn_date", "date", required=False),
        Field("txn_type", "string", required=False),
        Field("from_company_id", ID_TYPE, required=False),
        Field("to_company_id", ID_TYPE, required=False),
        Field("amount", "decimal(20,4)", required=False),
        Field("external_ref", "string", required=False),
        Field("notes", "string", required=False),
        Field("submitted_at", TIMESTAMP_TYPE),
    ),
)

# In dependency order: parent tables precede the tables that reference them.
DELIVERED_TABLES = (COMPANIES, LOANS, SCHEDULE, LEDGER, ACCRUALS)
BOOK_TABLES = (*DELIVERED_TABLES, FINDINGS)
