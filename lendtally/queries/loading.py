"""Queries that validate, conform and load raw loan book data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lendtally.defaults import DEFAULT_NOW
from lendtally.functions.frames import union_all
from lendtally.operators import constraints
from lendtally.operators.conform import conform_table
from lendtally.operators.ids import fill_missing_ids
from lendtally.plans import load
from lendtally.queries.common import A_TXN_TYPE, NOW
from lendtally.schema import (
    COMPANIES,
    FINDINGS,
    LEDGER,
    LOAN_STATUSES,
    LOANS,
    ROLES,
    TXN_TYPES,
)
from lendtally.sources.parquet import read_book, read_delivery, read_raw_table
from lendtally.sources.scratch import new_scratch_path
from lendtally.sources.store import BookStore

_INT = "[+-]?[0-9]+"
_DECIMAL = r"[+-]?[0-9]+(\.[0-9]+)?"
_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = _DATE + " ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def _build_parse_sql(column: str, pattern: str, type_name: str) -> str:
    trimmed = f"trim({column}, ' ')"
    well_formed = f"regexp_full_match({trimmed}, '{pattern}') AND NOT starts_with({trimmed}, '0000-')"
    return f"if({well_formed}, try_cast({trimmed} AS {type_name}), NULL)"


def _with_table_name(table_name: str, df: DataFrame) -> DataFrame:
    return df.select(lit(table_name).alias("table_name"), "*")


def conform_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw loan rows to the schema, rounding decimals, normalising enum case and applying defaults."""
    return conform_table(read_raw_table(spark, data_dir, LOANS), LOANS, DEFAULT_NOW)


CONFORM_LOANS_SQL = f"""
SELECT * REPLACE (
  {_build_parse_sql("principal_amount", _DECIMAL, "DECIMAL(14,2)")} AS principal_amount,
  {_build_parse_sql("interest_rate_annual", _DECIMAL, "DECIMAL(7,4)")} AS interest_rate_annual,
  {_build_parse_sql("start_date", _DATE, "DATE")} AS start_date,
  {_build_parse_sql("term_months", _INT, "INT")} AS term_months,
  CASE WHEN trim(status, ' ') = '' THEN 'ACTIVE'
       WHEN upper(trim(status, ' ')) IN {LOAN_STATUSES} THEN upper(trim(status, ' ')) END AS status)
FROM raw_loans
"""


def conform_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw ledger rows to the schema, rounding amounts, normalising enum case and defaulting ``created_at``."""
    return conform_table(read_raw_table(spark, data_dir, LEDGER), LEDGER, DEFAULT_NOW)


CONFORM_TRANSACTIONS_SQL = f"""
SELECT * REPLACE (
  {_build_parse_sql("txn_date", _DATE, "DATE")} AS txn_date,
  if(upper(trim(txn_type, ' ')) {A_TXN_TYPE}, upper(trim(txn_type, ' ')), NULL) AS txn_type,
  {_build_parse_sql("amount", _DECIMAL, "DECIMAL(14,2)")} AS amount,
  if(trim(created_at, ' ') = '', {NOW}, {_build_parse_sql("created_at", _TIME, "TIMESTAMP")}) AS created_at)
FROM raw_transactions
"""


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw values that violate a column constraint: not null, enum, length, format or range."""
    return union_all(
        _with_table_name(table.raw_name, constraints.check_columns(raw_df, table))
        for table, raw_df in read_delivery(spark, data_dir).items()
    )


_CELLS = """SELECT '{0}' AS table_name, * FROM (SELECT line_no, COLUMNS(* EXCLUDE (line_no, {1}))::TEXT FROM {0})
  UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))"""
CHECK_COLUMNS_SQL = f"""
WITH cells AS (
  {_CELLS.format("raw_companies", "company_id")} UNION ALL {_CELLS.format("raw_loans", "loan_id")}
  UNION ALL {_CELLS.format("raw_schedule", "schedule_id")} UNION ALL {_CELLS.format("raw_transactions", "txn_id")}
  UNION ALL {_CELLS.format("raw_accruals", "accrual_id")})
SELECT table_name, line_no, column_name, CASE
  WHEN column_name = 'notes' THEN if(length(raw) > 255, 'TOO_LONG', NULL)
  WHEN column_name = 'external_ref' THEN if(length(raw) > if(table_name = 'raw_loans', 50, 80), 'TOO_LONG', NULL)
  WHEN raw IS NULL THEN 'NULL_VALUE'
  WHEN column_name = 'name' THEN if(length(raw) > 100, 'TOO_LONG', NULL)
  WHEN ends_with(column_name, '_id') THEN NULL
  WHEN cell = ''
    THEN if(column_name IN ('status', 'grace_days', 'created_at', 'penalty_accrued'), NULL, 'NULL_VALUE')
  WHEN column_name = 'role' THEN if(upper(cell) IN {ROLES}, NULL, 'BAD_ENUM')
  WHEN column_name = 'status' THEN if(upper(cell) IN {LOAN_STATUSES}, NULL, 'BAD_ENUM')
  WHEN column_name = 'txn_type' THEN if(upper(cell) IN {TXN_TYPES}, NULL, 'BAD_ENUM')
  WHEN column_name = 'created_at' THEN if({_build_parse_sql("cell", _TIME, "TIMESTAMP")} IS NULL, 'BAD_FORMAT', NULL)
  WHEN ends_with(column_name, '_date') OR column_name = 'accrual_month'
    THEN if({_build_parse_sql("cell", _DATE, "DATE")} IS NULL, 'BAD_FORMAT', NULL)
  WHEN column_name IN ('term_months', 'grace_days')
    THEN CASE WHEN NOT regexp_full_match(cell, '{_INT}') THEN 'BAD_FORMAT'
              WHEN try_cast(cell AS INT) IS NULL THEN 'OUT_OF_RANGE' END
  WHEN NOT regexp_full_match(cell, '{_DECIMAL}') THEN 'BAD_FORMAT'
  WHEN column_name = 'interest_rate_annual' AND try_cast(cell AS DECIMAL(7,4)) IS NULL THEN 'OUT_OF_RANGE'
  WHEN try_cast(cell AS DECIMAL(14,2)) IS NULL THEN 'OUT_OF_RANGE' END AS violation
FROM (SELECT *, trim(raw, ' ') AS cell FROM cells) WHERE violation IS NOT NULL
"""


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate primary and unique keys in the raw tables."""
    return union_all(
        _with_table_name(table.raw_name, constraints.check_unique_keys(raw_df, table))
        for table, raw_df in read_delivery(spark, data_dir).items()
    )


DELIVERED_KEYS_SQL = f"""
SELECT 'raw_companies' AS table_name, line_no, company_id AS own_id, lower(name) AS further_key FROM raw_companies
UNION ALL SELECT 'raw_loans', line_no, loan_id, lower(external_ref) FROM raw_loans
UNION ALL SELECT 'raw_schedule', line_no, schedule_id, loan_id || '/' || {_build_parse_sql("due_date", _DATE, "DATE")}
FROM raw_schedule
UNION ALL SELECT 'raw_transactions', line_no, txn_id, loan_id || '/' || txn_type || '/' || lower(external_ref)
FROM ({CONFORM_TRANSACTIONS_SQL})
UNION ALL SELECT 'raw_accruals', line_no, accrual_id,
                 loan_id || '/' || {_build_parse_sql("accrual_month", _DATE, "DATE")}
FROM raw_accruals
"""
CHECK_UNIQUE_KEYS_SQL = f"""
SELECT table_name, key_name, min(line_no) AS first_line_no, max(line_no) AS last_line_no, count(*) AS line_count
FROM (SELECT table_name, line_no, unnest(['PRIMARY', 'UNIQUE']) AS key_name,
             unnest([own_id::TEXT, further_key]) AS held FROM ({DELIVERED_KEYS_SQL}))
WHERE held IS NOT NULL GROUP BY table_name, key_name, held HAVING line_count > 1
"""


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw rows and stored findings that reference a missing company or loan."""
    raw_tables = read_delivery(spark, data_dir)
    book = read_book(spark, data_dir)
    raw_foreign_keys = union_all(
        _with_table_name(table.raw_name, constraints.parent_links(raw_df, table))
        for table, raw_df in raw_tables.items()
        if table.foreign_keys
    )
    finding_foreign_keys = _with_table_name(
        FINDINGS.name, constraints.parent_links(book.findings, FINDINGS, "finding_id")
    )
    orphans = [
        constraints.check_foreign_keys(
            raw_foreign_keys, {table: raw_tables[table] for table in (COMPANIES, LOANS)}
        ),
        constraints.check_foreign_keys(finding_foreign_keys, {LOANS: book.loans}),
    ]
    return union_all(orphans).select(
        "table_name", "column_name", "row_id", col("parent_id").alias("missing_id")
    )


_LINKS = """SELECT '{0}' AS table_name, column_name, {1} AS row_id, named_id
FROM {0} UNPIVOT (named_id FOR column_name IN ({2}))"""
DELIVERED_LINKS_SQL = f"""
{_LINKS.format("raw_loans", "line_no", "lender_company_id, borrower_company_id, intermediary_company_id")}
UNION ALL {_LINKS.format("raw_schedule", "line_no", "loan_id")}
UNION ALL {_LINKS.format("raw_transactions", "line_no", "loan_id, from_company_id, to_company_id")}
UNION ALL {_LINKS.format("raw_accruals", "line_no", "loan_id")}
"""
CHECK_FOREIGN_KEYS_SQL = f"""
SELECT * RENAME (named_id AS missing_id) FROM ({DELIVERED_LINKS_SQL})
WHERE NOT if(column_name = 'loan_id', EXISTS (FROM raw_loans WHERE loan_id = named_id),
             EXISTS (FROM raw_companies WHERE company_id = named_id))
UNION ALL
SELECT 'audit_findings', 'loan_id', finding_id, loan_id FROM audit_findings ANTI JOIN loans USING (loan_id)
"""


def check_stored_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count column, unique key and foreign key violations in each stored table."""
    return constraints.check_book(read_book(spark, data_dir))


def assign_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential ids, starting after the current maximum, to raw ledger rows with a null ``txn_id``."""
    raw_ids = read_raw_table(spark, data_dir, LEDGER).select("line_no", "txn_id")
    return fill_missing_ids(
        raw_ids.withColumn("assigned", col("txn_id").isNull()), "txn_id", ["line_no"]
    )


ASSIGN_TRANSACTION_IDS_SQL = """
SELECT line_no,
       coalesce(r.txn_id, coalesce(max(r.txn_id) OVER (), 0)
                          + row_number() OVER (PARTITION BY r.txn_id ORDER BY line_no)) AS txn_id,
       r.txn_id IS NULL AS assigned
FROM raw_transactions r
"""


def load_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw data into typed tables, quarantine invalid rows and return each row's load outcome."""
    return load.load_book(
        read_delivery(spark, data_dir),
        BookStore(spark, new_scratch_path(spark, "load")),
        DEFAULT_NOW,
    )


_JUDGED = """
SELECT *, CASE
  WHEN fault IS NOT NULL THEN fault
  WHEN own_id IS NOT NULL AND line_no > min(line_no) OVER (PARTITION BY table_name, fault, own_id)
    OR further_key IS NOT NULL AND line_no > min(line_no) OVER (PARTITION BY table_name, fault, further_key)
    THEN 'DUPLICATE' ELSE 'LOADED' END AS outcome
FROM (
  SELECT *, CASE
    WHEN EXISTS (FROM faulty f WHERE (f.table_name, f.line_no) = (k.table_name, k.line_no)) THEN 'BAD_VALUE'
    WHEN EXISTS (
      FROM links l ANTI JOIN ({parents}) p ON p.own_id = l.named_id AND p.outcome = 'LOADED'
        AND p.table_name = if(l.column_name = 'loan_id', 'raw_loans', 'raw_companies')
      WHERE (l.table_name, l.row_id) = (k.table_name, k.line_no)) THEN 'ORPHAN' END AS fault
  FROM delivered k WHERE table_name {tables})
"""
LOAD_BOOK_SQL = f"""
WITH delivered AS ({DELIVERED_KEYS_SQL}), faulty AS ({CHECK_COLUMNS_SQL}), links AS ({DELIVERED_LINKS_SQL}),
firms AS ({_JUDGED.format(tables="= 'raw_companies'", parents="SELECT *, '' AS outcome FROM delivered")}),
deals AS ({_JUDGED.format(tables="= 'raw_loans'", parents="FROM firms")}),
rest AS ({_JUDGED.format(tables="NOT IN ('raw_companies', 'raw_loans')", parents="FROM firms UNION FROM deals")})
SELECT table_name, line_no, outcome, if(outcome = 'LOADED', coalesce(own_id,
         coalesce(max(own_id) OVER (PARTITION BY table_name, outcome), 0)
         + row_number() OVER (PARTITION BY table_name, outcome, own_id ORDER BY line_no)), NULL) AS loaded_id
FROM (FROM firms UNION ALL FROM deals UNION ALL FROM rest)
"""
