"""Queries that run the audit rules, individually and combined."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lendtally.defaults import AUDIT_PERIOD, DEFAULT_NOW, OPEN_MONTH
from lendtally.operators import causes, rules
from lendtally.operators.audit_summaries import findings_by_month
from lendtally.operators.rules import FINDING_COLUMNS
from lendtally.plans import audit
from lendtally.queries.common import (
    IN_PERIOD,
    NOW,
    PERIOD_END,
    between_sql,
    interest_sql,
    scratch_store,
)
from lendtally.sources.parquet import read_book

PREVIOUS_AUDIT = datetime(2026, 1, 20)

# Base subqueries shared by the rules, not filtered to the audit period.
INSTALMENTS_SQL = """
SELECT *, expected_principal_due + expected_interest_due AS asked,
       (SELECT coalesce(sum(amount), 0) FROM loan_transactions t
        WHERE (t.loan_id, t.txn_date, t.txn_type) = (i.loan_id, i.due_date, 'REPAYMENT')) AS received
FROM loan_schedule i
"""
LATE_PAIRS_SQL = """
SELECT DISTINCT loan_id, txn_date, due_date, grace_days, txn_date - due_date AS delay,
       (SELECT coalesce(min(fee.txn_date - pay.txn_date), 99999) FROM loan_transactions fee
        WHERE fee.txn_type = 'PENALTY' AND fee.loan_id = pay.loan_id AND fee.txn_date >= pay.txn_date) AS wait
FROM loan_transactions pay JOIN loan_schedule USING (loan_id)
WHERE txn_type = 'REPAYMENT' AND txn_date - due_date > greatest(grace_days, -1)
"""
RECOMPUTED_INTEREST_SQL = f"""
SELECT loan_id, accrual_month, interest_accrued AS booked, {interest_sql("opening_principal")} AS owed
FROM accruals_monthly JOIN loans USING (loan_id)
"""
IN_PERIOD_MONTHS = between_sql(AUDIT_PERIOD.at_month_starts())
_VALUES = """({0})::DECIMAL(14,2) AS expected_value, ({1})::DECIMAL(14,2) AS actual_value,
       (({0}) - ({1}))::DECIMAL(14,2) AS delta_value"""


def pass_through_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """R001: Find loans whose disbursed amount was not fully passed through to the intermediary."""
    book = read_book(spark, data_dir)
    return rules.find_pass_through_shortfalls(book.ledger, AUDIT_PERIOD).select(
        *FINDING_COLUMNS
    )


PASS_THROUGH_SHORTFALL_SQL = f"""
WITH legs AS (
  SELECT loan_id, sum(amount) FILTER (txn_type = 'DISBURSEMENT') AS lent,
         coalesce(sum(amount) FILTER (txn_type = 'PASS_THROUGH'), 0) AS forwarded
  FROM loan_transactions WHERE txn_date {IN_PERIOD} GROUP BY loan_id)
SELECT loan_id, 'R001' AS rule_code, 'HIGH' AS severity, {_VALUES.format("lent", "forwarded")},
       printf('Pass-through shortfall. Disbursed=%s, Passed=%s', lent::TEXT, forwarded::TEXT) AS details
FROM legs WHERE lent > forwarded
"""


def repayment_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """R002: Find instalments that were not paid in full on their due date."""
    book = read_book(spark, data_dir)
    return rules.find_repayment_shortfalls(
        book.schedule, book.ledger, AUDIT_PERIOD
    ).select(*FINDING_COLUMNS)


REPAYMENT_SHORTFALL_SQL = f"""
SELECT loan_id, 'R002' AS rule_code, 'HIGH' AS severity, {_VALUES.format("asked", "received")},
       printf('Repayment shortfall on %s. Expected=%s, Paid=%s',
              due_date::TEXT, asked::TEXT, received::TEXT) AS details
FROM ({INSTALMENTS_SQL}) WHERE due_date {IN_PERIOD} AND asked - received > 0.01
"""


def late_without_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """R003: Find late repayments for which no penalty was posted."""
    book = read_book(spark, data_dir)
    return rules.find_late_without_penalty(
        book.schedule, book.ledger, AUDIT_PERIOD
    ).select(*FINDING_COLUMNS)


LATE_WITHOUT_PENALTY_SQL = f"""
SELECT loan_id, 'R003' AS rule_code, 'MEDIUM' AS severity, {_VALUES.format("NULL", "NULL")},
       printf('Late repayment on %s for due %s (grace %dd) but no penalty posted near repayment.',
              txn_date::TEXT, due_date::TEXT, grace_days) AS details
FROM ({LATE_PAIRS_SQL}) WHERE txn_date {IN_PERIOD} AND delay <= 45 AND wait > 3
"""


def duplicate_repayments(spark: SparkSession, data_dir: str) -> DataFrame:
    """R004: Find repayments posted more than once for the same loan, date and amount."""
    book = read_book(spark, data_dir)
    return rules.duplicate_repayments(book.ledger, AUDIT_PERIOD).select(
        *FINDING_COLUMNS
    )


DUPLICATE_REPAYMENTS_SQL = f"""
SELECT loan_id, 'R004' AS rule_code, 'MEDIUM' AS severity, {_VALUES.format("NULL", "NULL")},
       printf('Duplicate repayment detected on %s amount=%s count=%d',
              txn_date::TEXT, amount::TEXT, count(*)) AS details
FROM loan_transactions WHERE txn_date {IN_PERIOD} AND txn_type = 'REPAYMENT'
GROUP BY loan_id, txn_date, amount HAVING min(txn_id) < max(txn_id)
"""


def accrual_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """R005: Find monthly accruals whose stored interest differs from the recomputed amount."""
    book = read_book(spark, data_dir)
    return rules.find_accrual_mismatches(
        book.accruals, book.loans, AUDIT_PERIOD
    ).select(*FINDING_COLUMNS)


ACCRUAL_MISMATCH_SQL = f"""
SELECT loan_id, 'R005' AS rule_code, 'LOW' AS severity, {_VALUES.format("owed", "booked")},
       printf('Interest accrual mismatch for %s. Expected=%s, Actual=%s',
              accrual_month::TEXT, owed::TEXT, booked::TEXT) AS details
FROM ({RECOMPUTED_INTEREST_SQL})
WHERE accrual_month {IN_PERIOD_MONTHS} AND owed - booked NOT BETWEEN -0.50 AND 0.50
"""

LEDGER_FINDINGS_SQL = f"""
({PASS_THROUGH_SHORTFALL_SQL}) UNION ALL ({REPAYMENT_SHORTFALL_SQL})
UNION ALL ({LATE_WITHOUT_PENALTY_SQL}) UNION ALL ({DUPLICATE_REPAYMENTS_SQL})
"""


def audit_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the audit: return the findings of all five rules without writing to the findings table."""
    return rules.audit_book(read_book(spark, data_dir), AUDIT_PERIOD).select(
        *FINDING_COLUMNS
    )


AUDIT_PERIOD_SQL = f"{LEDGER_FINDINGS_SQL} UNION ALL ({ACCRUAL_MISMATCH_SQL})"


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the audit, replacing findings from the last 24 hours, and return the updated findings table."""
    return audit.run_audit(
        scratch_store(spark, data_dir, "audit"), AUDIT_PERIOD, DEFAULT_NOW
    )


RUN_AUDIT_SQL = f"""
SELECT * FROM audit_findings WHERE {NOW} - created_at > INTERVAL 24 HOUR
UNION ALL
SELECT (SELECT coalesce(max(finding_id), 0) FROM audit_findings)
       + row_number() OVER (ORDER BY rule_code, loan_id, details), *, {NOW}
FROM ({AUDIT_PERIOD_SQL})
"""


def audit_backfill_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the audit with each past month as its own period, and aggregate findings by month and rule."""
    return findings_by_month(
        audit.backfill_audit(scratch_store(spark, data_dir, "backfill"), OPEN_MONTH)
    )


AUDIT_BACKFILL_BY_MONTH_SQL = f"""
WITH found (rule_code, day, loan_id, delta) AS (
  SELECT 'R001', date_trunc('month', txn_date)::DATE, loan_id,
         sum(amount) FILTER (txn_type = 'DISBURSEMENT')
         - coalesce(sum(amount) FILTER (txn_type = 'PASS_THROUGH'), 0) AS gap
  FROM loan_transactions GROUP BY ALL HAVING gap > 0
  UNION ALL
  SELECT 'R002', due_date, loan_id, asked - received FROM ({INSTALMENTS_SQL}) WHERE asked - received > 0.01
  UNION ALL
  SELECT 'R003', txn_date, loan_id, NULL FROM ({LATE_PAIRS_SQL}) WHERE delay <= 45 AND wait > 3
  UNION ALL
  SELECT 'R004', txn_date, loan_id, NULL FROM loan_transactions WHERE txn_type = 'REPAYMENT'
  GROUP BY loan_id, txn_date, amount HAVING min(txn_id) < max(txn_id)
  UNION ALL
  SELECT 'R005', accrual_month, loan_id, owed - booked FROM ({RECOMPUTED_INTEREST_SQL})
  WHERE day(accrual_month) = 1 AND abs(owed - booked) > 0.50)
SELECT date_trunc('month', day)::DATE AS audit_month, rule_code, count(*) AS finding_count,
       count(DISTINCT loan_id) AS loan_count, sum(delta)::DECIMAL(24,2) AS total_delta
FROM found WHERE day <= {PERIOD_END} GROUP BY ALL
"""


def incremental_reaudit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the findings raised or cleared by ledger entries created since the previous audit."""
    return audit.reaudit(
        scratch_store(spark, data_dir, "reaudit"), AUDIT_PERIOD, PREVIOUS_AUDIT
    )


INCREMENTAL_REAUDIT_SQL = f"""
WITH old_entries AS (SELECT * FROM loan_transactions WHERE created_at < TIMESTAMP '{PREVIOUS_AUDIT}'),
earlier AS (WITH loan_transactions AS (FROM old_entries) FROM ({LEDGER_FINDINGS_SQL})),
latest AS ({LEDGER_FINDINGS_SQL})
SELECT 'CLEARED' AS change_type, * FROM earlier ANTI JOIN latest USING (loan_id, details)
UNION ALL
SELECT 'RAISED', * FROM latest ANTI JOIN earlier USING (loan_id, details)
"""


def compact_findings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate findings across audit runs into one case each, with first-seen and last-seen timestamps."""
    return audit.compact_history(scratch_store(spark, data_dir, "cases"))


COMPACT_FINDINGS_HISTORY_SQL = """
SELECT finding_id, loan_id, rule_code, severity, details, delta_value,
       try_cast(regexp_extract(details, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS business_date,
       count(*) OVER same AS times_reported, min(created_at) OVER same AS first_seen, created_at AS last_seen
FROM audit_findings
WINDOW same AS (PARTITION BY loan_id, rule_code, details)
QUALIFY row_number() OVER (same ORDER BY created_at DESC, finding_id DESC) = 1
"""


def explain_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the audit rules and return each finding's likely root cause with the supporting ledger entries."""
    return causes.explain_findings(read_book(spark, data_dir), AUDIT_PERIOD)
