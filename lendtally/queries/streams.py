"""Queries that run the streaming jobs over all currently available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendtally.defaults import AUDIT_PERIOD
from lendtally.queries.audit import INSTALMENTS_SQL, LATE_PAIRS_SQL
from lendtally.queries.bookkeeping import ACCEPTED_REQUESTS_SQL
from lendtally.queries.common import A_TXN_TYPE, IN_PERIOD
from lendtally.queries.investigation import CASHFLOW_SUMMARY_SQL
from lendtally.schema import LEDGER, REQUESTS
from lendtally.sources.parquet import read_book, stream_table
from lendtally.sources.scratch import new_scratch_path
from lendtally.streaming import ledger, requests


def stream_cashflow_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each loan's cash flow totals as ledger entries arrive."""
    job = ledger.CashflowSummary(
        spark, new_scratch_path(spark, "cashflow"), read_book(spark, data_dir).loans
    )
    return job.catch_up(stream_table(spark, data_dir, LEDGER))


STREAM_CASHFLOW_SUMMARY_SQL = f"""
SELECT totals.*, count(txn_id) AS entries, max(txn_date) AS last_txn_date
FROM ({CASHFLOW_SUMMARY_SQL}) totals LEFT JOIN loan_transactions USING (loan_id) GROUP BY ALL
"""


def stream_duplicate_repayments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each duplicated repayment and update it as more duplicates arrive."""
    job = ledger.DuplicateRepayments(spark, new_scratch_path(spark, "duplicates"))
    return job.catch_up(stream_table(spark, data_dir, LEDGER))


STREAM_DUPLICATE_REPAYMENTS_SQL = """
SELECT loan_id, txn_date, amount, count(*) AS copies, first(txn_id ORDER BY created_at, txn_id) AS first_txn_id,
       list_sort(list(created_at))[2] AS duplicated_at, (sum(amount) - amount)::DECIMAL(24,2) AS surplus_amount
FROM loan_transactions WHERE txn_type = 'REPAYMENT' GROUP BY loan_id, txn_date, amount HAVING copies > 1
"""


def stream_pass_through_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track loans whose disbursements have not been fully passed through, with the date each gap opened."""
    job = ledger.PassThroughWatch(spark, new_scratch_path(spark, "pass-through"))
    return job.catch_up(stream_table(spark, data_dir, LEDGER))


STREAM_PASS_THROUGH_WATCH_SQL = """
WITH gaps AS (
  SELECT *, sum(if(txn_type = 'DISBURSEMENT', amount, -amount))
            OVER (PARTITION BY loan_id ORDER BY txn_date) AS gap
  FROM loan_transactions WHERE txn_type IN ('DISBURSEMENT', 'PASS_THROUGH')),
outlook AS (SELECT *, min(gap) OVER (PARTITION BY loan_id ORDER BY txn_date DESC) > 0 AS stays_open FROM gaps)
SELECT loan_id, (sum(amount) FILTER (txn_type = 'DISBURSEMENT'))::DECIMAL(24,2) AS total_disbursed,
       sum(if(txn_type = 'PASS_THROUGH', amount, 0))::DECIMAL(24,2) AS total_passed_through,
       arg_max(gap, txn_date)::DECIMAL(24,2) AS open_gap, min(txn_date) FILTER (stays_open) AS open_since
FROM outlook GROUP BY loan_id HAVING total_disbursed IS NOT NULL AND open_gap > 0
"""


def stream_late_without_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each late repayment and retract it when the matching penalty arrives."""
    job = ledger.LateWithoutPenalty(
        spark, new_scratch_path(spark, "late"), read_book(spark, data_dir).schedule
    )
    return job.catch_up(stream_table(spark, data_dir, LEDGER))


STREAM_LATE_WITHOUT_PENALTY_SQL = f"""
SELECT loan_id, txn_date AS repayment_date, due_date, grace_days, delay::INT AS days_after_due
FROM ({LATE_PAIRS_SQL}) WHERE delay <= 45 AND wait > 3
"""


def stream_repayment_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the audit period's underpaid instalments as repayments and reversals arrive."""
    schedule = read_book(spark, data_dir).schedule
    job = ledger.RepaymentShortfall(
        spark, new_scratch_path(spark, "shortfall"), schedule, AUDIT_PERIOD
    )
    return job.catch_up(stream_table(spark, data_dir, LEDGER))


STREAM_REPAYMENT_SHORTFALL_SQL = f"""
SELECT loan_id, due_date, asked::DECIMAL(15,2) AS expected_due, received::DECIMAL(24,2) AS actual_paid,
       (SELECT count(*) FROM loan_transactions t
        WHERE t.loan_id = i.loan_id AND txn_date = due_date AND txn_type = 'REPAYMENT') AS payments,
       (asked - received)::DECIMAL(24,2) AS shortfall
FROM ({INSTALMENTS_SQL}) i WHERE due_date {IN_PERIOD} AND asked - received > 0.01
"""


def stream_post_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post incoming requests exactly once and quarantine rejected requests."""
    job = requests.PostTransactions(
        spark, new_scratch_path(spark, "posted"), read_book(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, REQUESTS))


STREAM_POST_TRANSACTIONS_SQL = ACCEPTED_REQUESTS_SQL


def stream_posting_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posting requests and validation failures in one-hour windows that slide every 15 minutes."""
    job = requests.PostingHealth(
        spark, new_scratch_path(spark, "health"), read_book(spark, data_dir).loans
    )
    return job.catch_up(stream_table(spark, data_dir, REQUESTS))


STREAM_POSTING_HEALTH_SQL = f"""
WITH guarded AS (
  SELECT DISTINCT seq, time_bucket(INTERVAL 15 MINUTE, submitted_at) AS quarter_hour,
         CASE WHEN round(amount, 2) <= 0 THEN 1 WHEN upper(txn_type) NOT {A_TXN_TYPE} THEN 2
              WHEN NOT EXISTS (FROM loans WHERE loan_id = r.loan_id) THEN 3 ELSE 0 END AS guard
  FROM posting_requests r)
SELECT window_start, count(*) AS requests, count(*) FILTER (guard = 1) AS bad_amount,
       count(*) FILTER (guard = 2) AS bad_type, count(*) FILTER (guard = 3) AS bad_loan,
       count(*) FILTER (guard = 0) AS passed
FROM (SELECT guard, quarter_hour - to_minutes(unnest([0, 15, 30, 45])) AS window_start FROM guarded)
GROUP BY window_start
"""


def stream_posting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each payer's requests into session windows, with control totals for the payer to reconcile."""
    job = requests.PostingSessions(spark, new_scratch_path(spark, "sessions"))
    return job.catch_up(stream_table(spark, data_dir, REQUESTS))


STREAM_POSTING_SESSIONS_SQL = """
WITH paced AS (
  SELECT *, submitted_at - lag(submitted_at) OVER (PARTITION BY from_company_id ORDER BY submitted_at) AS pause
  FROM (SELECT DISTINCT * FROM posting_requests WHERE from_company_id IS NOT NULL)),
numbered AS (
  SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
            OVER (PARTITION BY from_company_id ORDER BY submitted_at) AS session_no FROM paced)
SELECT from_company_id, min(submitted_at) AS session_start, max(submitted_at) AS session_end,
       count(*) AS requests, min(seq) AS first_seq, coalesce(sum(amount), 0)::DECIMAL(30,4) AS control_total
FROM numbered GROUP BY from_company_id, session_no
"""
