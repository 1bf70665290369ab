"""Control checks on the ledger and loans that supplement the five audit rules."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from lendtally.defaults import AUDIT_PERIOD
from lendtally.operators import controls
from lendtally.queries.audit import LATE_PAIRS_SQL
from lendtally.queries.common import IN_PERIOD
from lendtally.sources.parquet import read_book

SAMPLING_INTERVAL = Decimal("250000.00")
FIRST_SAMPLING_POINT = Decimal("125000.00")


def payment_direction_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger entries whose payer or payee does not match the expected party on the loan."""
    book = read_book(spark, data_dir)
    return controls.payment_direction_check(book.ledger, book.loans)


PAYMENT_DIRECTION_CHECK_SQL = """
SELECT txn_id, loan_id, txn_type, amount, from_company_id, to_company_id,
       CASE txn_type WHEN 'DISBURSEMENT' THEN lender_company_id WHEN 'PASS_THROUGH' THEN borrower_company_id
            ELSE intermediary_company_id END AS expected_from_id,
       CASE txn_type WHEN 'DISBURSEMENT' THEN borrower_company_id WHEN 'PASS_THROUGH' THEN intermediary_company_id
            ELSE lender_company_id END AS expected_to_id,
       CASE WHEN from_company_id = expected_to_id AND to_company_id = expected_from_id THEN 'REVERSED'
            WHEN from_company_id = expected_from_id THEN 'WRONG_PAYEE'
            WHEN to_company_id = expected_to_id THEN 'WRONG_PAYER' ELSE 'WRONG_BOTH' END AS issue
FROM loan_transactions JOIN loans USING (loan_id)
WHERE txn_type <> 'ADJUSTMENT' AND (from_company_id <> expected_from_id OR to_company_id <> expected_to_id)
"""


def loan_setup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans whose parties, schedule or disbursed amount are inconsistent with their terms."""
    return controls.loan_setup_check(read_book(spark, data_dir))


LOAN_SETUP_CHECK_SQL = """
WITH tests (loan_id, issue, expected, actual) AS (
  SELECT loan_id, 'WRONG_ROLE', 3, count(company_id)
  FROM (SELECT loan_id, unnest(['LENDER', 'BORROWER', 'INTERMEDIARY']) AS seat,
               unnest([lender_company_id, borrower_company_id, intermediary_company_id]) AS party FROM loans)
  LEFT JOIN companies ON company_id = party AND role = seat GROUP BY loan_id
  UNION ALL
  SELECT loan_id, 'SAME_COMPANY', 3,
         list_unique([lender_company_id, borrower_company_id, intermediary_company_id])::INT FROM loans
  UNION ALL
  SELECT loan_id, 'PRINCIPAL_MISMATCH', principal_amount, sum(expected_principal_due)
  FROM loans JOIN loan_schedule USING (loan_id) GROUP BY ALL
  UNION ALL
  SELECT loan_id, 'TERM_MISMATCH', term_months, count(DISTINCT last_day(due_date))
  FROM loans JOIN loan_schedule USING (loan_id) GROUP BY ALL
  UNION ALL
  SELECT loan_id, 'PAYOUT_MISMATCH', principal_amount, sum(if(txn_type = 'DISBURSEMENT', amount, 0))
  FROM loans LEFT JOIN loan_transactions USING (loan_id) GROUP BY ALL)
SELECT loan_id, issue, expected::DECIMAL(24,2) AS expected_value, actual::DECIMAL(24,2) AS actual_value
FROM tests WHERE expected <> actual
UNION ALL SELECT loan_id, 'NO_SCHEDULE', NULL, NULL FROM loans ANTI JOIN loan_schedule USING (loan_id)
"""


def surplus_repayment_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate repayment entries to reverse, each with the ID of the original entry to keep."""
    return controls.surplus_repayment_entries(
        read_book(spark, data_dir).ledger, AUDIT_PERIOD
    )


SURPLUS_REPAYMENT_ENTRIES_SQL = f"""
SELECT txn_id, loan_id, txn_date, amount, first(txn_id) OVER copies AS kept_txn_id,
       row_number() OVER copies AS copy_no,
       date_sub('second', first(created_at) OVER copies, created_at) AS seconds_after_kept
FROM loan_transactions WHERE txn_type = 'REPAYMENT' AND txn_date {IN_PERIOD}
WINDOW copies AS (PARTITION BY loan_id, txn_date, amount ORDER BY created_at, txn_id)
QUALIFY copy_no > 1
"""


def near_duplicate_repayments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repayments with the same loan and amount as a repayment one to three days earlier."""
    return controls.near_duplicate_repayments(
        read_book(spark, data_dir).ledger, AUDIT_PERIOD
    )


NEAR_DUPLICATE_REPAYMENTS_SQL = f"""
SELECT a.txn_id, loan_id, a.txn_date, amount, count(*) AS match_count,
       first(b.txn_id ORDER BY b.txn_date DESC, b.txn_id) AS earlier_txn_id,
       min(a.txn_date - b.txn_date)::INT AS days_apart
FROM loan_transactions a JOIN loan_transactions b USING (loan_id, txn_type, amount)
WHERE txn_type = 'REPAYMENT' AND amount > 0 AND a.txn_date {IN_PERIOD}
  AND a.txn_date - b.txn_date BETWEEN 1 AND 3
GROUP BY ALL
"""


def unexplained_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find penalties that have no matching late repayment."""
    book = read_book(spark, data_dir)
    return controls.unexplained_penalties(book.schedule, book.ledger, AUDIT_PERIOD)


UNEXPLAINED_PENALTIES_SQL = f"""
SELECT txn_id, loan_id, txn_date, amount,
       (SELECT max(r.txn_date) FROM loan_transactions r
        WHERE r.loan_id = p.loan_id AND r.txn_type = 'REPAYMENT' AND r.txn_date <= p.txn_date)
         AS last_repayment_date
FROM loan_transactions p
WHERE txn_type = 'PENALTY' AND txn_date {IN_PERIOD} AND NOT EXISTS (
  FROM ({LATE_PAIRS_SQL}) late
  WHERE late.loan_id = p.loan_id AND delay <= 45 AND p.txn_date - late.txn_date BETWEEN 0 AND 3)
"""


def shared_payment_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for each bank reference that appears on more than one loan."""
    return controls.shared_payment_refs(read_book(spark, data_dir).ledger)


SHARED_PAYMENT_REFS_SQL = """
SELECT lower(trim(external_ref, ' ')) AS ref_key, count(DISTINCT loan_id) AS loan_count, count(*) AS entries,
       count(DISTINCT from_company_id) AS payer_count, sum(amount)::DECIMAL(24,2) AS total_amount,
       min(txn_date) AS first_date, max(txn_date) AS last_date
FROM loan_transactions WHERE ref_key <> '' GROUP BY ref_key HAVING loan_count > 1
"""


def backdated_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ledger entries that were created after their business month ended."""
    return controls.backdated_entries(read_book(spark, data_dir).ledger)


BACKDATED_ENTRIES_SQL = """
SELECT *, entries / sum(entries) OVER (PARTITION BY business_month, txn_type) AS share_of_entries
FROM (
  SELECT date_trunc('month', txn_date)::DATE AS business_month,
         date_trunc('month', created_at)::DATE AS entry_month, txn_type, count(*) AS entries,
         count(DISTINCT loan_id) AS loan_count, sum(amount)::DECIMAL(24,2) AS total_amount,
         max(created_at::DATE - txn_date)::INT AS max_lag_days
  FROM loan_transactions GROUP BY ALL)
QUALIFY entry_month > business_month
"""


def first_digit_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the first-digit distribution of each payer's amounts with Benford's law."""
    return controls.first_digit_screen(read_book(spark, data_dir).ledger)


FIRST_DIGIT_SCREEN_SQL = """
WITH payers AS (
  SELECT from_company_id, count(*) AS entries, avg((amount % 100 = 0)::INT) AS round_share,
         histogram(regexp_extract(amount::TEXT, '[1-9]')::INT) AS seen
  FROM loan_transactions WHERE amount <> 0 GROUP BY ALL HAVING entries >= 50),
counted AS (SELECT *, [coalesce(seen[d::INT], 0)::BIGINT FOR d IN range(1, 10)] AS digit_counts FROM payers)
SELECT from_company_id, entries, digit_counts,
       list_avg([abs(digit_counts[d] / entries - log10(1 + 1 / d)) FOR d IN range(1, 10)]) AS mean_deviation,
       round_share
FROM counted
"""


def monetary_unit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic audit sample of the period's entries, with probability proportional to amount."""
    ledger_df = read_book(spark, data_dir).ledger
    return controls.monetary_unit_sample(
        ledger_df, AUDIT_PERIOD, SAMPLING_INTERVAL, FIRST_SAMPLING_POINT
    )


MONETARY_UNIT_SAMPLE_SQL = f"""
WITH laid_out AS (
  SELECT txn_id, loan_id, txn_type, amount,
         (sum(abs(amount)) OVER (ORDER BY txn_id))::DECIMAL(24,2) AS running_total
  FROM loan_transactions WHERE txn_date {IN_PERIOD}),
points AS (
  SELECT {FIRST_SAMPLING_POINT} + {SAMPLING_INTERVAL}
         * unnest(range((max(running_total) / {SAMPLING_INTERVAL})::BIGINT + 1)) AS point FROM laid_out)
SELECT laid_out.*, count(*) AS hits
FROM laid_out JOIN points ON point > running_total - abs(amount) AND point <= running_total GROUP BY ALL
"""
