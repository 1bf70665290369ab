"""Queries for transaction posting, interest accrual and month-end close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, dayofmonth

from lendtally.defaults import AUDIT_PERIOD, DEFAULT_NOW, LAST_CLOSED_DAY, OPEN_MONTH
from lendtally.functions.dates import month_start
from lendtally.operators import accrual, posting, schedules
from lendtally.period import Period
from lendtally.plans import posting as posting_job
from lendtally.plans.accrual import accrue
from lendtally.plans.close import close_month
from lendtally.queries.audit import AUDIT_PERIOD_SQL
from lendtally.queries.common import A_TXN_TYPE, NOW, interest_sql, scratch_store
from lendtally.schema import REQUESTS
from lendtally.sources.parquet import read_book, read_table

COMING_MONTHS = Period(month_start(OPEN_MONTH), month_start(OPEN_MONTH, 5))


def validate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate posting requests without posting them, returning each one's status and any rejection reason."""
    validated_df = posting.validate_postings(
        read_table(spark, data_dir, REQUESTS), read_book(spark, data_dir)
    )
    return validated_df.select(
        "seq", col("reject_reason").isNull().alias("accepted"), "reject_reason"
    )


VALIDATE_POSTINGS_SQL = f"""
WITH tested AS (
  SELECT *, CASE
    WHEN round(amount, 2) <= 0 THEN '{posting.BAD_AMOUNT}'
    WHEN upper(txn_type) NOT {A_TXN_TYPE} THEN '{posting.BAD_TYPE}'
    WHEN NOT EXISTS (FROM loans WHERE loan_id = r.loan_id) THEN '{posting.BAD_LOAN}'
    WHEN txn_date IS NULL OR txn_type IS NULL OR from_company_id IS NULL OR to_company_id IS NULL
      OR amount IS NULL OR round(amount, 2) > 999999999999.99
      OR length(external_ref) > 80 OR length(notes) > 255 THEN '{posting.BAD_COLUMN}'
    WHEN NOT EXISTS (FROM companies WHERE company_id = from_company_id)
      OR NOT EXISTS (FROM companies WHERE company_id = to_company_id) THEN '{posting.BAD_COMPANY}' END AS fault
  FROM (SELECT DISTINCT * FROM posting_requests) r),
judged AS (
  SELECT seq, coalesce(fault, CASE WHEN external_ref IS NOT NULL AND (
    seq > min(seq) OVER (PARTITION BY fault, loan_id, upper(txn_type), lower(external_ref))
    OR EXISTS (FROM loan_transactions t WHERE t.loan_id = r.loan_id AND t.txn_type = upper(r.txn_type)
               AND lower(t.external_ref) = lower(r.external_ref))) THEN '{posting.DUPLICATE}' END) AS reject_reason
  FROM tested r)
SELECT seq, reject_reason IS NULL AS accepted, reject_reason FROM judged
"""
ACCEPTED_REQUESTS_SQL = f"""
SELECT DISTINCT * EXCLUDE (submitted_at)
       REPLACE (upper(txn_type) AS txn_type, try_cast(round(amount, 2) AS DECIMAL(14,2)) AS amount)
FROM posting_requests WHERE seq IN (SELECT seq FROM ({VALIDATE_POSTINGS_SQL}) WHERE accepted)
"""


def post_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid posting requests to the ledger, reject the rest, and return the updated ledger."""
    store = scratch_store(spark, data_dir, "posting")
    return posting_job.post_transactions(
        read_table(spark, data_dir, REQUESTS), store, DEFAULT_NOW
    )


POST_TRANSACTIONS_SQL = f"""
SELECT * FROM loan_transactions
UNION ALL
SELECT (SELECT coalesce(max(txn_id), 0) FROM loan_transactions) + row_number() OVER (ORDER BY seq),
       * EXCLUDE (seq), {NOW}
FROM ({ACCEPTED_REQUESTS_SQL})
"""

# SQL template that rolls accruals forward monthly, from each loan's `first_month` and `first_opening` through `last`.
_ROLLED_FORWARD = f"""
WITH RECURSIVE due AS (
  SELECT loan_id, date_trunc('month', due_date)::DATE AS accrual_month,
         arg_max(expected_principal_due, due_date) AS principal FROM loan_schedule GROUP BY ALL),
chain AS (
  SELECT loan_id, interest_rate_annual, ({{first_month}})::DATE AS accrual_month,
         ({{first_opening}})::DECIMAL(14,2) AS opening
  FROM loans WHERE status = 'ACTIVE' AND accrual_month <= DATE '{{last}}'
  UNION ALL
  SELECT loan_id, interest_rate_annual, (accrual_month + INTERVAL 1 MONTH)::DATE,
         greatest(opening - coalesce(principal, 0), 0)
  FROM chain LEFT JOIN due USING (loan_id, accrual_month) WHERE accrual_month + INTERVAL 1 MONTH <= DATE '{{last}}')
SELECT loan_id, accrual_month, opening AS opening_principal,
       {interest_sql("opening")}::DECIMAL(14,2) AS interest_accrued, 0::DECIMAL(14,2) AS penalty_accrued,
       greatest(opening - coalesce(principal, 0), 0)::DECIMAL(14,2) AS closing_principal
FROM chain LEFT JOIN due USING (loan_id, accrual_month)
"""
_FROM_OPEN_MONTH = {
    "first_month": f"DATE '{COMING_MONTHS.start}'",
    "first_opening": f"""coalesce((SELECT closing_principal FROM accruals_monthly a WHERE a.loan_id = loans.loan_id
                         AND a.accrual_month = DATE '{month_start(OPEN_MONTH, -1)}'), principal_amount)""",
}


def preview_month_accrual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the monthly accrual: return the open month's row for every active loan without persisting it."""
    book = read_book(spark, data_dir)
    return accrual.accrue_month(book.loans, book.schedule, book.accruals, OPEN_MONTH)


PREVIEW_MONTH_ACCRUAL_SQL = _ROLLED_FORWARD.format(
    **_FROM_OPEN_MONTH, last=COMING_MONTHS.start
)


def accrue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the open month's accrual for every active loan and return the updated accruals table."""
    return accrue(scratch_store(spark, data_dir, "accrual"), OPEN_MONTH)


ACCRUE_MONTHLY_SQL = f"""
WITH fresh AS ({PREVIEW_MONTH_ACCRUAL_SQL})
SELECT * FROM accruals_monthly ANTI JOIN fresh USING (loan_id, accrual_month)
UNION ALL
SELECT coalesce(accrual_id, (SELECT coalesce(max(accrual_id), 0) FROM accruals_monthly)
                            + row_number() OVER (PARTITION BY accrual_id ORDER BY loan_id)), fresh.*
FROM fresh LEFT JOIN accruals_monthly USING (loan_id, accrual_month)
"""


def accrue_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accrue the open month and the next five months in one job, and return the rows written for them."""
    store = scratch_store(spark, data_dir, "accrual")
    accruals_df = accrue(store, COMING_MONTHS.start, COMING_MONTHS.end)
    in_range_df = accruals_df.filter(
        COMING_MONTHS.contains("accrual_month") & (dayofmonth("accrual_month") == 1)
    )
    return in_range_df.join(
        accrual.filter_active_loans(store.book().loans), "loan_id", "left_semi"
    ).drop("accrual_id")


ACCRUE_RANGE_SQL = _ROLLED_FORWARD.format(**_FROM_OPEN_MONTH, last=COMING_MONTHS.end)


def accrual_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or incorrect accruals for active loans in closed months."""
    book = read_book(spark, data_dir)
    return accrual.accrual_restatement(
        book.loans, book.schedule, book.accruals, LAST_CLOSED_DAY
    )


_FROM_LOAN_START = _ROLLED_FORWARD.format(
    first_month="last_day(start_date) + 1",
    first_opening="principal_amount",
    last=LAST_CLOSED_DAY,
)
ACCRUAL_RESTATEMENT_SQL = f"""
SELECT loan_id, accrual_month, if(accrual_id IS NULL, 'MISSING', 'DIFFERENT') AS issue,
       r.opening_principal, r.interest_accrued, r.closing_principal, a.interest_accrued AS stored_interest,
       (r.interest_accrued - coalesce(a.interest_accrued, 0))::DECIMAL(15,2) AS interest_change
FROM ({_FROM_LOAN_START}) r LEFT JOIN accruals_monthly a USING (loan_id, accrual_month)
WHERE accrual_id IS NULL OR r.opening_principal <> a.opening_principal
   OR r.interest_accrued <> a.interest_accrued OR r.closing_principal <> a.closing_principal
"""


def accrual_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check stored accruals for missing months, balance breaks and rows not dated the first of the month."""
    return accrual.accrual_continuity(read_book(spark, data_dir).accruals)


ACCRUAL_CONTINUITY_SQL = """
WITH proper AS (FROM accruals_monthly WHERE day(accrual_month) = 1),
steps AS (
  SELECT a.accrual_id, a.loan_id, a.accrual_month, b.accrual_month AS previous_month,
         (date_diff('month', b.accrual_month, a.accrual_month) - 1)::INT AS missing_months,
         (a.opening_principal - b.closing_principal)::DECIMAL(15,2) AS balance_jump
  FROM proper a ASOF JOIN proper b ON a.loan_id = b.loan_id AND a.accrual_month > b.accrual_month)
SELECT accrual_id, 'GAP' AS issue, * EXCLUDE (accrual_id) FROM steps WHERE missing_months > 0
UNION ALL SELECT accrual_id, 'BALANCE_BREAK', * EXCLUDE (accrual_id) FROM steps WHERE balance_jump <> 0
UNION ALL SELECT accrual_id, 'OFF_MONTH', loan_id, accrual_month, NULL, NULL, NULL
FROM accruals_monthly WHERE day(accrual_month) <> 1
"""


def generate_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate each loan's monthly amortization schedule from its contract terms, ignoring the stored schedule."""
    return schedules.generate_schedules(read_book(spark, data_dir).loans)


GENERATE_SCHEDULES_SQL = f"""
WITH parts AS (
  SELECT *, unnest(range(1, term_months + 1))::INT AS instalment_no,
         sign(principal_amount) * ((abs(principal_amount) * 100)::BIGINT // term_months) * 0.01 AS part
  FROM loans WHERE term_months >= 1),
opened AS (SELECT *, (principal_amount - part * (instalment_no - 1))::DECIMAL(14,2) AS opening_principal FROM parts)
SELECT loan_id, instalment_no, (date_trunc('month', start_date) + to_months(instalment_no))::DATE + 4 AS due_date,
       opening_principal,
       if(instalment_no = term_months, opening_principal, part)::DECIMAL(14,2) AS expected_principal_due,
       {interest_sql("opening_principal")}::DECIMAL(14,2) AS expected_interest_due, 5 AS grace_days
FROM opened
"""


def month_end_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the month-end close (post pending requests, accrue, audit, export) and return the new findings."""
    store = scratch_store(spark, data_dir, "close")
    return close_month(
        read_table(spark, data_dir, REQUESTS),
        store,
        OPEN_MONTH,
        AUDIT_PERIOD,
        DEFAULT_NOW,
    )


MONTH_END_CLOSE_SQL = f"""
WITH posted AS ({POST_TRANSACTIONS_SQL}), accrued AS ({ACCRUE_MONTHLY_SQL})
FROM (WITH loan_transactions AS (FROM posted), accruals_monthly AS (FROM accrued) FROM ({AUDIT_PERIOD_SQL}))
"""
