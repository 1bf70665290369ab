"""Summaries of recomputed audit findings, for management reporting and rule tuning."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from lendtally.defaults import AUDIT_PERIOD
from lendtally.operators import audit_summaries, rules
from lendtally.queries.audit import (
    AUDIT_PERIOD_SQL,
    IN_PERIOD_MONTHS,
    INSTALMENTS_SQL,
    LATE_PAIRS_SQL,
    PASS_THROUGH_SHORTFALL_SQL,
    RECOMPUTED_INTEREST_SQL,
    REPAYMENT_SHORTFALL_SQL,
)
from lendtally.queries.common import IN_PERIOD
from lendtally.sources.parquet import read_book


def findings_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up findings by lender, severity and rule, with subtotals."""
    book = read_book(spark, data_dir)
    return audit_summaries.findings_rollup(
        rules.audit_book(book, AUDIT_PERIOD), book.loans
    )


FINDINGS_ROLLUP_SQL = f"""
SELECT ['RULE', 'SEVERITY', 'LENDER', 'TOTAL'][1 + bit_count(grouping(lender_company_id, severity, rule_code))]
         AS group_level,
       lender_company_id, severity, rule_code, count(*) AS finding_count, count(DISTINCT loan_id) AS loan_count,
       list_sum([loan[2] FOR loan IN list(DISTINCT (loan_id, principal_amount))])::DECIMAL(24,2)
         AS flagged_principal,
       coalesce(sum(abs(delta_value)), 0)::DECIMAL(24,2) AS abs_delta
FROM ({AUDIT_PERIOD_SQL}) JOIN loans USING (loan_id)
GROUP BY ROLLUP (lender_company_id, severity, rule_code) HAVING count(*) > 0
"""


def top_shortfalls_per_lender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lender's top ten loans by total shortfall."""
    book = read_book(spark, data_dir)
    shortfalls_df = rules.find_pass_through_shortfalls(
        book.ledger, AUDIT_PERIOD
    ).unionByName(
        rules.find_repayment_shortfalls(book.schedule, book.ledger, AUDIT_PERIOD)
    )
    return audit_summaries.top_shortfalls_per_lender(
        shortfalls_df, book.loans, book.companies
    )


TOP_SHORTFALLS_PER_LENDER_SQL = f"""
WITH gaps AS (
  SELECT loan_id, sum(if(rule_code = 'R001', delta_value, 0))::DECIMAL(24,2) AS pass_through_gap,
         sum(if(rule_code = 'R002', delta_value, 0))::DECIMAL(24,2) AS repayment_gap,
         sum(delta_value)::DECIMAL(24,2) AS total_gap
  FROM (({PASS_THROUGH_SHORTFALL_SQL}) UNION ALL ({REPAYMENT_SHORTFALL_SQL})) GROUP BY loan_id)
SELECT lender_company_id,
       (row_number() OVER (PARTITION BY lender_company_id ORDER BY total_gap DESC, loan_id))::INT
         AS worklist_rank,
       loan_id, name AS borrower_name, pass_through_gap, repayment_gap, total_gap
FROM gaps JOIN loans USING (loan_id) LEFT JOIN companies ON company_id = borrower_company_id
QUALIFY worklist_rank <= 10
"""


def intermediary_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each intermediary's findings per rule and rank intermediaries by their share of flagged loans."""
    book = read_book(spark, data_dir)
    findings_df = rules.audit_book(book, AUDIT_PERIOD)
    return audit_summaries.intermediary_scorecard(
        findings_df, book.loans, book.companies
    )


INTERMEDIARY_SCORECARD_SQL = f"""
WITH cards AS (
  SELECT intermediary_company_id, name, count(DISTINCT loan_id) AS loan_count,
         count(*) FILTER (rule_code = 'R001') AS r001_count, count(*) FILTER (rule_code = 'R002') AS r002_count,
         count(*) FILTER (rule_code = 'R003') AS r003_count, count(*) FILTER (rule_code = 'R004') AS r004_count,
         count(*) FILTER (rule_code = 'R005') AS r005_count,
         count(DISTINCT loan_id) FILTER (rule_code IS NOT NULL) AS flagged_loans
  FROM loans LEFT JOIN ({AUDIT_PERIOD_SQL}) USING (loan_id)
  LEFT JOIN companies ON company_id = intermediary_company_id GROUP BY ALL)
SELECT *, flagged_loans / loan_count AS flagged_share,
       (SELECT 1 + count(*) FROM cards worse
        WHERE worse.flagged_loans * own.loan_count > own.flagged_loans * worse.loan_count) AS share_rank
FROM cards own
"""


def audit_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the findings each rule would produce across a range of threshold values."""
    return audit_summaries.threshold_sweep(
        read_book(spark, data_dir),
        AUDIT_PERIOD,
        shortfall_tolerances=[Decimal(value) for value in ("0", "0.01", "1", "100")],
        lookback_days=[15, 27, 45, 90],
        penalty_days=[0, 3, 7, 14],
        accrual_tolerances=[Decimal(value) for value in ("0", "0.50", "5", "50")],
    )


AUDIT_THRESHOLD_SWEEP_SQL = f"""
WITH settings (threshold_name, threshold_value) AS (
  SELECT 'SHORTFALL_TOLERANCE', unnest([0, 0.01, 1, 100])
  UNION ALL SELECT 'LOOKBACK_DAYS', unnest([15, 27, 45, 90])
  UNION ALL SELECT 'PENALTY_DAYS', unnest([0, 3, 7, 14])
  UNION ALL SELECT 'ACCRUAL_TOLERANCE', unnest([0, 0.50, 5, 50])),
late AS (FROM ({LATE_PAIRS_SQL}) WHERE txn_date {IN_PERIOD}),
facts (name, loan_id, measure) AS (
  SELECT 'SHORTFALL_TOLERANCE', loan_id, asked - received FROM ({INSTALMENTS_SQL}) WHERE due_date {IN_PERIOD}
  UNION ALL SELECT 'LOOKBACK_DAYS', loan_id, delay FROM late WHERE wait > 3
  UNION ALL SELECT 'PENALTY_DAYS', loan_id, wait FROM late WHERE delay <= 45
  UNION ALL SELECT 'ACCRUAL_TOLERANCE', loan_id, abs(owed - booked) FROM ({RECOMPUTED_INTEREST_SQL})
  WHERE accrual_month {IN_PERIOD_MONTHS})
SELECT threshold_name, threshold_value::DECIMAL(5,2) AS threshold_value,
       count(loan_id) AS finding_count, count(DISTINCT loan_id) AS loan_count
FROM settings LEFT JOIN facts ON name = threshold_name AND (measure > threshold_value) = (name <> 'LOOKBACK_DAYS')
GROUP BY ALL
"""
