"""Credit queries: arrears, interest income, lender concentration and yield."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendtally.defaults import AUDIT_PERIOD, DEFAULT_NOW, LAST_CLOSED_DAY, OPEN_MONTH
from lendtally.operators import arrears, portfolio
from lendtally.queries.audit import INSTALMENTS_SQL
from lendtally.queries.common import IN_PERIOD, PERIOD_END, interest_sql
from lendtally.sources.parquet import read_book

_DUE_BY = """(SELECT coalesce(sum(s.expected_principal_due + s.expected_interest_due), 0)::DECIMAL(24,2)
   FROM loan_schedule s WHERE s.loan_id = x.loan_id AND s.due_date <= {})"""
_REPAID_BY = """(SELECT coalesce(sum(amount), 0)::DECIMAL(24,2) FROM loan_transactions t
   WHERE t.loan_id = x.loan_id AND txn_type = 'REPAYMENT' AND txn_date <= {})"""
_MONTHS_SINCE_START = (
    f"generate_series(date_trunc('month', start_date), {PERIOD_END}, INTERVAL 1 MONTH)"
)

MONTH_END_ARREARS_SQL = f"""
WITH steps AS (SELECT loan_id, due_date, {_DUE_BY.format("x.due_date")} AS running FROM loan_schedule x),
positions AS (
  SELECT *, {_DUE_BY.format("month_end")} AS due_to_date, {_REPAID_BY.format("month_end")} AS repaid_to_date
  FROM (SELECT loan_id, last_day(unnest({_MONTHS_SINCE_START})) AS month_end FROM loans) x),
behind AS (
  SELECT *, greatest(due_to_date - repaid_to_date, 0)::DECIMAL(24,2) AS arrears,
         (SELECT min(due_date) FROM steps WHERE steps.loan_id = positions.loan_id AND due_date <= month_end
          AND least(running, due_to_date) > repaid_to_date + 0.01) AS oldest_unpaid_date
  FROM positions)
SELECT *, coalesce(month_end - oldest_unpaid_date, 0)::INT AS days_past_due,
       ['CURRENT', 'DAYS_1_30', 'DAYS_31_60', 'DAYS_61_90', 'OVER_90'][least((days_past_due + 59) // 30, 5)]
         AS aging_bucket
FROM behind
"""


def arrears_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's arrears at the end of the audit period, bucketed by days past due."""
    return arrears.arrears_aging(read_book(spark, data_dir), AUDIT_PERIOD.end)


ARREARS_AGING_SQL = f"SELECT * EXCLUDE (month_end) FROM ({MONTH_END_ARREARS_SQL}) WHERE month_end = {PERIOD_END}"


def delinquency_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month roll rates between arrears aging buckets."""
    return arrears.delinquency_roll_rates(read_book(spark, data_dir), OPEN_MONTH)


DELINQUENCY_ROLL_RATES_SQL = f"""
WITH aged AS ({MONTH_END_ARREARS_SQL})
SELECT *, loan_count / sum(loan_count) OVER (PARTITION BY month_end, from_bucket) AS roll_rate
FROM (
  SELECT b.month_end, a.aging_bucket AS from_bucket, b.aging_bucket AS to_bucket, count(*) AS loan_count,
         sum(b.arrears)::DECIMAL(24,2) AS arrears
  FROM aged a JOIN aged b ON a.loan_id = b.loan_id AND b.month_end = last_day(a.month_end + 1) GROUP BY ALL)
"""


def shortfall_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify repayment shortfalls as timing differences, paid late or still unpaid."""
    book = read_book(spark, data_dir)
    return arrears.shortfall_triage(
        book.schedule, book.ledger, AUDIT_PERIOD, DEFAULT_NOW.date()
    )


SHORTFALL_TRIAGE_SQL = f"""
SELECT *, CASE WHEN due_to_date - paid_by_grace_end <= 0.01 THEN 'TIMING'
               WHEN due_to_date - paid_to_date <= 0.01 THEN 'CAUGHT_UP' ELSE 'UNPAID' END AS verdict
FROM (
  SELECT loan_id, due_date, (asked - received)::DECIMAL(24,2) AS shortfall,
         {_DUE_BY.format("x.due_date")} AS due_to_date,
         {_REPAID_BY.format("due_date + least(greatest(grace_days, 0), 4000000)")} AS paid_by_grace_end,
         {_REPAID_BY.format(f"DATE '{DEFAULT_NOW.date()}'")} AS paid_to_date
  FROM ({INSTALMENTS_SQL}) x WHERE due_date {IN_PERIOD} AND asked - received > 0.01)
"""


def missed_instalment_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of two or more consecutive instalments not paid in full on their due dates."""
    book = read_book(spark, data_dir)
    return arrears.missed_instalment_streaks(
        book.schedule, book.ledger, AUDIT_PERIOD.end
    )


MISSED_INSTALMENT_STREAKS_SQL = f"""
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY due_date DESC) AS from_end
  FROM ({INSTALMENTS_SQL}) WHERE due_date <= {PERIOD_END}),
missed AS (
  SELECT *, from_end + row_number() OVER (PARTITION BY loan_id ORDER BY due_date) AS streak
  FROM numbered WHERE asked - received > 0.01)
SELECT loan_id, min(due_date) AS first_due_date, max(due_date) AS last_due_date, count(*) AS instalments,
       sum(asked - received)::DECIMAL(24,2) AS total_shortfall, min(from_end) = 1 AS ongoing
FROM missed GROUP BY loan_id, streak HAVING instalments > 1
"""


def interest_income_by_lender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare accrued with scheduled interest, and accrued with posted penalties, by lender and month."""
    return portfolio.interest_income_by_lender(read_book(spark, data_dir), OPEN_MONTH)


INTEREST_INCOME_BY_LENDER_SQL = f"""
WITH items (loan_id, day, accrued, scheduled, fees_accrued, fees_posted) AS (
  SELECT loan_id, accrual_month, interest_accrued, 0, penalty_accrued, 0 FROM accruals_monthly
  UNION ALL SELECT loan_id, due_date, 0, expected_interest_due, 0, 0 FROM loan_schedule
  UNION ALL SELECT loan_id, txn_date, 0, 0, 0, amount FROM loan_transactions WHERE txn_type = 'PENALTY')
SELECT lender_company_id, date_trunc('month', day)::DATE AS income_month,
       sum(accrued)::DECIMAL(24,2) AS interest_accrued, sum(scheduled)::DECIMAL(24,2) AS interest_scheduled,
       sum(accrued - scheduled)::DECIMAL(24,2) AS interest_gap,
       sum(fees_accrued)::DECIMAL(24,2) AS penalty_accrued, sum(fees_posted)::DECIMAL(24,2) AS penalties_posted
FROM items JOIN loans USING (loan_id) WHERE day <= {PERIOD_END} GROUP BY ALL
"""


def lender_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the borrower concentration of each lender's outstanding principal."""
    book = read_book(spark, data_dir)
    return portfolio.lender_concentration(book.loans, book.accruals, LAST_CLOSED_DAY)


LENDER_CONCENTRATION_SQL = f"""
WITH balances AS (
  SELECT *, coalesce((SELECT arg_max(closing_principal, accrual_month) FROM accruals_monthly a
                      WHERE a.loan_id = loans.loan_id AND accrual_month <= DATE '{LAST_CLOSED_DAY}'),
                     principal_amount) AS balance
  FROM loans WHERE status = 'ACTIVE' AND start_date <= DATE '{LAST_CLOSED_DAY}'),
exposures AS (
  SELECT lender_company_id, borrower_company_id, count(*) AS deals, sum(balance) AS exposure,
         sum(balance) / sum(sum(balance)) OVER (PARTITION BY lender_company_id) AS part
  FROM balances WHERE balance > 0 GROUP BY lender_company_id, borrower_company_id)
SELECT lender_company_id, sum(deals)::BIGINT AS loan_count, count(*) AS borrower_count,
       sum(exposure)::DECIMAL(24,2) AS total_exposure,
       first(borrower_company_id ORDER BY exposure DESC, borrower_company_id) AS top_borrower_id,
       max(part) AS top_share, sum(part * part) AS concentration_index
FROM exposures GROUP BY lender_company_id
"""


def vintage_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative recovery by origination month and months on book."""
    book = read_book(spark, data_dir)
    return portfolio.vintage_recovery(book.loans, book.ledger, OPEN_MONTH)


VINTAGE_RECOVERY_SQL = f"""
WITH progress AS (
  SELECT *, {_REPAID_BY.format("month_end")} AS repaid
  FROM (SELECT *, last_day(unnest({_MONTHS_SINCE_START})) AS month_end FROM loans) x)
SELECT date_trunc('month', start_date)::DATE AS vintage_month,
       date_diff('month', start_date, month_end)::INT AS months_on_book, count(*) AS loan_count,
       sum(principal_amount)::DECIMAL(24,2) AS total_principal, sum(repaid)::DECIMAL(24,2) AS repaid_to_date,
       sum(repaid) / nullif(sum(principal_amount), 0) AS recovery_ratio
FROM progress GROUP BY ALL
"""


def loan_realised_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each closed or defaulted loan's realised annual yield from its dated cash flows."""
    book = read_book(spark, data_dir)
    return portfolio.loan_realised_yield(book.loans, book.ledger)


LOAN_REALISED_YIELD_SQL = """
WITH RECURSIVE flows AS (
  SELECT loan_id, flow, (txn_date - min(txn_date) OVER (PARTITION BY loan_id)) / 365 AS years
  FROM (SELECT loan_id, txn_date, sum(if(txn_type = 'DISBURSEMENT', -amount, amount)) AS flow
        FROM loan_transactions WHERE txn_type IN ('DISBURSEMENT', 'REPAYMENT', 'PENALTY') GROUP BY ALL)
  WHERE flow <> 0),
search AS (
  SELECT loan_id, 0.01::DOUBLE AS low, 100::DOUBLE AS high, 0 AS step FROM flows GROUP BY loan_id
  HAVING max(years) FILTER (flow < 0) < min(years) FILTER (flow > 0)
     AND sum(flow / pow(0.01, years)) >= 0 AND sum(flow / pow(100, years)) <= 0
  UNION ALL
  SELECT loan_id, if(worth > 0, (low + high) / 2, low), if(worth > 0, high, (low + high) / 2), step + 1
  FROM (SELECT loan_id, low, high, step, sum(flow / pow((low + high) / 2, years)) AS worth
        FROM search JOIN flows USING (loan_id) WHERE step < 60 GROUP BY ALL))
SELECT loan_id, count(flow) AS flow_days, coalesce(sum(flow), 0)::DECIMAL(24,2) AS net_cash, low AS annual_growth
FROM loans LEFT JOIN flows USING (loan_id) LEFT JOIN (FROM search WHERE step = 60) USING (loan_id)
WHERE status <> 'ACTIVE' GROUP BY ALL
"""


def payoff_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each loan's period-end payoff balance from actual cash flows, applying repayments to interest first."""
    book = read_book(spark, data_dir)
    return portfolio.payoff_balances(book.loans, book.ledger, OPEN_MONTH)


PAYOFF_BALANCES_SQL = f"""
WITH RECURSIVE cash AS (
  SELECT loan_id, last_day(greatest(txn_date, start_date)) AS month_end,
         sum(amount) FILTER (txn_type = 'REPAYMENT') AS repaid,
         sum(amount) FILTER (txn_type = 'DISBURSEMENT') AS lent
  FROM loan_transactions JOIN loans USING (loan_id) GROUP BY ALL),
state AS (
  SELECT loan_id, interest_rate_annual, last_day(start_date) AS month_end, 0::DECIMAL(24,2) AS principal_balance,
         0::DECIMAL(24,2) AS unpaid_interest, 0::DECIMAL(24,2) AS interest_charged
  FROM loans WHERE start_date <= {PERIOD_END}
  UNION ALL
  SELECT loan_id, interest_rate_annual, last_day(month_end + 1),
         principal_balance - coalesce(repaid, 0) + settled + coalesce(lent, 0),
         unpaid_interest + charge - settled, interest_charged + charge
  FROM (SELECT *, if(principal_balance > 0, {interest_sql("principal_balance")}, 0) AS charge,
               if(repaid > 0 AND unpaid_interest + charge > 0, least(repaid, unpaid_interest + charge), 0)
                 AS settled
        FROM state LEFT JOIN cash USING (loan_id, month_end) WHERE month_end <= {PERIOD_END}))
SELECT loan_id, principal_balance, unpaid_interest, interest_charged,
       (principal_balance + unpaid_interest)::DECIMAL(24,2) AS payoff_amount
FROM state WHERE month_end > {PERIOD_END}
"""
