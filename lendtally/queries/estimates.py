"""Approximate queries backed by sketches of the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendtally.operators import sketches
from lendtally.plans.posting import screen_requests
from lendtally.queries.common import scratch_store
from lendtally.schema import REQUESTS
from lendtally.sources.parquet import read_book, read_table


def approx_active_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct loan count for each transaction type, per month and over the trailing year."""
    return sketches.estimate_active_loans(read_book(spark, data_dir).ledger)


def approx_payment_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the p50, p90, p99 and maximum repayment delay per intermediary, in days after the due date."""
    return sketches.compute_payment_delay_quantiles(read_book(spark, data_dir))


APPROX_PAYMENT_DELAY_QUANTILES_SQL = """
WITH sorted AS (
  SELECT intermediary_company_id, count(*) AS repayments, list_sort(list((txn_date - due_date)::INT)) AS delays
  FROM loan_transactions t ASOF JOIN loan_schedule s ON t.loan_id = s.loan_id AND txn_date >= due_date
  JOIN loans ON loans.loan_id = t.loan_id WHERE txn_type = 'REPAYMENT' AND amount > 0 GROUP BY ALL)
SELECT intermediary_company_id, repayments, delays[(repayments * 50 + 99) // 100] AS p50_delay,
       delays[(repayments * 90 + 99) // 100] AS p90_delay, delays[(repayments * 99 + 99) // 100] AS p99_delay,
       delays[-1] AS max_delay
FROM sorted
"""


def approx_busiest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: loans, payers and payees that each account for at least 1% of ledger entries."""
    return sketches.find_frequent_accounts(read_book(spark, data_dir).ledger)


APPROX_BUSIEST_ACCOUNTS_SQL = """
SELECT account_kind, account_id, count(*) AS estimated_entries, total_entries
FROM (SELECT unnest(['LOAN', 'PAYER', 'PAYEE']) AS account_kind, total_entries,
             unnest([loan_id, from_company_id, to_company_id]) AS account_id
      FROM (SELECT *, count(*) OVER () AS total_entries FROM loan_transactions))
GROUP BY ALL HAVING count(*) * 100 >= total_entries
"""


def approx_known_ref_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag requests that may already have been posted, using a persisted sketch of the ledger's references."""
    return screen_requests(
        read_table(spark, data_dir, REQUESTS), scratch_store(spark, data_dir, "screen")
    )
