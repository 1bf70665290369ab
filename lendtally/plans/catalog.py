"""Registration of the investigation views, making them available to every session that shares the catalog.

The views are defined once and reference the book's tables by name; the store keeps those tables up to date in the
catalog. With a metastore the views are permanent; otherwise they last until the application ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from lendtally.functions.frames import union_all
from lendtally.functions.money import sum_amount
from lendtally.plans.reports import REPORTS
from lendtally.sources.store import BookStore

# Catalog views must be defined in SQL. These return the same rows as the DataFrame functions in `operators.views`.
VIEW_DEFINITIONS = {
    "transactions": "SELECT * FROM {book}.loan_transactions",
    "vw_findings": """
        SELECT finding_id, external_ref, found.* EXCEPT (finding_id)
        FROM {book}.audit_findings found JOIN {book}.loans ON found.loan_id = loans.loan_id
    """,
    "vw_loan_cashflow_summary": """
        WITH totals AS (
            SELECT * FROM (SELECT loan_id, txn_type, amount FROM {book}.loan_transactions)
            PIVOT (sum(amount) FOR txn_type IN ('DISBURSEMENT', 'PASS_THROUGH', 'REPAYMENT', 'PENALTY')))
        SELECT loan_id, external_ref, nvl(DISBURSEMENT, 0) AS total_disbursed,
               nvl(PASS_THROUGH, 0) AS total_passed_through, nvl(REPAYMENT, 0) AS total_repaid,
               nvl(PENALTY, 0) AS total_penalties
        FROM {book}.loans LEFT JOIN totals USING (loan_id)
    """,
    "vw_schedule_vs_paid": """
        WITH daily AS (
            SELECT loan_id, txn_date AS due_date, sum(amount) AS paid
            FROM {book}.loan_transactions WHERE txn_type = 'REPAYMENT' GROUP BY ALL)
        SELECT loan_id, external_ref, due_date, expected_principal_due + expected_interest_due AS expected_due,
               nvl(paid, 0) AS actual_paid
        FROM {book}.loan_schedule LEFT JOIN daily USING (loan_id, due_date) JOIN {book}.loans USING (loan_id)
    """,
    # Join the ledger and schedule directly from their scans so adaptive query execution can split skewed loans.
    "vw_late_repayments": """
        WITH repayments AS (
            SELECT loan_id, txn_date AS repayment_date, amount
            FROM {book}.loan_transactions WHERE txn_type = 'REPAYMENT')
        SELECT loan_id, external_ref, due_date, grace_days, repayment_date,
               datediff(repayment_date, due_date) AS days_after_due, amount
        FROM repayments JOIN {book}.loan_schedule USING (loan_id) JOIN {book}.loans USING (loan_id)
        WHERE datediff(repayment_date, due_date) > greatest(grace_days, -1)
    """,
}


def register_views(store: BookStore, database: str) -> None:
    """Register the store's tables in ``database`` and create or replace the views over them."""
    store.register(database)
    for name, query in VIEW_DEFINITIONS.items():
        store.spark.sql(
            f"CREATE OR REPLACE VIEW {database}.{name} AS {query.format(book=database)}"
        )


def compute_view_totals(spark: SparkSession, database: str) -> DataFrame:
    """Return the current row count and control total per loan for each report view in ``database``."""
    return union_all(
        spark.sql(
            "SELECT * FROM IDENTIFIER(:view)",
            {"view": f"{database}.{report.view_name}"},
        )
        .groupBy(lit(report.view_name).alias("view_name"), "loan_id")
        .agg(
            count("*").alias("row_count"),
            sum_amount(report.control_column).alias("control_total"),
        )
        for report in REPORTS
    )
