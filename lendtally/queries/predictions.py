"""Scoring, forecasting and segmentation queries using models trained on the loan book."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendtally.defaults import AUDIT_PERIOD, OPEN_MONTH
from lendtally.models import anomalies, default_risk, forecasts, segments, txn_types
from lendtally.schema import REQUESTS
from lendtally.sources.parquet import read_book, read_table

# Loans originated before this date are mature enough for training; the rest are scored.
SCORED_FROM = date(2025, 1, 1)


def default_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the default probability of recent loans with a model trained on older closed or defaulted loans."""
    return default_risk.default_risk_scores(read_book(spark, data_dir), SCORED_FROM)


def instalment_miss_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which of the open month's instalments will not be paid in full on their due date."""
    return forecasts.instalment_miss_forecast(read_book(spark, data_dir), OPEN_MONTH)


def collections_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the repayments each lender will collect on existing loans in the open month."""
    return forecasts.collections_forecast(read_book(spark, data_dir), OPEN_MONTH)


def suggest_txn_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each posting request's most likely transaction type, so that incorrect types can be fixed."""
    book = read_book(spark, data_dir)
    return txn_types.suggest_txn_type(
        read_table(spark, data_dir, REQUESTS), book.ledger, book.loans
    )


def borrower_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster borrowers into five segments by size, pricing and payment behaviour."""
    return segments.borrower_segments(read_book(spark, data_dir), AUDIT_PERIOD.end)


def ledger_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each ledger entry is for its transaction type, and identify the feature responsible."""
    return anomalies.ledger_anomaly_scores(read_book(spark, data_dir))
