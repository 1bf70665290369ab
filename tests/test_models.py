"""Test model quality on held-out data and check for data leakage."""

from __future__ import annotations

from datetime import date
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, pmod, translate, when

from lendtally import read_book
from lendtally.defaults import AUDIT_PERIOD, OPEN_MONTH
from lendtally.models import anomalies, default_risk, forecasts, segments, txn_types
from lendtally.schema import LEDGER, LOANS, REQUESTS
from lendtally.sources.parquet import read_table
from tests.builders import entry, loan, make_request, write_tables
from tests.compare import assert_same_rows, sort_rows, open_duckdb, collect_rows
from tests.learnable_book import generate_training_tables

SCORING_START_DATE = date(2025, 1, 1)


@pytest.fixture(scope="module", params=["sample", "built"])
def folder(request, medium_dir, tmp_path_factory) -> str:
    if request.param == "sample":
        return medium_dir
    return write_tables(
        tmp_path_factory.mktemp("learnable"), generate_training_tables(seed=1)
    )


@pytest.fixture
def book(spark, folder):
    return read_book(spark, folder)


def roc_auc(scores_and_labels: list[tuple[float, bool]]) -> float:
    positives = np.array([score for score, label in scores_and_labels if label])
    negatives = np.sort([score for score, label in scores_and_labels if not label])
    negatives_below = (
        np.searchsorted(negatives, positives, "left")
        + np.searchsorted(negatives, positives, "right")
    ) / 2
    return negatives_below.mean() / len(negatives)


def remove_future_data(book):
    historical_book = book.with_table(
        LEDGER, book.ledger.filter("year(txn_date) < 2026")
    )
    return historical_book.with_table(
        LOANS, book.loans.withColumn("status", lit("ACTIVE"))
    )


def test_default_risk_meets_auc_threshold_without_leakage(book):
    scores_df = default_risk.default_risk_scores(book, SCORING_START_DATE)
    in_scoring_set = col("start_date") >= SCORING_START_DATE
    valid_scores_df = scores_df.filter("default_probability BETWEEN 0 AND 1")
    assert collect_rows(valid_scores_df, "loan_id") == collect_rows(
        book.loans.filter(in_scoring_set), "loan_id"
    )
    labeled_df = scores_df.join(book.loans.filter("status != 'ACTIVE'"), "loan_id")
    assert (
        roc_auc(
            collect_rows(
                labeled_df.selectExpr("default_probability", "status = 'DEFAULT'")
            )
        )
        >= 0.70
    )

    ledger_with_start_df = book.ledger.join(
        book.loans.select("loan_id", "start_date"), "loan_id"
    )
    masked_book = book.with_table(
        LEDGER,
        ledger_with_start_df.filter("datediff(txn_date, start_date) <= 90").drop(
            "start_date"
        ),
    )
    masked_status = when(in_scoring_set, "DEFAULT").otherwise(col("status"))
    masked_book = masked_book.with_table(
        LOANS, book.loans.withColumn("status", masked_status)
    )
    assert collect_rows(
        default_risk.default_risk_scores(masked_book, SCORING_START_DATE)
    ) == collect_rows(scores_df)


def test_default_risk_is_constant_when_training_set_has_no_defaults(book_of):
    book = book_of(
        loans=[
            loan(1, start_date="2024-01-01", status="CLOSED"),
            loan(2),
            loan(3, "5.00", "0.9000"),
        ]
    )
    assert (
        len(
            set(
                collect_rows(
                    default_risk.default_risk_scores(book, SCORING_START_DATE),
                    "default_probability",
                )
            )
        )
        == 1
    )


def test_instalment_miss_forecast_is_calibrated_without_leakage(book):
    forecast_df = forecasts.instalment_miss_forecast(book, OPEN_MONTH)
    scores_and_labels = collect_rows(forecast_df, "short_probability", "was_short")
    assert (
        len(scores_and_labels)
        == book.schedule.filter("trunc(due_date, 'month') = DATE '2026-01-01'").count()
    )
    assert roc_auc(scores_and_labels) >= 0.60
    assert (
        abs(
            np.mean(
                [
                    probability - was_short
                    for probability, was_short in scores_and_labels
                ]
            )
        )
        <= 0.08
    )
    masked_forecast_df = forecasts.instalment_miss_forecast(
        remove_future_data(book), OPEN_MONTH
    )
    assert collect_rows(masked_forecast_df.drop("was_short")) == collect_rows(
        forecast_df.drop("was_short")
    )


def test_collections_forecast_beats_naive_baseline_without_leakage(book, folder):
    forecast_df = forecasts.collections_forecast(book, OPEN_MONTH)
    previous, predicted, actual = np.array(
        collect_rows(forecast_df, *forecast_df.columns[2:]), dtype=float
    ).T
    assert (
        predicted.min() >= 0
        and abs(predicted - actual).sum() < abs(previous - actual).sum()
    )
    expected_totals = open_duckdb(folder).sql("""
        WITH items (loan_id, kind, day, amount) AS (
          SELECT loan_id, 'DUE', due_date, expected_principal_due + expected_interest_due FROM loan_schedule
          UNION ALL SELECT loan_id, txn_type, txn_date, amount FROM loan_transactions)
        SELECT lender_company_id, sum(if(kind = 'DUE' AND last_day(day) = '2026-01-31', amount, 0)),
               sum(if(kind = 'REPAYMENT' AND last_day(day) = '2025-12-31', amount, 0)),
               sum(if(kind = 'REPAYMENT' AND last_day(day) = '2026-01-31', amount, 0))
        FROM loans LEFT JOIN items USING (loan_id) WHERE start_date < '2026-01-01' GROUP BY ALL
        """)
    assert collect_rows(forecast_df.drop("forecast_amount")) == sort_rows(
        expected_totals.fetchall()
    )
    masked_forecast_df = forecasts.collections_forecast(
        remove_future_data(book), OPEN_MONTH
    )
    assert collect_rows(masked_forecast_df.drop("actual_amount")) == collect_rows(
        forecast_df.drop("actual_amount")
    )


def test_txn_type_suggestions_are_accurate_and_ignore_case_and_declared_type(
    spark, book, folder
):
    requests_df = read_table(spark, folder, REQUESTS)
    suggestions_df = txn_types.suggest_txn_type(requests_df, book.ledger, book.loans)
    assert collect_rows(
        suggestions_df.filter("confidence BETWEEN 0.2 AND 1"), "seq"
    ) == collect_rows(requests_df.select("seq").distinct())
    type_pairs = collect_rows(
        suggestions_df.filter("declared_type IS NOT NULL"),
        "declared_type",
        "suggested_type",
    )
    assert (
        np.mean([declared == suggested for declared, suggested in type_pairs]) >= 0.92
    )

    letters = "abcdefghijklmnopqrstuvwxyz"
    uppercase_notes = translate("notes", letters, letters.upper())
    modified_requests_df = requests_df.withColumns(
        {"txn_type": lit("PENALTY"), "notes": uppercase_notes}
    )
    modified_suggestions_df = txn_types.suggest_txn_type(
        modified_requests_df, book.ledger, book.loans
    )
    assert collect_rows(modified_suggestions_df.drop("declared_type")) == collect_rows(
        suggestions_df.drop("declared_type")
    )


def test_rare_token_determines_txn_type_in_large_vocabulary(spark, folder_of):
    common_tokens = " ".join(map("".join, product("abcdefghijklm", repeat=5)))
    ledger = [
        entry(1, "2025-11-05", txn_type, notes=f"{common_tokens} {txn_type}")
        for txn_type in ("PENALTY", "REPAYMENT")
    ]
    requests = [make_request(1, notes="penalty"), make_request(2, notes="repayment")]
    folder = folder_of(loan_transactions=ledger, posting_requests=requests)
    book = read_book(spark, folder)
    suggestions_df = txn_types.suggest_txn_type(
        read_table(spark, folder, REQUESTS), book.ledger, book.loans
    )
    assert collect_rows(suggestions_df, "seq", "suggested_type") == [
        (1, "PENALTY"),
        (2, "REPAYMENT"),
    ]


def test_borrower_segments_have_correct_features_and_compact_clusters(book, folder):
    segment_rows = collect_rows(segments.borrower_segments(book, AUDIT_PERIOD.end))
    expected_profiles = open_duckdb(folder).sql("""
        SELECT borrower_company_id, count(*), sum(principal_amount), avg(interest_rate_annual),
               coalesce(sum(short) / sum(due), 0)
        FROM loans LEFT JOIN (
          SELECT loan_id, count(*) AS due, count(*) FILTER (expected_principal_due + expected_interest_due > 0.01 + (
            SELECT coalesce(sum(amount), 0) FROM loan_transactions t
            WHERE t.loan_id = s.loan_id AND txn_date = due_date AND txn_type = 'REPAYMENT')) AS short
          FROM loan_schedule s WHERE due_date <= '2026-01-31' GROUP BY loan_id) USING (loan_id)
        GROUP BY ALL
        """)
    assert_same_rows(
        [row[:-1] for row in segment_rows], sort_rows(expected_profiles.fetchall())
    )

    _, loan_count, principal, rate, shortfall_rate, segment = np.array(
        segment_rows, dtype=float
    ).T
    features = np.column_stack(
        [np.log(loan_count), np.log1p(principal.clip(0)), rate, shortfall_rate]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segment) == set(range(5))
    squared_distances = np.array(
        [
            ((features - features[segment == k].mean(axis=0)) ** 2).sum(axis=1)
            for k in range(5)
        ]
    )
    assert np.mean(squared_distances.argmin(axis=0) == segment) >= 0.95
    assert (
        squared_distances[segment.astype(int), range(len(features))].sum()
        <= (features**2).sum() / 2
    )


def test_borrowers_with_identical_features_share_a_segment(book_of):
    book = book_of(
        loans=[
            loan(index, 10 ** (index % 2), borrower_company_id=index)
            for index in range(6)
        ]
    )
    segment_rows = collect_rows(
        segments.borrower_segments(book, AUDIT_PERIOD.end), "total_principal", "segment"
    )
    assert (
        len(segment_rows) == 6
        and len(set(segment_rows)) == len({segment for _, segment in segment_rows}) == 2
    )


def test_injected_anomalies_are_detected_with_correct_reason(book):
    anomaly_type = get(
        lit(["SIZE", "SIGN", "PARTIES", "ENTRY_LAG"]), pmod(F.hash("txn_id"), lit(800))
    )

    def inject_anomaly(target_type: str, column: str, value):
        return when(anomaly_type == target_type, value).otherwise(col(column))

    corrupted_ledger_df = (
        book.ledger.withColumn(
            "amount", inject_anomaly("SIZE", "amount", col("amount") * 100)
        )
        .withColumn("amount", inject_anomaly("SIGN", "amount", -col("amount")))
        .withColumn(
            "to_company_id", inject_anomaly("PARTIES", "to_company_id", lit(-1))
        )
        .withColumn(
            "created_at",
            inject_anomaly(
                "ENTRY_LAG", "created_at", expr("created_at + INTERVAL 200 DAYS")
            ),
        )
    )
    scores_df = anomalies.ledger_anomaly_scores(
        book.with_table(LEDGER, corrupted_ledger_df)
    )
    scored_rows = collect_rows(
        scores_df.withColumn("fault", anomaly_type),
        "fault",
        "main_reason",
        "anomaly_score",
    )
    assert len(scored_rows) == book.ledger.count()
    assert (
        roc_auc(
            [
                (score, injected_type is not None)
                for injected_type, _, score in scored_rows
            ]
        )
        >= 0.90
    )
    assert (
        np.mean(
            [
                injected_type == reason
                for injected_type, reason, _ in scored_rows
                if injected_type
            ]
        )
        >= 0.80
    )
