from __future__ import annotations

import pytest

from lendtally.queries import estimates
from tests.compare import open_duckdb, collect_rows


@pytest.mark.parametrize("book", ["medium_dir", "odd_dir"])
def test_distinct_loans_are_estimated_within_five_percent(request, spark, book):
    folder = request.getfixturevalue(book)
    exact_counts = open_duckdb(folder).sql("""
        WITH t AS (SELECT *, date_trunc('month', txn_date)::DATE AS month FROM loan_transactions)
        SELECT txn_type, month, count(*), count(DISTINCT loan_id),
               (SELECT count(DISTINCT loan_id) FROM t y
                WHERE y.txn_type = t.txn_type AND date_diff('month', y.month, t.month) BETWEEN 0 AND 11)
        FROM t GROUP BY txn_type, month ORDER BY ALL
        """)
    for estimated, exact in zip(
        collect_rows(estimates.approx_active_loans(spark, folder)),
        exact_counts.fetchall(),
        strict=True,
    ):
        assert estimated[:3] == exact[:3]
        assert all(
            abs(estimated[i] - exact[i]) <= max(2, 0.05 * exact[i]) for i in (3, 4)
        )


def test_known_ref_screen_has_no_false_negatives_and_few_false_positives(
    spark, medium_dir, odd_dir
):
    for folder in (medium_dir, odd_dir):
        expected = open_duckdb(folder).sql("""
            SELECT DISTINCT seq, loan_id IS NULL OR txn_type IS NULL OR external_ref IS NULL, EXISTS (
              FROM loan_transactions t WHERE t.loan_id = r.loan_id AND t.txn_type = upper(r.txn_type)
              AND lower(t.external_ref) = lower(r.external_ref))
            FROM posting_requests r ORDER BY seq
            """)
        screened_rows, false_positives = (
            collect_rows(estimates.approx_known_ref_screen(spark, folder)),
            0,
        )
        for (seq, maybe_known), (expected_seq, has_null_key, is_known) in zip(
            screened_rows, expected.fetchall(), strict=True
        ):
            assert (
                seq == expected_seq
                and (maybe_known or not is_known)
                and not (maybe_known and has_null_key)
            )
            false_positives += maybe_known and not is_known
        assert any(
            maybe_known for _, maybe_known in screened_rows
        ) and false_positives <= 0.01 * len(screened_rows)
