"""Test each streaming job with out-of-order input across micro-batches, a mid-batch failure and two restarts."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from lendtally import read_book
from lendtally.cli import STREAMS
from lendtally.defaults import AUDIT_PERIOD
from lendtally.queries import streams
from lendtally.sources.parquet import stream_table
from tests.builders import (
    PARTIES,
    entry,
    make_instalment,
    loan,
    make_request,
    write_rows,
)
from tests.compare import assert_matches_sql, get_physical_plan, collect_rows
from tests.odd_book import generate_edge_case_tables

# Maps each stream to the reference SQL for its final result and the last table it writes.
EXPECTED_OUTPUTS = {
    "cashflow": (streams.STREAM_CASHFLOW_SUMMARY_SQL, "totals"),
    "duplicates": (streams.STREAM_DUPLICATE_REPAYMENTS_SQL, "groups"),
    "pass-through": (streams.STREAM_PASS_THROUGH_WATCH_SQL, "alerts"),
    "late": (streams.STREAM_LATE_WITHOUT_PENALTY_SQL, "alerts"),
    "shortfall": (streams.STREAM_REPAYMENT_SHORTFALL_SQL, "underpaid"),
    "posting": (streams.STREAM_POST_TRANSACTIONS_SQL, "posted"),
    "health": (streams.STREAM_POSTING_HEALTH_SQL, "windows"),
    "sessions": (streams.STREAM_POSTING_SESSIONS_SQL, "sessions"),
}


class StreamHarness:
    """Write input files for a stream and run a new job instance each time to simulate a process restart."""

    def __init__(self, spark, name: str, book_dir: str, work_dir) -> None:
        self.spark = spark
        self.folder = work_dir
        self.files = 0
        self.table, make_job = STREAMS[name]
        self.new_job = lambda: make_job(
            (spark, work_dir / "job"), read_book(spark, book_dir), AUDIT_PERIOD
        )

    def deliver(self, *batches: list[dict]):
        for batch in batches:
            self.files += 1
            write_rows(
                self.folder / f"{self.table.name}.parquet" / f"{self.files}.parquet",
                self.table.name,
                batch,
            )
        return self.new_job().catch_up(
            stream_table(self.spark, self.folder, self.table, files_per_batch=1)
        )


@pytest.mark.parametrize("name", STREAMS)
def test_result_is_independent_of_input_order_batching_and_restarts(
    spark, odd_dir, tmp_path, stop_before_commit, name
):
    reference_sql, last_table = EXPECTED_OUTPUTS[name]
    harness = StreamHarness(spark, name, odd_dir, tmp_path)
    input_rows = generate_edge_case_tables(seed=1)[harness.table.name]
    Random(2).shuffle(input_rows)
    stop_before_commit(f"job/{last_table}/", nth=3 if name == "shortfall" else 2)
    with pytest.raises(StreamingQueryException, match="stopped before committing"):
        harness.deliver(input_rows[0::3], input_rows[1::3])
    harness.deliver()
    assert_matches_sql(harness.deliver(input_rows[2::3]), reference_sql, odd_dir)


@pytest.mark.parametrize("name", ["duplicates", "posting", "health", "sessions"])
def test_replaying_written_batch_is_idempotent(spark, odd_dir, tmp_path, name):
    harness = StreamHarness(spark, name, odd_dir, tmp_path)
    job = harness.new_job()
    batch_df = job.prepare(
        spark.read.parquet(f"{odd_dir}/{harness.table.name}.parquet")
    )
    for _ in range(2):
        job.apply(batch_df, "batch-0")
    assert_matches_sql(job.read(), EXPECTED_OUTPUTS[name][0], odd_dir)


def test_late_request_with_lower_seq_replaces_posted_duplicate(
    spark, folder_of, tmp_path
):
    harness = StreamHarness(
        spark, "posting", folder_of(companies=PARTIES, loans=[loan(1)]), tmp_path
    )
    assert collect_rows(
        harness.deliver([make_request(9, external_ref="Wire")]), "seq"
    ) == [(9,)]
    assert collect_rows(
        harness.deliver(
            [make_request(4, external_ref="WIRE"), make_request(9, external_ref="Wire")]
        ),
        "seq",
    ) == [(4,)]
    assert collect_rows(harness.new_job().rejected.read(), "seq", "reject_reason") == [
        (9, "Duplicate external_ref")
    ]


def test_posted_table_is_semi_joined_on_batch_keys_before_shuffle(
    spark, folder_of, tmp_path
):
    folder = folder_of(
        companies=PARTIES,
        loans=[loan(1)],
        posting_requests=[make_request(3, external_ref="A")],
    )
    harness = StreamHarness(spark, "posting", folder, tmp_path)
    harness.deliver(
        [make_request(1, external_ref="a")], [make_request(2, external_ref="b")]
    )
    matched_df = harness.new_job().holders_of_keys(
        spark.read.parquet(f"{folder}/posting_requests.parquet")
    )
    plan = get_physical_plan(matched_df)
    assert plan.index("Exchange hashpartitioning(seq") < plan.index(
        "LeftSemi"
    ) and collect_rows(matched_df, "seq") == [(1,)]


def test_late_request_merges_two_sessions(spark, empty_dir, tmp_path):
    harness = StreamHarness(spark, "sessions", empty_dir, tmp_path)
    times_by_seq = {1: "10:00:00", 2: "11:00:00", 3: "11:30:01", 4: "10:30:00"}
    *initial_requests, late_request = (
        make_request(seq, submitted_at=f"2026-02-01 {time}")
        for seq, time in times_by_seq.items()
    )
    assert collect_rows(harness.deliver(initial_requests), "first_seq", "requests") == [
        (1, 1),
        (2, 1),
        (3, 1),
    ]
    assert collect_rows(harness.deliver([late_request]), "first_seq", "requests") == [
        (1, 3),
        (3, 1),
    ]


def test_reversal_reopens_paid_instalment(spark, folder_of, tmp_path):
    harness = StreamHarness(
        spark,
        "shortfall",
        folder_of(loan_schedule=[make_instalment(1, "2025-11-05")]),
        tmp_path,
    )
    assert harness.deliver([entry(1, "2025-11-05")]).isEmpty()
    assert collect_rows(
        harness.deliver([entry(1, "2025-11-05", amount="-40.00")]),
        "payments",
        "shortfall",
    ) == [(2, 40)]
