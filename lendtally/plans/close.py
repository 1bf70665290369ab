"""The month-end close: post, accrue, audit and export."""

from __future__ import annotations

from dataclasses import astuple
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lendtally.functions.dates import timestamp_literal
from lendtally.operators.rules import FINDING_COLUMNS, DEFAULT_THRESHOLDS, Thresholds
from lendtally.period import Period
from lendtally.plans.accrual import accrue
from lendtally.plans.audit import run_audit
from lendtally.plans.posting import post_transactions
from lendtally.plans.reports import write_reports
from lendtally.schema import FINDINGS
from lendtally.sources.files import HadoopDirectory
from lendtally.sources.store import BookStore


def close_month(
    requests: DataFrame,
    store: BookStore,
    month: date,
    period: Period,
    run_timestamp: datetime,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Close ``month`` in ``store``, write reports to its ``reports`` directory and return the new findings.

    Each stage reads the tables as updated by the previous one. A rerun with the same month, period, timestamp
    and thresholds skips completed stages. Stages are idempotent, so an interrupted one is safe to retry.
    """
    stages = {
        "post": lambda: post_transactions(requests, store, run_timestamp),
        "accrue": lambda: accrue(store, month),
        "audit": lambda: run_audit(store, period, run_timestamp, thresholds),
        "export": lambda: write_reports(store.spark, store.book(), store.reports),
    }
    run_id = f"{month:%Y-%m}_{period.start or 'all'}_{period.end}_{run_timestamp:%Y%m%dT%H%M%S}"
    marker_dir = HadoopDirectory(
        store.spark,
        store.path(f"_closes/{'_'.join(map(str, astuple(thresholds)))}/{run_id}"),
    )
    for stage, run_stage in stages.items():
        if not marker_dir.holds_file(stage):
            run_stage()
            marker_dir.create_marker(stage)
    return (
        store.read(FINDINGS)
        .filter(col("created_at") == timestamp_literal(run_timestamp))
        .select(*FINDING_COLUMNS)
    )
