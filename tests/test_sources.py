from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from lendtally import Period
from lendtally.sources import versioned
from lendtally.sources.monthly_ledger import PartitionedLedger
from lendtally.sources.scratch import get_scratch_root
from lendtally.sources.versioned import REMOVED, KeyedTable, VersionedTable
from tests.builders import entry
from tests.compare import get_physical_plan, collect_rows


def test_versioned_table_supports_self_overwrite_and_retains_old_versions(
    spark, tmp_path
):
    table = VersionedTable(spark, tmp_path, "id bigint")
    assert table.read().isEmpty() and table.superseded() == []
    first_version = table.replace(spark.range(2))
    second_version = table.append(spark.range(5, 6), "extra")
    table.replace(table.read().filter("id > 0"))
    assert collect_rows(table.read()) == [(1,), (5,)]
    assert table.superseded() == [
        first_version.path,
        second_version.path,
    ] and table.has("extra")


def test_upserts_are_idempotent_and_preserved_by_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MERGE_EVERY", 2)
    table = KeyedTable(spark, tmp_path, "id bigint, step int", ["id"])
    expected = {}
    for step in range(1, 9):
        changes_df = spark.range(step, step + 3).withColumns(
            {"step": lit(step), REMOVED: col("id") == step | 1}
        )
        table.upsert(changes_df, f"step-{step}")
        table.upsert(changes_df.withColumn("step", lit(-1)), f"step-{step}")
        expected |= dict.fromkeys(range(step, step + 3), step)
        del expected[step | 1]
        assert collect_rows(table.read()) == sorted(expected.items())
        assert len(table.current()) == step.bit_count()
    filtered_df = table.read(matching=spark.range(9, 99))
    assert "GreaterThanOrEqual(id,9)" in get_physical_plan(
        filtered_df
    ) and collect_rows(filtered_df) == [(10, 8)]


def test_partitioned_ledger_writes_only_affected_partitions_and_prunes_reads(
    spark, book_of, tmp_path
):
    def get_file_mtimes():
        return {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")}

    existing_txns = [
        entry(1, "2025-10-31"),
        entry(1, "2025-11-01"),
        entry(1, "2025-11-01", "PENALTY"),
    ]
    late_txn = entry(1, "2025-10-02")
    store = PartitionedLedger(spark, tmp_path)
    store.merge(book_of(loan_transactions=existing_txns).ledger)
    mtimes_before = get_file_mtimes()
    incoming_book = book_of(
        loan_transactions=[
            existing_txns[1],
            existing_txns[2] | {"txn_date": "2024-01-01"},
            late_txn,
            late_txn,
        ]
    )
    store.merge(incoming_book.ledger)
    mtimes_after = get_file_mtimes()
    assert mtimes_before.items() < mtimes_after.items()
    assert {
        path.parent.name for path in mtimes_after.keys() - mtimes_before.keys()
    } == {"txn_month=2025-10-01"}

    store.merge(incoming_book.ledger)
    store.merge(book_of().ledger)
    assert get_file_mtimes() == mtimes_after
    assert collect_rows(store.read()) == collect_rows(
        book_of(loan_transactions=[*existing_txns, late_txn]).ledger
    )
    november_df = store.read(Period.month_of(date(2025, 11, 9)))
    assert (
        november_df.count() == 2
        and "PartitionFilters: [isnotnull(txn_month" in get_physical_plan(november_df)
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(session)


@pytest.mark.parametrize("named", [None, "hdfs://cluster/checkpoints"])
def test_local_session_uses_configured_checkpoint_dir_or_creates_one(named):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    scratch_root = get_scratch_root(
        SimpleNamespace(sparkContext=context, conf={"spark.checkpoint.dir": named})
    )
    assert checkpoint_dirs == [scratch_root] and (
        scratch_root == named if named else Path(scratch_root).is_dir()
    )
