"""Ledger storage partitioned by transaction type and month to allow partition pruning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lendtally.functions.dates import month_of
from lendtally.period import Period
from lendtally.schema import LEDGER
from lendtally.sources.files import HadoopDirectory
from lendtally.sources.parquet import create_empty_df

PARTITION_COLUMNS = ("txn_type", "txn_month")
_STORED_DDL = f"{LEDGER.ddl}, txn_month date"


class PartitionedLedger:
    """A Parquet ledger with Hive-style partitions under ``path/txn_type=.../txn_month=...``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)

    def read(self, period: Period | None = None) -> DataFrame:
        """Read the stored entries. Passing ``period`` or filtering the result on ``txn_type`` prunes partitions."""
        if self._is_empty():
            return create_empty_df(self.spark, LEDGER.ddl)
        entries = self.spark.read.schema(_STORED_DDL).parquet(self.path)
        if period is not None:
            entries = entries.filter(
                period.at_month_starts().contains("txn_month")
                & period.contains("txn_date")
            )
        return entries.select(*LEDGER.columns)

    def merge(self, incoming_df: DataFrame) -> None:
        """Append the entries in ``incoming_df`` whose ``txn_id`` is not already stored.

        Posted entries are immutable, so a merge only appends files, and only to partitions with new
        entries. It is idempotent: rerunning a completed or partial merge writes no duplicates.
        """
        new_entries = incoming_df.select(*LEDGER.columns).dropDuplicates(["txn_id"])
        if not self._is_empty():
            # Ids increase over time, so this range filter lets Parquet min/max statistics skip nearly all files.
            min_id, max_id = incoming_df.agg(F.min("txn_id"), F.max("txn_id")).first()
            stored_ids = (
                self.read()
                .select("txn_id")
                .filter(col("txn_id").between(min_id, max_id))
            )
            new_entries = new_entries.join(stored_ids, "txn_id", "left_anti")
        # The rebalance hint avoids small files and splits skewed partitions across tasks.
        (
            new_entries.withColumn("txn_month", month_of("txn_date"))
            .hint("rebalance", *PARTITION_COLUMNS)
            .sortWithinPartitions(*PARTITION_COLUMNS, "txn_id")
            .write.mode("append")
            .partitionBy(*PARTITION_COLUMNS)
            .parquet(self.path)
        )

    def _is_empty(self) -> bool:
        return not any(
            name.startswith("txn_type=")
            for name in HadoopDirectory(self.spark, self.path).names()
        )
