"""Streaming jobs for the cash flow summary and the four ledger rules. Entries may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from lendtally.functions.frames import broadcast_if_small
from lendtally.functions.money import (
    TOTAL_TYPE,
    ZERO,
    amount_if_type,
    instalment_amount,
    sum_amount,
)
from lendtally.functions.timeline import running_total_window
from lendtally.operators import matching
from lendtally.operators.matching import DUPLICATE_KEY
from lendtally.operators.rules import DEFAULT_THRESHOLDS, Thresholds
from lendtally.operators.views import CASH_TOTALS, with_loan_refs
from lendtally.period import Period
from lendtally.schema import ID_TYPE, MONEY_TYPE, TIMESTAMP_TYPE
from lendtally.sources.scratch import materialize
from lendtally.sources.versioned import REMOVED
from lendtally.streaming.job import StreamJob


class CashflowSummary(StreamJob):
    """Maintains each loan's cash totals, entry count and latest business date."""

    def __init__(self, spark: SparkSession, output_dir: str, loans: DataFrame) -> None:
        super().__init__(spark, output_dir)
        self.loans = loans
        totals_ddl = ", ".join(f"{name} {TOTAL_TYPE}" for name in CASH_TOTALS)
        self.totals = self._table(
            "totals",
            f"loan_id {ID_TYPE}, {totals_ddl}, entries bigint, last_txn_date date",
            ["loan_id"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.groupBy("loan_id").agg(
            *matching.cash_totals(),
            count("*").alias("entries"),
            F.max("txn_date").alias("last_txn_date"),
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.totals.upsert(batch_df, label)

    def read(self) -> DataFrame:
        return with_loan_refs(self.loans, self.totals.read()).fillna({"entries": 0})


class DuplicateRepayments(StreamJob):
    """Alerts on multiple repayments with the same loan, date and amount.

    Each alert refers to the two earliest entries. No built-in aggregate tracks the second smallest value, so
    group state is stored in a table: the count and those two entries, regardless of the number of duplicates.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        group_ddl = (
            f"loan_id {ID_TYPE}, txn_date date, amount {MONEY_TYPE}, copies bigint"
        )
        entry_type = f"struct<created_at:{TIMESTAMP_TYPE},txn_id:{ID_TYPE}>"
        self.groups = self._table(
            "groups",
            f"{group_ddl}, first {entry_type}, second {entry_type}",
            DUPLICATE_KEY,
        )
        self.alerts = self._table(
            "alerts",
            f"{group_ddl}, first_txn_id {ID_TYPE}, duplicated_at {TIMESTAMP_TYPE}, surplus_amount {TOTAL_TYPE}",
            DUPLICATE_KEY,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        entry = struct("created_at", "txn_id").alias("entry")
        return matching.filter_entries(stream_df, "REPAYMENT").select(
            *DUPLICATE_KEY, entry
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        existing_df = self.groups.read(matching=batch_df.select(*DUPLICATE_KEY))
        counts_df = (
            batch_df.select(*DUPLICATE_KEY, lit(1).alias("copies"))
            .unionByName(existing_df.select(*DUPLICATE_KEY, "copies"))
            .groupBy(*DUPLICATE_KEY)
            .agg(F.sum("copies").alias("copies"))
        )
        existing_entries = explode(array_compact(array("first", "second")))
        # Spark also applies the row_number filter before the shuffle, so a hot key doesn't cause skew.
        entry_rank = row_number().over(
            Window.partitionBy(*DUPLICATE_KEY).orderBy("entry")
        )
        earliest_df = (
            batch_df.unionByName(
                existing_df.select(*DUPLICATE_KEY, existing_entries.alias("entry"))
            )
            .withColumn("place", entry_rank)
            .filter(col("place") <= 2)
            .withColumn(
                "second",
                lead("entry").over(Window.partitionBy(*DUPLICATE_KEY).orderBy("entry")),
            )
            .filter(col("place") == 1)
            .withColumnRenamed("entry", "first")
        )
        groups_df = materialize(counts_df.join(earliest_df, DUPLICATE_KEY))
        alerts_df = groups_df.filter(col("copies") > 1).withColumns(
            {
                "first_txn_id": col("first.txn_id"),
                "duplicated_at": col("second.created_at"),
                "surplus_amount": col("amount") * (col("copies") - 1),
            }
        )
        self.alerts.upsert(alerts_df, label)
        self.groups.upsert(groups_df, label)

    def read(self) -> DataFrame:
        return self.alerts.read()


class PassThroughWatch(StreamJob):
    """Tracks loans with disbursed funds not yet passed through: the open gap and the date it last opened.

    A late-arriving entry can change that date, so daily totals are stored per loan and used to recompute
    every loan that a batch affects.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.days = self._table(
            "days",
            f"loan_id {ID_TYPE}, txn_date date, disbursed {TOTAL_TYPE}, passed {TOTAL_TYPE}",
            ["loan_id", "txn_date"],
        )
        self.alerts = self._table(
            "alerts",
            f"loan_id {ID_TYPE}, total_disbursed {TOTAL_TYPE}, total_passed_through {TOTAL_TYPE}, open_gap {TOTAL_TYPE}, open_since date",
            ["loan_id"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            matching.filter_entries(stream_df, "DISBURSEMENT", "PASS_THROUGH")
            .groupBy("loan_id", "txn_date")
            .agg(
                F.sum(amount_if_type("DISBURSEMENT")).alias("disbursed"),
                sum_amount(amount_if_type("PASS_THROUGH")).alias("passed"),
            )
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.days.upsert(batch_df, label)
        net_change = coalesce("disbursed", lit(ZERO)) - col("passed")
        is_gap_start = (col("gap") > 0) & (col("gap") - net_change <= 0)
        alerts_df = (
            self.days.read(matching=batch_df.select("loan_id"))
            .withColumn(
                "gap",
                F.sum(net_change).over(running_total_window("loan_id", "txn_date")),
            )
            .groupBy("loan_id")
            .agg(
                sum_amount("disbursed").alias("total_disbursed"),
                sum_amount("passed").alias("total_passed_through"),
                sum_amount(net_change).alias("open_gap"),
                F.max(when(is_gap_start, col("txn_date"))).alias("open_since"),
                ((count("disbursed") == 0) | (sum_amount(net_change) <= 0)).alias(
                    REMOVED
                ),
            )
        )
        self.alerts.upsert(alerts_df, label)

    def read(self) -> DataFrame:
        return self.alerts.read()


class LateWithoutPenalty(StreamJob):
    """Alerts on late repayments with no matching penalty. The alert is deleted if the penalty arrives later."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        schedule_df: DataFrame,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ) -> None:
        super().__init__(spark, output_dir)
        self.schedule = schedule_df
        self.thresholds = thresholds
        self.alerts = self._table(
            "alerts",
            f"loan_id {ID_TYPE}, repayment_date date, due_date date, grace_days int, days_after_due int",
            ["loan_id", "repayment_date", "due_date"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return matching.repayment_days(stream_df, self.thresholds.penalty_days)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        loan_ids_df = broadcast_if_small(batch_df.select("loan_id").distinct())
        schedule_df = self.schedule.join(loan_ids_df, "loan_id", "left_semi")
        changes_df = matching.match_late_repayments(
            batch_df, schedule_df, self.thresholds.lookback_days
        ).withColumns(
            {
                "repayment_date": col("txn_date"),
                REMOVED: col("days_to_penalty").isNotNull(),
            }
        )
        self.alerts.upsert(changes_df, label)

    def read(self) -> DataFrame:
        return self.alerts.read()


class RepaymentShortfall(StreamJob):
    """Tracks the period's underpaid instalments. All start as unpaid; payments remove them, reversals restore them."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        schedule_df: DataFrame,
        period: Period,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ) -> None:
        super().__init__(spark, output_dir)
        self.period = period
        self.is_short = matching.is_short(thresholds.shortfall_tolerance)
        self.instalments = schedule_df.filter(period.contains("due_date")).select(
            "loan_id", "due_date", instalment_amount().alias("expected_due")
        )
        self.underpaid = self._table(
            "underpaid",
            f"loan_id {ID_TYPE}, due_date date, expected_due decimal(15,2), actual_paid {TOTAL_TYPE}, payments bigint, "
            f"shortfall {TOTAL_TYPE}",
            ["loan_id", "due_date"],
        )

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        self._record(
            self.instalments.withColumns(
                {"actual_paid": lit(ZERO), "payments": lit(0)}
            ),
            "schedule",
        )
        return super().start(stream_df, interval)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return matching.daily_repayments(stream_df, self.period).withColumnRenamed(
            "txn_date", "due_date"
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self._record(
            self.instalments.join(
                broadcast_if_small(batch_df), ["loan_id", "due_date"]
            ),
            label,
        )

    def read(self) -> DataFrame:
        return self.underpaid.read()

    def _record(self, instalments_df: DataFrame, label: str) -> None:
        shortfall_columns = {
            "shortfall": col("expected_due") - col("actual_paid"),
            REMOVED: ~self.is_short,
        }
        self.underpaid.upsert(instalments_df.withColumns(shortfall_columns), label)
