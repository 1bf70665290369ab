"""Streaming jobs on the posting request queue. Each deduplicates redeliveries by ``seq``, however late they arrive."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    floor,
    lit,
    window,
)

from lendtally.book import Book
from lendtally.functions.dates import epoch_seconds
from lendtally.functions.frames import broadcast_if_small, union_all
from lendtally.functions.labels import first_matching_label
from lendtally.functions.skew import salted_join
from lendtally.operators import posting
from lendtally.schema import ID_TYPE, LEDGER, REQUESTS, TIMESTAMP_TYPE
from lendtally.sources.scratch import materialize
from lendtally.sources.versioned import REMOVED
from lendtally.streaming.job import StreamJob


def deduplicate_requests(stream_df: DataFrame, *columns: str) -> DataFrame:
    """Emit ``seq`` and ``columns`` once per request, in the batch in which it first arrives.

    Streaming ``dropDuplicates`` shuffles all duplicates of a request to one task, whereas an aggregation
    combines them map-side. A request is new if all its duplicates have the same batch timestamp.
    """
    return (
        stream_df.withColumn("batch_time", current_timestamp())
        .groupBy("seq", *columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


class PostTransactions(StreamJob):
    """Validates requests and upserts them into ``posted``, or into ``rejected`` with a reason.

    Among requests that share a posting key, the lowest ``seq`` wins even if it arrives last: each batch is
    validated together with the posted requests that share its keys, and any that are superseded move to
    ``rejected``. The two tables record every request processed so far, so the stream itself is stateless.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, output_dir: str, book: Book) -> None:
        super().__init__(spark, output_dir)
        self.book = book
        column_ddls = (
            f"{field.name} {field.type}"
            for field in LEDGER.fields
            if field.name in REQUESTS.columns
        )
        self.posted = self._table(
            "posted",
            f"seq {ID_TYPE}, {', '.join(column_ddls)}, submitted_at {TIMESTAMP_TYPE}",
            ["seq"],
        )
        self.rejected = self._table(
            "rejected", f"{REQUESTS.ddl}, reject_reason string", ["seq"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def apply(self, batch_df: DataFrame, label: str) -> None:
        candidates_df = batch_df
        if self.posted.commits():
            processed_dfs = (
                table.read(matching=batch_df.select("seq")).select("seq")
                for table in (self.posted, self.rejected)
            )
            unprocessed_df = batch_df.dropDuplicates(["seq"]).join(
                union_all(processed_dfs), "seq", "left_anti"
            )
            candidates_df = materialize(
                unprocessed_df.unionByName(self.holders_of_keys(batch_df))
            )
        validated_df = materialize(posting.validate_postings(candidates_df, self.book))
        is_rejected = col("reject_reason").isNotNull()
        self.rejected.upsert(validated_df.filter(is_rejected), label)
        self.posted.upsert(
            posting.as_posted(validated_df).withColumn(REMOVED, is_rejected), label
        )

    def holders_of_keys(self, batch_df: DataFrame) -> DataFrame:
        """Return the posted requests whose posting key may conflict with a request in the batch."""
        return self.posted.read(
            narrow=lambda posted_df: posting.holders_of_keys(posted_df, batch_df)
        ).select(*batch_df.columns)

    def read(self) -> DataFrame:
        return self.posted.read().drop("submitted_at")


class PostingHealth(StreamJob):
    """Counts requests per sliding window of submission time, by the first validation check that they fail."""

    GUARDS = {
        "bad_amount": posting.BAD_AMOUNT,
        "bad_type": posting.BAD_TYPE,
        "bad_loan": posting.BAD_LOAN,
    }
    COUNTS = ("requests", *GUARDS, "passed")

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        loans: DataFrame,
        length: str = "1 hour",
        slide: str = "15 minutes",
    ) -> None:
        super().__init__(spark, output_dir)
        self.loans = loans
        self.window = window("submitted_at", length, slide)
        counts_ddl = ", ".join(f"{name} bigint" for name in self.COUNTS)
        self.windows = self._table(
            "windows", f"window_start {TIMESTAMP_TYPE}, {counts_ddl}", ["window_start"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_requests(
            stream_df, "submitted_at", "loan_id", "txn_type", "amount"
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        loan_ids_df = broadcast_if_small(batch_df.select("loan_id").distinct())
        known_loans_df = self.loans.join(loan_ids_df, "loan_id", "left_semi").select(
            "loan_id", lit(True).alias("is_known")
        )
        failure = col("failure")
        batch_counts_df = (
            salted_join(batch_df, known_loans_df, ["loan_id"], "left", by="seq")
            .withColumn(
                "failure",
                first_matching_label(posting.guard_failures(col("is_known").isNull())),
            )
            .groupBy(self.window["start"].alias("window_start"))
            .agg(
                count("*").alias("requests"),
                *(
                    count_if(failure == reason).alias(name)
                    for name, reason in self.GUARDS.items()
                ),
                count_if(failure.isNull()).alias("passed"),
            )
        )
        existing_df = self.windows.read(
            matching=batch_df.select(self.window["start"].alias("window_start"))
        )
        totals = (F.sum(name).alias(name) for name in self.COUNTS)
        self.windows.upsert(
            batch_counts_df.unionByName(existing_df)
            .groupBy("window_start")
            .agg(*totals),
            label,
        )

    def read(self) -> DataFrame:
        return self.windows.read()


class PostingSessions(StreamJob):
    """Sessionizes each payer's requests, with control totals. Inactivity longer than ``gap`` ends a session.

    Spark's session windows don't support update mode and shuffle all of a payer's requests to one task. Instead,
    each batch is pre-aggregated into one partial session per payer and time bucket of length ``gap``. A session
    can't time out within a bucket, so partial and stored sessions can be merged as ordinary intervals.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        gap: timedelta = timedelta(minutes=30),
    ) -> None:
        super().__init__(spark, output_dir)
        self.gap = gap
        self.sessions = self._table(
            "sessions",
            f"from_company_id {ID_TYPE}, session_start {TIMESTAMP_TYPE}, session_end {TIMESTAMP_TYPE}, requests bigint, first_seq {ID_TYPE}, "
            "control_total decimal(30,4)",
            ["from_company_id", "session_start"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        with_payer_df = stream_df.filter(col("from_company_id").isNotNull())
        return deduplicate_requests(
            with_payer_df, "submitted_at", "from_company_id", "amount"
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        time_bucket = floor(
            epoch_seconds(col("submitted_at")) / int(self.gap.total_seconds())
        )
        partial_sessions_df = batch_df.groupBy(
            "from_company_id", time_bucket.alias("slot")
        ).agg(
            F.min("submitted_at").alias("session_start"),
            F.max("submitted_at").alias("session_end"),
            count("*").alias("requests"),
            F.min("seq").alias("first_seq"),
            coalesce(F.sum("amount"), lit(0)).alias("control_total"),
        )
        existing_df = self.sessions.read(matching=batch_df.select("from_company_id"))
        self.sessions.upsert(
            self._merge(
                partial_sessions_df.unionByName(existing_df, allowMissingColumns=True)
            ),
            label,
        )

    def read(self) -> DataFrame:
        return self.sessions.read()

    def _merge(self, intervals_df: DataFrame) -> DataFrame:
        """Return the new and updated sessions, plus tombstones for stored sessions that were merged into another."""
        is_new = col("slot").isNotNull()
        is_session_start = col("opens")
        payer_window = Window.partitionBy("from_company_id").orderBy(
            "session_start", "slot"
        )
        prev_max_end = F.max("session_end").over(
            payer_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        session_window = Window.partitionBy("from_company_id", "session_no")
        return (
            intervals_df.withColumn(
                "opens",
                coalesce(
                    col("session_start") > prev_max_end + lit(self.gap), lit(True)
                ),
            )
            .withColumn(
                "session_no",
                count_if(is_session_start).over(
                    payer_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            )
            .withColumns(
                {
                    "session_end": F.max("session_end").over(session_window),
                    "requests": F.sum("requests").over(session_window),
                    "first_seq": F.min("first_seq").over(session_window),
                    "control_total": F.sum("control_total").over(session_window),
                    "has_changed": bool_or(is_new).over(session_window),
                }
            )
            .filter(col("has_changed") & (is_session_start | ~is_new))
            .withColumn(REMOVED, ~is_session_start)
        )
