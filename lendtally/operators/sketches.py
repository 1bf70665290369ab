"""Ledger sketches: distinct loan counts, delay quantiles, frequent accounts and a Bloom filter of posting keys."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    lower,
    pmod,
    shiftright,
    struct,
    upper,
    when,
    xxhash64,
)

from lendtally.book import Book
from lendtally.functions.dates import month_sequence, month_of
from lendtally.functions.skew import find_hot_keys, is_in_values, salted_join
from lendtally.functions.timeline import running_total_window
from lendtally.operators.cash import positive_entries

# 2^14 registers give a standard error near 0.8%.
SKETCH_LOG_SIZE = 14
DELAY_PERCENTILES = (50, 90, 99)
ACCOUNT_COLUMNS = {
    "LOAN": "loan_id",
    "PAYER": "from_company_id",
    "PAYEE": "to_company_id",
}

# A Bloom filter block is eight 64-bit words, and a key sets one bit in each. The false positive rate is
# about 0.1% at 32 keys per block (two bytes per key) and about 0.5% at 44.
BLOOM_WORD_COLUMNS = [f"word_{index}" for index in range(8)]
KEYS_PER_BLOCK = 32
MAX_KEYS_PER_BLOCK = 44


def estimate_active_loans(ledger: DataFrame) -> DataFrame:
    """Count entries per type and month, and estimate the distinct loans in that month and the trailing 12 months.

    Only one HyperLogLog sketch per task, type and month is shuffled. The trailing estimate merges monthly sketches.
    """
    month = col("month")
    is_same_month = col("txn_month") == month
    return (
        ledger.groupBy("txn_type", month_of("txn_date").alias("month"))
        .agg(
            count("*").alias("entries"),
            hll_sketch_agg("loan_id", SKETCH_LOG_SIZE).alias("loans"),
        )
        .withColumn("txn_month", explode(month_sequence(month, add_months(month, 11))))
        .groupBy("txn_type", "txn_month")
        .agg(
            F.max(when(is_same_month, col("entries"))).alias("entries"),
            F.max(when(is_same_month, hll_sketch_estimate("loans"))).alias(
                "active_loans"
            ),
            hll_sketch_estimate(hll_union_agg("loans")).alias("active_loans_12m"),
        )
        .filter(col("entries").isNotNull())
    )


def compute_payment_delay_quantiles(book: Book) -> DataFrame:
    """Compute per-intermediary percentiles of the days between a repayment and the loan's most recent due date.

    Delays are whole days, so a histogram is as compact as a sketch and gives exact percentiles.
    """
    payments = positive_entries(book.ledger, "REPAYMENT").select(
        "loan_id", col("txn_date").alias("day"), "txn_date"
    )
    due_dates = book.schedule.select(
        "loan_id", col("due_date").alias("day"), "due_date"
    )
    histogram = (
        payments.unionByName(due_dates, allowMissingColumns=True)
        .groupBy("loan_id", "day")
        .agg(count("txn_date").alias("payments"), F.max("due_date").alias("due_date"))
        .withColumn(
            "delay",
            datediff(
                "day", F.max("due_date").over(running_total_window("loan_id", "day"))
            ),
        )
        .filter((col("payments") > 0) & col("delay").isNotNull())
        .join(book.loans, "loan_id")
        .groupBy("intermediary_company_id", "delay")
        .agg(F.sum("payments").alias("payments"))
    )
    window_counts = {
        "position": F.sum("payments").over(
            running_total_window("intermediary_company_id", "delay")
        ),
        "repayments": F.sum("payments").over(
            Window.partitionBy("intermediary_company_id")
        ),
    }

    def percentile(percent: int) -> Column:
        reaches_percentile = col("position") * 100 >= col("repayments") * percent
        return F.min(when(reaches_percentile, col("delay"))).alias(f"p{percent}_delay")

    return (
        histogram.withColumns(window_counts)
        .groupBy("intermediary_company_id", "repayments")
        .agg(*map(percentile, DELAY_PERCENTILES), F.max("delay").alias("max_delay"))
    )


def find_frequent_accounts(ledger: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return the loans, payers and payees that each account for at least ``min_percent`` of all entries.

    A frequent-items pass finds a few hundred candidates with no false negatives, and a second pass counts only
    those. Neither pass shuffles a row per account.
    """
    candidates = ledger.freqItems(
        list(ACCOUNT_COLUMNS.values()), support=min_percent / 200
    ).first()
    candidate_columns = [
        when(is_in_values(column, ids), col(column)).alias(kind)
        for (kind, column), ids in zip(ACCOUNT_COLUMNS.items(), candidates, strict=True)
    ]
    # Non-candidates are grouped under a null id, so the counts for each kind still sum to the ledger's row count.
    return (
        ledger.select(*candidate_columns)
        .unpivot([], list(ACCOUNT_COLUMNS), "account_kind", "account_id")
        .groupBy("account_kind", "account_id")
        .agg(count("*").alias("estimated_entries"))
        .withColumn(
            "total_entries",
            F.sum("estimated_entries").over(Window.partitionBy("account_kind")),
        )
        .filter(col("account_id").isNotNull())
        .filter(col("estimated_entries") * 100 >= col("total_entries") * min_percent)
    )


@dataclass(frozen=True)
class PostingKeyBloomFilter:
    """A Bloom filter of the ledger's posting keys, stored as a table with one row per block.

    The filter grows with the ledger, so it is joined rather than broadcast. It has no false negatives.
    """

    blocks: DataFrame
    block_count: int

    DDL = ", ".join(
        f"{name} bigint" for name in ("block", *BLOOM_WORD_COLUMNS, "block_count")
    )

    @classmethod
    def of(cls, ledger: DataFrame) -> PostingKeyBloomFilter:
        """Build a filter from ``ledger``, sized for its row count."""
        block_count = max(1, ceil(ledger.count() / KEYS_PER_BLOCK))
        return cls(
            _merge_bloom_blocks(_add_bloom_bits(ledger, block_count)), block_count
        )

    @classmethod
    def from_rows(cls, df: DataFrame) -> PostingKeyBloomFilter:
        """Load a filter serialized by ``to_rows``."""
        first_row = df.select("block_count").first()
        return cls(df.drop("block_count"), first_row[0] if first_row else 1)

    def to_rows(self) -> DataFrame:
        return self.blocks.withColumn(
            "block_count", lit(self.block_count).cast("bigint")
        )

    def has_room_for(self, ledger: DataFrame) -> bool:
        return ledger.count() <= self.block_count * MAX_KEYS_PER_BLOCK

    def including(self, entries: DataFrame) -> PostingKeyBloomFilter:
        """Return a new filter with ``entries`` added, without rescanning the ledger."""
        new_bits = _add_bloom_bits(entries, self.block_count).select(
            "block", *BLOOM_WORD_COLUMNS
        )
        return PostingKeyBloomFilter(
            _merge_bloom_blocks(self.blocks.unionByName(new_bits)), self.block_count
        )

    def screen(self, requests: DataFrame) -> DataFrame:
        """Return each distinct ``seq`` with a ``maybe_posted`` flag. False is definitive; true needs an exact check."""
        probes = _add_bloom_bits(requests, self.block_count).select(
            "seq", "block", struct(*BLOOM_WORD_COLUMNS).alias("wanted")
        )
        all_bits_set = reduce(
            and_,
            (
                col(word).bitwiseAND(col(f"wanted.{word}")) != 0
                for word in BLOOM_WORD_COLUMNS
            ),
        )
        hot_keys = find_hot_keys(probes, ["block"])
        return salted_join(
            probes.distinct(), self.blocks, ["block"], "left", by="seq", hot=hot_keys
        ).select("seq", coalesce(all_bits_set, lit(False)).alias("maybe_posted"))


def _add_bloom_bits(df: DataFrame, block_count: int) -> DataFrame:
    """Add the ``block`` index and bit masks for each row's posting key. A key with a null field gets a null block."""
    has_complete_key = (
        col("loan_id").isNotNull()
        & col("txn_type").isNotNull()
        & col("external_ref").isNotNull()
    )
    key_hash = xxhash64("loan_id", upper("txn_type"), lower("external_ref"))
    # Each word's bit position comes from a separate 6-bit slice of the same hash.
    positions = (
        shiftright("bits", 6 * index).bitwiseAND(63).cast("int")
        for index in range(len(BLOOM_WORD_COLUMNS))
    )
    masks = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in positions
    )
    return (
        df.withColumn("key", when(has_complete_key, key_hash))
        .withColumns({"block": pmod("key", lit(block_count)), "bits": xxhash64("key")})
        .withColumns(dict(zip(BLOOM_WORD_COLUMNS, masks, strict=True)))
    )


def _merge_bloom_blocks(df: DataFrame) -> DataFrame:
    merged_words = (bit_or(word).alias(word) for word in BLOOM_WORD_COLUMNS)
    return df.filter(col("block").isNotNull()).groupBy("block").agg(*merged_words)
