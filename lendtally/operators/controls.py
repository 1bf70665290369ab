"""Audit controls beyond the five rules: counterparties, loan setup, duplicates, cut-off and fabricated amounts."""

from __future__ import annotations

from decimal import Decimal
from math import log10

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    inline,
    last,
    lit,
    lower,
    struct,
    substring,
    trim,
    unix_date,
    when,
)

from lendtally.book import Book
from lendtally.functions.dates import epoch_seconds, month_of
from lendtally.functions.labels import first_matching_label
from lendtally.functions.money import TOTAL_TYPE, amount_or_zero, sum_amount
from lendtally.functions.running import with_running_aggregates
from lendtally.functions.skew import salted_join
from lendtally.functions.timeline import running_total_window
from lendtally.operators.matching import (
    DUPLICATE_KEY,
    filter_entries,
    match_late_repayments,
    find_duplicate_repayments,
)
from lendtally.operators.rules import DEFAULT_THRESHOLDS, Thresholds
from lendtally.period import Period
from lendtally.schema import PARTY_COLUMNS
from lendtally.sources.scratch import materialize

# Expected (payer, payee) roles per transaction type. Adjustments are omitted because they can go either way.
DIRECTIONS = {
    "DISBURSEMENT": ("LENDER", "BORROWER"),
    "PASS_THROUGH": ("BORROWER", "INTERMEDIARY"),
    "REPAYMENT": ("INTERMEDIARY", "LENDER"),
    "PENALTY": ("INTERMEDIARY", "LENDER"),
}


def payment_direction_check(ledger: DataFrame, loans: DataFrame) -> DataFrame:
    """Return entries whose payer or payee differs from the company the loan specifies for that transaction type."""

    def expected_party(role_index: int) -> Column:
        parties = {
            txn_type: col(PARTY_COLUMNS[roles[role_index]])
            for txn_type, roles in DIRECTIONS.items()
        }
        return coalesce(
            *(
                when(col("txn_type") == txn_type, party)
                for txn_type, party in parties.items()
            )
        )

    entries = filter_entries(ledger, *DIRECTIONS).select(
        "txn_id", "loan_id", "txn_type", "amount", "from_company_id", "to_company_id"
    )
    payer = col("from_company_id")
    payee = col("to_company_id")
    expected_payer = col("expected_from_id")
    expected_payee = col("expected_to_id")
    issues = {
        "REVERSED": (payer == expected_payee) & (payee == expected_payer),
        "WRONG_BOTH": (payer != expected_payer) & (payee != expected_payee),
        "WRONG_PAYER": payer != expected_payer,
    }
    return (
        salted_join(
            entries,
            loans.select("loan_id", *PARTY_COLUMNS.values()),
            ["loan_id"],
            by="txn_id",
        )
        .select(
            *entries.columns,
            expected_party(0).alias("expected_from_id"),
            expected_party(1).alias("expected_to_id"),
        )
        .filter((payer != expected_payer) | (payee != expected_payee))
        .withColumn("issue", first_matching_label(issues, otherwise="WRONG_PAYEE"))
    )


def loan_setup_check(book: Book) -> DataFrame:
    """Return one row per loan and issue where the parties, schedule or disbursements conflict with the loan terms."""
    loan_parties = book.loans.unpivot(
        "loan_id",
        [col(column).alias(role) for role, column in PARTY_COLUMNS.items()],
        "role",
        "company_id",
    )
    role_mismatches = (
        salted_join(
            loan_parties,
            book.companies,
            ["company_id", "role"],
            "left_anti",
            by="loan_id",
        )
        .groupBy("loan_id")
        .agg(count("*").alias("miscast"))
    )
    schedule_totals = book.schedule.groupBy("loan_id").agg(
        F.sum("expected_principal_due").alias("scheduled_principal"),
        count_distinct(month_of("due_date")).alias("scheduled_months"),
    )
    disbursed = (
        filter_entries(book.ledger, "DISBURSEMENT")
        .groupBy("loan_id")
        .agg(F.sum("amount").alias("paid_out"))
    )

    def issue_when(
        name: str, condition: Column, expected: Column, actual: Column
    ) -> Column:
        values = expected.cast(TOTAL_TYPE).alias("expected_value"), actual.cast(
            TOTAL_TYPE
        ).alias("actual_value")
        return when(condition, struct(lit(name).alias("issue"), *values))

    def check_equal(name: str, expected: Column, actual: Column) -> Column:
        return issue_when(name, expected != actual, expected, actual)

    party_count = lit(len(PARTY_COLUMNS))
    issues = array(
        check_equal("WRONG_ROLE", party_count, party_count - col("miscast")),
        check_equal(
            "SAME_COMPANY",
            party_count,
            array_size(array_distinct(array(*PARTY_COLUMNS.values()))),
        ),
        issue_when(
            "NO_SCHEDULE", col("scheduled_months").isNull(), lit(None), lit(None)
        ),
        check_equal(
            "PRINCIPAL_MISMATCH", col("principal_amount"), col("scheduled_principal")
        ),
        check_equal("TERM_MISMATCH", col("term_months"), col("scheduled_months")),
        check_equal(
            "PAYOUT_MISMATCH", col("principal_amount"), amount_or_zero("paid_out")
        ),
    )
    return (
        book.loans.join(role_mismatches, "loan_id", "left")
        .join(schedule_totals, "loan_id", "left")
        .join(disbursed, "loan_id", "left")
        .select("loan_id", inline(array_compact(issues)))
    )


def surplus_repayment_entries(ledger: DataFrame, period: Period) -> DataFrame:
    """Return the entries to reverse to deduplicate repayments. The first entry created in each group is kept."""
    entries = filter_entries(ledger, "REPAYMENT", period=period).select(
        "txn_id", *DUPLICATE_KEY, "created_at"
    )
    duplicate_groups = find_duplicate_repayments(
        ledger, period, F.min(struct("created_at", "txn_id")).alias("kept")
    )
    duplicates = materialize(
        salted_join(entries, duplicate_groups, DUPLICATE_KEY, by="txn_id")
    )
    elapsed_seconds = epoch_seconds(col("created_at")) - epoch_seconds(
        col("kept.created_at")
    )
    return (
        with_running_aggregates(
            duplicates,
            DUPLICATE_KEY,
            ["created_at", "txn_id"],
            sums={"copy_no": lit(1)},
        )
        .filter(col("copy_no") > 1)
        .select(
            "txn_id",
            *DUPLICATE_KEY,
            col("kept.txn_id").alias("kept_txn_id"),
            "copy_no",
            elapsed_seconds.cast("bigint").alias("seconds_after_kept"),
        )
    )


def near_duplicate_repayments(
    ledger: DataFrame, period: Period, within_days: int = 3
) -> DataFrame:
    """Return repayments with the same loan and amount as another made 1 to ``within_days`` days earlier."""
    repayments = filter_entries(
        ledger, "REPAYMENT", period=period.widened(days_before=within_days)
    )
    repayments = repayments.filter(col("amount") > 0).select("txn_id", *DUPLICATE_KEY)
    date_window = Window.partitionBy("loan_id", "amount").orderBy(unix_date("txn_date"))
    lookback_window = date_window.rangeBetween(-within_days, -1)
    matched_days = (
        repayments.groupBy(*DUPLICATE_KEY)
        .agg(count("*").alias("entries"), F.min("txn_id").alias("first_txn_id"))
        .select(
            *DUPLICATE_KEY,
            F.sum("entries").over(lookback_window).alias("match_count"),
            last("first_txn_id").over(lookback_window).alias("earlier_txn_id"),
            datediff("txn_date", F.max("txn_date").over(lookback_window)).alias(
                "days_apart"
            ),
        )
        .filter(col("match_count") > 0)
    )
    matched = salted_join(
        repayments.filter(period.contains("txn_date")),
        matched_days,
        DUPLICATE_KEY,
        by="txn_id",
    )
    return matched.select("txn_id", *matched_days.columns)


def unexplained_penalties(
    schedule: DataFrame,
    ledger: DataFrame,
    period: Period,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return penalties with no late repayment in the preceding ``penalty_days``, with the last repayment date."""
    lookback_period = period.widened(days_before=thresholds.penalty_days)
    repaid_days = (
        filter_entries(ledger, "REPAYMENT", period=lookback_period)
        .select("loan_id", "txn_date")
        .distinct()
    )
    late_days = match_late_repayments(
        repaid_days, schedule, thresholds.lookback_days, lookback_period
    )

    # Only the latest date before the period matters, so clamp earlier dates to its start, leaving one row per loan.
    day = greatest("txn_date", lit(period.start).cast("date")).alias("day")
    is_penalty = col("txn_type") == "PENALTY"
    events = filter_entries(
        ledger, "REPAYMENT", "PENALTY", period=Period(None, period.end)
    ).select(
        "loan_id",
        day,
        is_penalty.alias("penalised"),
        when(~is_penalty, col("txn_date")).alias("repaid_on"),
    )
    late_events = late_days.select("loan_id", day, col("txn_date").alias("late_on"))
    running_window = running_total_window("loan_id", "day")
    unexplained_days = (
        events.unionByName(late_events, allowMissingColumns=True)
        .groupBy("loan_id", "day")
        .agg(
            *(F.max(name).alias(name) for name in ("penalised", "repaid_on", "late_on"))
        )
        .withColumns(
            {
                name: F.max(name).over(running_window)
                for name in ("repaid_on", "late_on")
            }
        )
        .filter("penalised")
        .filter(
            col("late_on").isNull()
            | (datediff("day", "late_on") > thresholds.penalty_days)
        )
        .select(
            "loan_id",
            col("day").alias("txn_date"),
            col("repaid_on").alias("last_repayment_date"),
        )
    )
    penalties = filter_entries(ledger, "PENALTY", period=period).select(
        "txn_id", "loan_id", "txn_date", "amount"
    )
    return salted_join(
        penalties, unexplained_days, ["loan_id", "txn_date"], by="txn_id"
    ).select(*penalties.columns, "last_repayment_date")


def shared_payment_refs(ledger: DataFrame) -> DataFrame:
    """Return totals for each bank reference booked on multiple loans, ignoring case and surrounding spaces.

    Nearly all references are used once. Comparing the min and max loan id finds the shared ones in a single
    cheap aggregation, so only those go through the more expensive distinct counts.
    """
    entries = ledger.withColumn("ref_key", lower(trim("external_ref"))).filter(
        col("ref_key") != ""
    )
    shared_refs = (
        entries.groupBy("ref_key")
        .agg((F.min("loan_id") < F.max("loan_id")).alias("is_shared"))
        .filter("is_shared")
        .select("ref_key")
    )
    return (
        salted_join(entries, shared_refs, ["ref_key"], "left_semi", by="txn_id")
        .groupBy("ref_key")
        .agg(
            count_distinct("loan_id").alias("loan_count"),
            count("*").alias("entries"),
            count_distinct("from_company_id").alias("payer_count"),
            sum_amount("amount").alias("total_amount"),
            F.min("txn_date").alias("first_date"),
            F.max("txn_date").alias("last_date"),
        )
    )


def backdated_entries(ledger: DataFrame) -> DataFrame:
    """Summarise entries created after their business month ended, by business month, entry month and type."""
    entered_on = col("created_at").cast("date")
    entries = ledger.withColumns(
        {"business_month": month_of("txn_date"), "entry_month": month_of(entered_on)}
    )
    monthly_counts = entries.groupBy("business_month", "txn_type").agg(
        count("*").alias("all_entries")
    )
    backdated = (
        entries.filter(col("entry_month") > col("business_month"))
        .groupBy("business_month", "entry_month", "txn_type")
        .agg(
            count("*").alias("entries"),
            count_distinct("loan_id").alias("loan_count"),
            sum_amount("amount").alias("total_amount"),
            F.max(datediff(entered_on, "txn_date")).alias("max_lag_days"),
        )
    )
    return backdated.join(monthly_counts, ["business_month", "txn_type"]).select(
        *backdated.columns,
        (col("entries") / col("all_entries")).alias("share_of_entries"),
    )


def first_digit_screen(ledger: DataFrame, min_entries: int = 50) -> DataFrame:
    """Return each payer's first-digit deviation from Benford's law and its share of round amounts."""
    digits = range(1, 10)
    cents = (F.abs("amount") * 100).cast("bigint")
    deviations = [
        F.abs(col("digit_counts")[d - 1] / col("entries") - log10(1 + 1 / d))
        for d in digits
    ]
    return (
        ledger.filter(col("amount") != 0)
        .select(
            "from_company_id",
            substring(cents.cast("string"), 1, 1).cast("int").alias("digit"),
            (cents % 10_000 == 0).alias("is_round"),
        )
        .groupBy("from_company_id")
        .agg(
            count("*").alias("entries"),
            array(*(count_if(col("digit") == d) for d in digits)).alias("digit_counts"),
            count_if("is_round").alias("round_entries"),
        )
        .filter(col("entries") >= min_entries)
        .select(
            "from_company_id",
            "entries",
            "digit_counts",
            (sum(deviations) / len(digits)).alias("mean_deviation"),
            (col("round_entries") / col("entries")).alias("round_share"),
        )
    )


def monetary_unit_sample(
    ledger: DataFrame, period: Period, interval: Decimal, first_point: Decimal
) -> DataFrame:
    """Draw a deterministic audit sample of the entries containing every ``interval``-th monetary unit, in id order.

    Selection probability grows with the absolute amount, and entries of ``interval`` or more are always selected.
    """
    if not 0 < first_point <= interval:
        raise ValueError(
            "the first selection point must lie above 0 and within the first interval"
        )

    def count_points_up_to(position: Column) -> Column:
        return call_function(
            "div", position + lit(interval - first_point), lit(interval)
        )

    entries = ledger.filter(period.contains("txn_date")).select(
        "txn_id", "loan_id", "txn_type", "amount"
    )
    running_total = col("running_total")
    return (
        with_running_aggregates(
            entries, [], ["txn_id"], sums={"running_total": F.abs("amount")}
        )
        .withColumn("running_total", running_total.cast(TOTAL_TYPE))
        .withColumn(
            "hits",
            count_points_up_to(running_total)
            - count_points_up_to(running_total - F.abs("amount")),
        )
        .filter(col("hits") > 0)
    )
