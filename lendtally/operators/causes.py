"""Root cause analysis: assign a likely cause to each finding and attach the supporting ledger entries.

* R001: PASSED_OUTSIDE_PERIOD, PAID_OUT_TOO_MUCH, ROUNDING, PARTLY_PASSED, NEVER_PASSED
* R002: PAYMENT_REVERSED, DECIMAL_SLIP, PAID_EARLY, PAID_IN_GRACE, PAID_LATE, ROUNDING, INTEREST_LEFT_OUT,
  PRINCIPAL_LEFT_OUT, PAID_IN_ADVANCE, PAID_IN_PARTS, PAID_WITH_OTHER_INSTALMENTS, ROLLED_INTO_LATER_PAYMENTS (the
  loan stays in arrears), PARTLY_PAID, NOT_PAID
* R001 and R002: BOOKED_AS_WRONG_TYPE, BOOKED_ON_WRONG_LOAN
* R003: ON_TIME_FOR_ANOTHER_INSTALMENT, PENALTY_POSTED_LATE, PENALTY_NOT_CHARGED
* R004: PAID_TWICE (under different bank references), ENTERED_TWICE
* R005: ACTUAL_365_DAY_COUNT, ACTUAL_360_DAY_COUNT, ON_ORIGINAL_PRINCIPAL, ON_CLOSING_BALANCE, RATE_CHANGED,
  NOT_ACCRUED, KEYING_ERROR, ROUND_ESTIMATE, UNEXPLAINED

Causes are derived from daily aggregates and stored in an evidence struct (the ``lead`` column) with the loan, type,
dates and optional amount of the supporting entries. A final join to the ledger resolves these to individual entries;
only cross-loan evidence already has a transaction id. Searches cover the full history. They use timelines, whose size
is bounded by the number of dates, or running counts, which avoids a cross join of findings and candidates.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_min,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    date_sub,
    datediff,
    dayofmonth,
    desc,
    explode,
    explode_outer,
    get,
    greatest,
    isnotnull,
    lag,
    last_day,
    least,
    lit,
    lower,
    map_from_entries,
    map_keys,
    nullif,
    size,
    struct,
    transform,
    trim,
    try_divide,
    try_element_at,
    unix_date,
    when,
    xxhash64,
)

from lendtally.book import Book
from lendtally.functions.bands import join_within_days
from lendtally.functions.frames import broadcast_if_small, union_all
from lendtally.functions.labels import first_matching_label
from lendtally.functions.money import (
    CENT,
    amount_if_type,
    is_underpaid,
    instalment_amount,
    sum_amount,
)
from lendtally.functions.running import with_running_aggregates
from lendtally.functions.skew import salted_join
from lendtally.functions.timeline import (
    final_total,
    collect_sorted_by_date,
    total_as_of,
    running_total_window,
)
from lendtally.operators import matching, rules
from lendtally.operators.findings import FINDING_KEY
from lendtally.operators.rules import FINDING_COLUMNS, DEFAULT_THRESHOLDS, Thresholds
from lendtally.period import Period
from lendtally.schema import ID_TYPE, MONEY_TYPE, RATE_TYPE
from lendtally.sources.scratch import materialize

# A payment up to this many days before a due date is attributed to that instalment.
EARLY_DAYS = 7
ROUNDING_LIMIT = Decimal("1.00")
# Rates are repriced in steps of 25 basis points.
RATE_STEP = Decimal("0.0025")

# Join key for matching a finding to a payment booked on another loan.
_SEARCH_KEY = ["wanted_from", "wanted_type", "amount"]
# Join key for matching payments to obligations on the same loan.
_LOAN_AMOUNT_KEY = ["loan_id", "amount"]


def explain_findings(
    book: Book, period: Period, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Audit the period and assign one ``cause`` to each finding, returning one row per supporting entry.

    A finding with no supporting entry, such as a payment never made, has one row with null evidence.
    """
    shortfalls = materialize(
        _missing_pass_throughs(book, period).unionByName(
            _missing_repayments(book, period, thresholds)
        )
    )
    explained_dfs = [
        _search_misposted_payments(shortfalls, book),
        _explain_late_repayments(book, period, thresholds),
        _explain_duplicate_repayments(book, period),
        _explain_accrual_mismatches(book, period, thresholds),
    ]
    evidence = union_all(df.select(*FINDING_COLUMNS, "lead.*") for df in explained_dfs)
    evidence = materialize(
        evidence.withColumn("evidence_date", explode_outer("evidence_dates")).drop(
            "evidence_dates"
        )
    )

    join_key = ["evidence_loan_id", "evidence_type", "evidence_date"]
    entries = book.ledger.select("loan_id", "txn_type", "txn_date", "txn_id", "amount")
    entries = entries.toDF(*join_key, "evidence_txn_id", "evidence_amount")
    needs_lookup = col("evidence_date").isNotNull() & col("evidence_txn_id").isNull()
    resolved = salted_join(
        entries,
        evidence.filter(needs_lookup).drop("evidence_txn_id"),
        join_key,
        by="evidence_txn_id",
    ).filter(
        col("only_amount").isNull() | (col("only_amount") == col("evidence_amount"))
    )
    with_txn_id = evidence.filter(col("evidence_txn_id").isNotNull()).withColumnRenamed(
        "only_amount", "evidence_amount"
    )
    without_evidence = evidence.filter(col("evidence_date").isNull()).select(
        *FINDING_COLUMNS, "cause"
    )
    return union_all(
        [resolved, with_txn_id, without_evidence], fill_missing=True
    ).select(*FINDING_COLUMNS, "cause", "evidence_txn_id", *join_key, "evidence_amount")


def _evidence_struct(
    cause: Column | str,
    txn_type: Column | str | None = None,
    day: Column | None = None,
    amount: Column | None = None,
    loan: str = "loan_id",
    days: Column | None = None,
    txn_id: Column | None = None,
) -> Column:
    return struct(
        lit(cause).alias("cause"),
        col(loan).alias("evidence_loan_id"),
        lit(txn_type).cast("string").alias("evidence_type"),
        (array(lit(day)) if days is None else days)
        .cast("array<date>")
        .alias("evidence_dates"),
        lit(amount).cast(MONEY_TYPE).alias("only_amount"),
        lit(txn_id).cast(ID_TYPE).alias("evidence_txn_id"),
    )


def _search_columns(
    txn_type: str,
    payer_col: str,
    grace_days: Column,
    certain: Column,
    likely: Column,
    fallback: Column,
) -> list[Column]:
    """Return the search criteria and the candidate evidence columns.

    The order of precedence is ``certain``, a same-loan match, ``likely``, a cross-loan match, then ``fallback``.
    """
    return [
        lit(txn_type).alias("wanted_type"),
        col(payer_col).alias("wanted_from"),
        col("start_date"),
        grace_days.alias("grace_days"),
        certain.alias("certain"),
        likely.alias("likely"),
        fallback.alias("fallback"),
    ]


def _repayment_evidence(cause: Column, days: Column) -> Column:
    return when(cause.isNotNull(), _evidence_struct(cause, "REPAYMENT", days=days))


def _missing_pass_throughs(book: Book, period: Period) -> DataFrame:
    out_of_period_date = when(
        (col("txn_type") == "PASS_THROUGH") & ~period.contains("txn_date"),
        col("txn_date"),
    )
    lifetime_totals = (
        matching.filter_entries(book.ledger, "DISBURSEMENT", "PASS_THROUGH")
        .groupBy("loan_id")
        .agg(
            sum_amount(amount_if_type("DISBURSEMENT")).alias("ever_disbursed"),
            sum_amount(amount_if_type("PASS_THROUGH")).alias("ever_passed"),
            F.max(out_of_period_date).alias("passed_outside_on"),
        )
    )
    shortfall = col("disbursed") - col("passed")
    disbursed_on = col("last_disbursed_on")
    certain = when(
        col("ever_passed") >= col("ever_disbursed"),
        _evidence_struct(
            "PASSED_OUTSIDE_PERIOD", "PASS_THROUGH", col("passed_outside_on")
        ),
    ).when(
        col("ever_disbursed") - col("principal_amount") == shortfall,
        _evidence_struct("PAID_OUT_TOO_MUCH", "DISBURSEMENT", disbursed_on),
    )
    fallback_cause = first_matching_label(
        {"NEVER_PASSED": col("passed") <= 0, "ROUNDING": shortfall <= ROUNDING_LIMIT},
        "PARTLY_PASSED",
    )
    fallback = _evidence_struct(fallback_cause, "DISBURSEMENT", disbursed_on)
    likely = when(fallback_cause == "ROUNDING", fallback)
    search_cols = _search_columns(
        "PASS_THROUGH", "borrower_company_id", lit(0), certain, likely, fallback
    )
    return (
        matching.pass_through_gaps(book.ledger, period)
        .join(lifetime_totals, "loan_id")
        .join(book.loans, "loan_id", "left")
        .select(*rules.PASS_THROUGH_SHORTFALL.columns(), *search_cols)
    )


def _missing_repayments(
    book: Book, period: Period, thresholds: Thresholds
) -> DataFrame:
    reversals = matching.daily_repayments(
        book.ledger.filter(col("amount") < 0), period
    ).select(
        "loan_id",
        col("txn_date").alias("due_date"),
        (-col("actual_paid")).alias("reversed"),
    )
    due = col("expected_due")
    paid = col("actual_paid")
    certain_cause = first_matching_label(
        {
            "PAYMENT_REVERSED": paid + col("reversed") + CENT >= due,
            "DECIMAL_SLIP": (paid > 0)
            & paid.isin(F.round(due / 10, 2), F.round(due / 100, 2)),
        }
    )
    likely_cause = first_matching_label(
        {
            "ROUNDING": due - paid <= ROUNDING_LIMIT,
            "INTEREST_LEFT_OUT": paid == col("expected_principal_due"),
            "PRINCIPAL_LEFT_OUT": paid == col("expected_interest_due"),
        }
    )
    due_date_array = array("due_date")
    settlement = col("settlement")
    is_rolled_over = settlement["cause"] == "ROLLED_INTO_LATER_PAYMENTS"
    fallback_cause = when(paid > 0, "PARTLY_PAID").otherwise("NOT_PAID")
    search_cols = _search_columns(
        "REPAYMENT",
        "intermediary_company_id",
        col("grace_days"),
        _repayment_evidence(certain_cause, due_date_array),
        coalesce(
            _repayment_evidence(when(paid > 0, likely_cause), due_date_array),
            when(~is_rolled_over, settlement),
        ),
        coalesce(
            settlement,
            _repayment_evidence(fallback_cause, when(paid != 0, due_date_array)),
        ),
    )
    underpaid = (
        matching.instalments_with_paid(book.schedule, book.ledger, period)
        .filter(matching.is_short(thresholds.shortfall_tolerance))
        .join(reversals, ["loan_id", "due_date"], "left")
        .join(book.loans, "loan_id", "left")
    )
    return _with_settlement_evidence(underpaid, book).select(
        *rules.REPAYMENT_SHORTFALL.columns(), *search_cols
    )


def _with_settlement_evidence(underpaid: DataFrame, book: Book) -> DataFrame:
    """Add ``settlement`` evidence from running totals to each underpaid instalment, or null if it is never covered.

    An instalment is covered once cumulative repayments reach the cumulative amount due on its due date, or its own
    shortfall is paid before the next instalment is due.
    """

    def build_timeline(daily_df: DataFrame, output_col: str) -> DataFrame:
        totals = daily_df.toDF("loan_id", "day", "amount", "entries")
        totals = totals.withColumn(
            "total", F.sum("amount").over(running_total_window("loan_id", "day"))
        )
        return totals.groupBy("loan_id").agg(
            collect_sorted_by_date("day", "amount", "entries", "total").alias(
                output_col
            )
        )

    def first_date_after_due(
        timeline_col: str, predicate: Callable[[Column], Column]
    ) -> Column:
        return get(
            F.filter(
                timeline_col, lambda item: (item["day"] > due_date) & predicate(item)
            ),
            0,
        )["day"]

    def covers_instalment(receipt: Column) -> Column:
        clears_shortfall = ~is_underpaid(
            receipt["total"] - paid_before, amount_due
        ) & ~(receipt["day"] >= col("next_due")).eqNullSafe(True)
        return clears_shortfall | ~is_underpaid(receipt["total"], total_due)

    def contributes_to_instalment(receipt: Column) -> Column:
        was_outstanding = receipt["total"] - receipt["amount"] < total_due
        return (
            (receipt["day"] <= covered_on)
            & was_outstanding
            & (receipt["total"] > least(paid_before, total_due - amount_due))
        )

    due_date = col("due_date")
    amount_due = col("expected_due")
    total_due = col("owed")
    paid_before = col("paid_before")
    receipts = col("receipts")
    dues = col("dues")
    parts = col("parts")
    covered_on = col("covered_on")
    is_in_arrears = is_underpaid(
        total_as_of(receipts, covered_on), total_as_of(dues, covered_on)
    )
    cause = first_matching_label(
        {
            "PAYMENT_REVERSED": is_underpaid(
                final_total(receipts), least(total_due, paid_before + amount_due)
            ),
            "PAID_IN_ADVANCE": covered_on == due_date,
            "ROLLED_INTO_LATER_PAYMENTS": (covered_on >= col("next_due"))
            & is_in_arrears,
            "PAID_WITH_OTHER_INSTALMENTS": is_underpaid(
                amount_due, try_element_at(parts, lit(-1))["amount"]
            ),
            "PAID_IN_PARTS": (size(parts) > 1) | (array_max(parts["entries"]) > 1),
            "PAID_IN_GRACE": datediff(covered_on, due_date) <= col("grace_days"),
        },
        "PAID_LATE",
    )
    instalments = book.schedule.select(
        "loan_id", "due_date", instalment_amount(), lit(1)
    )
    is_prepaid = ~is_underpaid(paid_before + col("actual_paid"), total_due)
    return (
        underpaid.join(build_timeline(instalments, "dues"), "loan_id")
        .join(
            build_timeline(matching.daily_repayments(book.ledger), "receipts"),
            "loan_id",
            "left",
        )
        .withColumns(
            {
                "owed": total_as_of(dues, due_date),
                "paid_before": total_as_of(receipts, date_sub(due_date, 1)),
                "next_due": first_date_after_due("dues", isnotnull),
            }
        )
        .withColumn(
            "covered_on",
            when(is_prepaid, due_date).otherwise(
                first_date_after_due("receipts", covers_instalment)
            ),
        )
        .withColumn("parts", F.filter(receipts, contributes_to_instalment))
        .withColumn(
            "settlement",
            _repayment_evidence(when(covered_on.isNotNull(), cause), parts["day"]),
        )
    )


def _movements(book: Book, loan_amounts: DataFrame) -> DataFrame:
    """Return the distinct payments matching ``loan_amounts``, each with the date of the obligation it ``settles``.

    A payment settles the nearest instalment or disbursement with the same loan and amount, if one exists and no
    other payment is closer to it. Same-day ties go to the company that owes the money. Each obligation consumes
    one entry, so ``settling`` counts how many of a payment's identical ``entries`` are allocated.
    """
    key = ["loan_id", "txn_type", "amount"]
    positive_entries = book.ledger.filter(col("amount") > 0).withColumnRenamed(
        "from_company_id", "payer"
    )
    positive_entries = salted_join(
        positive_entries, loan_amounts, _LOAN_AMOUNT_KEY, "left_semi", by="txn_id"
    )
    payments = positive_entries.groupBy(*key, "txn_date", "payer").agg(
        count("*").alias("entries")
    )
    disbursements = matching.filter_entries(positive_entries, "DISBURSEMENT")
    instalments = book.schedule.withColumn(
        "amount", instalment_amount().try_cast(MONEY_TYPE)
    ).join(loan_amounts, _LOAN_AMOUNT_KEY, "left_semi")
    obligations = instalments.select(
        "loan_id", lit("REPAYMENT"), "amount", "due_date"
    ).union(disbursements.select("loan_id", lit("PASS_THROUGH"), "amount", "txn_date"))
    daily_counts = obligations.toDF(*key, "day").groupBy(*key, "day").count()
    obligation_maps = daily_counts.groupBy(*key).agg(
        map_from_entries(collect_sorted_by_date("day", "count")).alias("owed_on")
    )
    is_repayment = col("txn_type") == "REPAYMENT"
    debtor = when(is_repayment, col("intermediary_company_id")).otherwise(
        col("borrower_company_id")
    )
    obligation_maps = obligation_maps.join(book.loans, "loan_id", "left").select(
        *obligation_maps.columns, debtor.alias("debtor")
    )
    candidates = payments.join(obligation_maps, key, "left").withColumn(
        "claim", _nearest_day(map_keys("owed_on"), "txn_date")
    )
    precedence = [
        F.abs(datediff("txn_date", "claim")),
        "txn_date",
        col("payer") != col("debtor"),
        "payer",
    ]
    preceding_entries = F.sum("entries").over(
        Window.partitionBy(*key, "claim").orderBy(*precedence)
    ) - col("entries")
    open_obligations = greatest(
        try_element_at("owed_on", col("claim")) - preceding_entries, lit(0)
    )
    return candidates.withColumn("settling", least("entries", open_obligations)).select(
        *payments.columns,
        "settling",
        when(col("settling") > 0, col("claim")).alias("settles"),
    )


def _nearest_day(days: Column, target_col: str) -> Column:
    return array_min(
        transform(
            days, lambda day: struct(F.abs(datediff(day, target_col)), day.alias("day"))
        )
    )["day"]


def _search_misposted_payments(shortfalls: DataFrame, book: Book) -> DataFrame:
    """Search for the exact missing amount on another date or under another type, and then on other loans."""

    def to_candidate(movement: Column) -> Column:
        delay = datediff(movement["txn_date"], "business_date")
        is_unmatched = movement["settles"].isNull()
        is_expected_type = movement["txn_type"] == col("wanted_type")
        is_eligible = is_unmatched | (movement["settles"] == col("business_date"))
        is_eligible_repayment = (
            is_expected_type & (movement["txn_type"] == "REPAYMENT") & is_eligible
        )
        cause = first_matching_label(
            {
                "PAID_EARLY": is_eligible_repayment & (delay < 0),
                "PAID_LATE": is_eligible_repayment
                & (delay > greatest("grace_days", lit(0))),
                "PAID_IN_GRACE": is_eligible_repayment & (delay > 0),
                "BOOKED_AS_WRONG_TYPE": ~is_expected_type
                & is_unmatched
                & (movement["payer"] == col("wanted_from")),
            }
        )
        evidence = _evidence_struct(
            cause, movement["txn_type"], movement["txn_date"], col("amount")
        )
        return when(cause.isNotNull(), struct(F.abs(delay), evidence.alias("lead")))

    shortfalls = shortfalls.withColumn("amount", col("delta_value"))
    unresolved_keys = shortfalls.filter(col("certain").isNull()).select(
        *_LOAN_AMOUNT_KEY
    )
    timeline = collect_sorted_by_date("txn_date", "txn_type", "payer", "settles")
    same_loan_movements = (
        _movements(book, unresolved_keys)
        .groupBy(*_LOAN_AMOUNT_KEY)
        .agg(timeline.alias("own"))
    )
    same_loan_match = array_min(transform("own", to_candidate))["lead"]
    findings = materialize(
        shortfalls.join(same_loan_movements, _LOAN_AMOUNT_KEY, "left")
        .withColumn("lead", coalesce("certain", same_loan_match, "likely"))
        .drop("own", "certain", "likely")
    )
    sought = findings.filter(col("lead").isNull()).select(
        *_SEARCH_KEY, *FINDING_KEY, "start_date", "business_date"
    )
    cross_loan_matches = _match_across_loans(
        sought, _find_unmatched_entries(findings, sought, book)
    )
    return findings.join(cross_loan_matches, FINDING_KEY, "left").withColumn(
        "lead", coalesce("lead", "found", "fallback")
    )


def _unmatched_payments(movements: DataFrame, findings: DataFrame) -> DataFrame:
    """Return payments with more entries than are allocated (``taken``) to their own loan's obligations and findings."""
    payment_key = ["loan_id", "txn_type", "amount", "txn_date"]
    used_as_evidence = (
        findings.withColumns(
            {
                "txn_type": col("lead.evidence_type"),
                "txn_date": explode("lead.evidence_dates"),
            }
        )
        .groupBy(*payment_key)
        .agg(collect_set("business_date").alias("explains"))
    )
    extra_allocations = coalesce(
        array_size(array_except("explains", array("settles"))), lit(0)
    )
    return (
        movements.join(used_as_evidence, payment_key, "left")
        .withColumn("taken", col("settling") + extra_allocations)
        .filter(col("entries") > col("taken"))
    )


def _find_unmatched_entries(
    findings: DataFrame, sought: DataFrame, book: Book
) -> DataFrame:
    """Return unallocated entries that could explain findings on other loans.

    Among identical entries, those with the lowest ids are allocated to their own loan.
    """
    payment_key = [*_SEARCH_KEY, "loan_id", "txn_date"]
    shared_cols = ["txn_type", "amount", "loan_id", "txn_date"]
    loan_id_ranges = sought.groupBy(*_SEARCH_KEY).agg(
        F.min("loan_id").alias("first_loan"), F.max("loan_id").alias("last_loan")
    )
    ledger = book.ledger.select("from_company_id", *shared_cols, "txn_id").toDF(
        *payment_key, "txn_id"
    )
    candidates = materialize(
        salted_join(ledger, loan_id_ranges, _SEARCH_KEY, by="txn_id")
        .filter(
            (col("loan_id") != col("first_loan")) | (col("loan_id") != col("last_loan"))
        )
        .select(*ledger.columns)
    )
    movements = _movements(
        book, broadcast_if_small(candidates.select(*_LOAN_AMOUNT_KEY).distinct())
    )
    unmatched = (
        _unmatched_payments(movements, findings)
        .select("payer", *shared_cols, "taken")
        .toDF(*payment_key, "taken")
    )
    unmatched = unmatched.join(sought, [*_SEARCH_KEY, "loan_id"], "left_anti")
    entries = materialize(salted_join(candidates, unmatched, payment_key, by="txn_id"))
    return materialize(
        with_running_aggregates(
            entries, payment_key, ["txn_id"], sums={"number": lit(1)}
        )
        .filter(col("number") > col("taken"))
        .select(*_SEARCH_KEY, col("loan_id").alias("found_on"), "txn_date", "txn_id")
    )


def _match_across_loans(sought: DataFrame, strays: DataFrame) -> DataFrame:
    """Match unresolved findings (``sought``) to unmatched payments on other loans (``strays``).

    A payment must have the expected payer, type and amount, and must not predate the start of the finding's loan.
    Matching is one-to-one, so no payment explains two findings. The first pass tries the nearest date with such
    payments. Later passes search forward from a week before the finding's date, backward from that finding's date,
    and finally forward from the loan start date. After that, no remaining finding has an eligible payment.
    """
    business_date = col("business_date")
    start_date = col("start_date")
    matchers = [
        _match_on_nearest_day,
        partial(
            _match_in_date_order,
            origin=greatest(start_date, date_sub(business_date, EARLY_DAYS)),
            direction=1,
        ),
        partial(_match_in_date_order, origin=business_date, direction=-1),
        partial(_match_in_date_order, origin=start_date, direction=1),
    ]
    evidence_cols = col("wanted_type"), col("txn_date"), col("amount")
    evidence = _evidence_struct(
        "BOOKED_ON_WRONG_LOAN", *evidence_cols, loan="found_on", txn_id=col("txn_id")
    )
    matches = []
    for matcher in matchers:
        if matches:
            strays = strays.join(matches[-1], "txn_id", "left_anti")
            sought = materialize(
                _filter_with_candidates(
                    sought.join(matches[-1], FINDING_KEY, "left_anti"), strays
                )
            )
            if sought.isEmpty():
                break
        matches.append(
            materialize(
                matcher(sought, strays).select(
                    *FINDING_KEY, "txn_id", evidence.alias("found")
                )
            )
        )
    return union_all(matches).drop("txn_id")


def _filter_with_candidates(sought: DataFrame, strays: DataFrame) -> DataFrame:
    """Return the findings that have at least one candidate payment."""
    latest_dates = strays.groupBy(*_SEARCH_KEY).agg(F.max("txn_date").alias("latest"))
    matchable = salted_join(sought, latest_dates, _SEARCH_KEY, by="loan_id").filter(
        col("latest") >= col("start_date")
    )
    return matchable.drop("latest")


def _match_on_nearest_day(sought: DataFrame, strays: DataFrame) -> DataFrame:
    """Assign each finding to its nearest payment date, then allocate that date's payments, closest finding first."""
    payment_dates = strays.groupBy(*_SEARCH_KEY).agg(
        collect_set("txn_date").alias("days")
    )
    findings = (
        salted_join(sought, payment_dates, _SEARCH_KEY, by="loan_id")
        .withColumn(
            "txn_date",
            _nearest_day(
                F.filter("days", lambda day: day >= col("start_date")), "business_date"
            ),
        )
        .filter(col("txn_date").isNotNull())
        .select(
            *_SEARCH_KEY,
            "txn_date",
            F.abs(datediff("txn_date", "business_date")).alias("distance"),
            *FINDING_KEY,
        )
    )
    partition_cols = [*_SEARCH_KEY, "txn_date"]
    row_number = {"number": lit(1)}
    return with_running_aggregates(
        findings, partition_cols, ["distance", *FINDING_KEY], sums=row_number
    ).join(
        with_running_aggregates(
            strays, partition_cols, ["found_on", "txn_id"], sums=row_number
        ),
        [*partition_cols, "number"],
    )


def _match_in_date_order(
    sought: DataFrame, strays: DataFrame, origin: Column, direction: int
) -> DataFrame:
    """Match payments to open findings in LIFO order, scanning dates forward (1) or backward (-1).

    A finding opens on its ``origin`` date. As in bracket matching, a finding and its payment are adjacent among
    the rows at the same nesting depth. Each depth has at most two rows per day, however many findings share a key.
    """
    is_payment = col("is_payment")
    order_cols = ["place", "is_payment", "tie", "finding"]
    finding = struct(*FINDING_KEY, "start_date").alias("finding")
    finding_events = sought.select(
        *_SEARCH_KEY, origin.alias("txn_date"), (-col("loan_id")).alias("tie"), finding
    )
    events = union_all(
        [finding_events, strays.withColumn("tie", col("txn_id"))], fill_missing=True
    ).withColumns(
        {
            "place": unix_date("txn_date") * direction,
            "is_payment": col("txn_id").isNotNull(),
        }
    )
    depth_window = Window.partitionBy(
        *_SEARCH_KEY, col("depth") + is_payment.cast("int")
    ).orderBy("place", "is_payment")
    return (
        with_running_aggregates(
            events,
            _SEARCH_KEY,
            order_cols,
            sums={"depth": when(is_payment, -1).otherwise(1)},
        )
        .withColumn("finding", lag("finding").over(depth_window))
        .filter(is_payment & (col("txn_date") >= col("finding.start_date")))
        .select(*strays.columns, "finding.*")
    )


def _unpenalized_repayment_days(ledger: DataFrame, penalty_days: int) -> DataFrame:
    """Return repayment dates with no penalty within ``penalty_days``.

    ``fined_late_on`` is the date of the next penalty that is not within ``penalty_days`` after any repayment.
    """
    txn_date = col("txn_date")
    asc_window = Window.partitionBy("loan_id").orderBy("txn_date")
    desc_window = Window.partitionBy("loan_id").orderBy(desc("txn_date"))
    repayment_date, penalty_date = (
        F.max(when(col("txn_type") == txn_type, txn_date))
        for txn_type in ("REPAYMENT", "PENALTY")
    )
    is_late_penalty = (
        datediff("fined_on", F.max("repaid_on").over(asc_window)) > penalty_days
    )
    has_timely_penalty = (
        datediff(F.min("fined_on").over(desc_window), txn_date) <= penalty_days
    )
    return (
        matching.filter_entries(ledger, "REPAYMENT", "PENALTY")
        .groupBy("loan_id", "txn_date")
        .agg(repayment_date.alias("repaid_on"), penalty_date.alias("fined_on"))
        .withColumn("fined_late_on", when(is_late_penalty, txn_date))
        .withColumns(
            {
                "fined_late_on": F.min("fined_late_on").over(desc_window),
                "is_answered": has_timely_penalty,
            }
        )
        .filter(col("repaid_on").isNotNull() & ~col("is_answered").eqNullSafe(True))
        .select("loan_id", "txn_date", "fined_late_on")
    )


def _explain_late_repayments(
    book: Book, period: Period, thresholds: Thresholds
) -> DataFrame:
    unpenalized_days = _unpenalized_repayment_days(
        book.ledger, thresholds.penalty_days
    ).filter(period.contains("txn_date"))
    instalments = book.schedule.filter(
        period.widened(thresholds.lookback_days, EARLY_DAYS).contains("due_date")
    )
    on_time_flags = (
        join_within_days(
            unpenalized_days,
            instalments,
            ["loan_id"],
            day="txn_date",
            anchor_day="due_date",
            days_before=EARLY_DAYS,
            days_after=thresholds.lookback_days,
        )
        .groupBy("loan_id", "txn_date")
        .agg(bool_or(~matching.is_past_grace()).alias("is_punctual"))
    )
    is_on_time = col("is_punctual")
    repaid_on = col("txn_date")
    evidence = (
        when(
            is_on_time,
            _evidence_struct("ON_TIME_FOR_ANOTHER_INSTALMENT", "REPAYMENT", repaid_on),
        )
        .when(
            col("fined_late_on").isNotNull(),
            _evidence_struct("PENALTY_POSTED_LATE", "PENALTY", col("fined_late_on")),
        )
        .otherwise(_evidence_struct("PENALTY_NOT_CHARGED", "REPAYMENT", repaid_on))
    )
    return (
        matching.match_late_repayments(
            unpenalized_days, book.schedule, thresholds.lookback_days, period
        )
        .join(on_time_flags, ["loan_id", "txn_date"])
        .select(*rules.LATE_WITHOUT_PENALTY.columns(), evidence.alias("lead"))
    )


def _explain_duplicate_repayments(book: Book, period: Period) -> DataFrame:
    bank_ref = nullif(lower(trim("external_ref")), lit(""))
    refs_differ = (count(bank_ref) == count("*")) & (
        F.min(xxhash64(bank_ref)) < F.max(xxhash64(bank_ref))
    )
    cause = when(col("refs_differ"), "PAID_TWICE").otherwise("ENTERED_TWICE")
    evidence = _evidence_struct(cause, "REPAYMENT", col("txn_date"), col("amount"))
    duplicates = matching.find_duplicate_repayments(
        book.ledger, period, refs_differ.alias("refs_differ")
    )
    return duplicates.select(
        *rules.DUPLICATE_REPAYMENT.columns(), evidence.alias("lead")
    )


def _explain_accrual_mismatches(
    book: Book, period: Period, thresholds: Thresholds
) -> DataFrame:
    accrued = col("interest_accrued")
    rate = col("interest_rate_annual")
    opening = col("opening_principal")
    days_in_month = dayofmonth(last_day("accrual_month"))
    rate_steps = F.round((try_divide(accrued * 12, opening) - rate) / RATE_STEP)
    implied_rate = (rate + rate_steps * RATE_STEP).try_cast(RATE_TYPE)
    interest_by_cause = {
        "ACTUAL_365_DAY_COUNT": opening * rate * days_in_month / 365,
        "ACTUAL_360_DAY_COUNT": opening * rate * days_in_month / 360,
        "ON_ORIGINAL_PRINCIPAL": col("principal_amount") * rate / 12,
        "ON_CLOSING_BALANCE": col("closing_principal") * rate / 12,
        "RATE_CHANGED": opening * when(implied_rate > 0, implied_rate) / 12,
    }
    causes = {
        **{
            cause: F.abs(interest - accrued) <= CENT
            for cause, interest in interest_by_cause.items()
        },
        "NOT_ACCRUED": accrued == 0,
        "KEYING_ERROR": (col("interest_error") % 1 == 0) & (accrued % 1 != 0),
        "ROUND_ESTIMATE": accrued % 1 == 0,
    }
    return (
        matching.recompute_interest(book.accruals, book.loans, period)
        .filter(col("interest_error") > thresholds.accrual_tolerance)
        .select(
            *rules.ACCRUAL_MISMATCH.columns(),
            _evidence_struct(first_matching_label(causes, "UNEXPLAINED")).alias("lead"),
        )
    )
