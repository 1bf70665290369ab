"""Summary reports of audit findings for managers and auditors.

Findings are pre-aggregated per loan before joining to loans, and loans are reduced before joining to
companies, to avoid data skew from high-volume loans or large lenders.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from lendtally.book import Book
from lendtally.functions.frames import union_all
from lendtally.functions.money import sum_amount
from lendtally.functions.running import rank_tiers
from lendtally.functions.skew import salted_join
from lendtally.operators import matching
from lendtally.operators.rules import (
    PASS_THROUGH_SHORTFALL,
    REPAYMENT_SHORTFALL,
    RULES,
    DEFAULT_THRESHOLDS,
    Thresholds,
)
from lendtally.period import Period
from lendtally.sources.scratch import materialize

# Maps each rollup level to the number of leading grouping columns (lender, severity, rule) it uses.
ROLLUP_LEVELS = {"RULE": 3, "SEVERITY": 2, "LENDER": 1, "TOTAL": 0}


def findings_by_month(findings: DataFrame) -> DataFrame:
    """Return the finding count, distinct loan count and signed total delta per ``audit_month`` and rule."""
    return findings.groupBy("audit_month", "rule_code").agg(
        count("*").alias("finding_count"),
        count_distinct("loan_id").alias("loan_count"),
        F.sum("delta_value").alias("total_delta"),
    )


def findings_rollup(findings: DataFrame, loans: DataFrame) -> DataFrame:
    """Roll up findings by lender, severity and rule, counting each loan's principal once per subtotal."""
    group_cols = ["lender_company_id", "severity", "rule_code"]
    grouping_sets = array(
        *(
            struct(
                lit(level).alias("group_level"),
                *(
                    when(lit(name in group_cols[:depth]), col(name)).alias(name)
                    for name in group_cols
                ),
            )
            for level, depth in ROLLUP_LEVELS.items()
        )
    )
    return (
        findings.groupBy("loan_id", "severity", "rule_code")
        .agg(count("*").alias("findings"), F.sum(F.abs("delta_value")).alias("delta"))
        .join(loans, "loan_id")
        .select(
            "loan_id", "principal_amount", "findings", "delta", inline(grouping_sets)
        )
        .groupBy("group_level", *group_cols, "loan_id", "principal_amount")
        .agg(F.sum("findings").alias("findings"), F.sum("delta").alias("delta"))
        .groupBy("group_level", *group_cols)
        .agg(
            F.sum("findings").alias("finding_count"),
            count("*").alias("loan_count"),
            sum_amount("principal_amount").alias("flagged_principal"),
            sum_amount("delta").alias("abs_delta"),
        )
    )


def top_shortfalls_per_lender(
    findings: DataFrame, loans: DataFrame, companies: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each lender's ``top_n`` loans by combined pass-through and repayment shortfall."""
    gap_rule_codes = {
        "pass_through_gap": PASS_THROUGH_SHORTFALL.code,
        "repayment_gap": REPAYMENT_SHORTFALL.code,
    }
    # Spark also applies the row_number filter before the shuffle, so each task emits at most `top_n` rows per lender.
    rank_window = Window.partitionBy("lender_company_id").orderBy(
        desc("total_gap"), "loan_id"
    )
    borrower_names = companies.select(
        col("company_id").alias("borrower_company_id"),
        col("name").alias("borrower_name"),
    )
    top_loans = (
        findings.filter(col("rule_code").isin(*gap_rule_codes.values()))
        .groupBy("loan_id")
        .agg(
            *(
                sum_amount(when(col("rule_code") == code, col("delta_value"))).alias(
                    name
                )
                for name, code in gap_rule_codes.items()
            ),
            sum_amount("delta_value").alias("total_gap"),
        )
        .join(loans, "loan_id")
        .withColumn("worklist_rank", row_number().over(rank_window))
        .filter(col("worklist_rank") <= top_n)
    )
    return top_loans.join(borrower_names, "borrower_company_id", "left").select(
        "lender_company_id",
        "worklist_rank",
        "loan_id",
        "borrower_name",
        *gap_rule_codes,
        "total_gap",
    )


def intermediary_scorecard(
    findings: DataFrame, loans: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return each intermediary's finding counts by rule, share of flagged loans and rank by that share."""
    count_rule_codes = {f"{rule.code.lower()}_count": rule.code for rule in RULES}
    loan_finding_counts = findings.groupBy("loan_id").agg(
        count("*").alias("findings"),
        *(
            count_if(col("rule_code") == code).alias(name)
            for name, code in count_rule_codes.items()
        ),
    )
    # 25 decimal places are enough to distinguish any two unequal fractions with denominators below 10^12.
    exact_share = col("flagged_loans").cast("decimal(24,12)") / col("loan_count").cast(
        "decimal(12,0)"
    )
    scorecards = materialize(
        loans.join(loan_finding_counts, "loan_id", "left")
        .groupBy("intermediary_company_id")
        .agg(
            count("*").alias("loan_count"),
            count("findings").alias("flagged_loans"),
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_rule_codes),
        )
        .withColumn("tier", -exact_share)
    )
    ranks = rank_tiers(scorecards.groupBy("tier").count(), ["tier"], "share_rank")
    intermediary_names = companies.select(
        col("company_id").alias("intermediary_company_id"), "name"
    )
    return (
        salted_join(scorecards, ranks, ["tier"], by="intermediary_company_id")
        .join(intermediary_names, "intermediary_company_id", "left")
        .select(
            "intermediary_company_id",
            "name",
            "loan_count",
            *count_rule_codes,
            "flagged_loans",
            (col("flagged_loans") / col("loan_count")).alias("flagged_share"),
            "share_rank",
        )
    )


def threshold_sweep(
    book: Book,
    period: Period,
    *,
    shortfall_tolerances: Sequence[Decimal],
    lookback_days: Sequence[int],
    penalty_days: Sequence[int],
    accrual_tolerances: Sequence[Decimal],
    base: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Count findings and flagged loans under alternative thresholds, varying one at a time from ``base``.

    Each rule's candidate rows are computed once for the widest setting, and each setting is applied as a filter.
    """
    repayment_days = matching.repayment_days(
        book.ledger, max(*penalty_days, base.penalty_days), period
    )
    late_repayments = matching.match_late_repayments(
        repayment_days, book.schedule, max(*lookback_days, base.lookback_days), period
    )

    def is_missing_penalty(max_days_after_due: int, max_days_to_penalty: int) -> Column:
        has_penalty = coalesce(
            col("days_to_penalty") <= max_days_to_penalty, lit(False)
        )
        return (col("days_after_due") <= max_days_after_due) & ~has_penalty

    return union_all(
        [
            _count_per_setting(
                matching.instalments_with_paid(book.schedule, book.ledger, period),
                _build_settings(
                    "SHORTFALL_TOLERANCE", shortfall_tolerances, matching.is_short
                ),
            ),
            _count_per_setting(
                late_repayments,
                _build_settings(
                    "LOOKBACK_DAYS",
                    lookback_days,
                    lambda value: is_missing_penalty(value, base.penalty_days),
                )
                + _build_settings(
                    "PENALTY_DAYS",
                    penalty_days,
                    lambda value: is_missing_penalty(base.lookback_days, value),
                ),
            ),
            _count_per_setting(
                matching.recompute_interest(book.accruals, book.loans, period),
                _build_settings(
                    "ACCRUAL_TOLERANCE",
                    accrual_tolerances,
                    lambda value: col("interest_error") > value,
                ),
            ),
        ]
    )


SweepSetting = tuple[str, Decimal | int, Column]


def _build_settings(
    name: str, values: Sequence, build_condition: Callable[..., Column]
) -> list[SweepSetting]:
    return [(name, value, build_condition(value)) for value in values]


def _count_per_setting(
    candidates: DataFrame, settings: list[SweepSetting]
) -> DataFrame:
    """Return one row of finding and loan counts per setting, including settings that match no rows."""
    loan_finding_counts = candidates.groupBy("loan_id").agg(
        array(*(count_if(condition) for _, _, condition in settings)).alias("hits")
    )
    results = [
        struct(
            lit(name).alias("threshold_name"),
            lit(value).cast("decimal(5,2)").alias("threshold_value"),
            coalesce(F.sum(col("hits")[index]), lit(0)).alias("finding_count"),
            count_if(col("hits")[index] > 0).alias("loan_count"),
        )
        for index, (name, value, _) in enumerate(settings)
    ]
    return loan_finding_counts.agg(array(*results).alias("results")).select(
        inline("results")
    )
