"""Categorical features of a transaction relative to its loan, encoded as small integers for counting and training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    lit,
    log2,
    rint,
    try_divide,
    when,
    width_bucket,
)

from lendtally.schema import PARTY_COLUMNS

# Every feature value lies in the range [0, FEATURE_CARDINALITY).
FEATURE_CARDINALITY = 32


def loan_feature_columns() -> list[Column]:
    """Return the loan columns that the features need, computed once per loan rather than once per transaction."""
    return [
        *map(col, ("loan_id", *PARTY_COLUMNS.values(), "start_date")),
        col("principal_amount").cast("double").alias("principal"),
        (col("term_months") * 365.25 / 12).alias("term_days"),
    ]


def payment_route() -> Column:
    """Encode the payer's and payee's roles in the loan as one integer. Any other company counts as a fourth role."""

    def role_index(company_column: str) -> Column:
        roles = enumerate(PARTY_COLUMNS.values(), start=1)
        return coalesce(
            *(
                when(col(company_column) == col(party_column), index)
                for index, party_column in roles
            ),
            lit(0),
        )

    return role_index("from_company_id") * (len(PARTY_COLUMNS) + 1) + role_index(
        "to_company_id"
    )


def magnitude_bucket(reference_amount: Column) -> Column:
    """Bucket ``abs(amount) / reference_amount`` by the nearest power of two, from 2^-20 to 2^10; 0 if undefined."""
    log2_ratio = rint(
        log2(
            try_divide(F.abs("amount").cast("double"), reference_amount.cast("double"))
        )
    )
    return coalesce(
        width_bucket(log2_ratio, lit(-19.5), lit(9.5), lit(29)) + 1, lit(0)
    ).cast("int")


def bucketize(value: Column, boundaries: Sequence[int]) -> Column:
    """Return 1 plus the number of ``boundaries`` at or below ``value``, or 0 if ``value`` is null."""
    return coalesce(
        sum(((value >= boundary).cast("int") for boundary in boundaries), start=lit(1)),
        lit(0),
    )


def loan_age_bucket() -> Column:
    """Bucket the loan's age on the transaction date.

    The buckets are: before the start, first days, first weeks, within the term, shortly after it, and long after it.
    """
    age = datediff("txn_date", "start_date")
    return bucketize(age, (0, 4, 21)) + bucketize(age - col("term_days"), (45, 180))
