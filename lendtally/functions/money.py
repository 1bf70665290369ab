"""Exact money arithmetic. Amounts stay decimals throughout; one float would make a whole expression inexact."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    least,
    lit,
    raise_error,
    when,
)

from lendtally.schema import MONEY_TYPE

ZERO = Decimal("0.00")
CENT = Decimal("0.01")

# Enough precision to sum ten billion maximum-value amounts.
TOTAL_TYPE = "decimal(24,2)"


def amount_or_zero(amount: Column | str) -> Column:
    """Cast an amount to ``TOTAL_TYPE``, replacing null with 0.00."""
    return coalesce(amount, lit(ZERO)).cast(TOTAL_TYPE)


def sum_amount(amount: Column | str) -> Column:
    """Aggregate amounts into a signed sum, returning 0.00 if there are none."""
    return amount_or_zero(F.sum(amount))


def amount_if_type(txn_type: str) -> Column:
    """Return a ledger entry's amount if it has the given transaction type, otherwise null."""
    return when(col("txn_type") == txn_type, col("amount"))


def instalment_amount() -> Column:
    """Return the amount due for an instalment: principal plus interest."""
    return col("expected_principal_due") + col("expected_interest_due")


def is_underpaid(paid: Column, due: Column, tolerance: Decimal = CENT) -> Column:
    """Check whether ``paid`` falls short of ``due`` by more than ``tolerance``."""
    return paid + lit(tolerance) < due


def clamp(amount: Column, upper_bound: Column | str) -> Column:
    """Clamp ``amount`` between 0.00 and ``upper_bound``."""
    return least(greatest(amount, lit(ZERO)), upper_bound)


def monthly_interest(balance: Column, annual_rate: Column) -> Column:
    """Compute one month of simple interest, rounded once to cents, half away from zero.

    Multiplies before dividing: dividing the rate by 12 first would round it and lose cents on large balances.
    """
    return F.round(balance * annual_rate / 12, 2)


def as_money(amount: Column) -> Column:
    """Downcast to the stored money type. Overflow fails the job whether or not ANSI mode is enabled."""
    cast_amount = amount.try_cast(MONEY_TYPE)
    overflow_error = raise_error(
        concat(lit(f"amount does not fit {MONEY_TYPE}: "), amount.cast("string"))
    )
    return coalesce(
        cast_amount, when(amount.isNotNull(), overflow_error).cast(MONEY_TYPE)
    )
