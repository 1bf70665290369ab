"""Job that accrues interest and upserts it into the accrual table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from lendtally.functions.dates import month_start
from lendtally.operators.accrual import accrue_range, upsert_accruals
from lendtally.schema import ACCRUALS
from lendtally.sources.store import BookStore


def accrue(store: BookStore, first: date, last: date | None = None) -> DataFrame:
    """Accrue the month containing ``first``, or every month through ``last``, and return the full table.

    The job is idempotent, and readers see the previous table until the new one is fully written.
    Later months that are already stored are not recomputed, and files outside the range are not rewritten.
    """
    book, table = store.book(), store.table(ACCRUALS)
    new_accruals = accrue_range(
        book.loans, book.schedule, book.accruals, first, last or first
    )
    table.replace_between(
        upsert_accruals(book.accruals, new_accruals),
        month_start(first),
        month_start(last or first),
    )
    return table.read()
