"""Container for the six tables of a loan book."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from lendtally.schema import (
    ACCRUALS,
    COMPANIES,
    FINDINGS,
    LEDGER,
    LOANS,
    SCHEDULE,
    Table,
)


class Book:
    """A loan book. Tables are loaded lazily, so a job only requires the tables it reads."""

    def __init__(self, open_table: Callable[[Table], DataFrame]) -> None:
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    def table(self, table: Table) -> DataFrame:
        if table.name not in self._opened:
            self._opened[table.name] = self._open_table(table)
        return self._opened[table.name]

    def with_table(self, table: Table, df: DataFrame) -> Book:
        """Return a copy of this book with ``table`` replaced by ``df``."""
        return Book(
            lambda requested: df if requested == table else self.table(requested)
        )

    @property
    def companies(self) -> DataFrame:
        return self.table(COMPANIES)

    @property
    def loans(self) -> DataFrame:
        return self.table(LOANS)

    @property
    def schedule(self) -> DataFrame:
        return self.table(SCHEDULE)

    @property
    def ledger(self) -> DataFrame:
        return self.table(LEDGER)

    @property
    def accruals(self) -> DataFrame:
        return self.table(ACCRUALS)

    @property
    def findings(self) -> DataFrame:
        return self.table(FINDINGS)
