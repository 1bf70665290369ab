"""The span of business dates that an audit or report covers."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col

from lendtally.functions.dates import month_end, month_start


@dataclass(frozen=True)
class Period:
    """Business dates from ``start`` to ``end``, both included. No ``start`` means all history."""

    start: date | None
    end: date

    def __post_init__(self) -> None:
        if self.start is not None and self.start > self.end:
            raise ValueError(
                f"the period starts on {self.start}, after its end on {self.end}"
            )

    @classmethod
    def month_of(cls, day: date) -> Period:
        """The calendar month that holds ``day``."""
        return cls(month_start(day), month_end(day))

    def contains(self, column: str) -> Column:
        """A filter on a date column, in a form that reaches the file scan."""
        if self.start is None:
            return col(column) <= self.end
        return col(column).between(self.start, self.end)

    def widened(self, days_before: int = 0, days_after: int = 0) -> Period:
        """This period with extra days on either side."""
        start = self.start and self.start - timedelta(days=days_before)
        return Period(start, self.end + timedelta(days=days_after))

    def at_month_starts(self) -> Period:
        """This period with both bounds moved back to the first day of their months."""
        return Period(self.start and month_start(self.start), month_start(self.end))
