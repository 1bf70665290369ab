"""Default reporting dates for the built-in queries. Operators and jobs take these as arguments."""

from datetime import date, datetime

from lendtally.period import Period

AUDIT_PERIOD = Period(date(2025, 10, 1), date(2026, 1, 31))

# Any day in the month being closed, and the last day of the previously closed month.
OPEN_MONTH = date(2026, 1, 20)
LAST_CLOSED_DAY = date(2025, 12, 31)

# UTC timestamp for new rows. Jobs take it as an argument so that runs are reproducible.
DEFAULT_NOW = datetime(2026, 2, 5, 6, 0, 0)
