"""Column expressions that build labels and messages from conditions and values."""

from __future__ import annotations

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    concat,
    lit,
    when,
)

from lendtally.schema import SEVERITIES


def first_matching_label(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first label whose condition is true. Null conditions are treated as false."""
    (label, condition), *rest = cases.items()
    case_expr = when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr if otherwise is None else case_expr.otherwise(otherwise)


def all_matching_labels(cases: Mapping[str, Column]) -> Column:
    """Return an array of all labels whose condition is true."""
    return array_compact(
        array(*(when(condition, label) for label, condition in cases.items()))
    )


def format_message(template: str) -> Column:
    """Fill each ``{column}`` placeholder in a template. Amounts are formatted like 1234.50 and dates as yyyy-MM-dd."""
    parts = []
    for text, column, _, _ in Formatter().parse(template):
        parts.append(lit(text))
        if column:
            parts.append(col(column).cast("string"))
    return concat(*parts)


def severity_level(severity_col: str = "severity") -> Column:
    """Map severity to a level from 1 (LOW) to 3 (HIGH), since the names don't sort in severity order."""
    return array_position(lit(list(SEVERITIES)), col(severity_col))
