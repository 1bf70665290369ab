"""Look up predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lendtally.queries import (
    audit,
    audit_summaries,
    bookkeeping,
    cash,
    controls,
    counterparties,
    credit,
    estimates,
    investigation,
    loading,
    predictions,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    loading,
    bookkeeping,
    audit,
    audit_summaries,
    investigation,
    controls,
    cash,
    credit,
    counterparties,
    estimates,
    predictions,
    streams,
)


def discover_queries() -> dict[str, Query]:
    """Return every public function defined in ``QUERY_MODULES``, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and not name.startswith("_")
    }
