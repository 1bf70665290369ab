"""Posting, accrual, audit and analysis of a loan book on Apache Spark."""

from lendtally.book import Book
from lendtally.period import Period
from lendtally.session import build_session
from lendtally.sources.parquet import read_book

__all__ = ["Book", "Period", "build_session", "read_book"]
