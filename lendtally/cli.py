"""Run the jobs and ready-made queries from a shell or a scheduler."""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lendtally.defaults import AUDIT_PERIOD
from lendtally.functions.dates import to_naive_utc
from lendtally.operators.rules import DEFAULT_THRESHOLDS, Thresholds
from lendtally.period import Period
from lendtally.plans import accrual, audit, catalog, close, load, posting, reports
from lendtally.queries.catalog import discover_queries
from lendtally.schema import LEDGER, REQUESTS
from lendtally.session import build_session
from lendtally.sources.csv import export_csv
from lendtally.sources.jdbc import read_jdbc_book
from lendtally.sources.monthly_ledger import PartitionedLedger
from lendtally.sources.parquet import read_book, read_delivery, read_table, stream_table
from lendtally.sources.store import BookStore
from lendtally.streaming import ledger as ledger_streams
from lendtally.streaming import requests as request_streams

# Each stream's input table, and how to make its job from (spark, folder), the book and the period.
STREAMS = {
    "cashflow": (
        LEDGER,
        lambda at, book, period: ledger_streams.CashflowSummary(*at, book.loans),
    ),
    "duplicates": (
        LEDGER,
        lambda at, book, period: ledger_streams.DuplicateRepayments(*at),
    ),
    "pass-through": (
        LEDGER,
        lambda at, book, period: ledger_streams.PassThroughWatch(*at),
    ),
    "late": (
        LEDGER,
        lambda at, book, period: ledger_streams.LateWithoutPenalty(*at, book.schedule),
    ),
    "shortfall": (
        LEDGER,
        lambda at, book, period: ledger_streams.RepaymentShortfall(
            *at, book.schedule, period
        ),
    ),
    "posting": (
        REQUESTS,
        lambda at, book, period: request_streams.PostTransactions(*at, book),
    ),
    "health": (
        REQUESTS,
        lambda at, book, period: request_streams.PostingHealth(*at, book.loans),
    ),
    "sessions": (
        REQUESTS,
        lambda at, book, period: request_streams.PostingSessions(*at),
    ),
}


class Commands:
    """One method per command. Each does its work and returns the rows to show."""

    def __init__(self, spark: SparkSession, args: Namespace) -> None:
        self.spark = spark
        self.args = args

    def load(self) -> DataFrame:
        """Load a delivered book into the store and quarantine what fails."""
        outcomes = load.load_book(
            read_delivery(self.spark, self.args.input), self._store(), self.args.clock
        )
        return _count_by(outcomes, "table_name", "outcome")

    def post(self) -> DataFrame:
        """Post the requests that have not been decided yet."""
        posting.post_transactions(
            self._requests(), self._store(), self.args.clock, self.args.strict
        )
        return _count_by(posting.posting_journal(self._store()).read(), "reject_reason")

    def accrue(self) -> DataFrame:
        """Accrue interest for one month or several."""
        return _count_by(
            accrual.accrue(self._store(), self.args.month, self.args.through),
            "accrual_month",
        )

    def audit(self) -> DataFrame:
        """Apply the five rules and refresh the findings table."""
        findings = audit.run_audit(
            self._store(), self._period(), self.args.clock, self._thresholds()
        )
        return _count_by(findings, "rule_code")

    def writeback(self) -> DataFrame:
        """Apply the five rules and refresh the findings table of a database."""
        findings = audit.audit_into_database(
            self._store().book(),
            period=self._period(),
            clock=self.args.clock,
            thresholds=self._thresholds(),
            **json.loads(self.args.target.read_text()),
        )
        return _count_by(findings, "rule_code")

    def reaudit(self) -> DataFrame:
        """Update a period's open findings with the entries made since a given time."""
        changes = audit.reaudit(
            self._store(), self._period(), self.args.since, self._thresholds()
        )
        return _count_by(changes, "change_type", "rule_code")

    def backfill(self) -> DataFrame:
        """Audit every month up to a given one as its own period."""
        findings = audit.backfill_audit(
            self._store(), self.args.month, self.args.first, self._thresholds()
        )
        return _count_by(findings, "audit_month")

    def compact(self) -> DataFrame:
        """Collapse the stored findings into one case each."""
        return _count_by(audit.compact_history(self._store()), "rule_code")

    def export(self) -> DataFrame:
        """Run the audit, then write the four CSV reports."""
        folder, clock = self.args.reports, self.args.clock
        return reports.export_reports(
            self._store(), folder, clock, self._period(), self._thresholds()
        )

    def close(self) -> DataFrame:
        """Post, accrue, audit and export. Repeat it with the same --clock to resume after a stop."""
        findings = close.close_month(
            self._requests(),
            self._store(),
            self.args.month,
            self._period(),
            self.args.clock,
            self._thresholds(),
        )
        return _count_by(findings, "rule_code")

    def shelve(self) -> DataFrame:
        """Merge delivered ledger entries into folders by type and month."""
        shelves = PartitionedLedger(self.spark, self.args.into)
        shelves.merge(read_table(self.spark, self.args.input, LEDGER))
        return _count_by(shelves.read(), "txn_type")

    def stream(self) -> DataFrame:
        """Run a streaming job, resuming from its checkpoint in the store."""
        store, (table, make_job) = self._store(), STREAMS[self.args.name]
        job = make_job(
            (self.spark, store.path(f"streams/{self.args.name}")),
            store.book(),
            self._period(),
        )
        source = stream_table(
            self.spark, self.args.input, table, self.args.files_per_batch
        )
        job.start(source, self.args.every).awaitTermination()
        return job.read()

    def register(self) -> DataFrame:
        """Put the tables and the investigation views into the catalog, where later jobs keep them current."""
        catalog.register_views(self._store(), self.args.name)
        return _count_by(
            catalog.compute_view_totals(self.spark, self.args.name), "view_name"
        )

    def sql(self) -> DataFrame:
        """Run SQL over the book's tables and the four investigation views."""
        reports.publish_views(self._store().book())
        return self.spark.sql(self.args.statement)

    def query(self) -> DataFrame:
        """Run a ready-made query."""
        return discover_queries()[self.args.name](self.spark, self.args.input)

    def _store(self) -> BookStore:
        base = self.args.book and read_book(self.spark, self.args.book)
        if self.args.database:
            base = read_jdbc_book(
                self.spark,
                clock=self.args.clock,
                **json.loads(self.args.database.read_text()),
            )
        return BookStore(self.spark, self.args.store, base)

    def _requests(self) -> DataFrame:
        return read_table(self.spark, self.args.input, REQUESTS)

    def _period(self) -> Period:
        return Period(self.args.start, self.args.end)

    def _thresholds(self) -> Thresholds:
        return Thresholds(
            **{name: getattr(self.args, name) for name in asdict(DEFAULT_THRESHOLDS)}
        )


def build_parser() -> ArgumentParser:
    day, moment = date.fromisoformat, _utc_time
    store, source, month, period, thresholds = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    store.add_argument(
        "--store", required=True, help="folder of the tables that jobs write"
    )
    store.add_argument(
        "--clock",
        type=moment,
        default=datetime.now(timezone.utc).isoformat(),
        help="default: now",
    )
    base = store.add_mutually_exclusive_group()
    base.add_argument(
        "--book", help="folder of Parquet tables to read until the store has its own"
    )
    base.add_argument(
        "--database",
        type=Path,
        help="JSON file with a JDBC url, properties and source_names",
    )
    source.add_argument(
        "--input", required=True, help="folder that holds the input as <table>.parquet"
    )
    month.add_argument("--month", type=day, required=True, help="any day of the month")
    period.add_argument(
        "--start", type=day, default=AUDIT_PERIOD.start, help="default: %(default)s"
    )
    period.add_argument(
        "--end", type=day, default=AUDIT_PERIOD.end, help="default: %(default)s"
    )
    for name, value in asdict(DEFAULT_THRESHOLDS).items():
        thresholds.add_argument(
            f"--{name.replace('_', '-')}", type=type(value), default=value
        )

    parser = ArgumentParser(prog="lendtally", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[Commands], DataFrame], *options: ArgumentParser
    ) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__, parents=options
        )
        added.add_argument(
            "--csv",
            help="export all resulting rows to this folder instead of showing the first",
        )
        added.set_defaults(run=run)
        return added

    command(Commands.load, store, source)
    command(Commands.post, store, source).add_argument(
        "--strict", action="store_true", help="post all or nothing"
    )
    command(Commands.accrue, store, month).add_argument(
        "--through", type=day, help="any day of the last month"
    )
    command(Commands.audit, store, period, thresholds)
    writeback = command(Commands.writeback, store, period, thresholds)
    writeback.add_argument(
        "--target",
        type=Path,
        required=True,
        help="JSON file with url, properties and target_name",
    )
    command(Commands.reaudit, store, period, thresholds).add_argument(
        "--since", type=moment, required=True
    )
    command(Commands.backfill, store, month, thresholds).add_argument(
        "--first", type=day, help="the first month"
    )
    command(Commands.compact, store)
    command(Commands.export, store, period, thresholds).add_argument(
        "--reports", required=True, help="their folder"
    )
    command(Commands.close, store, source, month, period, thresholds)
    command(Commands.shelve, source).add_argument(
        "--into", required=True, help="root of the monthly folders"
    )
    command(Commands.register, store).add_argument(
        "name", help="the database in the catalog"
    )
    command(Commands.sql, store).add_argument("statement")
    command(Commands.query, source).add_argument(
        "name", choices=discover_queries(), metavar="name", help="%(choices)s"
    )
    stream = command(Commands.stream, store, source, period)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream.add_argument("--files-per-batch", type=int)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    result = args.run(Commands(spark or build_session(), args))
    if args.csv:
        print(export_csv(result, args.csv))
    else:
        result.show(50, truncate=False)


def _count_by(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.groupBy(*columns).count().orderBy(*columns)


def _utc_time(text: str) -> datetime:
    """A time in whole seconds. One without a zone is taken to be UTC."""
    return to_naive_utc(datetime.fromisoformat(text).replace(microsecond=0))
