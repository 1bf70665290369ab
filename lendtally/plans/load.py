"""Load a raw delivery into empty, typed tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lendtally.functions.frames import union_all
from lendtally.operators.conform import conform_table
from lendtally.operators.ids import fill_missing_ids
from lendtally.operators.loading import LOADED, validate_raw_rows
from lendtally.schema import (
    ACCRUALS,
    COMPANIES,
    FINDINGS,
    ID_TYPE,
    LEDGER,
    LOANS,
    SCHEDULE,
    Table,
)
from lendtally.session import run_concurrently
from lendtally.sources.parquet import Delivery, create_empty_df
from lendtally.sources.store import BookStore
from lendtally.sources.versioned import VersionedTable

# Dependency order: each group has foreign keys only to tables in earlier groups.
LOAD_ORDER = ((COMPANIES,), (LOANS,), (SCHEDULE, LEDGER, ACCRUALS))


def get_quarantine_table(store: BookStore, table: Table) -> VersionedTable:
    """Return the quarantine table for ``table``: unmodified rejected rows, with the reason in ``outcome``."""
    return VersionedTable(
        store.spark,
        store.path(f"quarantine/{table.raw_name}"),
        f"{table.raw_ddl}, outcome string",
    )


def get_load_outcomes_table(store: BookStore) -> VersionedTable:
    """Return the table that records each raw row's load outcome and the ID it was loaded with."""
    ddl = f"table_name string, line_no {ID_TYPE}, outcome string, loaded_id {ID_TYPE}"
    return VersionedTable(store.spark, store.path("load_outcomes"), ddl)


def load_book(delivery: Delivery, store: BookStore, load_time: datetime) -> DataFrame:
    """Overwrite the store's tables with the valid rows of ``delivery`` and quarantine the rest.

    Rejections cascade: a row that references a rejected company or loan is an orphan. The load writes a new
    generation of the store. The previous book, including its postings, findings and month-end closes, stays
    current until the load completes and is then superseded entirely. Returns the load outcome of every row.
    """
    store.start_over(lambda generation: _load_tables(generation, delivery, load_time))
    return get_load_outcomes_table(store).read()


def _load_tables(store: BookStore, delivery: Delivery, load_time: datetime) -> None:
    is_loaded = col("outcome") == LOADED
    validated_dfs: dict[Table, DataFrame] = {}

    def validate_table(table: Table) -> DataFrame:
        parent_dfs = {
            field.parent: validated_dfs[field.parent].filter(is_loaded)
            for field in table.foreign_keys
        }
        return validate_raw_rows(delivery[table], table, parent_dfs)

    def write_table(table: Table) -> DataFrame:
        rejected_df = validated_dfs[table].filter(~is_loaded)
        loaded_df = fill_missing_ids(
            validated_dfs[table].filter(is_loaded), table.id_column, ["line_no"]
        )
        store.table(table).replace(
            conform_table(loaded_df, table, load_time).drop("line_no")
        )
        get_quarantine_table(store, table).replace(rejected_df)
        outcome_columns = lit(table.raw_name).alias("table_name"), "line_no", "outcome"
        return loaded_df.select(
            *outcome_columns, col(table.id_column).alias("loaded_id")
        ).unionByName(rejected_df.select(*outcome_columns), allowMissingColumns=True)

    for tables in LOAD_ORDER:
        validated_dfs.update(
            zip(
                tables,
                run_concurrently(store.spark, validate_table, tables),
                strict=True,
            )
        )
    outcome_dfs = run_concurrently(store.spark, write_table, validated_dfs)
    store.table(FINDINGS).replace(create_empty_df(store.spark, FINDINGS.ddl))
    get_load_outcomes_table(store).replace(union_all(outcome_dfs))
