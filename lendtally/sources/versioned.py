"""Versioned outputs with atomic commits.

Plain files have no transactions, and overwriting a directory deletes the old result before the new one exists.
Each write therefore goes to a new numbered subdirectory and becomes visible once its commit marker is created::

    loan_transactions/v000001/part-...parquet
    loan_transactions/v000002/part-...parquet
    loan_transactions/_commits/000001.from-0
    loan_transactions/_commits/000002.from-2.<label>

A version supersedes all earlier versions starting at the ``from`` number in its marker: 0 is a full overwrite,
and its own number is an append. An incomplete write has no marker and is ignored. Nothing is ever deleted:
``superseded`` lists what a retention policy may remove. Each directory supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from lendtally.functions.frames import broadcast_if_small, filter_by_key_range
from lendtally.sources.files import HadoopDirectory
from lendtally.sources.parquet import create_empty_df

# Tombstone column: marks the rows of an upsert whose keys should be deleted.
REMOVED = "_removed"
# Tiered compaction: every 8th upsert compacts the previous 7, every 64th also the 7 compacted versions before
# those, and so on. Read and write amplification grow only logarithmically with the number of upserts.
MERGE_EVERY = 8

_MARKER = re.compile(r"(\d+)\.from-(\d+)\.?(.*)")
_VERSION = re.compile(r"v(\d+)")


class Commit(NamedTuple):
    """A committed write. Its label serves as an idempotency key for retries."""

    number: int
    replaces_from: int
    label: str
    path: str

    @property
    def full(self) -> bool:
        return self.replaces_from == 0


class VersionedDirectory:
    """Numbered, immutable versions of one output, in any file format."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._data = HadoopDirectory(spark, path)
        self._markers = HadoopDirectory(spark, self._data.child("_commits"))

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        markers = filter(None, map(_MARKER.fullmatch, self._markers.names()))
        return sorted(
            Commit(
                int(number), int(replaces_from), label, self._data.child(f"v{number}")
            )
            for number, replaces_from, label in (marker.groups() for marker in markers)
        )

    def current(self) -> list[Commit]:
        """Return the commits that make up the current snapshot, oldest first."""
        return _get_active_commits(self.commits())

    def superseded(self) -> list[str]:
        """Return the paths of versions that have been replaced."""
        return [
            commit.path for commit in sorted(set(self.commits()) - set(self.current()))
        ]

    def has(self, label: str) -> bool:
        return any(commit.label == label for commit in self.commits())

    def commit(
        self,
        write_fn: Callable[[Commit], None],
        *,
        replaces_from: int | None = 0,
        label: str = "",
    ) -> Commit:
        """Write a new version with ``write_fn``, then commit it. Pass ``replaces_from=None`` to append."""
        if not re.fullmatch(r"[\w-]*", label):
            raise ValueError(
                f"a label may hold only letters, digits, '_' and '-': {label!r}"
            )
        existing_versions = filter(None, map(_VERSION.fullmatch, self._data.names()))
        number = max((int(version[1]) for version in existing_versions), default=0) + 1
        replaces_from = number if replaces_from is None else replaces_from
        commit = Commit(
            number, replaces_from, label, self._data.child(f"v{number:06d}")
        )
        write_fn(commit)
        self._markers.create_marker(
            f"{number:06d}.from-{replaces_from}.{label}".rstrip(".")
        )
        return commit


class VersionedTable(VersionedDirectory):
    """A Parquet table that can be overwritten or appended to, even by a job that is reading it."""

    def __init__(self, spark: SparkSession, path: str, ddl: str) -> None:
        super().__init__(spark, path)
        self.ddl = ddl

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read the current snapshot, or only the rows of the given commits."""
        return _read_commits(
            self.spark, self.current() if commits is None else commits, self.ddl
        )

    def replace(
        self, df: DataFrame, label: str = "", partition_by: str | None = None
    ) -> Commit:
        """Overwrite the table with ``df``. A table written with ``partition_by`` can't be appended to."""
        writer = (
            df.hint("rebalance", partition_by).write.partitionBy(partition_by)
            if partition_by
            else df.write
        )
        return self.commit(lambda version: writer.parquet(version.path), label=label)

    def append(self, df: DataFrame, label: str = "") -> Commit:
        return self.commit(
            lambda version: df.write.parquet(version.path),
            replaces_from=None,
            label=label,
        )


class KeyedTable(VersionedDirectory):
    """A merge-on-read Parquet table. Upserts write only their changes; reads return the latest row per key."""

    def __init__(
        self, spark: SparkSession, path: str, ddl: str, key: Sequence[str]
    ) -> None:
        super().__init__(spark, path)
        self.key = list(key)
        self._stored_ddl = f"{ddl}, {REMOVED} boolean, _version int"
        self._schema = StructType.fromDDL(ddl)

    def read(
        self,
        matching: DataFrame | None = None,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally semi-joined to ``matching``, which holds a subset of the key columns.

        ``narrow`` filters on other columns, which must be immutable per key. Both apply before any shuffle.
        """
        commits = self.current()
        df = _read_commits(self.spark, commits, self._stored_ddl)
        if commits and matching is not None:
            df = filter_by_key_range(matching, df)
            df = df.join(
                broadcast_if_small(matching.distinct()), matching.columns, "left_semi"
            )
        if commits and narrow is not None:
            df = narrow(df)
        latest_df = self._newest(df) if len(commits) > 1 else df
        return latest_df.filter(~col(REMOVED)).select(*self._schema.names)

    def replace(self, df: DataFrame) -> None:
        self.commit(
            lambda version: self._stamped(df, version).write.parquet(version.path)
        )

    def upsert(self, changes_df: DataFrame, label: str = "") -> None:
        """Insert or update one row per key, or delete it where ``changes_df`` has ``REMOVED`` set.

        The write is skipped if ``label`` is already committed, so replaying a batch is idempotent.
        """
        commits = self.commits()
        if label and any(commit.label == label for commit in commits):
            return
        active_commits = _get_active_commits(commits)
        to_compact = active_commits[
            max(len(active_commits) - _count_versions_to_compact(len(commits) + 1), 0) :
        ]

        def write_version(version: Commit) -> None:
            df = self._stamped(changes_df, version)
            if to_compact:
                df = self._newest(
                    df.unionByName(
                        _read_commits(self.spark, to_compact, self._stored_ddl)
                    )
                )
            # A tombstone is needed only while an older version might still contain its key.
            (
                df.filter(~col(REMOVED)) if to_compact == active_commits else df
            ).write.parquet(version.path)

        self.commit(
            write_version,
            replaces_from=to_compact[0].number if to_compact else None,
            label=label,
        )

    def _stamped(self, df: DataFrame, version: Commit) -> DataFrame:
        return df.select(
            *(col(field.name).cast(field.dataType) for field in self._schema),
            REMOVED if REMOVED in df.columns else lit(False).alias(REMOVED),
            lit(version.number).alias("_version"),
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("_version"))
        )
        return df.withColumn("_age", version_rank).filter(col("_age") == 1).drop("_age")


def _get_active_commits(commits: Sequence[Commit]) -> list[Commit]:
    active_commits: list[Commit] = []
    for commit in commits:
        while active_commits and active_commits[-1].number >= commit.replaces_from:
            active_commits.pop()
        active_commits.append(commit)
    return active_commits


def _count_versions_to_compact(commit_count: int) -> int:
    if commit_count % MERGE_EVERY:
        return 0
    return MERGE_EVERY - 1 + _count_versions_to_compact(commit_count // MERGE_EVERY)


def _read_commits(
    spark: SparkSession, commits: Sequence[Commit], ddl: str
) -> DataFrame:
    if not commits:
        return create_empty_df(spark, ddl)
    return spark.read.schema(ddl).parquet(*(commit.path for commit in commits))
