from __future__ import annotations

import os
from itertools import count
from pathlib import Path

import pytest

from lendtally import build_session, read_book
from lendtally.sources.files import HadoopDirectory
from tests.builders import write_tables
from tests.odd_book import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to verify that results don't depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def folder_of(tmp_path_factory):
    """Return a factory that writes rows, keyed by table name, to a new data directory. Omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("book"), tables)


@pytest.fixture
def book_of(spark, folder_of):
    return lambda **tables: read_book(spark, folder_of(**tables))


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Make the ``nth`` commit whose path contains ``path_fragment`` fail once, after its data files are written."""

    def inject_failure(path_fragment: str, nth: int = 1) -> None:
        original_create_marker = HadoopDirectory.create_marker
        match_counter = count(1)

        def failing_create_marker(directory: HadoopDirectory, name: str) -> None:
            if path_fragment in directory.child(name) and next(match_counter) == nth:
                raise InterruptedError(f"stopped before committing {path_fragment}")
            original_create_marker(directory, name)

        monkeypatch.setattr(HadoopDirectory, "create_marker", failing_create_marker)

    return inject_failure
