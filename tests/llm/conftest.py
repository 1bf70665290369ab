from __future__ import annotations

import pytest

from tests.llm.samples import EDGE_CASE_ROWS

# Names of the operators' output and temporary columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = """
    doc computed computed_ runs rest copy row id size shard Slot rank tie cells count _slice fingerprint root repeats
    n_words hit_spans item_ids contaminated token_ids decoded_text lang_pred quality_score score a.b c`d
""".split()


@pytest.fixture
def docs_of(spark):
    """Return a factory that builds a DataFrame from the given texts, with ``doc_id`` starting at 0."""
    return lambda texts: spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(3)


@pytest.fixture
def odd_docs(spark):
    """Edge cases: null, empty, blank, very long and duplicate texts, null and duplicate IDs, and conflicting columns."""
    rows = [
        (*row, *["extra"] * len(CONFLICTING_COLUMN_NAMES)) for row in EDGE_CASE_ROWS
    ]
    return spark.createDataFrame(
        rows, ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    ).coalesce(2)


@pytest.fixture
def unmerged_partitions(spark):
    """Disable AQE partition coalescing so that shuffles keep all their partitions, as they would on a large table."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
