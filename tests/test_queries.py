"""Run every catalog query on realistic, edge-case and empty datasets, comparing with reference SQL where available."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from lendtally.functions import skew
from lendtally.queries.catalog import discover_queries
from tests.compare import assert_matches_sql, get_physical_plan

QUERIES = discover_queries()
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def assert_scalable_plan(df: DataFrame) -> DataFrame:
    plan = get_physical_plan(df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    return df


def check_query(spark, name: str, folder: str) -> None:
    result_df = assert_scalable_plan(QUERIES[name](spark, folder))
    reference_sql = getattr(
        inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None
    )
    if reference_sql is None:
        result_df.collect()
    else:
        assert_matches_sql(result_df, reference_sql, folder)


@pytest.fixture(scope="module", params=["small_dir", "odd_dir", "empty_dir"])
def checks(request, spark):
    """Return a future per selected query for one dataset. Checks run concurrently because each is mostly idle."""
    folder = request.getfixturevalue(request.param)
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_query
    }
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=6
    ) as pool:
        # Most jobs return their materialized output, so also check the plan of every write and checkpoint.
        original_checkpoint = DataFrame.checkpoint
        original_write = DataFrame.write.fget
        patch.setattr(
            DataFrame,
            "checkpoint",
            lambda df: original_checkpoint(assert_scalable_plan(df)),
        )
        patch.setattr(
            DataFrame,
            "write",
            property(lambda df: original_write(assert_scalable_plan(df))),
        )
        if request.param == "odd_dir":
            # This dataset's hot keys have too few rows for default sampling to detect, so they would never be split.
            patch.setattr(skew, "PROFILE_FRACTION", 1.0)
            patch.setattr(skew, "MIN_SIGHTINGS", 2)
        return {
            name: pool.submit(check_query, spark, name, folder)
            for name in QUERIES
            if name in selected_names
        }


@pytest.mark.parametrize("name", QUERIES)
def test_query(checks, name):
    checks[name].result()
