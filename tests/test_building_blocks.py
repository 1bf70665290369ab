"""Check that the skew-resistant helpers match standard Spark operations and spread hot keys across partitions."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    spark_partition_id,
    struct,
)

from lendtally.functions import frames
from lendtally.functions.bands import join_within_days
from lendtally.functions.running import join_overlapping_spans, with_running_aggregates
from lendtally.functions.skew import salted_join
from lendtally.functions.timeline import bisect_array
from tests.compare import get_physical_plan, collect_rows

ROW_COUNT = 30_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame in which key 0 has a third of the rows.

    AQE and automatic broadcast joins are disabled so that shuffles run as planned and partition skew can be measured.
    """
    conf_overrides = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    original_conf = {name: spark.conf.get(name) for name in conf_overrides}
    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    yield spark.range(ROW_COUNT).selectExpr(
        "xxhash64(id) AS id",
        "if(id % 3 = 0, 0, id % 997) AS key",
        "nullif(id % 11, 3) - 5 AS value",
    )
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def largest_partition_share(df) -> float:
    partition_stats = (
        df.groupBy(spark_partition_id())
        .agg(count("*"), F.max(struct(*df.columns)))
        .collect()
    )
    return max(row[1] for row in partition_stats) / ROW_COUNT


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_functions(skewed, keys):
    running_df = with_running_aggregates(
        skewed,
        keys,
        ["id"],
        sums={"total": col("value")},
        maxima={"peak": F.hash("id")},
    )
    window = Window.partitionBy(*keys).orderBy("id")
    expected_df = skewed.select(
        "*",
        coalesce(F.sum("value").over(window), lit(0)),
        F.max(F.hash("id")).over(window),
    )
    assert collect_rows(running_df) == collect_rows(expected_df)
    assert largest_partition_share(running_df) < 0.2


def test_running_aggregates_leave_no_empty_partitions_after_aqe_coalescing(
    spark, skewed
):
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    running_df = with_running_aggregates(
        skewed, ["key"], ["id"], sums={"total": col("value")}
    )
    partition_sizes = running_df.rdd.glom().map(len).collect()
    assert sum(partition_sizes) == ROW_COUNT and min(partition_sizes) > 0


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(1000).selectExpr(
        "CAST(id % 500 AS INT) AS key", "id AS payload"
    )
    salted_df = salted_join(skewed, lookup_df, ["key"], how, by="id")
    assert collect_rows(salted_df) == collect_rows(skewed.join(lookup_df, "key", how))


def test_salted_join_spreads_hot_key_and_rejects_full_join(spark, skewed):
    lookup_df = spark.range(1000).toDF("key")
    assert largest_partition_share(skewed.join(lookup_df, "key")) > 0.33
    assert (
        largest_partition_share(salted_join(skewed, lookup_df, ["key"], by="id")) < 0.2
    )
    with pytest.raises(ValueError):
        salted_join(skewed, lookup_df, ["key"], "full", by="id")


def test_broadcast_if_small_respects_key_limit(skewed, monkeypatch):
    def get_join_plan():
        return get_physical_plan(
            skewed.join(
                frames.broadcast_if_small(skewed.select("key").distinct()), "key"
            )
        )

    assert "BroadcastHashJoin" in get_join_plan()
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", 100)
    assert "BroadcastHashJoin" not in get_join_plan()


def test_binary_search_at_every_size_and_position(spark):
    cases_df = spark.range(20).selectExpr(
        "array_remove(sequence(0, id), 0) AS items", "explode(sequence(0, id)) AS probe"
    )
    position = bisect_array(col("items"), lambda item: item <= col("probe"))
    assert cases_df.filter(position != col("probe")).isEmpty()
    assert (
        spark.range(1)
        .select(bisect_array(lit(None).cast("array<int>"), isnotnull))
        .first()[0]
        == 0
    )


def test_band_join_matches_range_join(spark):
    days_df = spark.range(-40, 40).selectExpr(
        "id % 2 AS key", "date_from_unix_date(CAST(id AS INT)) AS day"
    )
    anchors_df = days_df.withColumnRenamed("day", "anchor")
    joined_df = join_within_days(
        days_df,
        anchors_df,
        ["key"],
        day="day",
        anchor_day="anchor",
        days_before=2,
        days_after=6,
    )
    assert collect_rows(joined_df) == collect_rows(
        days_df.join(anchors_df, "key").filter("datediff(day, anchor) BETWEEN -2 AND 6")
    )


def test_span_join_returns_only_overlapping_pairs(spark):
    def make_spans(values: str):
        return spark.sql(
            f"SELECT 1 AS key, named_struct('start', a, 'end', b) AS span FROM VALUES {values} t(a, b)"
        )

    joined_df = join_overlapping_spans(
        make_spans("(0, 10), (10, 20), (30, 40)"),
        make_spans("(5, 10), (10, 35), (40, 50)"),
        ["key"],
    )
    assert collect_rows(joined_df, "left.start", "right.start", "overlap") == [
        (0, 5, 5),
        (10, 10, 10),
        (30, 10, 5),
    ]
