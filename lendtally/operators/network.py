"""Graph algorithms on the loan and payment network: connected components, distance to default and PageRank.

Each algorithm iterates joins and aggregations and checkpoints to shared storage, so losing an executor costs a few
iterations at most. Messages to high-degree nodes are aggregated map-side, and their edges are salted.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from lendtally.functions.frames import union_all
from lendtally.functions.skew import (
    HotKeys,
    find_hot_keys,
    salt_lookup,
    salt_rows,
    salted_join,
)
from lendtally.schema import ID_TYPE, PARTY_COLUMNS
from lendtally.sources.parquet import create_empty_df
from lendtally.sources.scratch import materialize, materialize_to_parquet

ITERATIONS_PER_CHECKPOINT = 4


def build_company_edges(companies: DataFrame, loans: DataFrame) -> DataFrame:
    """Return distinct ``(company_id, partner)`` edges between loan parties in both directions, skipping unknown ids."""
    party_columns = list(PARTY_COLUMNS.values())
    pairs = array(
        *(
            struct(
                least(left, right).alias("company_id"),
                greatest(left, right).alias("partner"),
            )
            for left, right in combinations(party_columns, 2)
        )
    )
    edges = (
        loans.select(inline(pairs))
        .filter(col("company_id") != col("partner"))
        .distinct()
    )
    hot_keys = find_hot_keys(loans, *([column] for column in party_columns))
    for join_key, salt_column in (("company_id", "partner"), ("partner", "company_id")):
        known_ids = companies.select(col("company_id").alias(join_key))
        edges = salted_join(
            edges, known_ids, [join_key], "left_semi", by=salt_column, hot=hot_keys
        )
    return _symmetrize_edges(edges)


def find_counterparty_groups(companies: DataFrame, loans: DataFrame) -> DataFrame:
    """Label each company with the lowest id and the size of its connected component in the loan graph.

    Uses randomized contraction until no edges remain: each iteration assigns every company to the node with the
    lowest hash among itself and its neighbours. Hashing makes long paths shrink by a constant factor per iteration,
    just as dense clusters do (Bögeholz, Brand and Todor, "In-database connected component analysis").
    """
    edges = materialize_to_parquet(build_company_edges(companies, loans))
    levels = []
    while not edges.isEmpty():
        leaders = materialize_to_parquet(_select_leaders(edges, len(levels)))
        hot_keys = find_hot_keys(edges, ["company_id"])
        edges = materialize_to_parquet(_contract_edges(edges, leaders, hot_keys))
        levels.append((leaders, hot_keys))

    # Resolve later levels first because they are smaller. A leader absent from the next level is final.
    final_leaders = create_empty_df(
        edges.sparkSession, f"company_id {ID_TYPE}, leader {ID_TYPE}"
    )
    for leaders, hot_keys in reversed(levels):
        final_leaders = _remap_leaders(leaders, final_leaders, hot_keys)
    members = materialize(
        _remap_leaders(
            companies.withColumn("leader", col("company_id")), final_leaders, hot={}
        )
    )
    groups = members.groupBy("leader").agg(
        F.min("company_id").alias("group_id"), count("*").alias("group_size")
    )
    return salted_join(members, groups, ["leader"], by="company_id").select(
        "company_id", "group_id", "group_size"
    )


def compute_default_exposure_hops(companies: DataFrame, loans: DataFrame) -> DataFrame:
    """Return each company's hop count over open loans to the nearest defaulted borrower, or null if unreachable.

    Runs a multi-source breadth-first search from all defaulters. The graph is undirected, so a neighbour of the
    frontier is either unvisited or in one of the last two frontiers, and earlier frontiers need not be checked.
    """
    edges = materialize_to_parquet(
        build_company_edges(
            companies, loans.filter(col("status").isin("ACTIVE", "DEFAULT"))
        )
    )
    hot_keys = find_hot_keys(edges, ["company_id"])
    borrower = col("borrower_company_id")
    defaulters = loans.filter(col("status") == "DEFAULT").select(
        borrower.alias("company_id"), borrower.alias("nearest_defaulter_id")
    )
    frontiers = [materialize_to_parquet(defaulters.distinct())]
    while not frontiers[-1].isEmpty():
        neighbours = (
            salted_join(
                edges, frontiers[-1], ["company_id"], by="partner", hot=hot_keys
            )
            .groupBy(col("partner").alias("company_id"))
            .agg(F.min("nearest_defaulter_id").alias("nearest_defaulter_id"))
        )
        frontiers.append(
            materialize_to_parquet(
                neighbours.join(union_all(frontiers[-2:]), "company_id", "left_anti")
            )
        )
    distances = union_all(
        frontier.withColumn("hops", lit(hops))
        for hops, frontier in enumerate(frontiers)
    )
    return companies.join(distances, "company_id", "left").select(
        "company_id", "hops", "nearest_defaulter_id"
    )


def funds_flow_rank(
    ledger: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on the payment graph, weighted by amount paid. Scores sum to 1.

    A company's score is the rank it receives along payment edges plus a uniform share of the teleport mass, which
    comes from damping and from dangling nodes. A virtual node, the pool, holds that share, so each iteration is a
    single join and aggregation with no need to collect a total to the driver.
    """
    payer = col("from_company_id")
    payee = col("to_company_id")
    flows = materialize_to_parquet(
        ledger.filter((col("amount") > 0) & (payer != payee))
        .groupBy(payer.alias("company_id"), payee.alias("partner"))
        .agg(F.sum("amount").alias("paid"))
    )
    nodes = materialize_to_parquet(
        flows.select(
            expr("stack(2, company_id, paid, partner, NULL) AS (company_id, paid)")
        )
        .groupBy("company_id")
        .agg(F.sum("paid").cast("double").alias("paid_out"))
    )
    uniform_weight = 1 / max(nodes.count(), 1)
    company_node = _node_key(col("company_id"))
    pool_node = _node_key(lit(0), is_pool=True)

    payment_edges = salted_join(flows, nodes, ["company_id"], by="partner").select(
        company_node,
        _node_key(col("partner")),
        damping * col("paid").cast("double") / col("paid_out"),
    )
    edges_to_pool = nodes.select(
        company_node,
        pool_node,
        when(col("paid_out").isNull(), 1.0).otherwise(1 - damping) * uniform_weight,
    )
    edges = payment_edges.union(edges_to_pool).toDF("node", "target", "share")
    # Every company's score includes the pool's, so the pool's weight to a target is the sum of all company weights.
    edges_from_pool = (
        edges.groupBy("target")
        .agg(F.sum("share").alias("share"))
        .withColumn("node", pool_node)
    )
    initial_scores = ledger.sparkSession.range(1).select(
        pool_node.alias("node"), lit(uniform_weight).alias("held")
    )
    scores = _propagate_scores(
        materialize_to_parquet(edges.unionByName(edges_from_pool)),
        initial_scores,
        iterations,
    )

    teleport_score = scores.filter("node.is_pool").agg(F.sum("held")).scalar()
    inflows = scores.filter("NOT node.is_pool").select("node.company_id", "held")
    return nodes.join(inflows, "company_id", "left").select(
        "company_id", (coalesce("held", lit(0.0)) + teleport_score).alias("flow_score")
    )


def _node_key(company_id: Column, is_pool: bool = False) -> Column:
    return struct(
        company_id.cast("bigint").alias("company_id"), lit(is_pool).alias("is_pool")
    )


def _propagate_scores(
    edges: DataFrame, scores: DataFrame, iterations: int
) -> DataFrame:
    """Propagate scores along the weighted edges by power iteration. The edges are shuffled only once."""
    hot_keys = find_hot_keys(edges, ["node"])
    join_keys = ["node", "_salt"]
    edges = (
        salt_rows(edges, ["node"], hot_keys, by="target")
        .repartition(*join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    try:
        for iteration in range(1, iterations + 1):
            scores = (
                edges.join(salt_lookup(scores, ["node"], hot_keys), join_keys)
                .groupBy(col("target").alias("node"))
                .agg(F.sum(col("share") * col("held")).alias("held"))
            )
            if iteration % ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = materialize_to_parquet(scores)
    finally:
        edges.unpersist()
    return scores


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = struct("company_id", "partner")
    reverse = struct(
        col("partner").alias("company_id"), col("company_id").alias("partner")
    )
    return edges.select(inline(array(forward, reverse)))


def _select_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """For each company with an edge, select the node with the lowest hash among itself and its neighbours."""
    company_hash, partner_hash = (
        xxhash64(column, lit(iteration)) for column in ("company_id", "partner")
    )
    candidate = when(partner_hash < company_hash, col("partner")).otherwise(
        col("company_id")
    )
    return edges.groupBy("company_id").agg(
        min_by(candidate, least(company_hash, partner_hash)).alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame, hot: HotKeys) -> DataFrame:
    """Map both endpoints of each edge to their leaders, dropping self-loops and duplicates."""
    pairs = edges.filter(col("company_id") < col("partner"))
    pairs = salted_join(pairs, leaders, ["company_id"], by="partner", hot=hot)
    pairs = salted_join(
        pairs,
        leaders.toDF("partner", "other_leader"),
        ["partner"],
        by="company_id",
        hot=hot,
    )
    endpoints = "leader", "other_leader"
    return _symmetrize_edges(
        pairs.filter(col("leader") != col("other_leader"))
        .select(
            least(*endpoints).alias("company_id"), greatest(*endpoints).alias("partner")
        )
        .distinct()
    )


def _remap_leaders(
    members: DataFrame, next_leaders: DataFrame, hot: HotKeys
) -> DataFrame:
    """Replace each member's leader with that leader's entry in ``next_leaders``, if it has one."""
    joined = salted_join(
        members,
        next_leaders.toDF("leader", "next_leader"),
        ["leader"],
        "left",
        by="company_id",
        hot=hot,
    )
    return joined.select(
        "company_id", coalesce("next_leader", "leader").alias("leader")
    )
