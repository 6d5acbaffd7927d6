"""Connected components and PageRank. Each step is written to shared storage, so a lost executor costs only one."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from spendmart.functions.columns import alias_columns
from spendmart.functions.numbers import safe_divide
from spendmart.operators.joins import lookup_join, apply_lookups
from spendmart.operators.sizing import estimate_cache_partitions
from spendmart.sources.scratch import materialize

MIN_LABEL_STEPS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node with an edge to another node. A component's id is one of its nodes.

    ``edges`` has two columns of the same type. Each iteration contracts every node into the neighbour (or itself)
    with the lowest hash. The hash is reseeded per iteration, so the graph shrinks by a constant factor regardless
    of its shape, and even a long chain needs only a logarithmic number of progressively cheaper iterations
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). The first iterations use
    the minimum node id instead, which collapses stars and cliques immediately.
    """
    edges = _distinct_edges(edges)
    contractions = []
    while not edges.isEmpty():
        leaders = _elect_leaders(edges, step=len(contractions))
        contractions.append(leaders)
        leader_lookups = [
            (leaders.toDF(endpoint, f"{endpoint}_leader"), endpoint, "inner")
            for endpoint in ("a", "b")
        ]
        edges = _distinct_edges(
            apply_lookups(edges, leader_lookups).select("a_leader", "b_leader")
        )

    components = (contractions.pop() if contractions else edges).toDF(
        "node", "component"
    )
    for leaders in reversed(contractions):
        resolved = lookup_join(
            leaders, components.toDF("leader", "component"), "leader", "left"
        )
        resolved = resolved.select(
            "node", coalesce("component", "leader").alias("component")
        )
        components = materialize(resolved, "components")
    return components


def edges_by_shared_value(df: DataFrame, node_col: str, value_col: str) -> DataFrame:
    """Build edges connecting nodes that share a non-null value, as a star around the minimum node rather than all pairs."""
    node_values = materialize(
        df.select(node_col, value_col).dropna().distinct(), "holders"
    )
    centres = node_values.groupBy(value_col).agg(
        F.min(node_col).alias("centre"), count("*").alias("holders")
    )
    shared_values = materialize(centres.where(col("holders") > 1), "shared-values")
    return lookup_join(node_values, shared_values, value_col).select(node_col, "centre")


def bipartite_pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Run weighted PageRank on undirected ``(hub, spoke, weight)`` edges and return ``(is_hub, node, degree, score)``.

    Hubs are the low-cardinality side. The edges are partitioned by spoke once and never reshuffled: each pass
    propagates hub scores to the spokes and aggregates them back, which computes two iterations with
    one small shuffle. A spoke has at most one edge per hub, so window partitions stay small.
    """
    if iterations < 1:
        raise ValueError("PageRank needs at least one iteration.")
    edges = materialize(edges.toDF("hub", "spoke", "weight"), "edges")
    hubs = materialize(
        edges.groupBy("hub").agg(F.sum("weight").alias("hub_weight")), "hubs"
    )
    spoke_window = Window.partitionBy("spoke")
    partitioned_edges = lookup_join(edges, hubs, "hub").repartition(
        estimate_cache_partitions(edges), "spoke"
    )
    links = partitioned_edges.select(
        "hub",
        "spoke",
        safe_divide("weight", "hub_weight").alias("outward"),
        safe_divide("weight", F.sum("weight").over(spoke_window)).alias("inward"),
    )
    outward = col("outward")
    inward = col("inward")
    links.persist()
    try:
        initial_score = lit(
            1 / max(hubs.count() + links.select("spoke").distinct().count(), 1)
        )

        def apply_damping(contribution_sum: Column) -> Column:
            return (1 - damping) * initial_score + damping * contribution_sum

        def spoke_score(hub_score: Column) -> Column:
            return apply_damping(F.sum(hub_score * outward).over(spoke_window))

        def aggregate_hub_scores(
            df: DataFrame, earlier: Column, later: Column
        ) -> DataFrame:
            """Compute hub scores for two consecutive iterations from the spoke scores preceding each."""
            contributions = df.select(
                "hub",
                *alias_columns({"earlier": earlier * inward, "later": later * inward}),
            )
            scores = [
                apply_damping(F.sum(name)).alias(name) for name in ("earlier", "later")
            ]
            return materialize(
                contributions.groupBy("hub").agg(count("*").alias("degree"), *scores),
                "scores",
            )

        hub_scores = aggregate_hub_scores(
            links, initial_score, spoke_score(initial_score)
        )
        if iterations % 2:
            hub_scores = hub_scores.withColumns(
                {"earlier": initial_score, "later": col("earlier")}
            )
        for _ in range((iterations - 1) // 2):
            hub_scores = aggregate_hub_scores(
                lookup_join(links, hub_scores, "hub"),
                spoke_score(col("earlier")),
                spoke_score(col("later")),
            )

        spoke_scores = (
            lookup_join(links, hub_scores, "hub")
            .groupBy("spoke")
            .agg(
                count("*").alias("degree"),
                apply_damping(F.sum(col("earlier") * outward)).alias("score"),
            )
            .select(
                lit(False).alias("is_hub"),
                col("spoke").alias("node"),
                "degree",
                "score",
            )
        )
        return materialize(spoke_scores, "scores").union(
            hub_scores.select(lit(True), "hub", "degree", "later")
        )
    finally:
        links.unpersist()


def _distinct_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.toDF("a", "b").select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.where(col("a") != col("b")).distinct(), "edges")


def _elect_leaders(edges: DataFrame, step: int) -> DataFrame:
    endpoints = array("a", "b")
    neighbours = edges.withColumn("node", explode(endpoints)).select(
        "node", explode(endpoints).alias("candidate")
    )
    min_hash_candidate = min_by("candidate", xxhash64(lit(step), "candidate"))
    leader = F.min("candidate") if step < MIN_LABEL_STEPS else min_hash_candidate
    return materialize(
        neighbours.groupBy("node").agg(leader.alias("leader")), "leaders"
    )
