"""Graph algorithms as iterative joins over an edge list with ``source`` and ``target`` columns.

Neighbours are aggregated or joined, never collected into lists. Snapshots truncate the lineage.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlake.operators.joins import has_hot_key, lookup, salted_join
from faultlake.operators.sizing import limit_partitions
from faultlake.storage.scratch import snapshot_with_count, measured_snapshot, snapshot

_STEPS_PER_SNAPSHOT = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` on an edge with its ``component``, the lowest node it is connected to.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so a chain of n nodes converges in about log n iterations.
    """
    links = edges.filter(F.col("source") != F.col("target")).select(
        F.greatest("source", "target").alias("node"),
        F.least("source", "target").alias("lower"),
    )
    is_leaf = F.col("component") < F.col("node")
    links, link_count = snapshot_with_count(links.distinct())
    # Neither step adds links, so the initial count bounds the size of every later DataFrame.
    while True:
        adjacency = links.union(links.select("lower", "node")).toDF("node", "neighbour")
        nodes = adjacency.groupBy("node").agg(
            F.least("node", F.min("neighbour")).alias("component"),
            F.count("*").alias("degree"),
        )
        nodes, unconverged_count = measured_snapshot(
            limit_partitions(nodes, 2 * link_count),
            F.count_if(is_leaf & (F.col("degree") > 1)),
        )
        nodes = nodes.drop("degree")
        if not unconverged_count:
            return nodes
        large_stars = lookup(links, nodes.toDF("lower", "hub"), ["lower"]).select(
            "node", "hub"
        )
        min_hubs = large_stars.groupBy("node").agg(F.min("hub").alias("lower"))
        min_hubs = snapshot(limit_partitions(min_hubs, link_count))
        other_hubs = lookup(large_stars, min_hubs, ["node"]).filter(
            F.col("hub") != F.col("lower")
        )
        links = min_hubs.union(other_hubs.select("hub", "lower")).distinct()
        links = snapshot(limit_partitions(links, link_count))


def find_reachable_nodes(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from each ``origin``, itself included, with minimum ``hops``."""
    edges = snapshot(edges.select(F.col("source").alias("node"), "target"))
    visited = snapshot(
        origins.select("origin", F.col("origin").alias("node"), F.lit(0).alias("hops"))
    )
    frontier = visited
    is_hot = has_hot_key(edges, ["node"])
    for hops in count(1):
        neighbours = salted_join(edges, frontier, ["node"], is_hot).selectExpr(
            "origin", "target AS node"
        )
        unvisited = neighbours.distinct().join(visited, ["origin", "node"], "left_anti")
        frontier, frontier_size = snapshot_with_count(
            unvisited.withColumn("hops", F.lit(hops))
        )
        if not frontier_size:
            break
        visited = visited.union(frontier)
        if hops % _STEPS_PER_SNAPSHOT == 0:
            visited = snapshot(visited)
    return visited


def page_rank(edges: DataFrame, num_steps: int, damping: float) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` after ``num_steps`` iterations.

    Each edge needs a positive ``weight``, and scores start uniform. Teleport mass and the mass of
    dangling nodes are redistributed uniformly through one virtual node (``pool``), whose
    transition probabilities are the average over all nodes. Each iteration is therefore one join
    and one sum, with no total to collect to the driver in between.
    """
    edges = snapshot(edges.select(F.col("source").alias("node"), "target", "weight"))
    endpoints = edges.select("node", "weight").union(edges.select("target", F.lit(0)))
    nodes, node_count = snapshot_with_count(
        endpoints.groupBy("node").agg(F.sum("weight").alias("outgoing"))
    )
    if not node_count:
        return nodes.select("node", F.lit(0.0).alias("score"))

    transitions = snapshot(_build_transition_matrix(edges, nodes, node_count, damping))
    source_key = ["pool", "node"]
    is_hot = has_hot_key(transitions, source_key)
    ranks = edges.sparkSession.range(1).selectExpr(
        "true AS pool", "id AS node", "1D AS mass"
    )
    for step in range(1, num_steps + 1):
        ranks = (
            salted_join(transitions, ranks, source_key, is_hot)
            .groupBy(F.col("to_pool").alias("pool"), F.col("target").alias("node"))
            .agg(F.sum(F.col("mass") * F.col("share")).alias("mass"))
        )
        if step % _STEPS_PER_SNAPSHOT == 0 or step == num_steps:
            ranks = snapshot(ranks)

    pool_mass = ranks.filter("pool").first()["mass"]
    score = F.coalesce("mass", F.lit(0.0)) + pool_mass / node_count
    return nodes.join(ranks.filter("NOT pool"), "node", "left").select(
        "node", score.alias("score")
    )


def _build_transition_matrix(
    edges: DataFrame, nodes: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Return the transition probabilities between nodes, including the virtual ``pool`` node."""
    edge_transitions = lookup(edges, nodes, ["node"]).select(
        "node",
        F.lit(False).alias("to_pool"),
        "target",
        (damping * F.col("weight") / F.col("outgoing")).alias("share"),
    )
    teleport_prob = F.when(F.col("outgoing") > 0, 1 - damping).otherwise(1.0)
    from_nodes = edge_transitions.union(
        nodes.select("node", F.lit(True), F.lit(0), teleport_prob)
    )
    from_pool = from_nodes.groupBy("to_pool", "target").agg(
        (F.sum("share") / node_count).alias("share")
    )
    return from_nodes.withColumn("pool", F.lit(False)).unionByName(
        from_pool.withColumns({"pool": F.lit(True), "node": F.lit(0)})
    )
