"""Connected components and PageRank as iterative joins. Each pass is checkpointed to truncate lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studypulse.operators.bounded import collect_aggregates
from studypulse.operators.skew import find_hot_keys, salted_join, with_group_totals
from studypulse.storage.folders import IterationCheckpointer, materialize

_STEPS_PER_PASS = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest id in its ``component``, given ``(node, peer)`` edges.

    The smallest node itself is omitted. The algorithm alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows,
    and a chain of length n takes O(log n) passes.
    """
    oriented_edges = edges.select(
        F.greatest("node", "peer").alias("node"), F.least("node", "peer").alias("peer")
    )
    checkpointer = IterationCheckpointer("edges")
    edges = checkpointer.store(oriented_edges.filter("node <> peer").distinct())
    while not _is_star_forest(edges):
        edges = checkpointer.store(_small_star(checkpointer.store(_large_star(edges))))
    return edges.withColumnRenamed("peer", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "inline(array(struct(node, peer), struct(peer AS node, node AS peer)))"
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_totals(edges, ["node"], ["peer"], lowest=(F.min, "peer"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest id among the node and its neighbours."""
    neighbours = _with_min_neighbour(_symmetrize_edges(edges))
    return (
        neighbours.filter("peer > node")
        .selectExpr("peer AS node", "least(node, lowest) AS peer")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        _with_min_neighbour(edges)
        .selectExpr("if(peer = lowest, node, peer) AS node", "lowest AS peer")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("peer").alias("lowest"))
    )
    return nodes.filter("lowest < node AND degree > 1").isEmpty()


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the ``rank`` of each ``node`` from ``(node, peer, share)`` edges whose shares sum to 1 per node.

    The rank of dangling nodes (those without outgoing edges) is redistributed over all nodes. Iteration
    stops when the L1 change from one step is below ``tolerance``, which puts the ranks within
    ``tolerance / (1 - damping)`` of the solution.
    """
    edges = materialize(edges, "edges")
    endpoints = edges.selectExpr(
        "inline(array(struct(node, false AS dead_end), struct(peer AS node, true AS dead_end)))"
    )
    nodes = materialize(
        endpoints.groupBy("node").agg(F.bool_and("dead_end").alias("dead_end")), "nodes"
    )
    counts = collect_aggregates(
        nodes, n_nodes=F.count("*"), n_dead_ends=F.count_if("dead_end")
    )
    n_nodes = counts["n_nodes"]
    ranks = nodes.withColumn("rank", F.lit(1 / max(n_nodes, 1)))
    if n_nodes == 0:
        return ranks.select("node", "rank")

    hot_keys = find_hot_keys(edges, "node")
    checkpointer = IterationCheckpointer("ranks")
    restart_mass = (1 - damping + damping * counts["n_dead_ends"] / n_nodes) / n_nodes

    def update_ranks(current_ranks: DataFrame, all_nodes: DataFrame) -> DataFrame:
        """The ranks after one move from ``current``, with the other columns of ``seeds``, which lists all nodes."""
        contribs = salted_join(
            edges, current_ranks.select("node", "rank"), hot_keys, ["peer"]
        ).select(
            F.col("peer").alias("node"),
            (damping * F.col("rank") * F.col("share")).alias("rank"),
        )
        incoming = all_nodes.withColumn("rank", F.lit(restart_mass)).unionByName(
            contribs, allowMissingColumns=True
        )
        passthrough_columns = [
            F.max(name).alias(name) for name in all_nodes.columns if name != "node"
        ]
        return incoming.groupBy("node").agg(
            F.sum("rank").alias("rank"), *passthrough_columns
        )

    # The restart mass only scales the solution, so it is held fixed within a pass to let several steps
    # run as one query. Between passes it is recomputed to preserve the total rank.
    while True:
        for _ in range(_STEPS_PER_PASS):
            ranks = update_ranks(ranks, nodes)
        ranks = checkpointer.store(ranks)
        ranks = checkpointer.store(
            update_ranks(ranks, ranks.withColumnRenamed("rank", "earlier"))
        )
        sums = collect_aggregates(
            ranks,
            total=F.sum("rank"),
            stranded=F.sum(F.when(F.col("dead_end"), F.col("rank")).otherwise(0)),
            moved=F.sum(F.abs(F.col("rank") - F.col("earlier"))),
        )
        if sums["moved"] < tolerance * sums["total"]:
            return ranks.select("node", (F.col("rank") / sums["total"]).alias("rank"))
        restart_mass = (
            (1 - damping) * sums["total"] + damping * sums["stranded"]
        ) / n_nodes
