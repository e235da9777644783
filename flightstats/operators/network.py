"""The route network: airports as nodes, flights as directed, weighted edges.

The flight rows are reduced once to distinct weighted edges (a combining
aggregate); every iteration then works on the edge and node tables only, whose
size is bounded by the number of routes and airports, not by the number of
flights.  Iterations run as ordinary DataFrame joins and aggregates on the
executors; each iteration's result is checkpointed to the session's reliable
checkpoint folder, which cuts the lineage and lets a lost executor's work be
recovered from storage.  Only scalars (a convergence measure, the dangling
rank mass) come back to the driver between iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from flightstats.functions import is_completed, is_operated
from flightstats.sources.scratch import checkpoint_root


def _checkpointed(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _checkpointed_with(df: DataFrame, *metrics) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` and return aggregate ``metrics`` computed by the same job."""
    obs = Observation()
    out = _checkpointed(df.observe(obs, *metrics))
    return out, obs.get


def weighted_edges(df: DataFrame, population=is_completed) -> DataFrame:
    """Distinct directed (src, dst) airport pairs with ``w``, the number of flights."""
    return (
        df.filter(population() & F.col("ORIGIN_AIRPORT_ID").isNotNull() & F.col("DEST_AIRPORT_ID").isNotNull())
        .groupBy(F.col("ORIGIN_AIRPORT_ID").alias("src"), F.col("DEST_AIRPORT_ID").alias("dst"))
        .agg(F.count(F.lit(1)).alias("w"))
    )


def pagerank(
    edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 500
) -> DataFrame:
    """Weighted PageRank of a directed graph given as ``src, dst, w`` rows.

    ``r(v) = (1-d)/N + d * sum_u r(u) w(u,v) / W(u) + d * D / N`` where ``W(u)``
    is u's total outgoing weight and ``D`` the rank held by nodes without
    outgoing edges; iterated from the uniform vector until the L1 change is
    below ``tol``.  Ranks sum to 1.
    """
    edges = _checkpointed(edges)
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    nodes = _checkpointed(
        edges.select(F.col("src").alias("node"))
        .unionByName(edges.select(F.col("dst").alias("node")))
        .distinct()
        .join(out_w.withColumnRenamed("src", "node"), "node", "left")
        .select("node", F.col("out_w").isNull().alias("dangling"))
    )
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("airport_id"), F.lit(0.0).alias("pagerank"))
    transitions = _checkpointed(
        edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
    )
    ranks = _checkpointed(nodes.select("node", "dangling", F.lit(1.0 / n).alias("r")))
    dangling_mass = ranks.filter("dangling").agg(F.sum("r")).first()[0] or 0.0
    for _ in range(max_iter):
        # Rank and contribution vectors hold one row per airport: broadcast them, so an
        # iteration shuffles only the per-destination sums.
        contrib = (
            transitions.join(F.broadcast(ranks.select(F.col("node").alias("src"), "r")), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("r") * F.col("p")).alias("c"))
        )
        base = (1.0 - damping) / n + damping * dangling_mass / n
        new, stats = _checkpointed_with(
            ranks.join(F.broadcast(contrib), "node", "left").select(
                "node",
                "dangling",
                (F.lit(base) + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))).alias("r"),
                F.col("r").alias("r_old"),
            ),
            F.sum(F.abs(F.col("r") - F.col("r_old"))).alias("delta"),
            F.sum(F.when(F.col("dangling"), F.col("r")).otherwise(0.0)).alias("dmass"),
        )
        ranks = new.drop("r_old")
        dangling_mass = stats["dmass"] or 0.0
        if stats["delta"] < tol:
            break
    else:
        raise RuntimeError("the ranks did not settle within the allowed number of iterations")
    return ranks.select(F.col("node").cast("int").alias("airport_id"), F.col("r").alias("pagerank"))


def airport_rank(df: DataFrame, damping: float = 0.85) -> DataFrame:
    """Weighted PageRank of airports over completed flights."""
    return pagerank(weighted_edges(df, is_completed), damping)


def connected_components(edges: DataFrame, max_iter: int = 1000) -> DataFrame:
    """Undirected connected components of ``src, dst`` edges by minimum-label propagation.

    Each round gives every node the least label among itself and its
    neighbours, then jumps each label to its own label's label (pointer
    jumping), which shortens long chains; it stops when no label changes.
    Returns ``node, component`` where ``component`` is the least node id.
    """
    und = _checkpointed(
        edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
        .unionByName(edges.select(F.col("dst").alias("a"), F.col("src").alias("b")))
        .distinct()
    )
    labels = _checkpointed(und.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node")))
    for _ in range(max_iter):
        neighbour_min = (
            und.join(labels.select(F.col("node").alias("b"), F.col("label").alias("nl")), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("nl").alias("nl"))
        )
        step = labels.join(neighbour_min, "node", "left").select(
            "node", F.least("label", F.coalesce("nl", "label")).alias("label"), F.col("label").alias("old")
        )
        jumped = step.alias("s").join(
            step.select(F.col("node").alias("j"), F.col("label").alias("jl")), F.col("s.label") == F.col("j"), "left"
        ).select("node", F.least("label", F.coalesce("jl", "label")).alias("label"), "old")
        new, stats = _checkpointed_with(jumped, F.count(F.when(F.col("label") != F.col("old"), 1)).alias("changed"))
        labels = new.drop("old")
        if stats["changed"] == 0:
            break
    else:
        raise RuntimeError("the components did not settle within the allowed number of iterations")
    return labels.select("node", F.col("label").alias("component"))


def route_components(df: DataFrame) -> DataFrame:
    """Airports grouped into connected components of the route network, direction ignored."""
    edges = (
        df.filter(F.col("ORIGIN_AIRPORT_ID").isNotNull() & F.col("DEST_AIRPORT_ID").isNotNull())
        .select(F.col("ORIGIN_AIRPORT_ID").alias("src"), F.col("DEST_AIRPORT_ID").alias("dst"))
        .distinct()
    )
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").cast("int").alias("airport_id"),
        F.col("component").cast("int").alias("component_id"),
        "component_size",
    )


def busiest_origin(df: DataFrame) -> DataFrame:
    """One row: the origin airport with the most rows, ties to the smaller id (NULL ignored)."""
    return (
        df.filter(F.col("ORIGIN_AIRPORT_ID").isNotNull())
        .groupBy(F.col("ORIGIN_AIRPORT_ID").alias("node"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("node").asc())
        .limit(1)
        .select("node")
    )


def hops_from(edges: DataFrame, source: DataFrame, max_hops: int = 100000) -> DataFrame:
    """Breadth-first hop counts over directed ``src, dst`` edges from the ``node`` rows of ``source``."""
    edges = _checkpointed(edges.select("src", "dst").distinct())
    reached = _checkpointed(source.select("node", F.lit(0).alias("hops")))
    frontier = reached.select("node")
    for k in range(1, max_hops + 1):
        nxt = (
            frontier.join(edges, frontier["node"] == edges["src"])
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(reached, "node", "left_anti")
        )
        nxt, stats = _checkpointed_with(nxt, F.count(F.lit(1)).alias("reached"))
        if stats["reached"] == 0:
            break
        reached = _checkpointed(reached.unionByName(nxt.withColumn("hops", F.lit(k))))
        frontier = nxt
    else:
        raise RuntimeError("the hop counts did not settle within the allowed number of iterations")
    return reached.select(F.col("node").cast("int").alias("airport_id"), F.col("hops").cast("int").alias("hops"))


def hops_from_hub(df: DataFrame) -> DataFrame:
    """Fewest legs from the busiest departure airport to every airport reachable over operated routes."""
    edges = weighted_edges(df, is_operated).select("src", "dst")
    return hops_from(edges, busiest_origin(df))
