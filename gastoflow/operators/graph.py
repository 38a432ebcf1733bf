"""Graph operators on DataFrames of edges: connected components and PageRank.

Both iterate DataFrame steps; each step's result is materialised (checkpoint
to the shared folder) so lineage stays short and a lost executor does not
replay earlier rounds.  Convergence is checked with a one-number aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gastoflow.operators.materialize import materialize


class NoConvergence(RuntimeError):
    pass


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``nodes``: ``id``; ``edges``: ``src``, ``dst`` (treated as undirected).
    Each round takes the minimum label over a node's neighbours, then jumps
    pointers (a node adopts its label's label), which roughly halves the
    remaining distance to the component minimum per round.
    Returns ``id``, ``component``.
    """
    und = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    und = materialize(und)
    labels = materialize(nodes.select("id", F.col("id").alias("label")))
    while True:
        via_neighbour = und.join(labels.withColumnRenamed("id", "src"), "src") \
            .groupBy(F.col("dst").alias("id")).agg(F.min("label").alias("nb"))
        relaxed = labels.join(via_neighbour, "id", "left").select(
            "id", F.least("label", F.coalesce("nb", "label")).alias("label"), F.col("label").alias("old"))
        jumped = relaxed.alias("a").join(relaxed.alias("b"), F.col("a.label") == F.col("b.id"), "left") \
            .select(F.col("a.id").alias("id"),
                    F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label")))
                    .alias("label"), F.col("a.old").alias("old"))
        new_labels = materialize(jumped)
        changed = not new_labels.where(F.col("label") != F.col("old")).isEmpty()
        labels = new_labels.select("id", "label")
        if not changed:
            return labels.withColumnRenamed("label", "component")


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-11,
             max_iter: int = 2000, check_every: int = 10,
             max_broadcast_nodes: int = 5_000_000) -> DataFrame:
    """PageRank over weighted directed edges, dangling mass spread uniformly.

    ``nodes``: ``id``; ``edges``: ``src``, ``dst``, ``w`` (self-links allowed).
    The ranks solve r = (1-d)/N + d * (sum_u r(u) w(u,v)/out(u) + sum_{out(u)=0} r(u)/N).
    Teleport and dangling terms are both multiples of the all-ones vector, so
    r is proportional to z = (I - d P^T)^-1 1, the limit of z <- 1 + d P^T z.
    That recurrence needs no global value per step: one sparse
    multiply-and-aggregate over the edges, with the node vector broadcast when
    the node count is within ``max_broadcast_nodes``.  ``check_every`` steps run
    as one job; then the vector is stored and the relative L1 change of the last
    step measured.  Ranks are z over its sum.
    Returns ``id``, ``rank`` (sums to 1).
    """
    n = nodes.count()
    out = edges.groupBy("src").agg(F.sum("w").alias("out"))
    weighted = edges.join(out, "src").select(
        "src", "dst", (F.col("w") * F.lit(damping) / F.col("out")).alias("p"))
    # a zero-weight self row keeps nodes without incoming edges in every step
    selfrows = nodes.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(0.0).alias("p"))
    probs = materialize(weighted.unionByName(selfrows))
    z = materialize(nodes.select("id", F.lit(1.0).alias("z")))

    def step(vec: DataFrame) -> DataFrame:
        side = vec.select(F.col("id").alias("src"), "z")
        if n <= max_broadcast_nodes:
            side = F.broadcast(side)
        return probs.join(side, "src").groupBy(F.col("dst").alias("id")) \
            .agg((F.lit(1.0) + F.sum(F.col("z") * F.col("p"))).alias("z"))

    for _ in range(0, max_iter, check_every):
        for _ in range(check_every - 1):
            z = step(z)
        z = materialize(z)
        nxt = materialize(step(z))
        stats = nxt.join(z.withColumnRenamed("z", "old"), "id").agg(
            F.sum(F.abs(F.col("z") - F.col("old"))).alias("delta"),
            F.sum("z").alias("total")).first()
        if stats["delta"] <= tol * stats["total"]:
            return nxt.select("id", (F.col("z") / F.lit(stats["total"])).alias("rank"))
        z = nxt
    raise NoConvergence(f"pagerank did not converge in {max_iter} iterations")
