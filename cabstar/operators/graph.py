"""PageRank of zones over the trip flow graph, as iterated DataFrame joins.

Edges are the per-(pickup, drop-off) trip counts, so the graph is at most
zones x zones whatever the number of trips, and the node table is the set
of zone codes: small and bounded like the zone dimension. Each iteration is a join of
the edges with the current ranks and a grouped sum; lineage is cut with
``checkpoint()`` into the session's shared checkpoint folder every few
iterations, so a lost executor recomputes at most that many steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def zone_flow_edges(enriched: DataFrame) -> DataFrame:
    """Weighted directed edges: trips from each pickup zone to each drop-off zone."""
    return enriched.groupBy(
        F.col("pu_location_id").alias("src"), F.col("do_location_id").alias("dst")
    ).agg(F.count(F.lit(1)).cast("double").alias("w"))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_iter: int = 500, check_every: int = 8) -> DataFrame:
    """PageRank of a weighted graph given as (src, dst, w).

    Dangling nodes (no outgoing weight) spread their rank evenly over all
    nodes. Because that spread and the teleport are both uniform, the
    ranks are proportional to the solution x of x = (1-d)/N + d * P'x,
    where P' simply drops the dangling nodes' mass; so an iteration needs
    no global sum: each node sends ``d * x * p`` along its edges and a
    zero to itself (so nodes without in-links stay), and one grouped sum
    collects the messages. The result is normalised to sum to 1 at the
    end. Every ``check_every`` iterations the vector is checkpointed and
    compared with the previous checkpoint; iteration stops once the L1
    change is below ``tol``. Short blocks keep each job's plan small, so
    planning time stays linear in the number of iterations.
    Returns (node, pagerank).
    """
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    trans = edges.join(out_w, "src").select(
        F.col("src").cast("long").alias("src"), F.col("dst").cast("long").alias("dst"),
        (F.lit(damping) * F.col("w") / F.col("out_w")).alias("p"),
    ).checkpoint()
    nodes = (
        edges.select(F.col("src").cast("long").alias("node"))
        .union(edges.select(F.col("dst").cast("long").alias("node")))
        .distinct()
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("pagerank"))
    base = (1.0 - damping) / n

    def step(x: DataFrame) -> DataFrame:
        joined = x.join(trans, x["node"] == trans["src"], "left")
        msgs = F.array(
            F.struct(F.col("node").alias("t"), F.lit(0.0).alias("v")),
            F.struct(F.col("dst").alias("t"), (F.col("x") * F.col("p")).alias("v")),
        )
        sent = joined.select(F.explode(msgs).alias("m")).where(F.col("m.t").isNotNull())
        return sent.groupBy(F.col("m.t").alias("node")).agg(
            (F.lit(base) + F.sum("m.v")).alias("x"))

    x = nodes.select("node", F.lit(1.0 / n).alias("x")).checkpoint()
    done = 0
    while done < max_iter:
        nxt = x
        for _ in range(check_every):
            nxt = step(nxt)
        cached = nxt.cache()
        nxt = cached.checkpoint()
        cached.unpersist()
        done += check_every
        delta = nxt.alias("a").join(x.alias("b"), "node").agg(
            F.sum(F.abs(F.col("a.x") - F.col("b.x")))
        ).first()[0]
        x = nxt
        if delta is not None and delta < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by more than {tol} after {max_iter} iterations")
    total = x.agg(F.sum("x")).first()[0]
    return x.select("node", (F.col("x") / F.lit(total)).alias("pagerank"))


def zone_pagerank(enriched: DataFrame, **kwargs) -> DataFrame:
    """Zone codes with their PageRank and rank position (ties to the lower code).

    The position is a window over the ranked nodes, one row per zone code.
    """
    ranks = pagerank(zone_flow_edges(enriched), **kwargs)
    w = Window.orderBy(F.desc("pagerank"), F.asc("node"))
    return ranks.select(
        F.col("node").cast("int").alias("location_id"),
        "pagerank",
        F.row_number().over(w).cast("int").alias("rank_position"),
    ).orderBy("rank_position")
