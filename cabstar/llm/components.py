"""Connected components of a link table, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstar.llm.common import stored


def _stars(links: DataFrame) -> DataFrame:
    """One round of alternating star contraction over links (high, low) with high > low.

    Every node first hands its larger neighbours to its smallest one, then
    every node joins its smaller neighbours to the smallest of them. Both
    steps keep the components and shorten the paths inside them.
    """
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    lowest = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("root"))
    large = (
        both.join(lowest, "high").where("low > high")
        .select(F.col("low").alias("high"), F.col("root").alias("low")).distinct()
    )
    lowest = large.groupBy("high").agg(F.min("low").alias("root"))
    joined = large.join(lowest, "high")
    return (
        joined.select(F.col("low").alias("high"), F.col("root").alias("low"))
        .unionByName(lowest.select("high", F.col("root").alias("low")))
        .where("high > low").distinct()
    )


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    links: two bigint columns `a` and `b`; direction, repeats and self-links
    do not matter. Returns (node, component) with one row per node that has a
    link to another node; nodes without links are their own component and are
    left to the caller. An empty table gives an empty result.
    """
    now = stored(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(),
        "links",
    )
    seen = _signature(now)
    while seen[0]:
        now = stored(_stars(now), "links")
        before, seen = seen, _signature(now)
        if seen == before:
            break
    roots = now.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return now.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)
