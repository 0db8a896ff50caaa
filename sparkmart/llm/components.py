"""Connected components of a link table, as repeated joins and minimums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.frames import stored


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links`` (``a``, ``b``).

    Each round gives a node, and the node it points at, the smallest label next to it, then
    follows the pointers once; rounds grow with the logarithm of a chain's length. Tables are
    stored before they are joined, so that Spark can split a node with very many links.
    """
    links = stored(links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("x"))
                   .select("x.a", "x.b").distinct())
    labels = stored(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("component")))
    total = None
    while True:
        near = (links.join(labels, links.b == labels.node).groupBy("a").agg(F.min("component").alias("low"))
                .join(labels, F.col("a") == F.col("node")))
        pointed = near.select(F.explode(F.array(
            F.struct("node", F.least("low", "component").alias("component")),
            F.struct(F.col("component").alias("node"), F.col("low").alias("component")))).alias("x")).select("x.*")
        lower = stored(pointed.groupBy("node").agg(F.min("component").alias("component")))
        jump = lower.select(F.col("node").alias("at"), F.col("component").alias("next"))
        labels = stored(lower.join(jump, F.col("component") == F.col("at")).select("node", F.least("component", "next").alias("component")))
        before, total = total, labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return labels
