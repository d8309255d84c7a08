"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pesoflow.llm.staging import staged


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """node, component (the smallest node that links reach) for every node that has a link.

    Alternates two steps until nothing changes: every node tells its larger neighbours of the smallest
    node it sees, then its smaller ones. Both are a minimum per node and a join back, so a node with
    very many links is combined before the shuffle and its join is split; the number of steps grows
    with the logarithm of the longest path. Each step's links are written to the checkpoint folder.
    """
    current = staged(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
                     .where("node <> low").distinct(), "links")
    before = _fingerprint(current)
    while before[0]:
        both = current.unionByName(current.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.min("low").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = (both.where("low > node").join(least, "node")
                 .select(F.col("low").alias("node"), F.col("least").alias("low")).distinct())
        least = large.groupBy("node").agg(F.min("low").alias("least"))
        small = (large.join(least, "node").select(F.col("low").alias("node"), F.col("least").alias("low"))
                 .where("node <> low").unionByName(least.select("node", F.col("least").alias("low"))))
        current = staged(small.distinct(), "links")
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    lows = current.select(F.col("low").alias("node")).distinct()
    return (current.select("node", F.col("low").alias("component"))
            .unionByName(lows.select("node", F.col("node").alias("component"))))
