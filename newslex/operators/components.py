"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslex.session import ensure_checkpoint_dir


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("low"))


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """The component of every node that has an edge: ``node``, ``component``.

    A component is named by its smallest node. Edges are rewired until every
    node points at the smallest node of its component: in turns, each node
    links its larger neighbours, then its smaller ones, to the smallest node
    it knows. The number of turns grows with the logarithm of the longest
    chain. There is no limit on them: the loop ends when nothing changes.

    Each turn is a grouped minimum and a join on the same key, so neighbour
    lists are never gathered. Its result is written to the checkpoint folder,
    which keeps the plan short and survives the loss of executors.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = (edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
             .where(F.col("u") != F.col("v")).distinct().checkpoint())
    state = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(_lowest(both), "u").where(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct())
        small = (large.join(_lowest(large), "u")
                 .select(F.explode(F.array(F.struct("u", F.col("low").alias("v")),
                                           F.struct(F.col("v").alias("u"), F.col("low").alias("v"))))
                         .alias("link")).select("link.u", "link.v")
                 .where(F.col("u") != F.col("v")).distinct())
        links = small.checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    tops = links.select(F.col("v").alias("node")).distinct()
    return (links.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(tops.select("node", F.col("node").alias("component"))))
