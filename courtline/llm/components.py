"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.session import shared_dir

#: A node with more than this share of all links is joined by broadcast; there are at most 1 / share of them.
BUSY_SHARE = 0.001


def _with_root(links: DataFrame, total: int) -> DataFrame:
    """Each link (a, b) with the smallest id that ``a`` is linked to or has itself.

    ``total`` is the number of links or more. All links of one node would meet in one task of a
    shuffled join, so busy nodes, few by their definition, are broadcast instead.
    """
    near = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"), F.count("*").alias("n"))
    busy = F.col("n") > total * BUSY_SHARE
    known = links.join(F.broadcast(near.where(busy).select("a", F.col("root").alias("busy_root"))), "a", "left")
    return (known.where("busy_root is not null").select("a", "b", F.col("busy_root").alias("root"))
            .union(known.where("busy_root is null").join(near.where(~busy).select("a", "root"), "a").select("a", "b", "root")))


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every linked node; a component is named by its smallest id.

    ``links`` has columns a and b. Every round hangs each node's larger neighbours, then its
    smaller ones, under the smallest node near it, until nothing moves. Rounds grow with the
    logarithm of the graph's size, and links and labels stay in tables: each round is
    checkpointed in the shared folder, so that lost executors cost one round at most.
    """
    shared_dir(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()

    def state(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    before = state(edges)
    while before[0]:
        near = _with_root(edges.union(edges.select("b", "a")), 2 * before[0])
        large = near.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = large.where("a <> b").distinct().checkpoint()
        # The link to the root itself keeps the node; all others move on to the root.
        moved = F.when(F.col("b") == F.col("root"), F.col("a")).otherwise(F.col("b"))
        edges = _with_root(large, 2 * before[0]).select(moved.alias("a"), F.col("root").alias("b")).distinct().checkpoint()
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b")).distinct()
