"""Approximate nearest neighbours by collision counting over single projections.

Each of PROJECTIONS random directions gives every vector one number, kept in a sorted array.
A search opens a window around the query's own number in every array and widens all windows
step by step, which stands for hashing again with wider buckets. A vector collides once for
each array in whose window it lies; those with THRESHOLD collisions are verified, that is,
their true distance is computed. A query is done when its k-th best distance is within what
the present windows cover, or when every vector has been verified.

Vectors are dealt into blocks by a hash, so block sizes don't depend on the data. A block is
indexed in one task and answers blocks of queries; its best k answers per query are merged.

Rows whose vector is null, all zero, or holds null or non-finite numbers take no part, nor
do rows without an id. Ties go to the smaller id. An id that occurs twice is two candidates
for others and none for itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.tables import ship_package

NEIGHBOURS = 10
PROJECTIONS = 24
#: Collisions that let a vector be verified.
THRESHOLD = 14
#: The first half-width of a window and its growth, in standard deviations of a projection.
FIRST_WIDTH, GROWTH = 0.15, 1.5
#: A vector at distance d differs from the query by about d in each array, so a window of
#: half-width REACH * d holds it in enough arrays, with few misses.
REACH = 1.3
BLOCK_ROWS = 4_096
QUERY_ROWS = 1_024


def usable(vector: Column) -> Column:
    """Whether a vector can be searched: finite numbers only, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class SortedProjections:
    """The index of one block: a sorted array of numbers for each direction."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.directions = np.random.default_rng(11).standard_normal((vectors.shape[1], PROJECTIONS))
        numbers = self.vectors @ self.directions
        self.order = np.argsort(numbers, axis=0, kind="stable").T.copy()
        self.sorted = np.sort(numbers, axis=0).T.copy()
        self.scale = float(numbers.std()) or 1.0

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, distances) of the k nearest found, nearest first."""
        centre = query @ self.directions
        collisions = np.zeros(len(self.ids), dtype=np.int16)
        checked = self.ids == query_id
        at = np.array([np.searchsorted(row, c) for row, c in zip(self.sorted, centre, strict=True)])
        low, high = at.copy(), at.copy()
        found, distances = np.zeros(0, dtype=np.int64), np.zeros(0)
        width = FIRST_WIDTH * self.scale
        while not checked.all():
            for j, row in enumerate(self.sorted):
                below, above = np.searchsorted(row, centre[j] - width), np.searchsorted(row, centre[j] + width, side="right")
                collisions[self.order[j, below:low[j]]] += 1
                collisions[self.order[j, high[j]:above]] += 1
                low[j], high[j] = min(low[j], below), max(high[j], above)
            new = np.flatnonzero((collisions >= THRESHOLD) & ~checked)
            if len(new):
                checked[new] = True
                apart = np.sqrt(((self.vectors[new] - query) ** 2).sum(axis=1))
                found, distances = np.append(found, new), np.append(distances, apart)
                best = np.lexsort((self.ids[found], distances))[:k]
                found, distances = found[best], distances[best]
            if len(found) == k and distances[-1] * REACH <= width:
                break
            width *= GROWTH
        return self.ids[found], distances


def _search_block(k: int, block: pd.DataFrame, queries: pd.DataFrame) -> Iterator[pd.DataFrame]:
    if len(block) and len(queries):
        size = len(block["vector"].iloc[0])
        index = SortedProjections(block["id"].to_numpy(), np.stack(block["vector"].to_numpy()).astype(np.float64))
        for query_id, vector in zip(queries["id"], queries["vector"], strict=True):
            if len(vector) == size:
                ids, distances = index.search(query_id, np.asarray(vector, dtype=np.float64), k)
                yield pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": distances})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score) of each query's k nearest, from two (id, vector) tables.

    Only vectors of equal length are compared. Every block of vectors meets every block of
    queries; both have bounded expected sizes, and each pair returns at most k rows a query.
    """
    ship_package(vectors.sparkSession)
    shape = F.size("vector")

    def blocks(rows: DataFrame, size: int) -> tuple[DataFrame, int]:
        rows = rows.where(F.col("id").isNotNull() & usable(F.col("vector"))).select(
            F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector"))
        return rows, max(1, -(-rows.count() // size))

    (base, n_base), (asked, n_asked) = blocks(vectors, BLOCK_ROWS), blocks(queries, QUERY_ROWS)
    deal = F.pmod(F.xxhash64("id", F.to_json("vector")), F.lit(n_base)).cast("int")
    base = base.select("id", "vector", shape.alias("size"), deal.alias("block"),
                       F.explode(F.sequence(F.lit(0), F.lit(n_asked - 1))).alias("part"))
    asked = asked.select("id", "vector", shape.alias("size"), F.pmod(F.xxhash64("id"), F.lit(n_asked)).cast("int").alias("part"),
                         F.explode(F.sequence(F.lit(0), F.lit(n_base - 1))).alias("block"))
    keys = ("block", "part", "size")

    def search(block: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        found = list(_search_block(k, block, part))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = base.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_neighbours_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all vectors."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(rows, rows.where("id % 100 = 0"))
