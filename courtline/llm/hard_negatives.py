"""Hard negatives by exact integer scores from packed products.

An anchor's positives are the rows of its own label that score highest with it. Its hard
negatives for one positive are the highest rows of other labels whose score lies between two
shares of the positive's. A score is the inner product of vectors scaled and rounded down to
integers, so it has no rounding errors.

In one task a block of candidates is packed: for each dimension, the components of all
candidates, biased to be positive, lie in separate fields of one wide integer. An anchor
multiplies each of these integers once by its own component. The fields of the sum, less what
the bias added, are its scores with all candidates of the block.

All anchors meet all rows, since scores are exact: blocks of both have a fixed size, each two
blocks meet in one task, and each meeting returns at most as many rows for an anchor as are
asked for.

Rows without an id, label or vector, with an empty vector, or with a null or non-finite
component take no part; nor do vectors whose scaled length reaches 2**31.5, as their scores
may not fit 64 bits. Only vectors of equal length meet. Rows that repeat an id are separate
candidates, but one anchor (the smallest row). Rows with the anchor's id are never its
positives or negatives.
"""

from __future__ import annotations

from operator import mul

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.tables import ship_package
from courtline.sources.sinks import stored

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
#: Least and largest score of a negative, in percent of the positive's.
LEAST_PERCENT, MOST_PERCENT = 50, 95
#: Rows that one task packs, and anchors that it scores with them.
BLOCK_ROWS, ANCHOR_ROWS = 4_096, 4_096


class PackedBlock:
    """Vectors whose components share one wide integer for each dimension."""

    def __init__(self, vectors: np.ndarray, largest: int):
        """``largest`` is the largest size of an anchor's component."""
        self.count, size = vectors.shape
        self.bias = -min(0, int(vectors.min()))
        bound = size * largest * (int(vectors.max()) + self.bias)
        self.width = next(w for w in (4, 8, 16) if bound < 1 << (8 * w - 1))
        used = min(self.width, 8)
        fields = np.zeros((size, self.count, self.width), dtype=np.uint8)
        biased = np.ascontiguousarray((vectors + self.bias).T).astype("<u8")
        fields[:, :, :used] = biased.view(np.uint8).reshape(size, self.count, 8)[:, :, :used]
        self.words = [int.from_bytes(f.tobytes(), "little") for f in fields]
        # Half a field's range in every field: no field of a sum is negative.
        self.halves = int.from_bytes((bytes(self.width - 1) + b"\x80") * self.count, "little")

    def scores(self, anchor: list[int]) -> np.ndarray:
        """The inner product of the anchor with every vector."""
        total = sum(map(mul, anchor, self.words), self.halves)
        fields = np.frombuffer(total.to_bytes(self.width * self.count, "little"), dtype=f"<u{min(self.width, 8)}")
        low = fields[::max(1, self.width // 8)].astype(np.uint64)
        added = (1 << (8 * self.width - 1)) + self.bias * sum(anchor)
        return (low - np.uint64(added % (1 << 64))).view(np.int64)


def _first(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest allowed scores, ties to the smaller id."""
    at = np.flatnonzero(allowed)
    if len(at) > k:
        at = at[scores[at] >= np.partition(scores[at], len(at) - k)[len(at) - k]]
    return at[np.lexsort((ids[at], ~scores[at]))[:k]]


def _matrix(rows: pd.Series) -> np.ndarray:
    return np.stack(rows.to_numpy()).astype(np.int64)


def _best_positives(k: int, block: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
    """(anchor_id, positive_id, positive_score) of each anchor's ``k`` highest rows of its label in the block."""
    found = []
    for label, mine in anchors.groupby("label"):
        rows = block[block["label"] == label]
        if len(rows):
            vectors, ids = _matrix(mine["vector"]), rows["id"].to_numpy()
            packed = PackedBlock(_matrix(rows["vector"]), int(np.abs(vectors).max()))
            for anchor, vector in zip(mine["id"], vectors.tolist(), strict=True):
                scores = packed.scores(vector)
                best = _first(scores, ids, ids != anchor, k)
                found.append((np.full(len(best), anchor), ids[best], scores[best]))
    return _table(found, ["anchor_id", "positive_id", "positive_score"])


def _best_negatives(k: int, least: int, most: int, block: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
    """(anchor_id, place, negative_id, negative_score) of the ``k`` highest rows in each positive's range."""
    found = []
    if len(block) and len(anchors):
        vectors, ids, labels = _matrix(anchors["vector"]), block["id"].to_numpy(), block["label"].to_numpy()
        packed = PackedBlock(_matrix(block["vector"]), int(np.abs(vectors).max()))
        for anchor, label, positives, vector in zip(anchors["id"], anchors["label"], anchors["positives"],
                                                    vectors.tolist(), strict=True):
            scores = packed.scores(vector)
            other = (labels != label) & (ids != anchor)
            for place, positive in enumerate(map(int, positives)):
                low, high = -(-least * positive // 100), most * positive // 100
                best = _first(scores, ids, other & (scores >= low) & (scores <= high), k) if low <= high else ids[:0]
                found.append((np.full(len(best), anchor), np.full(len(best), place), ids[best], scores[best]))
    return _table(found, ["anchor_id", "place", "negative_id", "negative_score"])


def _table(found: list[tuple], names: list[str]) -> pd.DataFrame:
    columns = zip(*found, strict=True) if found else [[np.zeros(0, np.int64)]] * len(names)
    return pd.DataFrame({name: np.concatenate(values) for name, values in zip(names, columns, strict=True)})


def scaled(vector: Column) -> Column:
    """The vector times SCALE, rounded down; null where it can't take part."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    times = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    length = F.aggregate(vector, F.lit(0.0), lambda total, x: total + F.pow(F.floor(x.cast("double") * SCALE), F.lit(2.0)))
    return F.when(finite & (F.size(vector) > 0) & (length < float(1 << 63)), times)


def _meet(rows: DataFrame, anchors: DataFrame, function, schema: str) -> DataFrame:
    """Every block of rows with every block of anchors of the same vector length, one pair a task."""
    n_rows, n_anchors = (max(1, -(-t.count() // size)) for t, size in ((rows, BLOCK_ROWS), (anchors, ANCHOR_ROWS)))

    def dealt(table: DataFrame, own: str, n: int, other: str, n_other: int) -> DataFrame:
        deal = F.pmod(F.xxhash64("id", "vector"), F.lit(n)).cast("int")
        return table.withColumns({own: deal, "size": F.size("vector"),
                                  other: F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))})
    keys = ("block", "part", "size")
    return (dealt(rows, "block", n_rows, "part", n_anchors).groupBy(*keys)
            .cogroup(dealt(anchors, "part", n_anchors, "block", n_rows).groupBy(*keys))
            .applyInPandas(function, schema))


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``rows`` has columns id, label and vector; ``anchors`` says which rows are anchors. A
    positive without any negative in its range has no row.
    """
    ship_package(rows.sparkSession)
    usable = rows.select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                         scaled(F.col("vector")).alias("vector"), anchors.alias("anchor")).na.drop(subset=["id", "label", "vector"])
    usable = stored(usable, "scaled-vectors")
    asked = stored(usable.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
                   .select("id", "row.label", "row.vector"), "anchors")

    def find_positives(block: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        return _best_positives(positives, block, part)

    def find_negatives(block: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        return _best_negatives(negatives, least_percent, most_percent, block, part)

    rows = usable.select("id", "label", "vector")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = (_meet(rows, asked, find_positives, "anchor_id long, positive_id long, positive_score long")
              .withColumn("place", F.row_number().over(best) - 1).where(F.col("place") < positives))
    chosen = stored(chosen, "positives")
    scores = chosen.groupBy(F.col("anchor_id").alias("id")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "positive_score"))), lambda p: p["positive_score"])
        .alias("positives"))
    best = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    found = (_meet(rows, asked.join(scores, "id"), find_negatives,
                   "anchor_id long, place int, negative_id long, negative_score long")
             .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives))
    return found.join(chosen, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def hard_negatives_job(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every fiftieth vector; every seventh vector's label is moved on by one, as label noise."""
    vector_id = F.col("vec_id")
    label = F.when(vector_id % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = spark.read.parquet(f"{root}/embeddings.parquet").select(
        vector_id.alias("id"), label.alias("label"), F.col("embedding").alias("vector"))
    return hard_negatives(rows, F.col("id") % 50 == 0)
