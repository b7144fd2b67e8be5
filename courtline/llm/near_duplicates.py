"""Near-duplicate documents by b-bit MinHash.

A document is the set of its word shingles; a text with fewer words than a shingle has is one
shingle. Two documents are linked when the Jaccard similarity of their sets reaches a
threshold, and linked documents form a group, named by its smallest id.

1. Equal sets are found by a digest; one document stands for each.
2. Each set gets HASHES minima. Bands of ROWS minima give candidates: documents that share
   a band are tied to its centre, the smallest id in it.
3. Only the low bits of the minima are kept, packed. The bits that agree, less those that
   agree by chance, estimate the similarity of each tie, and ties far below the threshold
   go. Documents close to the centre are settled, since whatever they link with is tied to it
   too. Those left in the band get further centres of their own, until none is left. What
   stays together is a cluster: much wider than a group, so linked documents share one even
   where they were tied to different third ones.
4. Inside each cluster full sets decide: documents outside the largest group found so far
   are compared with all others, until no two groups can be linked. No pairs leave the task.
   A large cluster is dealt into blocks, one a task. Two guides, documents present in every
   block, join what its blocks find, which settles most of a group of near copies. Only the
   documents still outside the cluster's largest group then meet all its blocks.

Null, empty and blank texts have no shingles and are linked with nothing. Rows that repeat an
id are in one group with it if their texts are linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.components import connected_components
from courtline.llm.tables import read_documents, ship_package
from courtline.llm.words import mix, word_hashes
from courtline.session import run_dir

THRESHOLD_PERCENT = 80
BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
BITS = 4
#: Ties estimated below this are no part of a cluster.
LEAST_ESTIMATE = 0.4
#: From this estimate on a centre settles a document. One that settles none needs only ties that may be links.
SETTLED, LEAST_LINK = 0.7, 0.6
#: Documents left in a band that one task compares at a time, halved, and rows of one task.
BLOCK_SETS, TASK_ROWS = 1_000, 50_000
#: Documents of a band that look up one copy of their centre's bits.
COPY_SETS = 256
#: Shingles that one task links at a time, the fewest documents of a block, and the most shingles of one.
TASK_SHINGLES, LEAST_SETS, MOST_SHINGLES = 100_000, 32, 2_000_000

_RANDOM = np.random.default_rng(3)
_FACTORS = _RANDOM.integers(0, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MASKS = _RANDOM.integers(0, 1 << 63, HASHES, dtype=np.uint64)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, sorted."""
    factors = [np.uint64(pow(0x9E3779B97F4A7C15, i + 1, 1 << 64)) for i in range(words)]
    for _, counts, hashes in word_hashes(texts):
        ends = np.cumsum(counts)
        for start, end in zip(ends - counts, ends, strict=True):
            size = min(words, end - start)
            if size == 0:
                yield hashes[:0]
                continue
            length = end - start - size + 1
            total = np.full(length, size, dtype=np.uint64)
            for i in range(size):
                total += hashes[start + i:start + i + length] * factors[i]
            yield np.unique(mix(total))


def _minima(shingles: np.ndarray) -> np.ndarray:
    least = np.full(HASHES, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 1024):
        part = shingles[at:at + 1024]
        np.minimum(least, ((part ^ _MASKS[:, None]) * _FACTORS[:, None]).min(axis=1), out=least)
    return least


def _sketch(shingles: np.ndarray) -> tuple[list[int], list[int], list[int]]:
    """(digest of the set, packed low bits, band keys)."""
    least = _minima(shingles)
    low = ((least >> np.uint64(20)) & np.uint64((1 << BITS) - 1)).reshape(-1, 64 // BITS)
    packed = (low << (np.arange(64 // BITS, dtype=np.uint64) * np.uint64(BITS))).sum(axis=1, dtype=np.uint64)
    bands = mix((mix(least).reshape(BANDS, ROWS) * _FACTORS[:ROWS]).sum(axis=1) + _MASKS[:BANDS])
    digest = [mix(shingles + _MASKS[i]).sum(dtype=np.uint64) for i in (0, 1)]
    return np.array(digest).view(np.int64), packed.view(np.int64), bands.view(np.int64)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """Per document: size of its shingle set, digest of the set, packed bits and band keys."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(s), *(_sketch(s) if len(s) else ([], [], []))) for s in shingle_sets(batch["text"], words)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([r[0] for r in rows], pa.int64()),
                 *(pa.array([r[i] for r in rows], pa.list_(pa.int64())) for i in (1, 2, 3))],
                ["doc_id", "n_shingles", "digest", "packed", "bands"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, digest array<long>, packed array<long>, bands array<long>")


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity from packed bits: the share of equal minima, less what chance makes equal."""
    def unequal(x: Column, y: Column) -> Column:
        differs = x.bitwiseXOR(y)
        for step in (1, 2):
            differs = differs.bitwiseOR(F.shiftrightunsigned(differs, step))
        return F.bit_count(differs.bitwiseAND(F.lit(0x1111111111111111)))
    apart = F.aggregate(F.zip_with(a, b, unequal), F.lit(0), lambda total, n: total + n)
    chance = 1 / (1 << BITS)
    return (1 - apart / HASHES - chance) / (1 - chance)


def _centre_ties(ids: np.ndarray, packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ties (documents, root) of one band: each centre is the smallest id that none before it settled.

    Only what is tied together matters, so a document has one tie at most, to the smallest id
    that its ties lead to. Documents that are all half alike would otherwise give a tie for each pair.
    """
    order = np.argsort(ids)
    ids, packed = ids[order], packed[order]
    chance, root, left = 1 / (1 << BITS), np.arange(len(ids)), np.arange(len(ids))
    while len(left) > 1:
        differs = packed[left[1:]] ^ packed[left[0]]
        for step in (1, 2):
            differs |= differs >> np.uint64(step)
        apart = np.bitwise_count(differs & np.uint64(0x1111111111111111)).sum(axis=1, dtype=np.int64)
        alike = 1 - apart / HASHES / (1 - chance)
        settled = alike >= SETTLED
        tied = left[1:][alike >= (LEAST_ESTIMATE if settled.any() else LEAST_LINK)]
        met = np.zeros(len(ids), dtype=bool)
        met[root[tied]] = met[root[left[0]]] = True
        root[met[root]] = np.flatnonzero(met)[0]
        left = left[1:][~settled]
    moved = root != np.arange(len(ids))
    return ids[moved], ids[root[moved]]


def _further_ties(rest: DataFrame) -> DataFrame:
    """(a, b) ties to further centres; ``rest`` has (band, rep, packed) of documents not settled yet.

    A band with many of them is dealt into blocks, and every two blocks meet in some task.
    """
    blocks = F.ceil(F.count("*") / F.lit(BLOCK_SETS)).cast("int")
    bands = rest.groupBy("band").agg(F.count("*").alias("n"), blocks.alias("blocks")).where("n > 1").checkpoint()
    rows = bands.agg(F.sum(F.col("n") * F.col("blocks"))).first()[0] or 0
    own = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    dealt = rest.join(bands, "band").select(
        "band", "rep", "packed", "blocks", own.alias("own"), F.explode(_numbers(F.col("blocks"))).alias("other"))
    dealt = dealt.where("blocks = 1 or own <> other").select(
        F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other")).alias("meeting"), "rep", "packed")

    def tie(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("meeting")
        ids, packed = rows["rep"].to_numpy(), np.stack(rows["packed"].to_numpy()).view(np.uint64)
        starts = np.flatnonzero(np.diff(rows["meeting"].to_numpy())) + 1
        found = [_centre_ties(i, p) for i, p in zip(np.split(ids, starts), np.split(packed, starts), strict=True)]
        a, b = (np.concatenate([ids[:0], *(t[i] for t in found)]) for i in (0, 1))
        return pd.DataFrame({"a": a, "b": b}).drop_duplicates()
    task = F.pmod(F.xxhash64("meeting"), F.lit(max(1, -(-rows // TASK_ROWS))))
    return dealt.groupBy(task.alias("task")).applyInPandas(tie, "a long, b long")


def candidate_clusters(sets: DataFrame) -> DataFrame:
    """(id, component) of documents tied by a band and a high enough estimate.

    ``sets`` has one row (rep, packed, bands) for each distinct set. The centre of a large
    band is looked up by many, so its bits are there in several copies.
    """
    def copies(n: str) -> Column:
        return F.ceil(F.col(n) / F.lit(COPY_SETS)).cast("int")

    banded = sets.select("rep", F.explode("bands").alias("band"))
    centres = banded.groupBy("band").agg(F.min("rep").alias("centre"), F.count("*").alias("n")).where("n > 1")
    ties = (banded.join(centres, "band").where("rep <> centre").groupBy("rep", "centre")
            .agg(F.collect_list("band").alias("shared"), F.max("n").alias("n")))
    packed = sets.select("rep", "packed")
    others = (centres.groupBy("centre").agg(F.max("n").alias("n"))
              .join(packed.select(F.col("rep").alias("centre"), F.col("packed").alias("other")), "centre")
              .select("centre", "other", F.explode(_numbers(copies("n"))).alias("copy")))
    estimated = (ties.join(packed, "rep").withColumn("copy", F.pmod(F.xxhash64("rep"), copies("n")).cast("int"))
                 .join(others, ["centre", "copy"])
                 .withColumn("alike", estimated_similarity(F.col("packed"), F.col("other"))))
    left = F.col("alike") < SETTLED
    estimated = estimated.select("rep", "centre", "alike", F.when(left, F.col("packed")).alias("packed"),
                                 F.when(left, F.col("shared")).alias("shared")).checkpoint()
    near = estimated.where(F.col("alike") >= LEAST_ESTIMATE).select(F.col("rep").alias("a"), F.col("centre").alias("b"))
    rest = estimated.where(left).select("rep", "packed", F.explode("shared").alias("band"))
    return connected_components(near.union(_further_ties(rest)))


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The group of each set, as the position of one of its members.

    Two groups stay apart only after all members of one were compared with everything.
    """
    sizes = np.array([len(s) for s in sets])
    names, shingles = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    common = np.add.reduceat(np.bincount(shingles)[shingles], starts) / sizes
    group = np.arange(len(sets))
    waiting = np.ones(len(sets), dtype=bool)
    mark = np.zeros(len(names), dtype=np.int32)
    at = int(np.argmax(common))  # the most typical set links the most others
    while True:
        waiting[at] = False
        own = shingles[starts[at]:starts[at] + sizes[at]]
        mark[own] = 1
        shared = np.add.reduceat(mark[shingles], starts)
        mark[own] = 0
        linked = 100 * shared >= percent * (sizes + sizes[at] - shared)
        group[np.isin(group, group[linked])] = group[at]
        largest = np.bincount(group).argmax()
        left = np.flatnonzero(waiting & (group != largest))
        if not len(left):
            return group
        at = int(left[0])


def _link_clusters(words: int, percent: int, rows: pd.DataFrame) -> pd.DataFrame:
    """(a, b) ties of each document to the smallest id of its group within one task."""
    found = []
    for _, cluster in rows.groupby("cluster"):
        if len(cluster) > 1:
            ids = cluster["doc_id"].to_numpy()
            group = link_sets(list(shingle_sets(pa.array(cluster["text"], pa.string()), words)), percent)
            least = pd.Series(ids).groupby(group).transform("min").to_numpy()
            found.append(pd.DataFrame({"a": ids, "b": least})[ids != least])
    return pd.concat(found) if found else pd.DataFrame({"a": [], "b": []}, dtype="int64")


def _block_count(shingles: Column, sets: Column) -> Column:
    """Blocks that a cluster is dealt into: by its work, but of LEAST_SETS or more, and never above MOST_SHINGLES."""
    by_work = F.least(F.ceil(shingles / F.lit(TASK_SHINGLES)), F.floor(sets / F.lit(LEAST_SETS)))
    return F.greatest(by_work, F.ceil(shingles / F.lit(MOST_SHINGLES)), F.lit(1)).cast("int")


def _links(rows: DataFrame, words: int, percent: int) -> DataFrame:
    """Ties (a, b) that full sets give inside each task; ``rows`` has (doc_id, text, cluster, task...)."""
    def link(rows: pd.DataFrame) -> pd.DataFrame:
        return _link_clusters(words, percent, rows)
    task = [c for c in rows.columns if c.startswith("task")]
    return rows.select("doc_id", "text", "cluster", *task).groupBy(*task).applyInPandas(link, "a long, b long")


def _numbers(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def confirmed_groups(docs: DataFrame, clusters: DataFrame, sizes: DataFrame, words: int, percent: int) -> DataFrame:
    """(id, component) of documents that full sets link, directly or through others."""
    members = clusters.join(sizes, clusters["id"] == sizes["rep"]).select("id", F.col("component").alias("cluster"), "n_shingles")
    members = members.checkpoint()
    everything = members.agg(F.sum("n_shingles")).first()[0] or 0
    bins = max(1, -(-2 * everything // TASK_SHINGLES))
    chance = F.xxhash64("id")
    plan = members.groupBy("cluster").agg(
        _block_count(F.sum("n_shingles"), F.count("*")).alias("blocks"),
        F.array(F.min_by("id", chance), F.max_by("id", chance)).alias("guides"))
    own = F.array(F.pmod(chance, F.col("blocks")).cast("int"))
    dealt = members.join(plan, "cluster").select(
        F.col("id").alias("doc_id"), "cluster", "n_shingles", "blocks",
        F.when(F.array_contains("guides", F.col("id")), _numbers(F.col("blocks"))).otherwise(own).alias("own"))
    alone = F.col("blocks") == 1
    first = dealt.select(
        "doc_id", "cluster", alone.alias("task_small"), F.posexplode("own").alias("copy", "task_block"),
        F.when(alone, F.pmod(F.xxhash64("cluster"), F.lit(bins))).otherwise(F.col("cluster")).alias("task"))
    # All texts are shuffled once; what follows reads those of clusters.
    path = run_dir(docs.sparkSession, "cluster-texts")
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(first, "doc_id").write.parquet(path)
    texts = docs.sparkSession.read.parquet(path)
    groups = connected_components(_links(texts, words, percent))

    named = dealt.where("blocks > 1").join(groups, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", "cluster", "n_shingles", "blocks", F.coalesce("component", "doc_id").alias("group"))
    largest = (named.groupBy("cluster", "group").agg(F.count("*").alias("n"))
               .groupBy("cluster").agg(F.max(F.struct("n", "group"))["group"].alias("largest")))
    outside = named.join(largest, "cluster").where(F.col("group") != F.col("largest")).drop("group", "largest").checkpoint()
    if outside.isEmpty():
        return groups
    parts = outside.groupBy("cluster").agg(_block_count(F.sum("n_shingles"), F.count("*")).alias("parts"))
    inner = dealt.join(parts, "cluster").select("doc_id", F.explode("own").alias("task_block"), "parts", "cluster").select(
        "doc_id", "cluster", "task_block", F.explode(_numbers(F.col("parts"))).alias("task_part"))
    outer = outside.join(parts, "cluster").select(
        "doc_id", "cluster", F.explode(_numbers(F.col("blocks"))).alias("task_block"),
        F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("parts")).cast("int").alias("task_part"))
    second = inner.union(outer).distinct().withColumn("task", F.col("cluster"))
    once = texts.where("copy = 0 and not task_small").select("doc_id", "text").join(second, "doc_id")
    links = _links(once, words, percent)
    return connected_components(links.union(groups.select("id", "component")))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """Per document: n_shingles, component_id (smallest id of its group) and whether it is kept.

    ``docs`` needs doc_id and text; it is read twice.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = run_dir(spark, "shingle-sketches")
    sketches(docs, words).write.parquet(path)
    rows = spark.read.parquet(path)
    filled = rows.where("n_shingles > 0 and doc_id is not null")
    # Equal sets have equal sketches, so the first one seen stands for all.
    sets = filled.groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("rep"))
    alone = filled.join(sets.select(F.col("rep").alias("doc_id"), "digest", "n_shingles"), ["doc_id", "digest", "n_shingles"])
    alone = alone.dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "rep")
    clusters = candidate_clusters(alone)
    groups = confirmed_groups(docs, clusters, alone.select("rep", "n_shingles"), words, percent)
    named = (sets.join(groups, sets["rep"] == groups["id"], "left")
             .select("digest", "n_shingles", F.coalesce("component", "rep").alias("component_id")))
    out = rows.join(named, ["digest", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    return out.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates(read_documents(spark, root), words=4)
