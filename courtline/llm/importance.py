"""Importance resampling: draw the documents that look most like a target set.

A text's features are its runs of one to three words, hashed into buckets. A bucket's gain
is the log of how much more often the target texts hit it than all documents do, and a
document's weight is the sum of the gains of its features. Random noise that depends only on
the id (a Gumbel variate) is added to the weight, so the highest scores are a sample without
replacement in which likely documents are likelier.

Texts are handled in blocks: the texts of a block are joined with a separator byte between
them, one pass of a regular expression finds all words and separators, a binary search among
the separators tells each word's text, and runs that reach over a separator are left out. A text longer than a block is cut between
words, and each further part begins with the two words before it, so no run is lost.

Null, empty and wordless texts have no features and weigh nothing. Rows that repeat an id
are scored one by one and get the same noise. An empty table gives an empty result, and an
empty target set makes every known bucket a loss.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.tables import read_documents
from courtline.llm.words import text_bytes
from courtline.session import run_dir
from courtline.sources.sinks import stored

BUCKETS = 10_000
RUN = 3
#: A gain or a unit of noise is counted in thousandths.
UNIT = 1_000
LEAST_WORDS, PERCENT = 20, 5
#: Bytes of text that are joined at a time.
BLOCK_BYTES = 1 << 20
#: Stands between texts: no byte of UTF-8.
SEPARATOR = b"\xff"
_WORD = re.compile(rb"[0-9a-z\x80-\xfe]+|\xff")
_BREAK = re.compile(rb"[^0-9a-z\x80-\xfe]")


class Joined(NamedTuple):
    """Some texts, or a part of a long one, as one string of bytes."""

    first: int  # the row of the first text
    texts: int
    data: bytes
    known: int  # words at the beginning that the part before has counted


def joined(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Joined]:
    """All texts, in lower case, in blocks of about ``size`` bytes."""
    data, offsets = text_bytes(texts)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        if last == row + 1 and offsets[last] - offsets[row] > size:
            for part, known in _parts(data[offsets[row]:offsets[last]].tobytes().lower(), size):
                yield Joined(row, 1, part, known)
        else:
            parts = [data[a:b].tobytes() for a, b in zip(offsets[row:last], offsets[row + 1:last + 1], strict=True)]
            yield Joined(row, last - row, SEPARATOR.join(parts).lower(), 0)
        row = last


def _parts(text: bytes, size: int) -> Iterator[tuple[bytes, int]]:
    """A long text cut between words, and how many words each part repeats."""
    at, repeated = 0, []
    while at < len(text):
        cut = _BREAK.search(text, at + size)
        end = cut.end() if cut else len(text)
        part = b" ".join([*repeated, text[at:end]])
        yield part, len(repeated)
        # The last words of the part; a text may hold few of them.
        repeated = _WORD.findall(part)[-(RUN - 1):]
        at = end


#: What each byte does to a CRC-32 whose low byte it meets.
_CRC = np.array([zlib.crc32(bytes([b]), 0xFFFFFFFF) ^ 0xFFFFFFFF for b in range(256)], dtype=np.uint32)


def _with_space(crc: np.ndarray) -> np.ndarray:
    """The CRC-32 of the same bytes and a space."""
    crc = ~crc
    return ~(_CRC[(crc ^ np.uint32(0x20)) & np.uint32(0xFF)] ^ (crc >> np.uint32(8)))


def features(block: Joined) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words per text, text of each feature within the block, bucket of each feature)."""
    words = _WORD.findall(block.data)
    crc = np.fromiter(map(zlib.crc32, words), dtype=np.uint32, count=len(words))
    maybe = np.flatnonzero(crc == zlib.crc32(SEPARATOR))
    separators = np.array([i for i in maybe.tolist() if words[i] == SEPARATOR], dtype=np.int64)
    rows = np.searchsorted(separators, np.arange(len(words)), side="right")
    word = np.ones(len(words), dtype=bool)
    word[separators] = False
    new = word.copy()
    new[:block.known] = False
    counts, of, buckets = np.bincount(rows[new], minlength=block.texts), [rows[new]], [crc[new] % BUCKETS]
    for n in range(1, min(RUN, len(words))):
        # A run's checksum goes on from that of the run without its last word.
        before = _with_space(crc[:-1]).tolist()
        crc = np.fromiter(map(zlib.crc32, words[n:], before), dtype=np.uint32, count=len(before))
        whole = word[:-n] & new[n:] & (rows[:-n] == rows[n:])
        of.append(rows[n:][whole])
        buckets.append(crc[whole] % BUCKETS)
    return counts, np.concatenate(of), np.concatenate(buckets)


def bucket_counts(docs: DataFrame) -> DataFrame:
    """(bucket, n) over the features of all texts; each task sends one row for each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for block in joined(batch["text"]):
                total += np.bincount(features(block)[2], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])
    return docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """Each bucket's gain in thousandths, rounded down; there is a fixed number of buckets."""
    counts = [np.zeros(BUCKETS, dtype=np.int64) for _ in range(2)]
    for count, table in zip(counts, (docs, target), strict=True):
        for row in bucket_counts(table).collect():
            count[row["bucket"]] = row["n"]
    all_docs, wanted = (c.tolist() for c in counts)
    n_all, n_wanted = sum(all_docs) + BUCKETS, sum(wanted) + BUCKETS
    return np.array([math.floor(UNIT * math.log((t + 1) * n_all / ((s + 1) * n_wanted)))
                     for s, t in zip(all_docs, wanted, strict=True)], dtype=np.int64)


def weights(text: Column, gains: Broadcast) -> Column:
    """Struct (n_words, n_features, weight) of each text."""
    def weigh(texts: pa.Array) -> pa.Array:
        out = np.zeros((3, len(texts)), dtype=np.int64)
        for block in joined(texts):
            words, rows, buckets = features(block)
            at = slice(block.first, block.first + len(words))
            out[0, at] += words
            out[1, at] += np.bincount(rows, minlength=len(words))
            np.add.at(out[2], rows + block.first, gains.value[buckets])
        return pa.StructArray.from_arrays([pa.array(column) for column in out], ["n_words", "n_features", "weight"])
    return F.arrow_udf(weigh, "n_words long, n_features long, weight long")(text)


def noise(doc_id: Column, seed: int = 42) -> Column:
    """A Gumbel variate in thousandths, rounded down, that depends only on the id and the seed."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-UNIT * F.log(-F.log((number + 0.5) / F.lit(float(1 << 32)))))


def scored(docs: DataFrame, target: DataFrame, seed: int = 42) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) of every document; ``docs`` is read twice."""
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(docs, target))
    weighed = docs.select("doc_id", weights(F.col("text"), gains).alias("w")).select("doc_id", "w.*")
    return weighed.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))


def draw(scores: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """All rows with their ``rank`` among the drawn ones, null where not drawn.

    Drawn is the given share of the documents with enough words, highest scores first, ties to
    the smaller id. The rows are sorted and written once by all tasks together; a row's place
    is its place in its own task plus the rows of the tasks before.
    """
    spark, path = scores.sparkSession, run_dir(scores.sparkSession, "resampled")
    scores = stored(scores, "document-scores")  # sorting reads its input twice
    long_enough = F.col("n_words") >= least_words
    (scores.orderBy(long_enough.desc(), F.desc("score"), "doc_id").withColumn("place", F.monotonically_increasing_id())
     .write.parquet(path))
    rows = spark.read.parquet(path).withColumn("task", F.shiftright("place", 33))
    tasks = rows.groupBy("task").agg(F.count("*").alias("n"), F.count_if(long_enough).alias("long_enough"))
    # One row for each writing task.
    before = F.sum("n").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    drawn = F.floor(F.sum("long_enough").over(Window.partitionBy()) * percent / 100)
    tasks = tasks.select("task", F.coalesce(before, F.lit(0)).alias("before"), drawn.alias("drawn"))
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return (rows.join(F.broadcast(tasks), "task")
            .select(*scores.columns, F.when(rank <= F.col("drawn"), rank).alias("rank")))


def resampling_job(spark: SparkSession, root: str) -> DataFrame:
    """Draw a twentieth of the documents, those most like the benchmark texts."""
    docs = read_documents(spark, root).select("doc_id", "text")
    return draw(scored(docs, spark.read.parquet(f"{root}/benchmark.parquet").select("text"))).drop("n_words").select(
        "doc_id", "n_features", "weight", "score", "rank")
