"""Language-model scores of texts: marginal likelihood over a subword lattice.

A tokenizer's existing pieces are the vocabulary. Each word, with a mark for its start, spans
a lattice whose edges are the pieces found in it; the weights of all segmentations are added
up by a forward recursion in log space, which gives the probability of spelling the word.

The piece weights come from the corpus: every distinct training word adds its expected piece
counts over all its segmentations. Words that the corpus holds have an edge of their own from
start to end, with their discounted share of all tokens; what the discount sets free is the
weight of spelling. So the model is one distribution over all possible texts:

    P(word) = max(c - D, 0) / N + D * V / N * P(spelling)

with c the word's count, N all tokens, V distinct tokens and D the usual absolute discount
n1 / (n1 + 2 n2), at most 0.9. A text is its words, ASCII letters lower-cased, and one end.

Word statistics are one table row for each distinct word. Frequent words, whose number is
bounded, are looked up from a broadcast; each document's other words are joined to the table.

Null, empty and blank texts have the end as their only token. Without any training text all
probabilities come from spelling with equal weights. Rows that repeat an id are scored one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from courtline.llm.tables import fold_of, read_documents, ship_package, vocabulary_bytes
from courtline.llm.words import segments, word_hashes
from courtline.session import run_dir

FOLDS, HELD_OUT = 5, 1
#: Most words looked up from a broadcast.
FREQUENT_WORDS = 60_000
#: Passes over all distinct training words that fit the piece weights.
FIT_PASSES = 2
#: The start of every word in the vocabulary. Alone it spells the end of a text.
MARK = "▁"
#: The key of the end of a text. All other keys are hashes of words.
END = 0
CHARACTERS = 0x110000
WORDS_AT_ONCE = 20_000


class Lattice:
    """The pieces of one vocabulary by hash, and the edges they give words."""

    def __init__(self, model: bytes):
        pieces = SentencePieceProcessor(model_proto=model)
        names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())
                 if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i))]
        hashes = np.concatenate([h for _, _, h in word_hashes(pa.array(names), lower=False)])
        self.keys = np.sort(hashes)
        self.longest = max(map(len, names))
        #: One more piece stands for any character outside the vocabulary.
        self.size = len(self.keys) + 1

    def edges(self, words: pa.Array) -> tuple[np.ndarray, ...]:
        """(from, to, piece) of all edges, ordered by how far into its word each one ends, the
        bounds of those steps, and the first and last node of each word."""
        found, firsts, lasts, nodes = [], [], [], 0
        for part in segments(pc.binary_join_element_wise(MARK, words, ""), lower=False):
            letters = np.flatnonzero((part.data & 0xC0) != 0x80)
            word = np.searchsorted(part.starts, letters, side="right") - 1
            first = np.searchsorted(letters, part.starts)
            last = np.append(first[1:], len(letters))
            bounds = np.append(letters, len(part.data))
            own = np.arange(len(letters))
            node = own + word + nodes  # a word with n characters has n + 1 nodes
            for length in range(1, self.longest + 1):
                own = own[own + length <= last[word[own]]]
                if not len(own):
                    break
                keys = part.hashes(bounds[own], bounds[own + length])
                at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
                known = self.keys[at] == keys
                if length == 1:
                    at[~known] = self.size - 1
                    known[:] = True
                begin = own[known]
                found.append((node[begin], node[begin] + length, at[known], begin + length - first[word[begin]]))
            firsts.append(first + np.arange(len(first)) + nodes)
            lasts.append(last + np.arange(len(first)) + nodes)
            nodes += len(letters) + len(first)
        start, end, piece, depth = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((end, depth))
        steps = np.searchsorted(depth[order], np.arange(1, depth.max() + 2))
        return start[order], end[order], piece[order], steps, np.concatenate(firsts), np.concatenate(lasts)


def _add_up(values: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct nodes, which are sorted, and the log of the sum of exponentials at each."""
    at = np.flatnonzero(np.append(True, nodes[1:] != nodes[:-1]))
    most = np.maximum.reduceat(values, at)
    sizes = np.diff(np.append(at, len(nodes)))
    return nodes[at], most + np.log(np.add.reduceat(np.exp(values - np.repeat(most, sizes)), at))


def spelling(lattice: Lattice, weights: np.ndarray, words: pa.Array) -> np.ndarray:
    """Natural log of each word's probability, over all its segmentations."""
    start, end, piece, steps, first, last = lattice.edges(words)
    forward = np.zeros(last.max() + 1)
    for a, b in zip(steps[:-1], steps[1:], strict=True):
        nodes, total = _add_up(forward[start[a:b]] + weights[piece[a:b]], end[a:b])
        forward[nodes] = total
    return forward[last]


def expected_pieces(lattice: Lattice, weights: np.ndarray, words: pa.Array) -> np.ndarray:
    """Expected uses of each piece, summed over the words, each counted once."""
    start, end, piece, steps, first, last = lattice.edges(words)
    forward, backward = np.zeros(last.max() + 1), np.full(last.max() + 1, -np.inf)
    for a, b in zip(steps[:-1], steps[1:], strict=True):
        nodes, total = _add_up(forward[start[a:b]] + weights[piece[a:b]], end[a:b])
        forward[nodes] = total
    backward[last] = -forward[last]
    for a, b in zip(steps[-2::-1], steps[:0:-1], strict=True):
        # All edges that end here: what follows them is complete.
        np.logaddexp.at(backward, start[a:b], weights[piece[a:b]] + backward[end[a:b]])
    return np.bincount(piece, np.exp(forward[start] + weights[piece] + backward[end]), minlength=lattice.size)


@lru_cache(maxsize=2)
def _loaded(model: bytes) -> Lattice:
    return Lattice(model)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), WORDS_AT_ONCE):
            yield batch.slice(at, WORDS_AT_ONCE)


def fit_pieces(words: DataFrame, model: Broadcast) -> np.ndarray:
    """Log weights of all pieces, from every distinct word of the training texts."""
    size = _loaded(model.value).size
    weights = np.full(size, -np.log(size))
    for _ in range(FIT_PASSES):
        shared = words.sparkSession.sparkContext.broadcast(weights)

        def count(batches: Iterator[pa.RecordBatch], shared: Broadcast = shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size)
            for batch in _slices(batches):
                total += expected_pieces(_loaded(model.value), shared.value, batch["word"])
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "uses"])

        # One row for each piece of the vocabulary at most.
        rows = words.select("word").mapInArrow(count, "piece long, uses double").groupBy("piece").agg(F.sum("uses")).collect()
        uses = np.full(size, 0.1)
        for piece, n in rows:
            uses[piece] += n
        weights = np.log(uses / uses.sum())
        weights[-1] -= np.log(CHARACTERS)
    return weights


def spelled(words: DataFrame, model: Broadcast, weights: np.ndarray) -> DataFrame:
    """Add each word's key and the natural log of its spelling's probability."""
    shared = words.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            keys = np.full(len(batch), END)
            for first, counts, hashes in word_hashes(batch["word"]):
                keys[first + np.flatnonzero(counts)] = hashes.view(np.int64)
            logs = spelling(_loaded(model.value), shared.value, batch["word"])
            yield pa.RecordBatch.from_arrays([pa.array(keys), batch["n"], pa.array(logs)], ["key", "n", "spelled"])
    return words.select("word", "n").mapInArrow(score, "key long, n long, spelled double")


def words_of(text: Column) -> Column:
    """Words as written, then an empty one for the end of the text."""
    words = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")
    return F.array_append(F.array_remove(words, ""), "")


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): uses of each word in rows where ``train`` is 1; ASCII letters are lower-cased.

    Words are counted as written first, so that only distinct ones are lower-cased.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    written = docs.select("train", F.explode(words_of(F.col("text"))).alias("word")).groupBy("word").agg(F.sum("train").alias("n"))
    return written.groupBy(F.translate("word", upper, upper.lower()).alias("word")).agg(F.sum("n").alias("n"))


def token_logs(words: DataFrame, tokens: int, distinct: int, once: int, twice: int) -> DataFrame:
    """(key, known, base, score): log10 of each token's smoothed share and of its probability."""
    freed = min(0.9, once / (once + 2 * twice)) if once else 0.5
    n, total = F.col("n"), float(max(tokens, 1))
    back = np.log(freed * distinct / total) if tokens else 0.0
    own = F.greatest(n - F.lit(freed), F.lit(0.0)) / total
    rest = F.col("spelled") + F.lit(float(back))
    # The larger part is taken out of the sum, so that tiny probabilities don't vanish.
    score = F.when(n > 0, F.log(own) + F.log1p(F.exp(rest - F.log(own)))).otherwise(rest)
    return words.select("key", (n > 0).cast("long").alias("known"),
                        F.log10((n + 0.5) / (tokens + 0.5 * (distinct + 1))).alias("base"),
                        (score / float(np.log(10))).alias("score"), "n")


def score_tokens(docs: DataFrame, logs: DataFrame) -> DataFrame:
    """Sum (known, base, score) over the tokens of every document.

    Words above a count that FREQUENT_WORDS of them reach at most are summed in the tasks
    that read the texts. All other words are joined to ``logs`` by key.
    """
    spark = docs.sparkSession
    power = F.floor(F.log2(F.col("n").cast("double"))).cast("int")
    counts = sorted(logs.where("n > 0").groupBy(power.alias("power")).agg(F.count("*")).collect(), reverse=True)
    least, seen = 63, 0
    for at, number in counts:
        seen += number
        if seen > FREQUENT_WORDS:
            break
        least = at
    chosen = logs.where(F.col("n") >= F.lit(float(2 ** least))).select("key", "known", "base", "score").toPandas()
    chosen = chosen.sort_values("key")
    shared = spark.sparkContext.broadcast([chosen[c].to_numpy() for c in chosen])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, *values = shared.value
        for batch in batches:
            for first, counts, words in word_hashes(batch["text"]):
                size, found = len(counts), words.view(np.int64)
                rows = np.repeat(np.arange(size), counts)
                rows, found = np.append(rows, np.arange(size)), np.append(found, np.full(size, END))
                at = np.minimum(np.searchsorted(keys, found), max(len(keys) - 1, 0))
                frequent = keys[at] == found if len(keys) else np.zeros(len(found), dtype=bool)
                sums = [np.bincount(rows[frequent], v[at[frequent]], minlength=size) for v in values]
                ids, texts = (batch[c].slice(first, size) for c in ("doc_id", "digest"))
                rare = rows[~frequent]
                none = np.zeros(len(rare))
                columns = [*(pa.concat_arrays([c, c.take(pa.array(rare))]) for c in (ids, texts)),
                           pa.array(np.append(first + np.arange(size), found[~frequent])),
                           pa.array(np.append(np.zeros(size, dtype=bool), np.ones(len(rare), dtype=bool))),
                           pa.array(np.append(counts + 1, none).astype(np.int64)),
                           pa.array(np.append(sums[0], none).astype(np.int64)),
                           *(pa.array(np.append(s, none)) for s in sums[1:])]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "digest", "word", "rare", "tokens", "known", "base", "score"])

    parts = docs.select("doc_id", F.xxhash64("text").alias("digest"), "text").mapInArrow(
        look_up, "doc_id long, digest long, word long, rare boolean, tokens long, known long, base double, score double")
    others = logs.where(F.col("n") < F.lit(float(2 ** least))).select(
        "key", *(F.col(c).alias(f"word_{c}") for c in ("known", "base", "score")))
    joined = parts.join(others, (F.col("word") == F.col("key")) & F.col("rare"), "left")
    # Equal rows are summed up together and dealt out again.
    totals = joined.groupBy("doc_id", "digest").agg(
        F.count_if(~F.col("rare")).alias("copies"), F.sum("tokens").alias("n_tokens"),
        *(F.sum(F.col(c) + F.coalesce(f"word_{c}", F.lit(0))).alias(c) for c in ("known", "base", "score")))
    return totals.select(
        "doc_id", *((F.col(c) / F.col("copies")).cast(kind).alias(c)
                    for c, kind in (("n_tokens", "long"), ("known", "long"), ("base", "double"), ("score", "double"))),
        F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).drop("copy")


def score_documents(docs: DataFrame, model: Broadcast) -> DataFrame:
    """Per document: held_out, n_tokens, n_known, train_tokens, base_score and score (log10)."""
    spark = docs.sparkSession
    ship_package(spark)
    held_out = fold_of(F.col("doc_id"), FOLDS) == HELD_OUT
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counted, scored = run_dir(spark, "word-counts"), run_dir(spark, "word-scores")
    word_counts(docs.select((~held_out).cast("long").alias("train"), "text")).write.parquet(counted)
    words = spark.read.parquet(counted)
    tokens, distinct, once, twice = (x or 0 for x in words.agg(
        F.sum("n"), F.count_if(F.col("n") > 0), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first())
    weights = fit_pieces(words.where("n > 0"), model)
    token_logs(spelled(words, model, weights), tokens, distinct, once, twice).write.parquet(scored)
    return score_tokens(docs, spark.read.parquet(scored)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", F.col("known").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), "score")


def document_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of every document."""
    model = spark.sparkContext.broadcast(vocabulary_bytes("piece_bpe_32k.model"))
    return score_documents(read_documents(spark, root), model)
