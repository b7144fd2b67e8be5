"""Quality of texts: a supervised embedding classifier over words and character n-grams.

Every word and every character n-gram inside a word (with marks at the word's ends) has a
hashed, learned vector. A word equal to one of the three before it also counts as a repeat,
whatever the word, so runs of unseen words are recognised. BLANKS empty vectors are part of
every mean, so that a few words alone don't decide. A document is the mean of its vectors, and a softmax over two
outputs gives the probability of good quality. Since the output is linear in that mean, a
fitted model needs only one number per bucket to score texts: the vector's share in the
difference of the two outputs.

Null and empty texts have no vectors and get the score of the output offsets alone. A fit
without any labelled row gives 0.5 everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.labelled import score_report, training_sample
from courtline.llm.tables import read_documents
from courtline.llm.words import Segment, mix, segments

BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
SIZES = (2, 4)
DIMENSIONS = 8
FOLDS, HELD_OUT = 5, 0
PASSES, RATE = 5, 0.5
BLANKS = 20


def _buckets(segment: Segment) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, bucket) of each word, of each repeat, and of each run of 2 and 4 characters in a word."""
    def bucket(hashes: np.ndarray, salt: int) -> np.ndarray:
        return (mix(hashes + np.uint64(salt)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)

    words = segment.hashes(segment.starts, segment.ends)
    yield segment.rows, bucket(words, 0)
    for gap in (1, 2, 3):
        again = (words[gap:] == words[:-gap]) & (segment.rows[gap:] == segment.rows[:-gap])
        rows = segment.rows[gap:][again]
        yield rows, np.full(len(rows), gap, dtype=np.int32)
    inside = np.zeros(len(segment.data) + 1, dtype=np.int32)
    inside[segment.starts] = 1
    word = np.cumsum(inside[:-1], dtype=np.int32) - 1
    letters = np.flatnonzero((segment.data & 0xC0) != 0x80)
    letters = letters[word[letters] >= 0]
    letters = letters[letters < segment.ends[word[letters]]]
    for size in SIZES:
        if len(letters) < size:
            continue
        begins, last = letters[:len(letters) - size + 1], letters[size - 1:]
        after = np.append(letters, len(segment.data))[size:]
        own = word[begins]
        whole = own == word[last]
        begins, own = begins[whole], own[whole]
        ends = np.minimum(after[whole], segment.ends[own])
        marks = (begins == segment.starts[own]) + 2 * (ends == segment.ends[own])
        yield segment.rows[own], bucket(segment.hashes(begins, ends) + marks.astype(np.uint64), size)


def fit(examples: list[tuple[np.ndarray, np.ndarray, float]]) -> tuple[np.ndarray, float]:
    """Per-bucket logit shares and offset, from (buckets, their shares of the text, label).

    Plain stochastic gradient descent; the rate falls to zero over all steps.
    """
    rng = np.random.default_rng(5)
    vectors = ((rng.random((BUCKETS, DIMENSIONS), dtype=np.float32) - 0.5) / DIMENSIONS)
    output, offset = np.zeros((2, DIMENSIONS), dtype=np.float32), np.zeros(2)
    step, steps = 0, PASSES * len(examples)
    for _ in range(PASSES):
        for at in rng.permutation(len(examples)):
            buckets, shares, label = examples[at]
            mean = shares @ vectors[buckets]
            logits = output @ mean + offset
            chance = np.exp(logits - logits.max())
            chance /= chance.sum()
            chance[int(label)] -= 1
            rate = RATE * (1 - step / steps)
            back = chance.astype(np.float32) @ output
            output -= np.float32(rate) * np.outer(chance, mean).astype(np.float32)
            offset -= 0.1 * rate * chance
            vectors[buckets] -= np.float32(rate) * shares[:, None] * back
            step += 1
    return vectors @ (output[1] - output[0]), float(offset[1] - offset[0])


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples = []
    for batch in batches:
        labels = batch["label"].to_numpy()
        for row, label in enumerate(labels):
            found = [b for s in segments(batch["text"].slice(row, 1), lower=False) for _, b in _buckets(s)]
            if found:
                buckets, counts = np.unique(np.concatenate(found), return_counts=True)
                if len(buckets):
                    examples.append((buckets, (counts / (counts.sum() + BLANKS)).astype(np.float32), label))
    if examples:
        shares, offset = fit(examples)
        yield pa.RecordBatch.from_arrays([pa.array([[*shares.tolist(), offset]], pa.list_(pa.float64()))], ["weights"])


def fit_quality(sample: DataFrame) -> np.ndarray:
    """One logit share per bucket, then the offset, from a bounded sample of (text, label) rows."""
    rows = (sample.repartition(1).sortWithinPartitions(F.xxhash64("doc_id", F.lit(7)))
            .select("text", "label").mapInArrow(_fit_batches, "weights array<double>").collect())
    return np.array(rows[0][0] if rows else np.zeros(BUCKETS + 1), dtype=np.float32)


def quality_score(spark: SparkSession, text: Column, model: np.ndarray) -> Column:
    """The probability, from 0 to 1, that each whole text is of good quality."""
    shared = spark.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        weights = shared.value
        total, number = np.zeros(len(texts)), np.zeros(len(texts))
        for segment in segments(texts, lower=False):
            for rows, buckets in _buckets(segment):
                if len(rows):
                    first, last = rows[0], rows[-1] + 1
                    total[first:last] += np.bincount(rows - first, weights[buckets], minlength=last - first)
                    number[first:last] += np.bincount(rows - first, minlength=last - first)
        return pa.array(1 / (1 + np.exp(-np.clip(total / (number + BLANKS) + weights[-1], -500, 500))))
    return F.arrow_udf(score, "double")(text)


def quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learnt from labels outside the held-out fold."""
    model = fit_quality(training_sample(spark, root, "quality", FOLDS, HELD_OUT))
    return score_report(read_documents(spark, root), quality_score(spark, F.col("text"), model), FOLDS, HELD_OUT)
