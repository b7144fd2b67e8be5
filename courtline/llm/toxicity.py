"""Toxicity of texts: logistic regression over hashed word n-grams and skip-grams.

Features are words, pairs of neighbours and pairs with one word between, present or not.
The fit is FTRL-proximal: every weight has a learning rate of its own, and an L1 penalty
leaves most of them at exactly zero, so the model is a short list that is broadcast.

Null and empty texts have no features and get the score of the intercept. A fit without
any labelled row gives 0 everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.labelled import score_report, training_sample
from courtline.llm.tables import read_documents
from courtline.llm.words import PLAIN, mix, word_hashes

BUCKET_BITS = 22
FOLDS, HELD_OUT = 4, 2
PASSES = 3
#: The penalty keeps out features of a handful of texts, which would only memorise those.
RATE, SMOOTHING, L1, L2 = 1.0, 1.0, 5.0, 1.0
#: The bucket of the intercept, which has no penalty.
INTERCEPT = 1 << BUCKET_BITS


def features(counts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of every word, neighbour pair and skip pair; repeats stay."""
    rows = np.repeat(np.arange(len(counts)), counts)
    all_rows, buckets = [rows], [words]
    for gap, factor in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F)):
        same = rows[gap:] == rows[:-gap]
        all_rows.append(rows[gap:][same])
        buckets.append((words[:-gap] * np.uint64(factor) + words[gap:])[same])
    return np.concatenate(all_rows), (mix(np.concatenate(buckets)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def fit(examples: list[tuple[np.ndarray, float]]) -> np.ndarray:
    """Weights by bucket, the intercept last, from distinct buckets and 0/1 label per text."""
    gradient, squares = np.zeros(INTERCEPT + 1), np.zeros(INTERCEPT + 1)
    penalty = np.full(INTERCEPT + 1, L1)
    penalty[INTERCEPT] = 0

    def weights(at: np.ndarray) -> np.ndarray:
        z = gradient[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - penalty[at], 0)
        return -shrunk / ((SMOOTHING + np.sqrt(squares[at])) / RATE + L2)

    for _ in range(PASSES):
        for at, label in examples:
            weight = weights(at)
            error = 1 / (1 + np.exp(-np.clip(weight.sum(), -30, 30))) - label
            root = np.sqrt(squares[at])
            gradient[at] += error - (np.sqrt(squares[at] + error * error) - root) / RATE * weight
            squares[at] += error * error
    return weights(np.arange(INTERCEPT + 1))


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples = []
    for batch in batches:
        labels = batch["label"].to_numpy()
        for first, counts, words in word_hashes(batch["text"], breaks=PLAIN):
            rows, buckets = features(counts, words)
            order = np.argsort(rows, kind="stable")
            parts = np.split(buckets[order], np.cumsum(np.bincount(rows, minlength=len(counts)))[:-1])
            examples += [(np.append(np.unique(part), INTERCEPT).astype(np.int32), label)
                         for part, label in zip(parts, labels[first:], strict=False)]
    if examples:
        weights = fit(examples)
        kept = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(weights[kept])], ["bucket", "weight"])


def fit_toxicity(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """(buckets, weights) other than zero, from a bounded sample of (text, label) rows.

    The updates follow one another, so one task makes them all, in an order set by the ids.
    """
    rows = (sample.repartition(1).sortWithinPartitions(F.xxhash64("doc_id", F.lit(7)))
            .select("text", "label").mapInArrow(_fit_batches, "bucket long, weight double").toPandas())
    return rows["bucket"].to_numpy(np.int64), rows["weight"].to_numpy(np.float64)


def toxicity_score(spark: SparkSession, text: Column, model: tuple[np.ndarray, np.ndarray]) -> Column:
    """The probability, from 0 to 1, that each whole text is toxic."""
    shared = spark.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        buckets, values = shared.value
        if not len(buckets):
            return pa.array(np.zeros(len(texts)))
        weights = np.zeros(INTERCEPT + 1, dtype=np.float32)
        weights[buckets] = values
        total = np.full(len(texts), float(weights[INTERCEPT]))
        for first, counts, words in word_hashes(texts, breaks=PLAIN):
            rows, at = features(counts, words)
            used = weights[at] != 0
            distinct = np.unique(rows[used] << BUCKET_BITS | at[used])
            total[first:first + len(counts)] += np.bincount(
                distinct >> BUCKET_BITS, weights[distinct & (INTERCEPT - 1)], minlength=len(counts))
        return pa.array(1 / (1 + np.exp(-np.clip(total, -500, 500))))
    return F.arrow_udf(score, "double")(text)


def toxicity_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from labels outside the held-out fold."""
    model = fit_toxicity(training_sample(spark, root, "toxic", FOLDS, HELD_OUT))
    return score_report(read_documents(spark, root), toxicity_score(spark, F.col("text"), model), FOLDS, HELD_OUT)
