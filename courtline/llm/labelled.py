"""Labelled documents for fitting text classifiers, and the report that both classifiers give."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.tables import fold_of, read_documents

#: Most labelled documents a fit reads; which ones depends only on their ids.
SAMPLE_ROWS = 12_000
PREDICT_FROM = 0.3


def training_sample(spark: SparkSession, root: str, label: str, folds: int, held_out: int,
                    rows: int = SAMPLE_ROWS) -> DataFrame:
    """(doc_id, text, label) of about ``rows`` labelled documents outside the held-out fold.

    Rows without an id, text or label are left out, and an id counts once. The chosen ids
    are few by construction, so they are broadcast and the texts are not shuffled.
    """
    labels = (spark.read.parquet(f"{root}/labels.parquet")
              .where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & (fold_of(F.col("doc_id"), folds) != held_out))
              .groupBy("doc_id").agg(F.max(label).cast("double").alias("label")))
    share = min(1.0, rows / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    texts = read_documents(spark, root).select("doc_id", "text").where("text is not null")
    return texts.join(F.broadcast(chosen), "doc_id")


def score_report(docs: DataFrame, score: Column, folds: int, held_out: int) -> DataFrame:
    """Per document: whether its label was kept from the fit, its score, and the decision."""
    return (docs.select("doc_id", (fold_of(F.col("doc_id"), folds) == held_out).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= PREDICT_FROM).cast("int")))
