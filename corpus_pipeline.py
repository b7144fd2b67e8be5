"""From raw documents to a tokenized training mix, one written stage after another.

Each stage takes (spark, docs, root), with ``docs`` as the stage before left them, and
returns a DataFrame. All but the last return the columns of ``documents``. Rows without an id
stay in every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm import byte_bpe, labelled, near_duplicates, personal_data, quality, source_mixing, tables
from courtline.session import run_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject; it learns from the labels under ``root``."""
    sample = labelled.training_sample(spark, root, "quality", quality.FOLDS, quality.HELD_OUT)
    score = quality.quality_score(spark, F.col("text"), quality.fit_quality(sample))
    return docs.where(score >= labelled.PREDICT_FROM)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    copies = near_duplicates.near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and n_chars counted again."""
    tables.ship_package(spark)
    masked = docs.withColumn("text", personal_data.masked(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The flattest mix of sources that draws every document once or twice; a second draw is a second row."""
    return source_mixing.mix_sources(docs).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every row, and whether they decode to exactly its text."""
    tables.ship_package(spark)
    ranks = byte_bpe.share_ranks(spark)
    coded = docs.select("doc_id", "source", "lang", F.coalesce("text", F.lit("")).cast("binary").alias("bytes"),
                        byte_bpe.round_trip(F.col("text"), ranks).alias("coded"))
    return coded.select("doc_id", "source", "lang", "coded.ids", F.size("coded.ids").cast("long").alias("n_tokens"),
                        (F.col("coded.decoded") == F.col("bytes")).alias("exact"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_each_group),
    ("personal data", mask_personal_data),
    ("source mixing", mix_to_weights),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents`` under ``root``; each is written and read again."""
    docs = tables.read_documents(spark, root)
    for name, stage in STAGES:
        path = run_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
