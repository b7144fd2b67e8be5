"""Readers and small shared rules of the text jobs."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import courtline

MAX_VOCABULARY_BYTES = 64 << 20
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, whose Python code imports it; once per application.

    Spark's file server hands it out, so executors added later get it too.
    """
    context, folder = spark.sparkContext, os.path.dirname(os.path.abspath(courtline.__file__))
    if context.applicationId not in _shipped and os.path.isdir(folder):
        target = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="courtline-")), "courtline")
        context.addPyFile(shutil.make_archive(target, "zip", os.path.dirname(folder), os.path.basename(folder)))
        _shipped.add(context.applicationId)


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """``documents`` under ``root``: doc_id, text, lang, source, n_chars."""
    ship_package(spark)
    return spark.read.parquet(f"{root}/documents.parquet")


def fold_of(doc_id: Column, folds: int) -> Column:
    """CRC-32 of the id written as text, modulo ``folds``; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def vocabulary_bytes(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file, read by the session's process to be broadcast; its size is checked.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    size = os.path.getsize(path)
    if size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} has {size} bytes, too many to broadcast")
    with open(path, "rb") as file:
        return file.read()
