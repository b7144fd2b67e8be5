"""Keeping one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep the first row of each key under ``order``.

    A ``row_number() == 1`` filter, which Spark turns into a group limit
    applied before and after the shuffle, so repeated rows are mostly
    dropped map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def first_per_key_counted(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                          count_name: str = "n_copies") -> DataFrame:
    """Like :func:`first_per_key`, adding how many rows shared the key."""
    w = Window.partitionBy(*keys).orderBy(*order)
    w_all = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (df.withColumn("_rn", F.row_number().over(w))
            .withColumn(count_name, F.count(F.lit(1)).over(w_all))
            .where(F.col("_rn") == 1).drop("_rn"))
