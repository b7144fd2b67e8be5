"""Reshaping and set steps: slot columns to rows, stacked seasons and splits, shared names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = range(1, 7)


def distinct_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The distinct values of ``columns`` (dates with games, games, rated names)."""
    return df.select(*columns).distinct()


def unpivot_slots(df: DataFrame, name_column: str = "Player_{i}", slots: Sequence[int] = SLOTS,
                  value_name: str = "player") -> DataFrame:
    """Stack the per-slot name columns of a wide table into one column of distinct names.

    Empty slots (null names) are dropped.
    """
    cols = [name_column.format(i=i) for i in slots]
    stacked = df.select(F.explode(F.array(*[F.col(c) for c in cols])).alias(value_name))
    return stacked.where(F.col(value_name).isNotNull()).distinct()


def union_seasons(tables: Sequence[DataFrame]) -> DataFrame:
    """Stack season tables by column name, keeping duplicates; a column absent from one is null there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def union_splits(splits: Mapping[str, DataFrame], column: str = "split") -> DataFrame:
    """Stack named splits with a column saying which split each row came from."""
    return union_seasons([df.withColumn(column, F.lit(name)) for name, df in splits.items()])


def common_values(a: DataFrame, b: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct values of ``columns`` found in both tables (a set intersection)."""
    return a.select(*columns).intersect(b.select(*columns))


def expand_slots(selected: DataFrame, target: str, slots: Sequence[int] = SLOTS,
                 feature: str = "feature") -> DataFrame:
    """Feature list for a model from features selected on slot 1 and on the team.

    Every selected ``Player_1_<stat>`` is repeated for each slot
    (``Player_<i>_<stat>``); other selected features are kept once; the
    target is removed. Returns one column ``feature`` of distinct names.
    """
    names = selected.select(F.col(feature).alias("f")).where(F.col("f") != target)
    slot_one = names.where(F.col("f").startswith("Player_1_"))
    stat = F.substring(F.col("f"), len("Player_1_") + 1, 1 << 16)
    per_slot = (slot_one.select(stat.alias("stat"), F.explode(F.array(*[F.lit(i) for i in slots])).alias("slot"))
                .select(F.concat(F.lit("Player_"), F.col("slot").cast("string"), F.lit("_"), F.col("stat"))
                        .alias(feature)))
    others = names.where(~F.col("f").startswith("Player_")).select(F.col("f").alias(feature))
    return per_slot.unionByName(others).distinct()
