"""Identifiers shared by both rows of a game."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtline.functions.text import col_of


def game_id(d, a, b) -> Column:
    """'yyyy-MM-dd_X_Y' with the two codes in binary order; null if any is null."""
    d, a, b = col_of(d), col_of(a), col_of(b)
    value = F.concat(F.date_format(d, "yyyy-MM-dd"), F.lit("_"), F.least(a, b),
                     F.lit("_"), F.greatest(a, b))
    return F.when(d.isNotNull() & a.isNotNull() & b.isNotNull(), value)
