"""Match-up text such as 'BOS @ PHI' (visitor) or 'PHI vs. BOS' (home)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtline.functions.text import col_of, strip_ws

# Separator of each venue side, in the order they are tried.
SEPARATORS = [(" @ ", "V"), (" vs. ", "H")]


def _sides(m: Column, sep: str):
    return strip_ws(F.split_part(m, F.lit(sep), F.lit(1))), strip_ws(F.split_part(m, F.lit(sep), F.lit(2)))


def split_match_up(c) -> Column:
    """Struct (team, opponent, location); null when the text has neither form."""
    m = col_of(c)
    out = None
    for sep, side in SEPARATORS:
        team, opp = _sides(m, sep)
        ok = m.contains(sep) & (team != "") & (opp != "")
        value = F.struct(team.alias("team"), opp.alias("opponent"), F.lit(side).alias("location"))
        out = F.when(ok, value) if out is None else out.when(ok, value)
    return out


def split_match_up_lenient(c) -> Column:
    """Like :func:`split_match_up`, with three empty strings for other text."""
    empty = F.struct(F.lit("").alias("team"), F.lit("").alias("opponent"), F.lit("").alias("location"))
    return F.coalesce(split_match_up(c), empty)
