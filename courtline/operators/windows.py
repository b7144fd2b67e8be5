"""Rolling means over row frames, and sequences of earlier rows.

All frames count rows, never a time range, and every window has a
partition key so no window collects the whole table in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rolling_mean(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                 cols: Sequence[str], n: int = 3, include_current: bool = True,
                 suffix: str = "_rolling_avg") -> DataFrame:
    """Mean of each column over this row and up to ``n - 1`` earlier rows.

    With ``include_current=False`` the frame is the ``n`` rows before this
    one, so the value is known before the row's own game. Nulls are skipped
    by the mean; fill them first where they should count as zero.
    Use for groups of bounded size (a team's season); for groups that may
    hold a large share of the rows use :func:`rolling_mean_chunked`.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    frame = w.rowsBetween(-(n - 1), 0) if include_current else w.rowsBetween(-n, -1)
    return df.withColumns({f"{c}{suffix}": F.avg(c).over(frame) for c in cols})


def rolling_mean_chunked(df: DataFrame, keys: Sequence[str], chunk: str, order_in_chunk: str,
                         cols: Sequence[str], n: int = 3, suffix: str = "_rolling_avg",
                         include_current: bool = True) -> DataFrame:
    """Rolling mean (this row and ``n - 1`` earlier ones) that stays parallel for hot keys.

    Rows are ordered by ``(chunk, order_in_chunk)`` within ``keys``. The
    row-level window is partitioned by ``keys + [chunk]``, so one key with a
    large share of the rows is still spread over many tasks. The rows that
    precede a chunk and fall in a frame lie in the chunks just before it;
    their values travel as a small per-chunk table (one row per key and
    chunk), joined back on ``keys + [chunk]``. With ``include_current=False``
    the frame is the ``n`` rows before this one (null for a key's first
    row), as in :func:`rolling_mean`. Values must be non-null.
    """
    keys = list(keys)
    # Rows a frame may need from before the current chunk.
    span = n - 1 if include_current else n
    frame = (-span, 0) if include_current else (-n, -1)
    if span == 0:
        return df.withColumns({f"{c}{suffix}": F.col(c).cast("double") for c in cols})
    vals = F.array(*[F.col(c).cast("double") for c in cols])
    w_chunk = Window.partitionBy(*keys, chunk).orderBy(order_in_chunk)
    rows = (df.withColumn("_vals", vals)
            .withColumn("_pos", F.row_number().over(w_chunk))
            .withColumn("_size", F.count(F.lit(1)).over(
                w_chunk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
            .withColumn("_in_cnt", F.count(F.lit(1)).over(w_chunk.rowsBetween(*frame)))
            .withColumns({f"_in_sum{i}": F.coalesce(F.sum(F.col(c).cast("double")).over(w_chunk.rowsBetween(*frame)),
                                                    F.lit(0.0))
                          for i, c in enumerate(cols)}))
    # Last span rows of each chunk, oldest first.
    tails = (rows.where(F.col("_pos") > F.col("_size") - span)
             .groupBy(*keys, chunk)
             .agg(F.array_sort(F.collect_list(F.struct(F.col("_pos"), F.col("_vals")))).alias("_tail"))
             .select(*keys, chunk, F.transform("_tail", lambda t: t["_vals"]).alias("_tail")))
    # The span rows right before each chunk, oldest first (each chunk has at least one row).
    w_prev = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(-span, -1)
    carried = (tails.withColumn("_prev", F.flatten(F.collect_list("_tail").over(w_prev)))
               .select(*keys, chunk, F.reverse(F.slice(F.reverse("_prev"), 1, span)).alias("_carry")))
    joined = rows.join(carried, [*keys, chunk], "left")
    need = F.greatest(F.lit(n) - F.col("_in_cnt"), F.lit(0))
    carry_used = F.slice(F.reverse(F.coalesce(F.col("_carry"), F.array().cast("array<array<double>>"))), 1, need)

    # At most span carried rows: summed element by element, which stays in
    # generated code (a lambda over the array would be interpreted per row).
    def component(i):
        return sum((F.coalesce(F.get(F.get(carry_used, j), i), F.lit(0.0)) for j in range(span)), F.lit(0.0))

    out = {f"{c}{suffix}": F.try_divide(F.col(f"_in_sum{i}") + component(i),
                                        (F.col("_in_cnt") + F.size(carry_used)).cast("double"))
           for i, c in enumerate(cols)}
    helpers = ["_vals", "_pos", "_size", "_in_cnt", "_carry"] + [f"_in_sum{i}" for i in range(len(cols))]
    return joined.withColumns(out).drop(*helpers)


def previous_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                  value: Column, steps: int = 3, name: str = "history") -> DataFrame:
    """Array of ``value`` for the ``steps`` rows before this one, oldest first.

    Rows with fewer than ``steps`` earlier rows get a shorter array.
    """
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(-steps, -1)
    return df.withColumn(name, F.collect_list(value).over(w))
