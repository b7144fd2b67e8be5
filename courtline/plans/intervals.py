"""Confidence intervals of model and line errors, by drawing whole games again and again.

A game's rows err together, so games are drawn, not rows. Instead of drawing a sample of games
many times, every game gets a random count in each of many draws, as often as it would be drawn
on average once. The counts follow from a hash of the game's id, so one pass over the games
adds up all draws, in any order and on any number of machines, and a rerun gives the same result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.plans.modeling import TARGET, fit_least_squares, linear_prediction, load_model_rows, train_rows, with_target
from courtline.plans.reports import split_of
from courtline.sources.sinks import stored

DRAWS = 2_000
MEASURES = ["model_mae", "line_mae", "mae_difference"]
# Share of the draws outside the interval, at each end.
TAIL = 0.025
# Chance that a game is drawn at most 0, 1, 2... times; more than 12 times never happens.
_AT_MOST = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])


def times_drawn(games: np.ndarray, draws: int = DRAWS) -> np.ndarray:
    """How often each game, given by a 64-bit hash, is in each draw: Poisson numbers with mean 1."""
    x = games.view(np.uint64)[:, None] + np.arange(1, draws + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(_AT_MOST, (x ^ (x >> np.uint64(31))) / 2.0**64, side="right")


def _draw_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per split and draw, the sums over the drawn games; one row for each draw leaves a task."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for split, games in batch.groupby("split"):
            for at in range(0, len(games), 1_000):
                part = games.iloc[at:at + 1_000]
                values = part[["n", "model", "line"]].to_numpy(dtype=float)
                sums[split] = sums.get(split, 0.0) + times_drawn(part["game"].to_numpy()).T @ values
    for split, total in sums.items():
        yield pd.DataFrame({"split": split, "draw": np.arange(DRAWS), "n": total[:, 0], "model": total[:, 1], "line": total[:, 2]})


def error_intervals(rows: DataFrame) -> DataFrame:
    """Per split and measure: value, and the interval that holds it in 95% of the draws.

    ``rows`` has game_id, split, model_error and line_error, both absolute.
    """
    games = rows.groupBy("split", "game_id").agg(F.count(F.lit(1)).alias("n"), F.sum("model_error").alias("model"),
                                                 F.sum("line_error").alias("line"))
    games = stored(games.withColumn("game", F.xxhash64("game_id")), "game_errors")

    def measures(n: str = "n") -> list:
        model, line = F.col("model") / F.col(n), F.col("line") / F.col(n)
        return [F.explode(F.array(*[F.struct(F.lit(name).alias("measure"), value.alias("value"))
                                    for name, value in zip(MEASURES, (model, line, model - line), strict=True)])).alias("m")]
    exact = (games.groupBy("split").agg(F.count(F.lit(1)).alias("games"), *[F.sum(c).alias(c) for c in ("n", "model", "line")])
             .select("split", "games", *measures()).select("split", "games", "m.*"))
    sums = (games.select("split", "game", "n", "model", "line")
            .mapInPandas(_draw_sums, "split string, draw int, n double, model double, line double")
            .groupBy("split", "draw").agg(*[F.sum(c).alias(c) for c in ("n", "model", "line")]).where("n > 0"))
    drawn = (sums.select("split", *measures()).select("split", "m.*").groupBy("split", "measure")
             .agg(F.percentile("value", F.lit(TAIL)).alias("lo"), F.percentile("value", F.lit(1 - TAIL)).alias("hi")))
    return exact.join(drawn, ["split", "measure"], "left").select("split", "measure", "games", "value", "lo", "hi")


def held_out_errors(rows: DataFrame) -> DataFrame:
    """The errors of the line and of a least-squares fit on the training seasons, for all later rows."""
    prediction = linear_prediction(*fit_least_squares(train_rows(rows)))
    return (rows.withColumn("split", split_of("season")).where(F.col("split").isin("validation", "test"))
            .select("game_id", "split", F.abs(prediction - F.col(TARGET)).alias("model_error"),
                    F.abs(F.col("adjusted_close") - F.col(TARGET)).alias("line_error")))


def error_intervals_job(spark: SparkSession, root: str) -> DataFrame:
    return error_intervals(held_out_errors(stored(with_target(load_model_rows(spark, root)), "error_intervals")))
