"""Month-by-month backtest of the total-score regression against the closing line.

Each month's games are predicted by a fit on everything played before the
month, as a user of the model would have had it. One aggregate per month
(counts, means and co-moments, sized by the number of features) is all that
the fits need: adding up the months so far gives each month's training
statistics, so no row is read again for a later fit.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.plans.modeling import FEATURES, TARGET, load_model_rows, over_under, solve_least_squares
from courtline.sources.sinks import stored

# The net rating repeats offensive minus defensive rating, so it is left out.
BACKTEST_FEATURES = [f for f in FEATURES if not f.startswith("netrtg")]


def monthly_moments(rows: DataFrame, cols: list[str]) -> list[tuple]:
    """(month, season, rows, means, co-moment sums) of every month, in order.

    The months come to the driver: a dozen a year, whatever the number of games.
    """
    n = len(cols)
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    stats = (rows.groupBy("month", "season")
             .agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                  *[F.covar_pop(cols[i], cols[j]).alias(f"c{i}_{j}") for i, j in pairs]).collect())
    out = []
    for r in sorted(stats, key=lambda r: r["month"]):
        co = np.zeros((n, n))
        for i, j in pairs:
            co[i, j] = co[j, i] = r[f"c{i}_{j}"] * r["n"]
        out.append((r["month"], r["season"], r["n"], np.array([r[f"m{i}"] for i in range(n)]), co))
    return out


def walk_forward_fits(moments: list[tuple]) -> list[tuple]:
    """(month, training rows, intercept, coefficients) of every month after the first season."""
    fits = []
    n, mean, co = 0, 0.0, 0.0
    for month, season, n_month, mean_month, co_month in moments:
        if season > moments[0][1]:
            intercept, beta = solve_least_squares(co / n, mean)
            fits.append((month, n, intercept, [float(b) for b in beta]))
        shift = mean_month - mean
        co = co + co_month + np.outer(shift, shift) * (n * n_month / (n + n_month))
        mean = mean + shift * (n_month / (n + n_month))
        n += n_month
    return fits


def walk_forward_predictions(rows: DataFrame) -> DataFrame:
    """``rows`` of every month after the first season with ``prediction``, the fit on all earlier rows.

    ``rows`` are complete and stored, as they are read twice.
    """
    rows = rows.withColumn("month", F.trunc("game_date", "month"))
    fits = rows.sparkSession.createDataFrame(
        walk_forward_fits(monthly_moments(rows, [*BACKTEST_FEATURES, TARGET])),
        "month date, train_rows bigint, intercept double, beta array<double>")
    prediction = sum((F.col(f) * F.get("beta", F.lit(i)) for i, f in enumerate(BACKTEST_FEATURES)), F.col("intercept"))
    return rows.join(fits, "month").withColumn("prediction", prediction)


def walk_forward_backtest(rows: DataFrame) -> DataFrame:
    """Per month: errors of the fit on all earlier rows and of the line, and over/under accuracy."""
    agree = over_under("prediction", "adjusted_close") == over_under(TARGET, "adjusted_close")
    return (walk_forward_predictions(rows).groupBy("month", "train_rows")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg(F.abs(F.col("prediction") - F.col(TARGET))).alias("model_mae"),
                 F.avg(F.abs(F.col("adjusted_close") - F.col(TARGET))).alias("line_mae"),
                 F.avg(agree.cast("double")).alias("accuracy")))


def walk_forward_backtest_job(spark: SparkSession, root: str) -> DataFrame:
    return walk_forward_backtest(stored(load_model_rows(spark, root), "walk_forward_backtest"))


# Profit of a won bet of one unit at the usual odds of 110 to win 100.
WIN_PROFIT = 100 / 110
# Least differences between prediction and line at which a bet is made.
MIN_GAPS = [0, 2, 5, 10]


def betting_returns(predicted: DataFrame, min_gaps: list[int] = MIN_GAPS) -> DataFrame:
    """Per season and least gap: what one unit on every over or under that the prediction points to has returned.

    A total equal to the line gives the stake back, and a prediction equal to it is no bet.
    """
    gap, beyond = F.col("prediction") - F.col("adjusted_close"), F.col(TARGET) - F.col("adjusted_close")
    won, push = F.signum(gap) == F.signum(beyond), beyond == 0
    bets = predicted.select(
        "season", F.abs(gap).alias("gap"), won.alias("won"), push.alias("push"),
        F.when(push, 0.0).when(won, WIN_PROFIT).otherwise(-1.0).alias("result"),
        F.explode(F.array(*map(F.lit, min_gaps))).alias("min_gap"))
    made = (F.col("gap") > 0) & (F.col("gap") >= F.col("min_gap"))
    return (bets.groupBy("season", "min_gap")
            .agg(F.count_if(made).alias("bets"), F.count_if(made & F.col("won")).alias("wins"),
                 F.count_if(made & F.col("push")).alias("pushes"),
                 F.coalesce(F.sum(F.when(made, F.col("result"))), F.lit(0.0)).alias("profit"))
            .withColumn("return_rate", F.try_divide("profit", "bets")))


def betting_returns_job(spark: SparkSession, root: str) -> DataFrame:
    return betting_returns(walk_forward_predictions(stored(load_model_rows(spark, root), "betting_returns")))
