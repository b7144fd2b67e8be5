"""Which pre-game features still help once the closing line is known: a sparse regression.

An absolute penalty on the coefficients of scaled features sets useless ones to zero. Features
and penalty are chosen inside the training seasons: each of them is predicted from the others
at every penalty, and the one with the least squared error wins.

All fits and all these errors follow from one table of sums and cross products for each season,
so the rows are read twice whatever the number of penalties: once for these sums and once to
grade the chosen fits.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.plans.backtest import BACKTEST_FEATURES
from courtline.plans.modeling import TARGET, fold_moments, load_model_rows, over_under
from courtline.session import run_dir
from courtline.sources.sinks import stored, write_table

log = logging.getLogger(__name__)

SPARSE_FEATURES = [*BACKTEST_FEATURES, "adjusted_close"]
PENALTIES = [0.01, 0.03, 0.1, 0.3, 1.0, 3.0, 10.0]
# Scaled coefficients below this are as good as zero.
LEAST_COEFFICIENT = 0.001
# A column that varies less than this, relative to its size, is constant.
CONSTANT = 1e-9


def season_products(rows: DataFrame, columns: list[str]) -> tuple[dict[int, np.ndarray], np.ndarray]:
    """Per season the cross products of (1, columns...), each column less its mean over all rows; and those means."""
    moments, centre = fold_moments(rows.withColumn("fold", F.col("season")), columns)
    return {season: np.block([[np.array([[n]]), s[None, :]], [s[:, None], p]]) for season, (n, s, p) in moments.items()}, centre


def coordinate_descent(correlation: np.ndarray, with_target: np.ndarray, penalty: float, start: np.ndarray) -> np.ndarray:
    """Coefficients b that minimise b'Cb / 2 - c'b + penalty * sum |b|, for a matrix C with a unit diagonal."""
    b = start.copy()
    for _ in range(100_000):
        moved = 0.0
        for j in range(len(b)):
            rest = with_target[j] - correlation[j] @ b + b[j]
            new = np.sign(rest) * max(0.0, abs(rest) - penalty)
            moved, b[j] = max(moved, abs(new - b[j])), new
        if moved < 1e-10:
            break
    return b


def sparse_fits(products: np.ndarray, penalties: list[float]) -> dict[float, tuple[np.ndarray, np.ndarray]]:
    """Per penalty: (-intercept, -coefficients..., 1), which turns a row into its error, and the scaled coefficients."""
    n, mean = products[0, 0], products[0, 1:] / products[0, 0]
    covariance = products[1:, 1:] / n - np.outer(mean, mean)
    deviation = np.sqrt(np.clip(np.diag(covariance), 0, None))
    used = np.flatnonzero(deviation[:-1] > CONSTANT * np.sqrt(np.diag(products)[1:-1] / n))
    scale = deviation[used]
    correlation, with_target = covariance[np.ix_(used, used)] / np.outer(scale, scale), covariance[used, -1] / scale
    out, b = {}, np.zeros(len(used))
    for penalty in sorted(penalties, reverse=True):  # each fit starts from the sparser one before
        b = coordinate_descent(correlation, with_target, penalty, b)
        scaled = np.zeros(len(mean) - 1)
        scaled[used] = b
        plain = np.zeros(len(mean) - 1)
        plain[used] = b / scale
        out[penalty] = np.array([-(mean[-1] - mean[:-1] @ plain), *-plain, 1.0]), scaled
    return out


def penalty_errors(products: dict[int, np.ndarray], penalties: list[float] = PENALTIES) -> dict[float, float]:
    """Squared error of each penalty, summed over seasons that are each predicted from the others."""
    errors = dict.fromkeys(penalties, 0.0)
    for season, held in products.items():
        if len(products) > 1:
            for penalty, (error, _) in sparse_fits(sum(p for s, p in products.items() if s != season), penalties).items():
                errors[penalty] += float(error @ held @ error)
    return errors


def sparse_regression_path(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(per held-out season its penalty, errors and features; every penalty's error for each of them).

    ``rows`` are complete and stored. A season is held out if there is another one to learn from.
    """
    spark, names = rows.sparkSession, SPARSE_FEATURES
    products, centre = season_products(rows, [*names, TARGET])
    fits, report = [], []
    for season in sorted(products):
        others = {s: p for s, p in products.items() if s != season}
        if others:
            errors = penalty_errors(others)
            chosen = min(errors, key=lambda p: (errors[p], -p))
            error, scaled = sparse_fits(sum(others.values()), [chosen])[chosen]
            intercept = float(centre[-1] - error[0] + error[1:-1] @ centre[:-1])
            features = sorted(n for n, b in zip(names, scaled, strict=True) if abs(b) >= LEAST_COEFFICIENT)
            fits.append((season, chosen, intercept, [-float(b) for b in error[1:-1]], features))
            report += [(season, p, e, p == chosen) for p, e in errors.items()]
    table = spark.createDataFrame(fits, "season int, penalty double, intercept double, beta array<double>, features array<string>")
    prediction = sum((F.col(f).cast("double") * F.get("beta", F.lit(i)) for i, f in enumerate(names)), F.col("intercept"))
    e = F.col("prediction") - F.col(TARGET)
    agree = over_under("prediction", "adjusted_close") == F.col("actual_over_under")
    graded = (rows.join(table, "season").withColumn("prediction", prediction).groupBy("season", "penalty", "features")
              .agg(F.count(F.lit(1)).alias("rows"), F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"),
                   F.avg(agree.cast("double")).alias("accuracy"))
              .select("season", "penalty", "rows", "mse", "mae", "accuracy", "features"))
    return graded, spark.createDataFrame(report, "season int, penalty double, squared_error double, chosen boolean")


def sparse_regression_path_job(spark: SparkSession, root: str) -> DataFrame:
    """Choose and grade a fit for every held-out season; the errors of all penalties go to a report table."""
    graded, report = sparse_regression_path(stored(load_model_rows(spark, root), "sparse_regression_path"))
    path = write_table(report, f"{run_dir(spark, 'sparse_regression_path')}/report")
    log.info("sparse regression: errors of all penalties in %s", path)
    return graded
