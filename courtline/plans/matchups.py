"""Which pairs of teams score more or less together than each does alone.

A total is a mean plus an effect of the team, of the opponent and of the venue side, and an
effect of the pair. Main effects are a regression on sparse 0/1 columns. A pair's effect is the
product of a few learned numbers of the team and of the opponent, found by alternating least
squares on what the main effects leave over. So pairs that have met a few times, or never,
borrow from all games of both teams.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.plans.modeling import SEED
from courtline.plans.reports import TEST_SEASON, VALIDATION_SEASON
from courtline.session import run_dir, shared_dir
from courtline.sources.sinks import stored, write_table

log = logging.getLogger(__name__)

CODES = ["team", "opponent", "location"]
# Numbers learned of each team, and penalties on them, that are tried.
RANKS, PENALTIES = [1, 3], [0.03, 0.1, 0.3]


def main_effects(target: str) -> Pipeline:
    """One effect per team, opponent and side; a code unseen in training has none."""
    numbers, flags = ([f"_{c}_{kind}" for c in CODES] for kind in ("number", "flag"))
    return Pipeline(stages=[
        StringIndexer(inputCols=CODES, outputCols=numbers, handleInvalid="keep"),
        OneHotEncoder(inputCols=numbers, outputCols=flags, handleInvalid="keep"),
        VectorAssembler(inputCols=flags, outputCol="_flags"),
        LinearRegression(featuresCol="_flags", labelCol=target, predictionCol="main_total", regParam=1e-3)])


def mean_squared_error(rows: DataFrame, prediction: str, target: str) -> float | None:
    e = F.col(prediction) - F.col(target)
    return rows.agg(F.avg(e * e)).first()[0]


def matchup_effects_model(rows: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """(test-season rows with main_total and predicted_total, mean squared errors of both on that season).

    ``rows`` has team, opponent, location, season and the target. Earlier seasons are learned
    from, and rank and penalty are chosen on the validation season. They are stored first, since
    each fit reads them several times.
    """
    shared_dir(rows.sparkSession)  # where the alternating fits cut their lineage
    rows = stored(rows, "matchup_rows")
    train = rows.where(F.col("season") < VALIDATION_SEASON)
    rows = stored(main_effects(target).fit(train).transform(rows).withColumn("_rest", F.col(target) - F.col("main_total"))
                  .withColumns({c: F.col(c).cast("int") for c in ("_team_number", "_opponent_number")})
                  .drop("_flags", *[f"_{c}_flag" for c in CODES]), "main_effects")
    train, validation, test = (rows.where(s) for s in (F.col("season") < VALIDATION_SEASON, F.col("season") == VALIDATION_SEASON,
                                                       F.col("season") == TEST_SEASON))

    def predicted(model, table: DataFrame) -> DataFrame:
        pair = F.coalesce(F.nanvl(F.col("_pair").cast("double"), F.lit(None)), F.lit(0.0))
        return model.transform(table).withColumn("predicted_total", F.col("main_total") + pair)
    fits = [ALS(rank=rank, regParam=penalty, userCol="_team_number", itemCol="_opponent_number", ratingCol="_rest",
                seed=SEED, maxIter=15).setPredictionCol("_pair").fit(train) for rank in RANKS for penalty in PENALTIES]
    errors = [mean_squared_error(predicted(fit, validation), "predicted_total", target) or 0.0 for fit in fits]
    best = stored(predicted(fits[errors.index(min(errors))], test).select(*table_columns(rows), "predicted_total"), "matchup_totals")
    report = [(name, mean_squared_error(best, name, target)) for name in ("main_total", "predicted_total")]
    return best, rows.sparkSession.createDataFrame(report, "prediction string, mse double")


def table_columns(rows: DataFrame) -> list[str]:
    return [c for c in rows.columns if not c.startswith("_")]


def save_report(report: DataFrame, job: str) -> None:
    path = write_table(report, f"{run_dir(report.sparkSession, job)}/report")
    log.info("%s: errors in %s", job, path)
