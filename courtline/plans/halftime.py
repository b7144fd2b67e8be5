"""The chance, at half-time, that a game ends over its closing total.

A small neural network sees only what is known at half-time: the points of both sides' first
two quarters, the closing total and the line for the second half. It is fitted on the training
seasons, its size is chosen on the validation season, and the saved pipeline scores any batch.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.text import to_number
from courtline.plans.games import graded_games, matched_odds, odds_with_codes, team_games, typed_team_box
from courtline.plans.modeling import SEED
from courtline.plans.reports import TEST_SEASON, VALIDATION_SEASON
from courtline.session import run_dir
from courtline.sources.sinks import stored, write_table
from courtline.sources.tables import RawTables

log = logging.getLogger(__name__)

LABEL = "actual_over_under"
# Points still missing to the closing total, the second-half line against them, and the two sides' margin.
HALFTIME_FEATURES = ["half_points", "adjusted_close", "points_needed", "second_half_edge", "half_margin"]
# Sizes of the hidden layer that are tried; 0 is a network without one.
HIDDEN = [0, 4, 8]
# A second-half line above this is a total; a lower one is a spread.
LEAST_TOTAL = 50


def halftime_rows(t: RawTables) -> DataFrame:
    """Graded team-games whose game has both quarters of both sides, with what is known at half-time.

    Parsed box scores and their lines are used several times, so they are stored: parsing takes most of the time.
    """
    typed = stored(typed_team_box(t.team_box).select("src_row", "team", "opponent", "game_date", "location", "pts"), "halftime_box")
    matched = stored(matched_odds(typed, odds_with_codes(t.odds_lines, t.team_codes), ("q1", "q2", "h2")), "halftime_odds")
    half, line = F.col("q1") + F.col("q2"), to_number("h2")
    halves = (matched.groupBy("game_id")
              .agg(F.count(F.lit(1)).alias("n"), F.count(half).alias("known"), F.sum(half).cast("int").alias("half_points"),
                   (F.max(half) - F.min(half)).alias("half_margin"), F.max(F.when(line > LEAST_TOTAL, line)).alias("half_line"))
              .where("n = 2 and known = 2"))
    needed = F.col("adjusted_close") - F.col("half_points")
    return (graded_games(matched, team_games(typed)).join(halves, "game_id")
            .withColumns({"points_needed": needed, "second_half_edge": F.coalesce(F.col("half_line") - needed, F.lit(0.0))})
            .select("game_id", "team", "season", "total_score", LABEL, *HALFTIME_FEATURES))


def network(hidden: int) -> Pipeline:
    layers = [len(HALFTIME_FEATURES), *([hidden] if hidden else []), 2]
    return Pipeline(stages=[
        VectorAssembler(inputCols=HALFTIME_FEATURES, outputCol="known"),
        StandardScaler(inputCol="known", outputCol="features", withMean=True),
        MultilayerPerceptronClassifier(layers=layers, labelCol=LABEL, seed=SEED, maxIter=200)])


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with over_probability and predicted_over_under; each row is scored by itself."""
    over = vector_to_array("probability")[1]
    return (model.transform(rows).withColumn("over_probability", over)
            .withColumn("predicted_over_under", (F.col("over_probability") > 0.5).cast("int"))
            .drop("known", "features", "rawPrediction", "probability", "prediction"))


def accuracy(scored: DataFrame) -> float:
    """Share of right labels among rows with a known total; 0 without any."""
    right = (F.col("predicted_over_under") == F.col(LABEL)).cast("double")
    return scored.where("total_score is not null").agg(F.avg(right)).first()[0] or 0.0


def fit_halftime_model(rows: DataFrame, path: str, hidden: list[int] = HIDDEN) -> None:
    """Save the network that is right most often on the validation season."""
    known = rows.where("total_score is not null")
    train, validation = known.where(F.col("season") < VALIDATION_SEASON), known.where(F.col("season") == VALIDATION_SEASON)
    fits = [network(size).fit(train) for size in hidden]
    max(fits, key=lambda model: accuracy(score(model, validation))).write().overwrite().save(path)


def halftime_over_under_job(spark: SparkSession, root: str) -> DataFrame:
    """Fit and save the network, report its accuracy, and score the test season with the saved one."""
    rows, base = stored(halftime_rows(RawTables(spark, root)), "halftime_rows"), run_dir(spark, "halftime_over_under")
    fit_halftime_model(rows, f"{base}/model")
    scored = score(PipelineModel.load(f"{base}/model"), rows.where(F.col("season") >= VALIDATION_SEASON))
    report = [(season, accuracy(scored.where(F.col("season") == season))) for season in (VALIDATION_SEASON, TEST_SEASON)]
    write_table(spark.createDataFrame(report, "season int, accuracy double"), f"{base}/report")
    log.info("half-time model: accuracy of %s, model and report in %s", report, base)
    return scored.where(F.col("season") == TEST_SEASON).select(
        "game_id", "team", "half_points", "adjusted_close", "over_probability", "predicted_over_under", LABEL)
