"""What the schedule alone tells before tip-off: rest, streaks, road trips and recent load.

All windows are keyed by team and season, a few dozen games each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.plans.form import load_team_games
from courtline.plans.games import TEAM_GAMES_CTE

TEAM_SEASON = ["team", "season"]
LOAD_DAYS = 7


def place_in_run(games: DataFrame, value: Column, name: str) -> DataFrame:
    """Add each game's place in the unbroken run of games with an equal ``value`` that it belongs to."""
    order = Window.partitionBy(*TEAM_SEASON).orderBy("game_date")
    starts = ~value.eqNullSafe(F.lag(value).over(order)) | (F.row_number().over(order) == 1)
    runs = games.withColumn("_starts", starts.cast("int")).withColumn("_run", F.sum("_starts").over(order))
    in_run = Window.partitionBy(*TEAM_SEASON, "_run").orderBy("game_date")
    return runs.withColumn(name, F.row_number().over(in_run)).drop("_starts", "_run")


def schedule_features(games: DataFrame) -> DataFrame:
    """Per team-game, from earlier games of its season and its own place in the schedule.

    The streak counts equal results just before the game, negative for losses; it is 0 after
    a result that is neither 'W' nor 'L'.
    """
    order = Window.partitionBy(*TEAM_SEASON).orderBy("game_date")
    rows = place_in_run(games.select("team", "opponent", "game_date", "season", "location", "wl"), F.col("wl"), "run")
    rows = place_in_run(rows, F.col("location") == "V", "trip")
    result = F.when(F.col("wl") == "W", F.col("run")).when(F.col("wl") == "L", -F.col("run")).otherwise(0)
    week = Window.partitionBy(*TEAM_SEASON).orderBy(F.unix_date("game_date")).rangeBetween(-LOAD_DAYS, -1)
    rows = rows.select(
        "team", "opponent", "game_date", "season",
        (F.date_diff("game_date", F.lag("game_date").over(order)) - 1).alias("rest_days"),
        F.coalesce(F.lag(result).over(order), F.lit(0)).cast("int").alias("streak"),
        F.when(F.col("location") == "V", F.col("trip")).otherwise(0).cast("int").alias("road_game"),
        F.count(F.lit(1)).over(week).cast("int").alias("games_last_7_days"))
    other = rows.select(F.col("team").alias("opponent"), "game_date", F.col("rest_days").alias("_rest"))
    return (rows.join(other, ["opponent", "game_date"], "left")
            .withColumn("rest_advantage", F.col("rest_days") - F.col("_rest")).drop("_rest")
            .select("team", "opponent", "game_date", "season", "rest_days", "streak", "road_game", "games_last_7_days", "rest_advantage"))


def schedule_features_job(spark: SparkSession, root: str) -> DataFrame:
    return schedule_features(load_team_games(spark, root))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): every earlier game of the season is looked up, without windows over runs.

SCHEDULE_FEATURES_SQL = "WITH " + TEAM_GAMES_CTE + f""",
earlier AS (
  SELECT g.team, g.game_date, e.game_date AS before, e.wl, e.location
  FROM team_games g JOIN team_games e ON e.team = g.team AND e.season = g.season AND e.game_date < g.game_date),
previous AS (SELECT team, game_date, max(before) AS before, arg_max(wl, before) AS wl,
                    count(*) FILTER (WHERE before >= game_date - {LOAD_DAYS}) AS week FROM earlier GROUP BY ALL),
turned AS (
  SELECT e.team, e.game_date, max(e.before) FILTER (WHERE e.wl IS DISTINCT FROM p.wl) AS other_result,
         max(e.before) FILTER (WHERE e.location <> 'V') AS home
  FROM earlier e JOIN previous p ON p.team = e.team AND p.game_date = e.game_date GROUP BY ALL),
counted AS (
  SELECT e.team, e.game_date, count(*) FILTER (WHERE t.other_result IS NULL OR e.before > t.other_result) AS run,
         count(*) FILTER (WHERE t.home IS NULL OR e.before > t.home) AS away
  FROM earlier e JOIN turned t ON t.team = e.team AND t.game_date = e.game_date GROUP BY ALL),
rows AS (
  SELECT g.*, CAST(g.game_date - p.before - 1 AS INTEGER) AS rest_days,
         CAST(CASE p.wl WHEN 'W' THEN c.run WHEN 'L' THEN -c.run ELSE 0 END AS INTEGER) AS streak,
         CAST(CASE WHEN g.location = 'V' THEN coalesce(c.away, 0) + 1 ELSE 0 END AS INTEGER) AS road_game,
         CAST(coalesce(p.week, 0) AS INTEGER) AS games_last_7_days
  FROM team_games g LEFT JOIN previous p ON p.team = g.team AND p.game_date = g.game_date
  LEFT JOIN counted c ON c.team = g.team AND c.game_date = g.game_date)
SELECT r.team, r.opponent, r.game_date, r.season, r.rest_days, r.streak, r.road_game, r.games_last_7_days,
       r.rest_days - o.rest_days AS rest_advantage
FROM rows r LEFT JOIN rows o ON o.team = r.opponent AND o.game_date = r.game_date"""
