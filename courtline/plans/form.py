"""Team ratings, mirrored opponent stats and rolling team form.

Rolling frames are partitioned by team (or opponent) and season: a team's
season is a few dozen games, so every window partition stays small however
many leagues and seasons the tables hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.formulas import per_100, possessions
from courtline.operators.windows import rolling_mean
from courtline.plans import sqltext as q
from courtline.plans.games import (GRADED_CTE, OPPONENT_STATS, TEAM_GAMES_CTE, load_graded,
                                   team_games, typed_team_box, with_opponent)
from courtline.sources.tables import RawTables

# Team stats whose three-game means describe a team's form.
FORM_STATS = ["pts", "fgp", "three_pp", "ftp", "reb", "ast", "tov", "ortg", "drtg", "netrtg"]
# Ratings that need the opponent's points.
OPPONENT_RATINGS = {"drtg", "netrtg"}
# Opponent stats whose rolling means describe the opponent's own form.
OPPONENT_FORM_STATS = ["pts", "fgp", "reb", "ast"]
# Seasonal order of a team's games.
GAME_ORDER = ["game_date"]


def load_team_games(spark: SparkSession, root: str) -> DataFrame:
    return team_games(typed_team_box(RawTables(spark, root).team_box))


def with_own_rating(games: DataFrame) -> DataFrame:
    """Add poss and ortg, which need this side's row only; zero possessions give a null rating."""
    return (games.withColumn("poss", possessions("fga", "oreb", "tov", "fta"))
            .withColumn("ortg", per_100("pts", "poss")))


def with_ratings(games: DataFrame) -> DataFrame:
    """Add poss, ortg, drtg and netrtg from this side's and the opponent's points.

    Zero possessions give null ratings; a missing opponent gives null drtg
    and netrtg.
    """
    return (with_own_rating(with_opponent(games, ["pts"]))
            .withColumn("drtg", per_100("pts_opponent", "poss"))
            .withColumn("netrtg", F.col("ortg") - F.col("drtg")))


def form_inputs(games: DataFrame, stats=FORM_STATS) -> DataFrame:
    """Team-games with the given form stats, nulls and non-numbers as zero.

    Opponents are joined only for the stats that depend on them.
    """
    rated = with_ratings(games) if OPPONENT_RATINGS & set(stats) else with_own_rating(games)
    return rated.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in stats})


def rolling_team_form(games: DataFrame, stats=FORM_STATS) -> DataFrame:
    """Three-game means (this game and two before) per team and season."""
    return rolling_mean(form_inputs(games, stats), ["team", "season"], GAME_ORDER, stats)


def pregame_form(games: DataFrame, stats=FORM_STATS) -> DataFrame:
    """Means of the three previous games of the team's season, excluding this one."""
    return rolling_mean(form_inputs(games, stats), ["team", "season"], GAME_ORDER, stats,
                        include_current=False, suffix="_pregame_avg")


def team_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    return with_ratings(load_team_games(spark, root)).select("team", "game_date", "poss", "ortg", "drtg", "netrtg")


def mirror_opponent_job(spark: SparkSession, root: str) -> DataFrame:
    """Each team-game with the opponent's own box-score stats (null when missing)."""
    g = with_opponent(load_team_games(spark, root))
    return g.select("team", "opponent", "game_date", *[f"{c}_opponent" for c in OPPONENT_STATS])


def rolling_team_form_job(spark: SparkSession, root: str) -> DataFrame:
    r = rolling_team_form(load_team_games(spark, root))
    return r.select("team", "game_date", "season", *[f"{c}_rolling_avg" for c in FORM_STATS])


def rolling_opponent_form_job(spark: SparkSession, root: str) -> DataFrame:
    """Rolling means of the opponent's points and shooting, by opponent and season."""
    g = with_opponent(load_team_games(spark, root), OPPONENT_FORM_STATS)
    cols = [f"{c}_opponent" for c in OPPONENT_FORM_STATS]
    g = g.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols})
    r = rolling_mean(g, ["opponent", "season"], ["game_date", "src_row"], cols)
    return r.select("team", "opponent", "game_date", *[f"{c}_rolling_avg" for c in cols])


def pregame_team_form_job(spark: SparkSession, root: str) -> DataFrame:
    """Points and offensive rating known before tip-off, and the games before it."""
    from pyspark.sql import Window
    p = pregame_form(load_team_games(spark, root), ["pts", "ortg"])
    w = Window.partitionBy("team", "season").orderBy(*GAME_ORDER)
    return (p.withColumn("games_before", (F.row_number().over(w) - 1).cast("int"))
            .select("team", "game_date", "season", "games_before", "pts_pregame_avg", "ortg_pregame_avg"))


def team_form_vs_line_job(spark: SparkSession, root: str) -> DataFrame:
    """Three-game offensive rating of each graded team-game, with its line and result."""
    graded, games = load_graded(spark, root)
    r = rolling_team_form(games, ["ortg"])
    return (graded.join(r.select("team", "game_date", "ortg_rolling_avg"), ["team", "game_date"], "inner")
            .select("game_id", "game_date", "team", "ortg_rolling_avg", "adjusted_close", "total_score",
                    "actual_over_under"))


def home_advantage_job(spark: SparkSession, root: str) -> DataFrame:
    """Per season: home win share and mean margin over games with both box rows."""
    games = load_team_games(spark, root)
    home = games.where(F.col("location") == "H").select("season", "game_date", F.col("opponent").alias("visitor"),
                                                        F.col("pts").alias("home_pts"))
    away = games.where(F.col("location") == "V").select(F.col("team").alias("visitor"), "game_date",
                                                        F.col("pts").alias("visitor_pts"))
    pairs = home.join(away, ["visitor", "game_date"], "inner")
    wins = F.count_if(F.col("home_pts") > F.col("visitor_pts"))
    return (pairs.groupBy("season")
            .agg(F.count(F.lit(1)).alias("games"), wins.alias("home_wins"),
                 F.avg((F.col("home_pts") - F.col("visitor_pts")).cast("double")).alias("mean_margin"))
            .select("season", "games", "home_wins", (F.col("home_wins") / F.col("games")).alias("home_win_share"),
                    "mean_margin"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

# Ratings and zero-filled form stats of team_games, as CTEs rated, ratings and form.
FORM_CTE_TAIL = """,
rated AS (
  SELECT g.*, o.pts AS pts_opponent, g.fga - g.oreb + g.tov + CAST(0.44 AS DOUBLE) * g.fta AS poss
  FROM team_games g LEFT JOIN team_games o ON o.team = g.opponent AND o.game_date = g.game_date),
ratings AS (
  SELECT *, 100.0 * pts / nullif(poss, 0) AS ortg, 100.0 * pts_opponent / nullif(poss, 0) AS drtg,
         100.0 * pts / nullif(poss, 0) - 100.0 * pts_opponent / nullif(poss, 0) AS netrtg
  FROM rated),
form AS (
  SELECT team, opponent, game_date, season, src_row, """ + ", ".join(
    f"coalesce(CAST({c} AS DOUBLE), 0.0) AS {c}" for c in FORM_STATS) + """ FROM ratings)"""
_RATED_CTE = TEAM_GAMES_CTE + FORM_CTE_TAIL

TEAM_RATINGS_SQL = "WITH " + _RATED_CTE + " SELECT team, game_date, poss, ortg, drtg, netrtg FROM ratings"

MIRROR_OPPONENT_SQL = "WITH " + TEAM_GAMES_CTE + """
SELECT g.team, g.opponent, g.game_date, """ + ", ".join(f"o.{c} AS {c}_opponent" for c in OPPONENT_STATS) + """
FROM team_games g LEFT JOIN team_games o ON o.team = g.opponent AND o.game_date = g.game_date"""

ROLLING_TEAM_FORM_SQL = "WITH " + _RATED_CTE + """
SELECT team, game_date, season, """ + ", ".join(
    f"avg({c}) OVER (PARTITION BY team, season ORDER BY game_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) "
    f"AS {c}_rolling_avg" for c in FORM_STATS) + " FROM form"

ROLLING_OPPONENT_FORM_SQL = "WITH " + TEAM_GAMES_CTE + """,
opp AS (
  SELECT g.team, g.opponent, g.game_date, g.season, g.src_row, """ + ", ".join(
    f"coalesce(CAST(o.{c} AS DOUBLE), 0.0) AS {c}_opponent" for c in OPPONENT_FORM_STATS) + """
  FROM team_games g LEFT JOIN team_games o ON o.team = g.opponent AND o.game_date = g.game_date)
SELECT team, opponent, game_date, """ + ", ".join(
    f"avg({c}_opponent) OVER (PARTITION BY opponent, season ORDER BY game_date, src_row "
    f"ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS {c}_opponent_rolling_avg" for c in OPPONENT_FORM_STATS) + " FROM opp"

PREGAME_TEAM_FORM_SQL = "WITH " + _RATED_CTE + """
SELECT team, game_date, season,
       CAST(row_number() OVER (PARTITION BY team, season ORDER BY game_date) - 1 AS INTEGER) AS games_before,
       avg(pts) OVER (PARTITION BY team, season ORDER BY game_date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
         AS pts_pregame_avg,
       avg(ortg) OVER (PARTITION BY team, season ORDER BY game_date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
         AS ortg_pregame_avg
FROM form"""

TEAM_FORM_VS_LINE_SQL = "WITH " + GRADED_CTE.replace("team_games AS (", "team_games AS (", 1) + """,
rated AS (
  SELECT g.*, g.fga - g.oreb + g.tov + CAST(0.44 AS DOUBLE) * g.fta AS poss FROM team_games g),
rolled AS (
  SELECT team, game_date, avg(coalesce(100.0 * pts / nullif(poss, 0), 0.0)) OVER (
           PARTITION BY team, season ORDER BY game_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ortg_rolling_avg
  FROM rated)
SELECT g.game_id, g.game_date, g.team, r.ortg_rolling_avg, g.adjusted_close, g.total_score, g.actual_over_under
FROM graded g JOIN rolled r ON r.team = g.team AND r.game_date = g.game_date"""

HOME_ADVANTAGE_SQL = "WITH " + TEAM_GAMES_CTE + """
SELECT h.season, count(*) AS games, count(*) FILTER (WHERE h.pts > v.pts) AS home_wins,
       count(*) FILTER (WHERE h.pts > v.pts) / count(*) AS home_win_share,
       avg(CAST(h.pts - v.pts AS DOUBLE)) AS mean_margin
FROM team_games h JOIN team_games v ON v.team = h.opponent AND v.game_date = h.game_date AND v.location = 'V'
WHERE h.location = 'H' GROUP BY h.season"""
