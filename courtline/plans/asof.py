"""Form as it was known at a chosen time, so that later scrapes and corrections never leak in.

Box rows are scraped more than once. Each version of a row is the known one from the time it
was scraped until the next version was. A team-game's form is taken from the versions known at
noon of its date: the tip-off of the earliest games.

A team's season is a few dozen games, so joining each of its dates with the versions of its
earlier dates stays small. Player rows are first summed up to one row for each team, date and
time of scraping, as the change that the scrape made to the team's total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.plans import sqltext as q
from courtline.plans.form import with_own_rating
from courtline.plans.games import TEAM_GAMES_CTE, team_games, typed_player_box, typed_team_box
from courtline.sources.sinks import stored
from courtline.sources.tables import RawTables

HISTORY_GAMES = 3
AS_OF_STATS = ["pts", "pf", "ortg", "fp"]


def noon(date: str) -> Column:
    """12:00 of a date."""
    return F.col(date).cast("timestamp_ntz") + F.expr("interval 12 hours")


def known_until(keys: Sequence[str]) -> Column:
    """When the next version of a row's key was scraped; null for the latest version."""
    return F.lead("scraped_at").over(Window.partitionBy(*keys).orderBy("scraped_at", "src_row"))


def is_known(at: str) -> Column:
    """Whether a version is the latest one scraped before the time ``at``."""
    return (F.col("scraped_at") < F.col(at)) & (F.col("known_until").isNull() | (F.col("known_until") >= F.col(at)))


def _or_zero(c: str) -> Column:
    return F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None)), F.lit(0.0))


def fantasy_point_totals(players: DataFrame) -> DataFrame:
    """(team, game_date, fp, scraped_at, known_until): a team's total after each scrape of its players."""
    versions = Window.partitionBy("player", "team", "game_date").orderBy("scraped_at", "src_row")
    changes = (players.withColumn("fp", _or_zero("fp"))
               .withColumn("change", F.col("fp") - F.coalesce(F.lag("fp").over(versions), F.lit(0.0)))
               .groupBy("team", "game_date", "scraped_at").agg(F.sum("change").alias("change")))
    scrapes = Window.partitionBy("team", "game_date").orderBy("scraped_at")
    return changes.select("team", "game_date", F.sum("change").over(scrapes).alias("fp"), "scraped_at",
                          F.lead("scraped_at").over(scrapes).alias("known_until"))


def form_as_of(asked: DataFrame, teams: DataFrame, players: DataFrame, n: int = HISTORY_GAMES) -> DataFrame:
    """(team, day, games_known and means) over the team's ``n`` latest dates known at each asked time.

    ``asked`` has team, season, day and at; only dates of that season before ``day`` count. A
    team without any known date has no row.
    """
    versions = with_own_rating(teams).select(
        "team", "season", "game_date", *[_or_zero(c).alias(c) for c in ("pts", "pf", "ortg")], "scraped_at",
        known_until(["team", "game_date"]).alias("known_until"))
    latest = Window.partitionBy("team", "season", "day").orderBy(F.desc("game_date"))
    history = (asked.join(versions, ["team", "season"]).where((F.col("game_date") < F.col("day")) & is_known("at"))
               .withColumn("place", F.row_number().over(latest)).where(F.col("place") <= n)
               .drop("scraped_at", "known_until"))
    totals = fantasy_point_totals(players)
    points = history.select("team", "game_date", "day", "at").join(totals, ["team", "game_date"]).where(is_known("at"))
    return (history.join(points.select("team", "game_date", "day", "fp"), ["team", "game_date", "day"], "left")
            .groupBy("team", "day").agg(F.count(F.lit(1)).cast("int").alias("games_known"),
                                        *[F.avg(_or_zero(c)).alias(f"{c}_avg") for c in AS_OF_STATS]))


def features_as_of_game_day(team_box: DataFrame, player_box: DataFrame) -> DataFrame:
    """Each team-game with its own and its opponent's form as known at noon of its date."""
    typed = typed_team_box(team_box)
    games = team_games(typed).select("team", "opponent", "game_date", "season")
    sides = games.select("team", "season", "game_date").union(games.select("opponent", "season", "game_date"))
    asked = sides.distinct().select("team", "season", F.col("game_date").alias("day"), noon("game_date").alias("at"))
    form = stored(form_as_of(asked, typed, typed_player_box(player_box)), "form_as_of_game_day")
    values = ["games_known", *[f"{c}_avg" for c in AS_OF_STATS]]
    own = form.select("team", F.col("day").alias("game_date"), *values)
    other = form.select(F.col("team").alias("opponent"), F.col("day").alias("game_date"),
                        *[F.col(c).alias(f"{c}_opponent") for c in values])
    return (games.join(own, ["team", "game_date"], "left").join(other, ["opponent", "game_date"], "left")
            .fillna(0, ["games_known", "games_known_opponent"])
            .select("team", "opponent", "game_date", "season", *values, *[f"{c}_opponent" for c in values]))


def features_as_of_game_day_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return features_as_of_game_day(t.team_box, t.player_box)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): every version known at each noon, ranked.

_SIDE = "coalesce({s}.games_known, 0) AS games_known{e}, " + ", ".join(f"{{s}}.{c}_avg AS {c}_avg{{e}}" for c in AS_OF_STATS)
FEATURES_AS_OF_GAME_DAY_SQL = "WITH " + TEAM_GAMES_CTE + f""",
pb_parsed AS (SELECT src_row, player, {q.match_up_cols('match_up')}, {q.box_date('game_date')} AS game_date, fp, scraped_at
              FROM player_box),
asked AS (SELECT team, season, game_date AS day FROM team_games UNION SELECT opponent, season, game_date FROM team_games),
known AS (
  SELECT b.*, a.day FROM asked a JOIN tb b ON b.team = a.team AND b.season = a.season AND b.game_date < a.day
    AND b.scraped_at < a.day + INTERVAL 12 HOUR
  QUALIFY row_number() OVER (PARTITION BY b.team, a.day, b.game_date ORDER BY b.scraped_at DESC, b.src_row DESC) = 1),
history AS (SELECT * FROM known QUALIFY row_number() OVER (PARTITION BY team, day ORDER BY game_date DESC) <= {HISTORY_GAMES}),
player_rows AS (
  SELECT h.team, h.day, h.game_date, p.fp
  FROM history h JOIN pb_parsed p ON p.team = h.team AND p.game_date = h.game_date
    AND p.location IS NOT NULL AND p.scraped_at < h.day + INTERVAL 12 HOUR
  QUALIFY row_number() OVER (PARTITION BY h.team, h.day, h.game_date, p.player ORDER BY p.scraped_at DESC, p.src_row DESC) = 1),
points AS (SELECT team, day, game_date, sum(fp) AS fp FROM player_rows GROUP BY ALL),
form AS (
  SELECT h.team, h.day, CAST(count(*) AS INTEGER) AS games_known, avg(coalesce(h.pts, 0)) AS pts_avg, avg(coalesce(h.pf, 0)) AS pf_avg,
         avg(coalesce(100.0 * h.pts / nullif(h.fga - h.oreb + h.tov + CAST(0.44 AS DOUBLE) * h.fta, 0), 0)) AS ortg_avg,
         avg(coalesce(p.fp, 0)) AS fp_avg
  FROM history h LEFT JOIN points p ON p.team = h.team AND p.day = h.day AND p.game_date = h.game_date GROUP BY h.team, h.day)
SELECT g.team, g.opponent, g.game_date, g.season, {_SIDE.format(s='f', e='')}, {_SIDE.format(s='o', e='_opponent')}
FROM team_games g LEFT JOIN form f ON f.team = g.team AND f.day = g.game_date
LEFT JOIN form o ON o.team = g.opponent AND o.day = g.game_date"""
