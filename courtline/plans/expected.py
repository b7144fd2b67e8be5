"""A team's top six as expected before tip-off, with every player's own form and rating.

The actual top six is known only afterwards. Expected are the players with the most minutes
over the team's last games. Players are followed by their stable id, so a namesake on another
team is somebody else, and form goes with a player who changes teams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions.dates import parse_game_date, season_of
from courtline.functions.text import to_number
from courtline.operators.dealing import deal, tasks_for
from courtline.operators.dedupe import first_per_key
from courtline.plans import sqltext as q
from courtline.plans.games import TEAM_GAMES_CTE, team_games, typed_team_box
from courtline.plans.people import IDENTIFY_PLAYERS_SQL, identify_players, names_used
from courtline.plans.players import TOP_PLAYERS
from courtline.sources.sinks import stored
from courtline.sources.tables import RawTables

LAST_GAMES = 3
# Player rows that one task gets, about.
ROWS_PER_TASK = 250_000


def identified_rows(player_box: DataFrame, links: DataFrame, tasks: int | None = None) -> DataFrame:
    """(player_id, team, game_date, season, minutes, pts, fp): the first scraped row of each person, team and date."""
    rows = player_box.select("src_row", F.col("player").alias("name"), "team", parse_game_date("game_date").alias("game_date"),
                             to_number("min").alias("minutes"), "pts", "fp").withColumn("season", season_of("game_date"))
    known = links.where("source = 'box' and player_id is not null").select("name", "team", "season", "player_id")
    name, person = ["name", "team", "season"], ["player_id", "team", "game_date"]
    return first_per_key(deal(deal(rows, tasks, *name).join(known, name), tasks, *person), person, ["src_row"])


def expected_players(games: DataFrame, rows: DataFrame, k: int = TOP_PLAYERS, tasks: int | None = None) -> DataFrame:
    """(team, game_date, season, slot, player_id, expected_min) from the team's up to three games before."""
    before = Window.partitionBy("team", "season").orderBy("game_date").rowsBetween(-LAST_GAMES, -1)
    recent = games.select("team", "season", F.col("game_date").alias("day"), F.collect_list("game_date").over(before).alias("last"))
    recent = recent.select("team", "season", "day", F.size("last").alias("n"), F.explode("last").alias("game_date"))
    played = deal(rows.select("team", "game_date", "player_id", "minutes"), tasks, "team", "game_date")
    minutes = (deal(recent.join(played, ["team", "game_date"]), tasks, "team", "day")
               .groupBy("team", "season", "day", "player_id", "n").agg(F.coalesce(F.sum("minutes"), F.lit(0.0)).alias("minutes"))
               .withColumn("expected_min", F.col("minutes") / F.col("n")))
    most = Window.partitionBy("team", "day").orderBy(F.desc("expected_min"), "player_id")
    return (minutes.withColumn("slot", F.row_number().over(most)).where(F.col("slot") <= k)
            .select("team", F.col("day").alias("game_date"), "season", "slot", "player_id", "expected_min"))


def player_form(rows: DataFrame, tasks: int | None = None) -> DataFrame:
    """(player_id, season, from_date, to_date, pts_avg, fp_avg): means that hold for games after the first date, up to the second.

    They cover the person's up to three latest dates with minutes, for any team. A date's
    values are means over its rows, in case two teams list the person.
    """
    def points(c: str) -> Column:
        return F.avg(F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None)), F.lit(0.0))).alias(c)
    played = deal(rows.where("minutes > 0"), tasks, "player_id", "season").groupBy("player_id", "season", "game_date").agg(points("pts"), points("fp"))
    order = Window.partitionBy("player_id", "season").orderBy("game_date")
    last = order.rowsBetween(1 - LAST_GAMES, 0)
    return played.select("player_id", "season", F.col("game_date").alias("from_date"), F.lead("game_date").over(order).alias("to_date"),
                         F.avg("pts").over(last).alias("pts_avg"), F.avg("fp").over(last).alias("fp_avg"))


def last_ratings(ratings: DataFrame, links: DataFrame) -> DataFrame:
    """(player_id, season, rating): the mean regular-season rating of the season before."""
    known = links.where("source = 'ratings' and player_id is not null").select("name", "team", "season", "player_id")
    return (ratings.where("season_type = 'RS'").withColumnRenamed("player_name", "name").join(known, ["name", "team", "season"])
            .groupBy("player_id", (F.col("season") + 1).alias("season")).agg(F.avg("raptor_total").alias("rating")))


def expected_lineup(t: RawTables) -> DataFrame:
    """Per team-game and slot, the expected player with form and rating as known before the game."""
    tasks = tasks_for(t.player_box, ROWS_PER_TASK)
    links = stored(identify_players(names_used(t.player_box, t.player_ratings), t.rosters, tasks=tasks), "player_links")
    rows = stored(identified_rows(t.player_box, links, tasks), "identified_rows")
    lineup, form = expected_players(team_games(typed_team_box(t.team_box)), rows, tasks=tasks), player_form(rows, tasks)
    current = (F.col("from_date") < F.col("game_date")) & (F.col("to_date").isNull() | (F.col("to_date") >= F.col("game_date")))
    form = lineup.select("game_date", "player_id", "season").distinct().join(form, ["player_id", "season"]).where(current)
    return (deal(lineup, tasks, "player_id", "game_date").join(form.select("player_id", "game_date", "pts_avg", "fp_avg"), ["player_id", "game_date"], "left")
            .join(last_ratings(t.player_ratings, links), ["player_id", "season"], "left")
            .select("team", "game_date", "season", "slot", "player_id", "expected_min", "pts_avg", "fp_avg", "rating"))


def expected_lineup_job(spark: SparkSession, root: str) -> DataFrame:
    return expected_lineup(RawTables(spark, root))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): earlier games are looked up for every team-game and player.

EXPECTED_LINEUP_SQL = f"WITH links AS ({IDENTIFY_PLAYERS_SQL})," + TEAM_GAMES_CTE + f""",
pb AS (SELECT src_row, player AS name, team, {q.box_date('game_date')} AS game_date, {q.number('min')} AS minutes, pts, fp FROM player_box),
rows AS (
  SELECT l.player_id, p.*, l.season FROM pb p JOIN links l
    ON l.source = 'box' AND l.name = p.name AND l.team = p.team AND l.season = {q.season('p.game_date')} AND l.player_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY l.player_id, p.team, p.game_date ORDER BY p.src_row) = 1),
recent AS (
  SELECT g.team, g.season, g.game_date AS day, e.game_date FROM team_games g
  JOIN team_games e ON e.team = g.team AND e.season = g.season AND e.game_date < g.game_date
  QUALIFY row_number() OVER (PARTITION BY g.team, g.game_date ORDER BY e.game_date DESC) <= {LAST_GAMES}),
games AS (SELECT team, day, count(*) AS n FROM recent GROUP BY ALL),
lineup AS (
  SELECT r.team, r.season, r.day, p.player_id, coalesce(sum(p.minutes), 0) / any_value(g.n) AS expected_min
  FROM recent r JOIN rows p ON p.team = r.team AND p.game_date = r.game_date JOIN games g ON g.team = r.team AND g.day = r.day
  GROUP BY r.team, r.season, r.day, p.player_id
  QUALIFY row_number() OVER (PARTITION BY r.team, r.day ORDER BY expected_min DESC, p.player_id) <= {TOP_PLAYERS}),
played AS (SELECT player_id, season, game_date, avg(coalesce(pts, 0)) AS pts, avg(coalesce(fp, 0)) AS fp
           FROM rows WHERE minutes > 0 GROUP BY ALL),
latest AS (
  SELECT l.team, l.day, l.player_id, p.pts, p.fp FROM lineup l
  JOIN played p ON p.player_id = l.player_id AND p.season = l.season AND p.game_date < l.day
  QUALIFY row_number() OVER (PARTITION BY l.team, l.day, l.player_id ORDER BY p.game_date DESC) <= {LAST_GAMES}),
form AS (SELECT team, day, player_id, avg(pts) AS pts_avg, avg(fp) AS fp_avg FROM latest GROUP BY ALL),
rated AS (
  SELECT l.player_id, r.season, avg(r.raptor_total) AS rating FROM player_ratings r JOIN links l
    ON l.source = 'ratings' AND l.name = r.player_name AND l.team = r.team AND l.season = r.season
  WHERE r.season_type = 'RS' AND l.player_id IS NOT NULL GROUP BY ALL)
SELECT l.team, l.day AS game_date, l.season,
       CAST(row_number() OVER (PARTITION BY l.team, l.day ORDER BY l.expected_min DESC, l.player_id) AS INTEGER) AS slot,
       l.player_id, l.expected_min, f.pts_avg, f.fp_avg, r.rating
FROM lineup l LEFT JOIN form f ON f.team = l.team AND f.day = l.day AND f.player_id = l.player_id
LEFT JOIN rated r ON r.player_id = l.player_id AND r.season = l.season - 1"""
