"""Player jobs: top six per team-game, rolling player form, efficiency, ratings.

One player name appears on every roster and holds a large share of the
rows, so nothing here partitions by the player alone: groups are keyed by
team and date, aggregates combine map-side, and the per-player rolling
window is chunked by date (see ``rolling_mean_chunked``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions.dates import parse_game_date, season_from_label, season_of
from courtline.functions.formulas import unadjusted_per
from courtline.functions.text import alias_team_code, clean_player_name, to_number, to_number_or_zero
from courtline.operators.dedupe import first_per_key
from courtline.operators.reshape import common_values
from courtline.operators.windows import rolling_mean_chunked
from courtline.plans import sqltext as q
from courtline.plans.cleaning import league_constants
from courtline.schemas import RATING_MEASURES
from courtline.sources.tables import RawTables

# Players kept per team-game, ranked by minutes.
TOP_PLAYERS = 6
# Player stats averaged over a player's last three games in a slot.
PLAYER_FORM_STATS = ["min", "pts", "fgp", "reb", "ast", "fp"]
# Rating measures attached to each top-six player.
LOOKUP_MEASURES = ["raptor_offense", "raptor_defense", "raptor_total", "war_reg_season"]


def top_players(player_box: DataFrame, k: int = TOP_PLAYERS, keys: Sequence[str] = ("team", "game_date")) -> DataFrame:
    """The ``k`` rows with most minutes per team-game, by default (team, game_date text); the rank is the slot.

    Non-numeric minutes go last and ties keep the smaller src_row. The rank
    filter becomes a group limit before the shuffle, so at most ``k`` rows
    per team-game and map task are exchanged.
    """
    ranked = player_box.withColumn("min_value", to_number("min"))
    w = Window.partitionBy(*keys).orderBy(F.col("min_value").desc_nulls_last(), "src_row")
    return ranked.withColumn("slot", F.row_number().over(w)).where(F.col("slot") <= k)


def top_players_job(spark: SparkSession, root: str) -> DataFrame:
    tp = top_players(RawTables(spark, root).player_box)
    return tp.select("team", "game_date", "slot", "src_row", "player", "min_value")


def top_player_rows(player_box: DataFrame) -> DataFrame:
    """Top-six rows with player_key, parsed date and season (dates that parse)."""
    d = parse_game_date("game_date")
    return (top_players(player_box)
            .withColumns({"player_key": clean_player_name("player"), "d": d})
            .where(F.col("d").isNotNull())
            .withColumn("season", season_of("d")))


def rolling_player_form(player_box: DataFrame) -> DataFrame:
    """Three-game means per (season, slot, player_key), ordered by date then src_row."""
    rows = top_player_rows(player_box).withColumns(
        {c: to_number_or_zero(c) if c in ("min", "fgp") else F.coalesce(F.col(c).cast("double"), F.lit(0.0))
         for c in PLAYER_FORM_STATS})
    return rolling_mean_chunked(rows, ["season", "slot", "player_key"], "d", "src_row", PLAYER_FORM_STATS)


def rolling_player_form_job(spark: SparkSession, root: str) -> DataFrame:
    r = rolling_player_form(RawTables(spark, root).player_box)
    return r.select("src_row", "player_key", "slot", "season", *[f"{c}_rolling_avg" for c in PLAYER_FORM_STATS])


def league_for_seasons(league: DataFrame) -> DataFrame:
    """League constants and the averages uPER needs, keyed by season."""
    consts = league_constants(league)
    return (league.select(season_from_label("season").alias("season_year"), F.col("ft").alias("lg_ft"),
                          F.col("fta").alias("lg_fta"), F.col("pf").alias("lg_pf"))
            .join(consts, "season_year"))


def player_efficiency(player_box: DataFrame, team_box: DataFrame, league: DataFrame) -> DataFrame:
    """uPER of each top-six row, with team assists and the season's league constants.

    A season without league averages stops the job with an error.
    """
    rows = top_player_rows(player_box)
    team = first_per_key(team_box.select("src_row", "team", "game_date", "ast", "fgm"),
                         ["team", "game_date"], ["src_row"])
    team = team.select("team", "game_date", F.col("ast").alias("team_ast"), F.col("fgm").alias("team_fgm"))
    lg = league_for_seasons(league).withColumnRenamed("season_year", "season").withColumn("_lg", F.lit(True))
    joined = rows.join(team, ["team", "game_date"], "left").join(lg, "season", "left")
    stats = {c: c for c in ["three_pm", "ast", "fgm", "fga", "ftm", "fta", "tov", "oreb", "reb", "stl", "blk", "pf"]}
    stats["min"] = "min_value"
    uper = unadjusted_per(stats, "team_ast", "team_fgm",
                          {"factor": "factor", "vop": "vop", "drbp": "drbp", "ft": "lg_ft", "fta": "lg_fta",
                           "pf": "lg_pf"})
    checked = F.when(F.col("_lg").isNull(),
                     F.raise_error(F.concat(F.lit("no league averages for season "), F.col("season").cast("string"))))
    return joined.withColumn("uper", F.coalesce(checked.cast("double"), uper))


def player_efficiency_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    pe = player_efficiency(t.player_box, t.team_box, t.league_averages)
    return pe.select("src_row", "team", "game_date", "slot", "uper")


def _non_null_measures() -> F.Column:
    return sum((F.col(c).isNotNull().cast("int") for c in RATING_MEASURES), F.lit(0))


def ratings_dimension(ratings: DataFrame) -> DataFrame:
    """Regular-season ratings, one row per (player_key, team, season).

    Among several rows of a key the one with the most non-null measures wins,
    then the smallest mp, then the smallest poss; n_rows counts the key's rows.
    """
    rs = (ratings.where(F.col("season_type") == "RS")
          .withColumn("player_key", clean_player_name("player_name"))
          .withColumn("_filled", _non_null_measures()))
    order = [F.col("_filled").desc(), F.col("mp").asc_nulls_last(), F.col("poss").asc_nulls_last()]
    w = Window.partitionBy("player_key", "team", "season")
    w_ord = w.orderBy(*order)
    return (rs.withColumn("n_rows", F.count(F.lit(1)).over(w))
            .withColumn("_rn", F.row_number().over(w_ord)).where(F.col("_rn") == 1)
            .select("player_key", "team", "season", "n_rows", *RATING_MEASURES))


def rating_lookup(player_box: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each top-six row with its player's regular-season rating, by key; misses give nulls."""
    rows = top_player_rows(player_box).withColumn("team", alias_team_code("team"))
    dim = (ratings_dimension(ratings).withColumn("team", alias_team_code("team"))
           .dropDuplicates(["player_key", "team", "season"])
           .select("player_key", "team", "season", F.lit(True).alias("matched"), *LOOKUP_MEASURES))
    return (rows.join(dim, ["player_key", "team", "season"], "left")
            .withColumn("matched", F.coalesce("matched", F.lit(False))))


def rating_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return rating_lookup(t.player_box, t.player_ratings).select(
        "src_row", "player_key", "team", "season", "matched", *LOOKUP_MEASURES)


def rating_match_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Per season: distinct top-six players, and those with a regular-season rating."""
    t = RawTables(spark, root)
    players = top_player_rows(t.player_box).select("season", "player_key").distinct()
    rated = (t.player_ratings.where(F.col("season_type") == "RS")
             .select("season", clean_player_name("player_name").alias("player_key")).distinct()
             .withColumn("rated", F.lit(True)))
    return (players.join(rated, ["season", "player_key"], "left")
            .groupBy("season").agg(F.count(F.lit(1)).alias("players"), F.count_if(F.col("rated")).alias("rated"))
            .withColumn("share", F.col("rated") / F.col("players")))


def player_identities(player_box: DataFrame) -> DataFrame:
    """Each cleaned name with each of its teams, and whether several people share the name.

    A name found with two teams on one date is shared and stands for one
    person per team; any other name is one person who may change team. Rows
    are first reduced to one per name, team and date, and the date-level
    window is keyed by name and date, so a name on every roster stays spread.
    """
    dates = (player_box.select(clean_player_name("player").alias("player_key"), "team",
                               parse_game_date("game_date").alias("game_date"))
             .where(F.col("game_date").isNotNull()).distinct())
    same_day = Window.partitionBy("player_key", "game_date")
    dates = dates.withColumn("_two_teams", F.min("team").over(same_day) != F.max("team").over(same_day))
    teams = dates.groupBy("player_key", "team").agg(
        F.coalesce(F.bool_or("_two_teams"), F.lit(False)).alias("_two_teams"), F.min("game_date").alias("first_date"),
        F.max("game_date").alias("last_date"), F.count(F.lit(1)).alias("games"))
    return (teams.withColumn("shared", F.bool_or("_two_teams").over(Window.partitionBy("player_key")))
            .select("player_key", "team",
                    F.when(F.col("shared"), F.concat_ws("@", "player_key", "team")).otherwise(F.col("player_key"))
                    .alias("person_key"),
                    "shared", "first_date", "last_date", "games"))


def player_identities_job(spark: SparkSession, root: str) -> DataFrame:
    return player_identities(RawTables(spark, root).player_box)


def common_players_job(spark: SparkSession, root: str) -> DataFrame:
    """Per season, the cleaned names found both among top-six players and in the regular-season ratings.

    These are the players whose ratings lookups can succeed; the rest of the
    top six get null ratings.
    """
    t = RawTables(spark, root)
    players = top_player_rows(t.player_box)
    rated = (t.player_ratings.where(F.col("season_type") == "RS")
             .select("season", clean_player_name("player_name").alias("player_key")))
    return common_values(players, rated, ["season", "player_key"])


def player_season_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Per cleaned player, team and season: games, games played, minutes, mean points."""
    pb = RawTables(spark, root).player_box
    first = (pb.withColumn("minutes", to_number("min")).groupBy("player", "team", "game_date")
             .agg(*[F.min_by(c, "src_row").alias(c) for c in ("minutes", "pts")])
             .select("player", "team", "minutes", "pts", parse_game_date("game_date").alias("d"))
             .where(F.col("d").isNotNull())
             .select(clean_player_name("player").alias("player_key"), "team", season_of("d").alias("season"),
                     "d", "minutes", "pts"))
    return (first.groupBy("player_key", "team", "season")
            .agg(F.count_distinct("d").alias("games"),
                 F.count_distinct(F.when(F.col("minutes") > 0, F.col("d"))).alias("games_played"),
                 F.sum("minutes").alias("total_min"), F.avg("pts").alias("avg_pts")))


def approx_distinct_players_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct cleaned names per season, and over all seasons (season null)."""
    pb = RawTables(spark, root).player_box
    rows = (pb.select(clean_player_name("player").alias("player_key"), parse_game_date("game_date").alias("d"))
            .where(F.col("d").isNotNull()).withColumn("season", season_of("d")))
    return rows.rollup("season").agg(F.approx_count_distinct("player_key", 0.01).alias("approx_players"))


def approx_minutes_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of numeric minutes per season."""
    pb = RawTables(spark, root).player_box
    rows = (pb.select(to_number("min").alias("m"), parse_game_date("game_date").alias("d"))
            .where(F.col("m").isNotNull() & F.col("d").isNotNull()).withColumn("season", season_of("d")))
    qs = F.percentile_approx("m", [0.5, 0.9], 10000)
    return (rows.groupBy("season").agg(F.count(F.lit(1)).alias("rows"), qs.alias("qs"))
            .select("season", "rows", F.col("qs")[0].alias("p50_min"), F.col("qs")[1].alias("p90_min")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

TOP_CTE = f"""
top AS (
  SELECT *, row_number() OVER (PARTITION BY team, game_date ORDER BY min_value DESC NULLS LAST, src_row) AS slot
  FROM (SELECT *, {q.number('min')} AS min_value FROM player_box)
  QUALIFY slot <= {TOP_PLAYERS}),
top_rows AS (
  SELECT *, {q.season('d')} AS season FROM (
    SELECT *, {q.player_key('player')} AS player_key, {q.box_date('game_date')} AS d FROM top) WHERE d IS NOT NULL)"""

TOP_PLAYERS_SQL = "WITH " + TOP_CTE + " SELECT team, game_date, slot, src_row, player, min_value FROM top"

ROLLING_PLAYER_FORM_SQL = "WITH " + TOP_CTE + """,
filled AS (SELECT src_row, player_key, slot, season, d, """ + ", ".join(
    f"{q.number_or_zero(c)} AS {c}" if c in ("min", "fgp") else f"coalesce(CAST({c} AS DOUBLE), 0.0) AS {c}"
    for c in PLAYER_FORM_STATS) + """ FROM top_rows)
SELECT src_row, player_key, slot, season, """ + ", ".join(
    f"avg({c}) OVER (PARTITION BY season, slot, player_key ORDER BY d, src_row "
    f"ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS {c}_rolling_avg" for c in PLAYER_FORM_STATS) + " FROM filled"

_LEAGUE_SQL = """
lg AS (
  SELECT CAST(split_part(season, '-', 2) AS INTEGER) + 2000 AS season, ft, fta, pf,
         2.0 / 3.0 - ast * ft / nullif(4.0 * fg * fg, 0) AS factor,
         pts / nullif(fga - orb + tov + CAST(0.44 AS DOUBLE) * fta, 0) AS vop,
         (trb - orb) / nullif(trb, 0) AS drbp
  FROM league_averages WHERE regexp_full_match(split_part(season, '-', 2), '[0-9]{2}'))"""

PLAYER_EFFICIENCY_SQL = "WITH " + TOP_CTE + "," + _LEAGUE_SQL + """,
team AS (SELECT team, game_date, ast AS team_ast, fgm AS team_fgm FROM team_box
         QUALIFY row_number() OVER (PARTITION BY team, game_date ORDER BY src_row) = 1),
j AS (SELECT p.*, t.team_ast, t.team_fgm, CAST(t.team_ast AS DOUBLE) / nullif(t.team_fgm, 0) AS a,
             l.factor, l.vop, l.drbp, l.ft AS lg_ft, l.fta AS lg_fta, l.pf AS lg_pf, l.season AS lg_season
      FROM top_rows p LEFT JOIN team t USING (team, game_date) LEFT JOIN lg l ON l.season = p.season)
SELECT src_row, team, game_date, slot,
       CASE WHEN lg_season IS NULL THEN error('no league averages for season ' || season) ELSE
       ((three_pm + 2.0 / 3.0 * ast + (2 - factor * a) * fgm + (1 - a / 6) * ftm
         + vop * (stl + (1 - drbp) * (reb - oreb) + drbp * (oreb + blk)))
        - (vop * (tov + drbp * (fga - fgm) + 0.44 * (0.44 + 0.56 * drbp) * (fta - ftm))
           + pf * (lg_ft - 0.44 * lg_fta * vop) / nullif(lg_pf, 0))) / nullif(min_value, 0) END AS uper
FROM j"""

RATINGS_DIMENSION_CTE = f"""
dim AS (
  SELECT player_key, team, season, count(*) OVER (PARTITION BY player_key, team, season) AS n_rows, *
         EXCLUDE (player_key, team, season)
  FROM (SELECT {q.player_key('player_name')} AS player_key, * EXCLUDE (player_key) FROM (
          SELECT *, NULL AS player_key FROM player_ratings WHERE season_type = 'RS'))
  QUALIFY row_number() OVER (PARTITION BY player_key, team, season ORDER BY
          ({' + '.join(f'CASE WHEN {c} IS NULL THEN 0 ELSE 1 END' for c in RATING_MEASURES)}) DESC,
          mp ASC NULLS LAST, poss ASC NULLS LAST) = 1)"""

RATING_LOOKUP_SQL = "WITH " + TOP_CTE + "," + RATINGS_DIMENSION_CTE + f""",
d2 AS (SELECT player_key, {q.alias_code('team')} AS team, season, {', '.join(LOOKUP_MEASURES)} FROM dim
       QUALIFY row_number() OVER (PARTITION BY player_key, {q.alias_code('team')}, season ORDER BY team) = 1)
SELECT p.src_row, p.player_key, p.team, p.season, d2.player_key IS NOT NULL AS matched,
       {', '.join('d2.' + c for c in LOOKUP_MEASURES)}
FROM (SELECT src_row, player_key, {q.alias_code('team')} AS team, season FROM top_rows) p
LEFT JOIN d2 USING (player_key, team, season)"""

RATING_MATCH_REPORT_SQL = "WITH " + TOP_CTE + f""",
players AS (SELECT DISTINCT season, player_key FROM top_rows),
rated AS (SELECT DISTINCT season, {q.player_key('player_name')} AS player_key FROM player_ratings
          WHERE season_type = 'RS')
SELECT p.season, count(*) AS players, count(r.player_key) AS rated, count(r.player_key) / count(*) AS share
FROM players p LEFT JOIN rated r USING (season, player_key) GROUP BY p.season"""

COMMON_PLAYERS_SQL = "WITH " + TOP_CTE + f"""
SELECT season, player_key FROM top_rows
INTERSECT
SELECT season, {q.player_key('player_name')} FROM player_ratings WHERE season_type = 'RS'"""

PLAYER_SEASON_SUMMARY_SQL = f"""
WITH first AS (
  SELECT {q.player_key('player')} AS player_key, team, {q.season('d')} AS season, d, minutes, pts FROM (
    SELECT player, team, {q.box_date('game_date')} AS d, {q.number('min')} AS minutes, pts FROM player_box
    QUALIFY row_number() OVER (PARTITION BY player, team, game_date ORDER BY src_row) = 1) WHERE d IS NOT NULL)
SELECT player_key, team, season, count(DISTINCT d) AS games,
       count(DISTINCT CASE WHEN minutes > 0 THEN d END) AS games_played, sum(minutes) AS total_min,
       avg(pts) AS avg_pts
FROM first GROUP BY player_key, team, season"""

# Exact versions of the approximate jobs, to measure their error against.
EXACT_DISTINCT_PLAYERS_SQL = f"""
WITH r AS (SELECT {q.player_key('player')} AS player_key, {q.season(q.box_date('game_date'))} AS season
           FROM player_box WHERE {q.box_date('game_date')} IS NOT NULL)
SELECT season, count(DISTINCT player_key) AS players FROM r GROUP BY season
UNION ALL SELECT NULL, count(DISTINCT player_key) FROM r"""

EXACT_MINUTES_SQL = f"""
SELECT {q.season(q.box_date('game_date'))} AS season, list({q.number('min')} ORDER BY {q.number('min')}) AS mins
FROM player_box WHERE {q.number('min')} IS NOT NULL AND {q.box_date('game_date')} IS NOT NULL GROUP BY 1"""

PLAYER_IDENTITIES_SQL = f"""
WITH d AS (SELECT DISTINCT {q.player_key('player')} AS player_key, team, {q.box_date('game_date')} AS game_date
           FROM player_box WHERE {q.box_date('game_date')} IS NOT NULL),
s AS (SELECT DISTINCT player_key FROM d GROUP BY player_key, game_date HAVING count(DISTINCT team) > 1)
SELECT d.player_key, d.team,
       CASE WHEN s.player_key IS NOT NULL THEN concat_ws('@', d.player_key, d.team) ELSE d.player_key END AS person_key,
       s.player_key IS NOT NULL AS shared, min(game_date) AS first_date, max(game_date) AS last_date, count(*) AS games
FROM d LEFT JOIN s ON s.player_key = d.player_key GROUP BY ALL"""
