"""Parsing and cleaning jobs: match-ups, seasons, odds dates, codes, names.

Each job is a single projection (or one aggregate) over one scan, so it
runs as one stage with no shuffle beyond the aggregate's.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.dates import odds_game_date, parse_game_date, season_from_label, season_of
from courtline.functions.formulas import defensive_rebound_share, league_factor, value_of_possession
from courtline.functions.ids import game_id
from courtline.functions.matchup import split_match_up, split_match_up_lenient
from courtline.functions.text import (alias_team_code, clean_player_name, strip_ws, to_number,
                                      to_number_or_zero)
from courtline.plans import sqltext as q
from courtline.plans.games import quarantined_team_box
from courtline.schemas import BOX_STATS, TEXT_STATS
from courtline.session import run_dir
from courtline.sources.sinks import write_table
from courtline.sources.tables import RawTables


def parsed_match_ups(team_box: DataFrame) -> DataFrame:
    """src_row, team, opponent, location of rows whose match-up parses."""
    mu = split_match_up("match_up")
    return (team_box.select("src_row", mu.alias("mu")).where(F.col("mu").isNotNull())
            .select("src_row", "mu.team", "mu.opponent", "mu.location"))


def malformed_match_ups(team_box: DataFrame) -> DataFrame:
    """src_row and raw text of rows whose match-up does not parse."""
    return team_box.where(split_match_up("match_up").isNull()).select("src_row", "match_up")


def parse_matchup_job(spark: SparkSession, root: str) -> DataFrame:
    """Strict match-up split; malformed rows are written to a quarantine table."""
    t = RawTables(spark, root)
    write_table(malformed_match_ups(t.team_box), os.path.join(run_dir(spark, "parse_matchup"), "quarantine"))
    return parsed_match_ups(t.team_box)


def parse_matchup_lenient_job(spark: SparkSession, root: str) -> DataFrame:
    """Lenient match-up split: unknown forms give three empty strings."""
    mu = split_match_up_lenient("match_up")
    return (RawTables(spark, root).team_box.select("src_row", mu.alias("mu"))
            .select("src_row", "mu.team", "mu.opponent", "mu.location"))


def season_of_date_job(spark: SparkSession, root: str) -> DataFrame:
    """Season label of each team box row whose date parses."""
    d = parse_game_date("game_date")
    return (RawTables(spark, root).team_box.select("src_row", d.alias("game_date"))
            .where(F.col("game_date").isNotNull())
            .select("src_row", "game_date", season_of("game_date").alias("season")))


def season_from_label_job(spark: SparkSession, root: str) -> DataFrame:
    """Integer season of each league-average label."""
    return RawTables(spark, root).league_averages.select(
        "rk", "season", season_from_label("season").alias("season_year"))


def odds_game_dates_job(spark: SparkSession, root: str) -> DataFrame:
    """Calendar date of each odds row."""
    return RawTables(spark, root).odds_lines.select(
        "src_row", "season", "date", odds_game_date("season", "date").alias("game_date"))


def odds_team_codes_job(spark: SparkSession, root: str) -> DataFrame:
    """Team code of each odds row's city and whether its venue side is V or H."""
    t = RawTables(spark, root)
    dictionary = t.team_codes.select(F.col("city").alias("team"), "code")
    return (t.odds_lines.join(dictionary, "team", "left")
            .select("src_row", F.col("team").alias("city"), "code", "vh",
                    F.coalesce(F.col("vh").isin("V", "H"), F.lit(False)).alias("side_ok")))


def standardize_team_codes_job(spark: SparkSession, root: str) -> DataFrame:
    """Both sides of every parsed match-up with the team-code aliases applied."""
    parsed = parsed_match_ups(RawTables(spark, root).team_box)
    return parsed.select("src_row", F.col("team").alias("raw_team"), F.col("opponent").alias("raw_opponent"),
                         alias_team_code("team").alias("team"), alias_team_code("opponent").alias("opponent"))


def player_name_keys(player_box: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every distinct raw name of box scores and ratings with its cleaned key."""
    names = (player_box.select(F.col("player").alias("raw_name"), F.lit(True).alias("in_box"),
                               F.lit(False).alias("in_ratings"))
             .unionByName(ratings.select(F.col("player_name").alias("raw_name"), F.lit(False).alias("in_box"),
                                         F.lit(True).alias("in_ratings"))))
    return (names.groupBy("raw_name").agg(F.max("in_box").alias("in_box"), F.max("in_ratings").alias("in_ratings"))
            .select("raw_name", clean_player_name("raw_name").alias("player_key"), "in_box", "in_ratings"))


def clean_player_names_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return player_name_keys(t.player_box, t.player_ratings)


def game_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Shared game id of each parsed team box row, from the aliased codes."""
    mu = split_match_up("match_up")
    rows = (RawTables(spark, root).team_box
            .select("src_row", mu.alias("mu"), parse_game_date("game_date").alias("game_date"))
            .where(F.col("mu").isNotNull() & F.col("game_date").isNotNull())
            .select("src_row", alias_team_code("mu.team").alias("team"),
                    alias_team_code("mu.opponent").alias("opponent"), "game_date"))
    return rows.withColumn("game_id", game_id("game_date", "team", "opponent"))


def league_constants(league: DataFrame) -> DataFrame:
    """Per league-average row: season_year, factor, vop and drbp."""
    return league.select(
        season_from_label("season").alias("season_year"),
        league_factor("ast", "ft", "fg").alias("factor"),
        value_of_possession("pts", "fga", "orb", "tov", "fta").alias("vop"),
        defensive_rebound_share("trb", "orb").alias("drbp"))


def league_constants_job(spark: SparkSession, root: str) -> DataFrame:
    return league_constants(RawTables(spark, root).league_averages)


def numeric_fill_job(spark: SparkSession, root: str) -> DataFrame:
    """Minutes and percents of player rows as numbers, non-numbers as zero."""
    cols = TEXT_STATS
    filled = sum((to_number(c).isNull().cast("int") for c in cols), F.lit(0))
    return RawTables(spark, root).player_box.select(
        "src_row", *[to_number_or_zero(c).alias(c) for c in cols], filled.cast("int").alias("n_filled"))


# Team box columns profiled by null_profile, with their typed data type.
PROFILED_COLUMNS = ([("team", "string"), ("match_up", "string"), ("game_date", "string"), ("wl", "string")]
                    + [(c, "double" if c in TEXT_STATS else "int") for c in BOX_STATS])


def null_profile(team_box: DataFrame) -> DataFrame:
    """Missing values per column after coercion, and their total, in one scan."""
    counts = team_box.agg(*[
        F.count_if((to_number(c).isNull()) if kind == "double" else F.col(c).isNull()).alias(c)
        for c, kind in PROFILED_COLUMNS])
    kinds = F.create_map(*[x for c, kind in PROFILED_COLUMNS for x in (F.lit(c), F.lit(kind))])
    per_column = (counts.unpivot([], [c for c, _ in PROFILED_COLUMNS], "column_name", "nulls")
                  .select("column_name", kinds[F.col("column_name")].alias("data_type"), "nulls"))
    total = counts.select(F.lit("__total__").alias("column_name"), F.lit("").alias("data_type"),
                          sum((F.col(c) for c, _ in PROFILED_COLUMNS), F.lit(0)).cast("bigint").alias("nulls"))
    return per_column.unionByName(total)


def null_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return null_profile(RawTables(spark, root).team_box)


def dedupe_player_rows(player_box: DataFrame) -> DataFrame:
    """First scraped row per exact (player, team, game_date) text and the copy count.

    An aggregate rather than a window: partial aggregation drops repeats
    before the shuffle, and the hot name splits by team and date.
    """
    return player_box.groupBy("player", "team", "game_date").agg(
        F.min("src_row").alias("src_row"), F.count(F.lit(1)).alias("n_copies"))


def dedupe_player_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_player_rows(RawTables(spark, root).player_box)


def quarantine_team_box_job(spark: SparkSession, root: str) -> DataFrame:
    return quarantined_team_box(RawTables(spark, root).team_box)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_MU_SQL = f"SELECT src_row, {q.match_up_cols('match_up')} FROM team_box"

PARSE_MATCHUP_SQL = f"SELECT * FROM ({_MU_SQL}) WHERE location IS NOT NULL"

PARSE_MATCHUP_LENIENT_SQL = f"""
SELECT src_row, coalesce(team, '') AS team, coalesce(opponent, '') AS opponent,
       coalesce(location, '') AS location FROM ({_MU_SQL})"""

SEASON_OF_DATE_SQL = f"""
SELECT src_row, game_date, {q.season('game_date')} AS season
FROM (SELECT src_row, {q.box_date('game_date')} AS game_date FROM team_box) WHERE game_date IS NOT NULL"""

SEASON_FROM_LABEL_SQL = """
SELECT rk, season, CASE WHEN regexp_full_match(split_part(season, '-', 2), '[0-9]{2}')
                        THEN CAST(split_part(season, '-', 2) AS INTEGER) + 2000 END AS season_year
FROM league_averages"""

ODDS_GAME_DATES_SQL = f"SELECT src_row, season, date, {q.odds_date('season', 'date')} AS game_date FROM odds_lines"

ODDS_TEAM_CODES_SQL = """
SELECT l.src_row, l.team AS city, c.code, l.vh, coalesce(l.vh IN ('V', 'H'), false) AS side_ok
FROM odds_lines l LEFT JOIN team_codes c ON l.team = c.city"""

STANDARDIZE_TEAM_CODES_SQL = f"""
SELECT src_row, team AS raw_team, opponent AS raw_opponent, {q.alias_code('team')} AS team,
       {q.alias_code('opponent')} AS opponent FROM ({PARSE_MATCHUP_SQL})"""

CLEAN_PLAYER_NAMES_SQL = f"""
SELECT raw_name, {q.player_key('raw_name')} AS player_key, bool_or(in_box) AS in_box, bool_or(in_ratings) AS in_ratings
FROM (SELECT player AS raw_name, true AS in_box, false AS in_ratings FROM player_box
      UNION ALL SELECT player_name, false, true FROM player_ratings)
GROUP BY raw_name"""

GAME_IDS_SQL = f"""
SELECT src_row, team, opponent, game_date, {q.game_id('game_date', 'team', 'opponent')} AS game_id
FROM (SELECT src_row, {q.alias_code('team')} AS team, {q.alias_code('opponent')} AS opponent, game_date
      FROM (SELECT src_row, {q.match_up_cols('match_up')}, {q.box_date('game_date')} AS game_date FROM team_box)
      WHERE location IS NOT NULL AND game_date IS NOT NULL)"""

LEAGUE_CONSTANTS_SQL = """
SELECT CASE WHEN regexp_full_match(split_part(season, '-', 2), '[0-9]{2}')
            THEN CAST(split_part(season, '-', 2) AS INTEGER) + 2000 END AS season_year,
       2.0 / 3.0 - ast * ft / nullif(4.0 * fg * fg, 0) AS factor,
       pts / nullif(fga - orb + tov + CAST(0.44 AS DOUBLE) * fta, 0) AS vop,
       (trb - orb) / nullif(trb, 0) AS drbp
FROM league_averages"""

NUMERIC_FILL_SQL = ("SELECT src_row, " + ", ".join(f"{q.number_or_zero(c)} AS {c}" for c in TEXT_STATS)
                    + ", CAST(" + " + ".join(f"CASE WHEN {q.number(c)} IS NULL THEN 1 ELSE 0 END" for c in TEXT_STATS)
                    + " AS INTEGER) AS n_filled FROM player_box")

NULL_PROFILE_SQL = "\nUNION ALL ".join(
    [f"SELECT '{c}' AS column_name, '{kind}' AS data_type, CAST(count(*) FILTER (WHERE "
     + (f"{q.number(c)} IS NULL" if kind == "double" else f"{c} IS NULL") + ") AS BIGINT) AS nulls FROM team_box"
     for c, kind in PROFILED_COLUMNS]
    + ["SELECT '__total__', '', CAST(" + " + ".join(
        f"count(*) FILTER (WHERE " + (f"{q.number(c)} IS NULL" if kind == "double" else f"{c} IS NULL") + ")"
        for c, kind in PROFILED_COLUMNS) + " AS BIGINT) FROM team_box"])

DEDUPE_PLAYER_ROWS_SQL = """
SELECT player, team, game_date, min(src_row) AS src_row, count(*) AS n_copies
FROM player_box GROUP BY player, team, game_date"""

QUARANTINE_TEAM_BOX_SQL = f"""
WITH p AS (SELECT src_row, match_up, game_date, {q.match_up_cols('match_up')},
                  {q.box_date('game_date')} AS parsed_date FROM team_box)
SELECT src_row, match_up, game_date,
       CASE WHEN location IS NULL THEN 'malformed match_up' ELSE 'unparseable game_date' END AS reason
FROM p WHERE location IS NULL OR parsed_date IS NULL"""
