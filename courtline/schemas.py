"""Declared schemas of the raw tables, as they are scraped.

Percent and minute columns stay text on read: they carry ``DNP``, ``-``
and empty strings, which the cleaning functions turn into nulls.
"""

from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

# The twenty box-score stat columns, in scraped order.
BOX_STATS = ["min", "pts", "fgm", "fga", "fgp", "three_pm", "three_pa", "three_pp",
             "ftm", "fta", "ftp", "oreb", "dreb", "reb", "ast", "stl", "blk", "tov",
             "pf", "plus_minus"]
# Stat columns scraped as text.
TEXT_STATS = ["min", "fgp", "three_pp", "ftp"]
# Stat columns scraped as integers.
INT_STATS = [c for c in BOX_STATS if c not in TEXT_STATS]
# The eighteen player rating measures.
RATING_MEASURES = ["poss", "mp", "raptor_box_offense", "raptor_box_defense", "raptor_box_total",
                   "raptor_onoff_offense", "raptor_onoff_defense", "raptor_onoff_total",
                   "raptor_offense", "raptor_defense", "raptor_total", "war_total",
                   "war_reg_season", "war_playoffs", "predator_offense", "predator_defense",
                   "predator_total", "pace_impact"]
# League-average measures, per team-game.
LEAGUE_MEASURES = ["mp", "fg", "fga", "three_p", "three_pa", "ft", "fta", "orb", "drb", "trb",
                   "ast", "stl", "blk", "tov", "pf", "pts", "fg_pct", "three_pct", "ft_pct",
                   "pace", "efg_pct", "tov_pct", "orb_pct", "ft_per_fga", "ortg"]


def _stats_fields():
    return [StructField(c, StringType() if c in TEXT_STATS else IntegerType()) for c in BOX_STATS]


TEAM_BOX = StructType(
    [StructField("src_row", LongType()), StructField("team", StringType()),
     StructField("match_up", StringType()), StructField("game_date", StringType()),
     StructField("wl", StringType())]
    + _stats_fields()
    + [StructField("scraped_at", TimestampNTZType())])

PLAYER_BOX = StructType(
    [StructField("src_row", LongType()), StructField("player", StringType()),
     StructField("team", StringType()), StructField("match_up", StringType()),
     StructField("game_date", StringType()), StructField("wl", StringType())]
    + _stats_fields()
    + [StructField("fp", DoubleType()), StructField("scraped_at", TimestampNTZType())])

ODDS_LINES = StructType(
    [StructField("src_row", LongType()), StructField("season", IntegerType()),
     StructField("date", IntegerType()), StructField("rot", IntegerType()),
     StructField("vh", StringType()), StructField("team", StringType())]
    + [StructField(c, IntegerType()) for c in ["q1", "q2", "q3", "q4", "final"]]
    + [StructField(c, StringType()) for c in ["open", "close", "ml", "h2"]]
    + [StructField("scraped_at", TimestampNTZType())])

PLAYER_RATINGS = StructType(
    [StructField("player_name", StringType()), StructField("team", StringType()),
     StructField("season", IntegerType()), StructField("season_type", StringType())]
    + [StructField(c, DoubleType()) for c in RATING_MEASURES])

LEAGUE_AVERAGES = StructType(
    [StructField("rk", IntegerType()), StructField("season", StringType()),
     StructField("lg", StringType()), StructField("age", DoubleType()),
     StructField("ht", StringType()), StructField("wt", IntegerType()),
     StructField("g", IntegerType())]
    + [StructField(c, DoubleType()) for c in LEAGUE_MEASURES])

TEAM_CODES = StructType([StructField("city", StringType()), StructField("code", StringType())])

STAT_PAGES = StructType(
    [StructField("page_id", LongType()), StructField("url", StringType()),
     StructField("fetched_at", TimestampNTZType()), StructField("html", StringType())])

ROSTERS = StructType(
    [StructField("roster_row", LongType()), StructField("season", IntegerType()),
     StructField("team", StringType()), StructField("player_id", LongType()),
     StructField("player_name", StringType()), StructField("position", StringType()),
     StructField("born", DateType())])

RAW_SCHEMAS = {
    "rosters": ROSTERS,
    "team_box": TEAM_BOX,
    "player_box": PLAYER_BOX,
    "odds_lines": ODDS_LINES,
    "player_ratings": PLAYER_RATINGS,
    "league_averages": LEAGUE_AVERAGES,
    "team_codes": TEAM_CODES,
    "stat_pages": STAT_PAGES,
}
