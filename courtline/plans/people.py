"""Who is meant by a name in box scores and ratings: links to the stable ids of the rosters.

A name is compared with the roster of its own season and team only, some fifteen people, so a
few letters of difference single out one of them, and namesakes on other teams don't disturb.
"""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.dates import parse_game_date, season_of
from courtline.functions.text import alias_team_code, clean_player_name, strip_ws
from courtline.operators.dealing import deal
from courtline.plans import sqltext as q
from courtline.session import run_dir
from courtline.sources.sinks import write_table
from courtline.sources.tables import RawTables

# One-letter changes up to which a name may differ from the roster's.
MOST_CHANGES = 2
LINK_KEYS = ["source", "name", "team", "season"]


@cache
def _accented_capitals() -> tuple[str, str]:
    """Capitals that are a plain letter with marks, and those plain letters in the same order."""
    pairs = [(chr(c), unicodedata.normalize("NFD", chr(c))[0]) for c in range(0xC0, 0x1F00)]
    pairs = [(accented, plain) for accented, plain in pairs if plain != accented and "A" <= plain <= "Z"]
    return "".join(a for a, _ in pairs), "".join(p for _, p in pairs)


def comparable_name(name) -> Column:
    """The player key without accents and without a last II, III or IV."""
    accented, plain = _accented_capitals()
    marks = "".join(map(chr, range(0x300, 0x370)))  # marks written as characters of their own are dropped
    key = F.translate(clean_player_name(name), accented + marks, plain)
    return strip_ws(F.regexp_replace(key, r"\s(II|III|IV)$", ""))


def names_used(player_box: DataFrame, ratings: DataFrame) -> DataFrame:
    """(source, name, team, season): every distinct writing of a name, as a team had it in a season."""
    box = player_box.select(F.lit("box").alias("source"), F.col("player").alias("name"), "team",
                            season_of(parse_game_date("game_date")).alias("season"))
    rated = ratings.select(F.lit("ratings").alias("source"), F.col("player_name").alias("name"), "team", "season")
    return box.where(F.col("season").isNotNull()).union(rated).distinct()


def identify_players(names: DataFrame, rosters: DataFrame, most_changes: int = MOST_CHANGES,
                     tasks: int | None = None) -> DataFrame:
    """``names`` with player_id, distance and status.

    The nearest person on the roster within ``most_changes`` one-letter changes is meant:
    'exact' without a change, else 'near'. With several equally near the name is 'ambiguous',
    with none it is 'unknown', and both have no id. ``tasks`` is the number of tasks that
    compare the people found, if it is not the session's.
    """
    people = rosters.select("season", alias_team_code("team").alias("_team"), "player_id",
                            comparable_name("player_name").alias("_known")).distinct()
    asked = names.withColumns({"_team": alias_team_code("team"), "_asked": comparable_name("name")})
    changes = F.levenshtein("_asked", "_known", most_changes)
    near = asked.join(people, ["season", "_team"]).withColumn("distance", changes).where(F.col("distance") >= 0)
    near = (deal(near, tasks, *LINK_KEYS).groupBy(*LINK_KEYS).agg(F.min("distance").alias("distance"),
                                     F.collect_set(F.struct("distance", "player_id")).alias("_found")))
    nearest = F.filter("_found", lambda p: p["distance"] == F.col("distance"))
    found = near.select(*LINK_KEYS, "distance", F.size(nearest).alias("_people"), nearest[0]["player_id"].alias("player_id"))
    one = F.col("_people") == 1
    return names.join(found, LINK_KEYS, "left").select(
        *LINK_KEYS, F.when(one, F.col("player_id")).alias("player_id"), F.when(one, F.col("distance")).alias("distance"),
        F.when(one & (F.col("distance") == 0), "exact").when(one, "near").when(F.col("_people") > 1, "ambiguous")
        .otherwise("unknown").alias("status"))


def identify_players_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the link table from names to people, partitioned by season, and read it back."""
    t = RawTables(spark, root)
    links = identify_players(names_used(t.player_box, t.player_ratings), t.rosters)
    path = write_table(links, f"{run_dir(spark, 'identify_players')}/links", partition_by=["season"])
    return spark.read.schema(links.schema).parquet(path).select(*links.columns)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).


def _comparable_sql(name: str) -> str:
    return q.strip(rf"regexp_replace(strip_accents({q.player_key(name)}), '\s(II|III|IV)$', '')")


IDENTIFY_PLAYERS_SQL = f"""
WITH names AS (
  SELECT DISTINCT * FROM (
    SELECT 'box' AS source, player AS name, team, {q.season(q.box_date('game_date'))} AS season FROM player_box
    UNION ALL SELECT 'ratings', player_name, team, season FROM player_ratings) WHERE season IS NOT NULL),
near AS (
  SELECT n.source, n.name, n.team, n.season, r.player_id,
         min(levenshtein({_comparable_sql('n.name')}, {_comparable_sql('r.player_name')})) AS distance
  FROM names n JOIN rosters r ON r.season = n.season AND {q.alias_code('r.team')} = {q.alias_code('n.team')}
  GROUP BY ALL HAVING distance <= {MOST_CHANGES}),
nearest AS (SELECT *, rank() OVER (PARTITION BY source, name, team, season ORDER BY distance) AS place FROM near),
found AS (
  SELECT source, name, team, season, count(*) AS people, min(player_id) AS player_id, min(distance) AS distance
  FROM nearest WHERE place = 1 GROUP BY ALL)
SELECT n.source, n.name, n.team, n.season, CASE WHEN people = 1 THEN player_id END AS player_id,
       CAST(CASE WHEN people = 1 THEN distance END AS INTEGER) AS distance,
       CASE WHEN people = 1 AND distance = 0 THEN 'exact' WHEN people = 1 THEN 'near' WHEN people > 1 THEN 'ambiguous'
            ELSE 'unknown' END AS status
FROM names n LEFT JOIN found f USING (source, name, team, season)"""
