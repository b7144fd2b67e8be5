"""Distinct players over any span of seasons, from one small stored summary for each season.

A summary is a HyperLogLog sketch of the season's player keys. Its size doesn't depend on the
number of rows, sketches of several seasons can be merged, and a new season adds a row to the
table without touching the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.dates import parse_game_date, season_of
from courtline.functions.text import clean_player_name
from courtline.session import run_dir
from courtline.sources.sinks import write_table
from courtline.sources.tables import RawTables

# 2**14 registers: a standard error below one percent, in about 8 KB.
SKETCH_SIZE = 14


def season_summaries(player_box: DataFrame) -> DataFrame:
    """(season, players) with a sketch of the distinct player keys of each season."""
    rows = player_box.select(season_of(parse_game_date("game_date")).alias("season"), clean_player_name("player").alias("player_key"))
    return rows.where(F.col("season").isNotNull()).groupBy("season").agg(
        F.hll_sketch_agg("player_key", SKETCH_SIZE).alias("players"))


def players_by_season_range(summaries: DataFrame) -> DataFrame:
    """(first_season, last_season, approx_players) of every span between two seasons that have a summary."""
    seasons = F.array(*[F.lit(r["season"]) for r in summaries.select("season").distinct().orderBy("season").collect()]).cast("array<int>")
    firsts = F.filter(seasons, lambda s: s <= F.col("season"))
    lasts = F.filter(seasons, lambda s: s >= F.col("season"))
    return (summaries.withColumn("first_season", F.explode(firsts)).withColumn("last_season", F.explode(lasts))
            .groupBy("first_season", "last_season")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("players")).alias("approx_players")))


def players_by_season_range_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the summaries of all seasons and answer every span from them."""
    path = f"{run_dir(spark, 'players_by_season_range')}/summaries"
    write_table(season_summaries(RawTables(spark, root).player_box), path)
    return players_by_season_range(spark.read.parquet(path))
