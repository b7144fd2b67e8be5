"""Groups of players who often fill a team's top six together.

A line-up has at most six players, so at most 57 groups of two or more: they are written out
and counted. Equal line-ups of a team and season are put together first, which is what most
games of a settled team come down to.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.plans.players import TOP_PLAYERS, top_player_rows
from courtline.sources.sinks import write_parallelism
from courtline.sources.tables import RawTables

TEAM_SEASON = ["team", "season"]
# A group counts if it is in this many of its team's line-ups of the season, and in this share of them.
LEAST_GAMES, LEAST_SHARE = 2, 0.1
# Tasks that count groups, for each shuffle partition of the session: a line-up becomes up to 57 groups.
LINEUP_SPREAD = 8


def lineups(player_box: DataFrame) -> DataFrame:
    """(team, season, players, won) of each team and date: its distinct top-six players, sorted."""
    return (top_player_rows(player_box).groupBy("team", "season", "game_date")
            .agg(F.array_sort(F.collect_set("player_key")).alias("players"),
                 F.coalesce(F.bool_or((F.col("slot") == 1) & (F.col("wl") == "W")), F.lit(False)).alias("won")))


def groups_of(players: Column, most: int = TOP_PLAYERS) -> Column:
    """All groups of two or more of up to ``most`` players, in the players' order."""
    groups = [F.when(F.size(players) > places[-1], F.array(*[F.get(players, F.lit(i)) for i in places]))
              for size in range(2, most + 1) for places in combinations(range(most), size)]
    return F.array_compact(F.array(*groups))


def frequent_lineups(lineups: DataFrame, least_games: int = LEAST_GAMES, least_share: float = LEAST_SHARE) -> DataFrame:
    """(team, season, players, games, share, wins) of every group that is often together.

    Line-ups are dealt by team and season, so their many groups are counted where they are written out.
    """
    tasks = LINEUP_SPREAD * write_parallelism(lineups)
    equal = lineups.repartition(tasks, *TEAM_SEASON).groupBy(*TEAM_SEASON, "players").agg(F.count(F.lit(1)).alias("n"), F.count_if("won").alias("won"))
    totals = equal.groupBy(*TEAM_SEASON).agg(F.sum("n").alias("all_games"))
    groups = (equal.select(*TEAM_SEASON, "n", "won", F.explode(groups_of(F.col("players"))).alias("players"))
              .groupBy(*TEAM_SEASON, "players").agg(F.sum("n").alias("games"), F.sum("won").alias("wins")))
    return (groups.where(F.col("games") >= least_games).join(totals, TEAM_SEASON)
            .withColumn("share", F.col("games") / F.col("all_games")).where(F.col("share") >= least_share)
            .select(*TEAM_SEASON, "players", "games", "share", "wins"))


def frequent_lineups_job(spark: SparkSession, root: str) -> DataFrame:
    return frequent_lineups(lineups(RawTables(spark, root).player_box))
