"""Watch box scores and lines arrive, and report team-games that lack one of them.

A team-game is expected once a box row names the team, as itself or as the opponent, or an
odds row has its code. The stream keeps when each side of it was first scraped. A report says
what is late or missing at a given time, so it names a team-game as soon as its due time has
passed, without waiting for another row of it.

Only the earliest time counts, so repeated rows, other batches and another order of arrival
give the same table, and a stopped stream goes on from its checkpoint. Rows are kept by month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtline.plans.games import ODDS_CTE, TYPED_TEAM_BOX_CTE, odds_with_codes, typed_team_box
from courtline.sources.sinks import upsert_partitions
from courtline.sources.streams import read_raw_stream
from courtline.sources.tables import read_raw
from courtline.streaming.runner import StreamPaths, run_available, start

KEYS = ["team", "game_date"]
ARRIVALS = "arrivals"
ARRIVALS_SCHEMA = "team string, game_date date, box_at timestamp_ntz, line_at timestamp_ntz, month string"
# Days after a game's date by which its box row and its line are due.
DUE_DAYS = 7


def sightings(team_box: DataFrame, odds_lines: DataFrame, codes: DataFrame) -> DataFrame:
    """(team, game_date, box_at, line_at): every row that mentions a team-game, with the time of what it brings."""
    none = F.lit(None).cast("timestamp_ntz")
    box = typed_team_box(team_box).select("game_date", F.explode(F.array(
        F.struct("team", F.col("scraped_at").alias("box_at")), F.struct(F.col("opponent").alias("team"), none.alias("box_at"))))
        .alias("side")).select("side.team", "game_date", "side.box_at", none.alias("line_at"))
    lines = (odds_with_codes(odds_lines, codes).where(F.col("code").isNotNull() & F.col("game_date").isNotNull())
             .select(F.col("code").alias("team"), "game_date", none.alias("box_at"), F.col("scraped_at").alias("line_at")))
    return box.unionByName(lines)


def start_arrivals(spark: SparkSession, root: str, paths: StreamPaths, processing_time: str | None = None,
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the first scrape of each side of every team-game current."""
    box, odds = (read_raw_stream(spark, root, name, max_files_per_trigger) for name in ("team_box", "odds_lines"))
    first = (sightings(box, odds, read_raw(spark, root, "team_codes")).groupBy(*KEYS)
             .agg(F.min("box_at").alias("box_at"), F.min("line_at").alias("line_at"))
             .withColumn("month", F.date_format("game_date", "yyyy-MM")))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            upsert_partitions(batch.sparkSession, paths.table(ARRIVALS), batch, KEYS, ["month"])
        finally:
            batch.unpersist()
    return start(first.writeStream.outputMode("update").foreachBatch(upsert), paths.checkpoint(ARRIVALS), processing_time)


def incomplete_games(arrivals: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """(team, game_date, box_status, line_status) of team-games with a late or missing side.

    With ``now``, only what was due by then is reported; without, nothing more is expected.
    """
    due = F.date_add("game_date", DUE_DAYS).cast("timestamp_ntz")

    def status(at: str) -> Column:
        return F.when(F.col(at).isNull(), "missing").when(F.col(at) > due, "late").otherwise("ok")
    rows = arrivals if now is None else arrivals.where(due < F.lit(now).cast("timestamp_ntz"))
    return (rows.select(*KEYS, status("box_at").alias("box_status"), status("line_at").alias("line_status"))
            .where("box_status <> 'ok' or line_status <> 'ok'"))


def read_arrivals(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.schema(ARRIVALS_SCHEMA).parquet(paths.table(ARRIVALS))


def stream_incomplete_games_job(spark: SparkSession, root: str) -> DataFrame:
    """Read both tables as streams to their end and report every team-game with a late or missing side."""
    paths = StreamPaths.fresh(spark, "stream_incomplete_games")
    run_available(start_arrivals(spark, root, paths))
    return incomplete_games(read_arrivals(spark, paths))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the report that the stream converges to.

STREAM_INCOMPLETE_GAMES_SQL = "WITH " + TYPED_TEAM_BOX_CTE + "," + ODDS_CTE + f""",
lines AS (SELECT code AS team, game_date, min(scraped_at) AS at FROM odds WHERE code IS NOT NULL AND game_date IS NOT NULL GROUP BY ALL),
boxes AS (SELECT team, game_date, min(scraped_at) AS at FROM tb GROUP BY ALL),
expected AS (SELECT team, game_date FROM tb UNION SELECT opponent, game_date FROM tb UNION SELECT team, game_date FROM lines),
judged AS (
  SELECT e.team, e.game_date,
         CASE WHEN b.at IS NULL THEN 'missing' WHEN b.at > e.game_date + INTERVAL {DUE_DAYS} DAY THEN 'late' ELSE 'ok' END AS box_status,
         CASE WHEN l.at IS NULL THEN 'missing' WHEN l.at > e.game_date + INTERVAL {DUE_DAYS} DAY THEN 'late' ELSE 'ok' END AS line_status
  FROM expected e LEFT JOIN boxes b USING (team, game_date) LEFT JOIN lines l USING (team, game_date))
SELECT * FROM judged WHERE box_status <> 'ok' OR line_status <> 'ok'"""
