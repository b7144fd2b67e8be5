"""Player box rows merged into a table keyed by player, team and date.

The player key is the cleaned name (upper case, dots, ' JR' and ' SR'
removed, ends stripped), so a re-scrape that spells the name differently
still lands on the same key. Per key the newest scrape wins (latest
``scraped_at``, ties: larger ``src_row``); a re-scrape replaces, never
duplicates, and applying the same batch twice changes nothing. Rows whose
date does not parse are skipped.

The table is Parquet partitioned by game date, and a batch rewrites only
the dates it reaches. :func:`merge_player_rows` applies one batch of raw
rows; :func:`start_player_upserts` applies a stream of them, one merge per
micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtline.functions.dates import parse_game_date
from courtline.functions.text import clean_player_name
from courtline.plans import sqltext as q
from courtline.schemas import PLAYER_BOX
from courtline.sources.sinks import upsert_partitions
from courtline.sources.streams import read_raw_stream
from courtline.streaming.runner import StreamPaths, run_available, start

KEYS = ["player_key", "team", "game_date"]


def newest_first() -> list:
    """Newest scrape first; src_row breaks ties."""
    return [F.col("scraped_at").desc(), F.col("src_row").desc()]


TABLE = "player_games"


def player_game_rows(raw: DataFrame) -> DataFrame:
    """Raw player box rows keyed for the merge; rows with an unparseable date dropped."""
    rest = [c for c in raw.columns if c not in ("src_row", "team", "game_date", "scraped_at")]
    return (raw.select(clean_player_name("player").alias("player_key"), "team",
                       parse_game_date("game_date").alias("game_date"), "src_row", "scraped_at",
                       *[F.col(c) for c in rest])
            .where(F.col("game_date").isNotNull() & F.col("player_key").isNotNull() & F.col("team").isNotNull()))


def table_schema(spark: SparkSession):
    return player_game_rows(spark.createDataFrame([], PLAYER_BOX)).schema


def merge_player_rows(spark: SparkSession, table: str, raw: DataFrame) -> None:
    """Merge one batch of raw player box rows into the table at ``table``."""
    upsert_partitions(spark, table, player_game_rows(raw), KEYS, ["game_date"], newest_first())


def read_player_games(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(table_schema(spark)).parquet(table)


def start_player_upserts(spark: SparkSession, root: str, paths: StreamPaths, processing_time: str | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Merge ``root``'s player_box, read as a stream, into the table, batch by batch."""
    raw = read_raw_stream(spark, root, "player_box", max_files_per_trigger)
    table = paths.table(TABLE)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            merge_player_rows(batch.sparkSession, table, batch)
        finally:
            batch.unpersist()

    return start(raw.writeStream.foreachBatch(merge), paths.checkpoint(TABLE), processing_time)


def upsert_player_games_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge all of player_box into an initially empty table; one row per player key, team and date."""
    paths = StreamPaths.fresh(spark, "upsert_player_games")
    run_available(start_player_upserts(spark, root, paths))
    return read_player_games(spark, paths.table(TABLE)).select("player_key", "team", "game_date", "src_row",
                                                               "scraped_at", "pts")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the table after every row has been merged.

UPSERT_PLAYER_GAMES_SQL = f"""
WITH p AS (SELECT {q.player_key('player')} AS player_key, team, {q.box_date('game_date')} AS game_date,
                  src_row, scraped_at, pts FROM player_box)
SELECT player_key, team, game_date, src_row, scraped_at, pts FROM p
WHERE game_date IS NOT NULL AND player_key IS NOT NULL AND team IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_key, team, game_date ORDER BY scraped_at DESC, src_row DESC) = 1"""
