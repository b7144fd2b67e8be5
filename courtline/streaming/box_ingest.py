"""Streaming ingest of team box scores: the latest scraped version of each team-game.

Rows arrive in any order and are scraped again later (corrections, late
pages). A streaming aggregation keyed by team and date keeps, in the state
store, the version with the latest ``scraped_at`` (ties: larger
``src_row``) and the number of rows seen. Each micro-batch emits only the
keys it changed (update mode), and those replace their stored rows in a
Parquet table partitioned by game date. Rows whose match-up or date does
not parse go to a quarantine table through a second query with its own
checkpoint.

The aggregation combines rows per key before the shuffle, so a key seen
many times in one batch costs one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtline.plans.games import TYPED_TEAM_BOX_CTE, quarantined_team_box, typed_team_box
from courtline.schemas import TEAM_BOX
from courtline.sources.sinks import upsert_partitions
from courtline.sources.streams import read_raw_stream
from courtline.streaming.runner import StreamPaths, run_available, start

KEYS = ["team", "game_date"]
VERSIONS_TABLE = "team_games"
QUARANTINE_TABLE = "quarantine"


def latest_versions(typed: DataFrame) -> DataFrame:
    """Per team and date: the latest scraped row and ``n_versions``, the rows seen.

    Works on a batch or a streaming DataFrame of typed team box rows.
    """
    values = [c for c in typed.columns if c not in KEYS]
    latest = F.max_by(F.struct(*values), F.struct("scraped_at", "src_row"))
    return (typed.groupBy(*KEYS).agg(latest.alias("_latest"), F.count(F.lit(1)).alias("n_versions"))
            .select(*KEYS, "_latest.*", "n_versions"))


def versions_schema(spark: SparkSession):
    return latest_versions(typed_team_box(spark.createDataFrame([], TEAM_BOX))).schema


def start_box_ingest(spark: SparkSession, root: str, paths: StreamPaths, processing_time: str | None = None,
                     max_files_per_trigger: int | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the versions query and the quarantine query over ``root``'s team_box."""
    raw = read_raw_stream(spark, root, "team_box", max_files_per_trigger)
    table = paths.table(VERSIONS_TABLE)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            upsert_partitions(batch.sparkSession, table, batch, KEYS, ["game_date"])
        finally:
            batch.unpersist()

    versions = start(latest_versions(typed_team_box(raw)).writeStream.outputMode("update").foreachBatch(upsert),
                     paths.checkpoint(VERSIONS_TABLE), processing_time)
    quarantine = start(quarantined_team_box(raw).writeStream.format("parquet")
                       .option("path", paths.table(QUARANTINE_TABLE)),
                       paths.checkpoint(QUARANTINE_TABLE), processing_time)
    return versions, quarantine


def read_versions(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The ingested team-games: one row per team and date."""
    return spark.read.schema(versions_schema(spark)).parquet(paths.table(VERSIONS_TABLE))


def stream_box_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Ingest team_box as a stream into a fresh table and return the latest version per team-game."""
    paths = StreamPaths.fresh(spark, "stream_box_ingest")
    run_available(*start_box_ingest(spark, root, paths))
    return read_versions(spark, paths).select("team", "game_date", "src_row", "scraped_at", "pts", "pf",
                                              "n_versions")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the table the stream converges to.

STREAM_BOX_INGEST_SQL = "WITH " + TYPED_TEAM_BOX_CTE + """
SELECT team, game_date, src_row, scraped_at, pts, pf, n_versions FROM (
  SELECT *, count(*) OVER (PARTITION BY team, game_date) AS n_versions,
         row_number() OVER (PARTITION BY team, game_date ORDER BY scraped_at DESC, src_row DESC) AS rn
  FROM tb) WHERE rn = 1"""
