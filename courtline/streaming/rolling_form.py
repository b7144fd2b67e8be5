"""Three-game rolling team means, kept current as box scores stream in.

A team's rolling means run over its season in date order, so a game that
arrives late changes the means of every later game of that team and
season. Its ratings also reach the opponent: the opponent's defensive and
net ratings for that game use this team's points. Teams are therefore
hashed into buckets, and each micro-batch

1. lands its parsed rows in a table partitioned by season and bucket
   (idempotently, by batch id),
2. finds the (season, bucket) pairs it reaches: those of the teams in the
   batch, of their opponents, and of teams that name a batch team as their
   opponent on that date,
3. recomputes the rolling means of every team in those pairs from all rows
   landed for them, with the opponents' rows their ratings need, and
4. replaces those pairs in the result table.

The result always equals the batch rolling team form over the rows read so
far. The bucket count sets the granularity of a refresh: more buckets mean
smaller rewrites per late row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType

from courtline.plans.form import ROLLING_TEAM_FORM_SQL, rolling_team_form
from courtline.plans.games import team_games, typed_team_box
from courtline.schemas import TEAM_BOX
from courtline.sources.sinks import land_batch, partition_values, read_partitions, replace_partitions
from courtline.sources.streams import read_raw_stream
from courtline.streaming.runner import StreamPaths, run_available, start

ROWS_TABLE = "rows"
RESULT_TABLE = "rolling_form"
STATS = ["pts", "ortg", "netrtg"]
DEFAULT_BUCKETS = 16
SCOPE = ["season", "bucket"]


def bucket_of(team, n_buckets: int) -> F.Column:
    """Bucket of a team code: a stable hash modulo ``n_buckets``."""
    team = F.col(team) if isinstance(team, str) else team
    return F.pmod(F.xxhash64(team), F.lit(n_buckets)).cast("int")


def bucketed_rows(raw: DataFrame, n_buckets: int) -> DataFrame:
    """Parsed, typed team box rows with their team's bucket."""
    return typed_team_box(raw).withColumn("bucket", bucket_of("team", n_buckets))


def _reached_scope(batch: DataFrame, season_rows: DataFrame, n_buckets: int) -> DataFrame:
    own = batch.select(*SCOPE)
    opponents = batch.select("season", bucket_of("opponent", n_buckets).alias("bucket"))
    naming = (season_rows.join(batch.select(F.col("team").alias("opponent"), "game_date").distinct(),
                               ["opponent", "game_date"], "left_semi").select(*SCOPE))
    return own.unionByName(opponents).unionByName(naming).distinct()


def rolling_form_of(scope_rows: DataFrame, season_rows: DataFrame, stats=STATS) -> DataFrame:
    """Rolling means of every team-game in ``scope_rows``.

    ``scope_rows`` holds all rows of the teams to compute, for whole
    seasons; ``season_rows`` holds rows of the same seasons in which the
    opponents' rows are found.
    """
    wanted = scope_rows.select(F.col("opponent").alias("team"), "game_date").distinct()
    opponent_rows = season_rows.join(wanted, ["team", "game_date"], "left_semi")
    games = team_games(scope_rows.unionByName(opponent_rows))
    rolled = rolling_team_form(games, stats)
    return rolled.join(scope_rows.select(*SCOPE).distinct(), SCOPE, "left_semi")


def start_rolling_form(spark: SparkSession, root: str, paths: StreamPaths, processing_time: str | None = None,
                       max_files_per_trigger: int | None = None, n_buckets: int = DEFAULT_BUCKETS) -> StreamingQuery:
    """Start the query keeping rolling team means over ``root``'s team_box stream."""
    rows = bucketed_rows(read_raw_stream(spark, root, "team_box", max_files_per_trigger), n_buckets)
    landed, result = paths.table(ROWS_TABLE), paths.table(RESULT_TABLE)
    landed_schema = rows.schema.add("batch_id", IntegerType())
    means = [f"{c}_rolling_avg" for c in STATS]

    def refresh(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.persist()
        try:
            seasons = partition_values(batch, ["season"])
            if not seasons:
                return
            land_batch(batch, landed, SCOPE, batch_id)
            # Whole seasons are read twice, each time for a few columns (who
            # names a batch team, and the opponents' rows), so both scans are
            # narrow; only the reached (season, bucket) folders are read whole.
            season_rows = read_partitions(session, landed, landed_schema, ["season"], seasons)
            scope = _reached_scope(batch, season_rows, n_buckets).persist()
            try:
                scope_rows = read_partitions(session, landed, landed_schema, SCOPE, partition_values(scope, SCOPE))
                out = rolling_form_of(scope_rows, season_rows).select("team", "game_date", *SCOPE, *means)
                replace_partitions(out, result, SCOPE, scope)
            finally:
                scope.unpersist()
        finally:
            batch.unpersist()

    return start(rows.writeStream.foreachBatch(refresh), paths.checkpoint(RESULT_TABLE), processing_time)


def read_rolling_form(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    schema = (bucketed_rows(spark.createDataFrame([], TEAM_BOX), 1).select("team", "game_date", *SCOPE)
              .withColumns({f"{c}_rolling_avg": F.lit(None).cast("double") for c in STATS}).schema)
    return spark.read.schema(schema).parquet(paths.table(RESULT_TABLE)).where(F.col("team").isNotNull())


def stream_rolling_team_form_job(spark: SparkSession, root: str) -> DataFrame:
    """Rolling team means kept by the stream over all of team_box."""
    paths = StreamPaths.fresh(spark, "stream_rolling_team_form")
    run_available(start_rolling_form(spark, root, paths))
    return read_rolling_form(spark, paths).select("team", "game_date", *[f"{c}_rolling_avg" for c in STATS])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the result the stream converges to.

STREAM_ROLLING_TEAM_FORM_SQL = f"""
SELECT team, game_date, pts_rolling_avg, ortg_rolling_avg, netrtg_rolling_avg
FROM ({ROLLING_TEAM_FORM_SQL})"""
