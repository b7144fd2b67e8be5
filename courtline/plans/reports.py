"""Data-quality and betting-line reports over the raw and graded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.dates import odds_game_date, parse_game_date, season_of
from courtline.functions.formulas import huber
from courtline.functions.text import clean_player_name, strip_ws, to_number
from courtline.operators.dedupe import first_per_key
from courtline.plans import sqltext as q
from courtline.plans.games import (GRADED_CTE, load_graded, matched_odds, odds_with_codes, team_games,
                                   typed_team_box)
from courtline.sources.tables import RawTables

# Season labels of the train, validation and test splits.
TRAIN_LAST_SEASON = 2021
VALIDATION_SEASON = 2022
TEST_SEASON = 2023
# A row scraped more than this many days after its game is late.
LATE_AFTER_DAYS = 7


def split_of(season) -> F.Column:
    season = F.col(season) if isinstance(season, str) else season
    return (F.when(season <= TRAIN_LAST_SEASON, F.lit("train"))
            .when(season == VALIDATION_SEASON, F.lit("validation"))
            .when(season == TEST_SEASON, F.lit("test")))


def date_overlap(team_box: DataFrame, odds: DataFrame) -> DataFrame:
    """Per season in both tables: the common date range and the rows inside it."""
    box = (team_box.select(parse_game_date("game_date").alias("d")).where(F.col("d").isNotNull())
           .select(season_of("d").alias("season"), "d"))
    lines = (odds.select("season", odds_game_date("season", "date").alias("d")).where(F.col("d").isNotNull()))
    ranges = (box.groupBy("season").agg(F.min("d").alias("blo"), F.max("d").alias("bhi"))
              .join(lines.groupBy("season").agg(F.min("d").alias("olo"), F.max("d").alias("ohi")), "season")
              .select("season", F.greatest("blo", "olo").alias("lo"), F.least("bhi", "ohi").alias("hi")))

    def inside(rows, name):
        return (rows.join(ranges, "season")
                .groupBy("season").agg(F.count_if(F.col("d").between(F.col("lo"), F.col("hi"))).alias(name)))

    return (ranges.join(inside(box, "box_rows"), "season").join(inside(lines, "odds_rows"), "season")
            .select("season", "lo", "hi", "box_rows", "odds_rows"))


def date_overlap_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return date_overlap(t.team_box, t.odds_lines)


def join_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    """Per season: box-score dates, and those with odds for at least one team."""
    t = RawTables(spark, root)
    box = typed_team_box(t.team_box).select("season", "team", "game_date")
    odds = (odds_with_codes(t.odds_lines, t.team_codes)
            .where(F.col("code").isNotNull() & F.col("game_date").isNotNull())
            .select(F.col("code").alias("team"), "game_date").distinct()
            .withColumn("has_odds", F.lit(True)))
    dates = (box.join(odds, ["team", "game_date"], "left")
             .groupBy("season", "game_date").agg(F.max(F.col("has_odds").isNotNull()).alias("matched")))
    return (dates.groupBy("season")
            .agg(F.count(F.lit(1)).alias("box_dates"), F.count_if("matched").alias("matched_dates"))
            .withColumn("coverage", F.col("matched_dates") / F.col("box_dates")))


def team_over_under_record_job(spark: SparkSession, root: str) -> DataFrame:
    graded, _ = load_graded(spark, root)
    return (graded.groupBy("team", "season")
            .agg(F.count(F.lit(1)).alias("games"), F.count_if(F.col("actual_over_under") == 1).alias("overs"),
                 F.count_if(F.col("total_score") < F.col("adjusted_close")).alias("unders"),
                 F.count_if(F.col("total_score") == F.col("adjusted_close")).alias("pushes"))
            .withColumn("over_rate", F.col("overs") / F.col("games")))


def line_error_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """How well the closing total predicts the total score, per season."""
    graded, _ = load_graded(spark, root)
    e = F.col("total_score") - F.col("adjusted_close")
    return (graded.groupBy("season")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"),
                 F.avg(huber(e)).alias("huber"), F.avg(F.col("actual_over_under").cast("double")).alias("over_rate")))


def season_split_job(spark: SparkSession, root: str) -> DataFrame:
    graded, _ = load_graded(spark, root)
    return (graded.withColumn("split", split_of("season")).where(F.col("split").isNotNull())
            .groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("game_id").alias("games")))


def quarter_score_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Each odds row: quarters against its final, and its final against the box score."""
    t = RawTables(spark, root)
    box = first_per_key(t.team_box.select("src_row", "team", parse_game_date("game_date").alias("game_date"), "pts")
                        .where(F.col("game_date").isNotNull()), ["team", "game_date"], ["src_row"])
    box = box.select(F.col("team").alias("code"), "game_date", F.col("pts").alias("box_pts"))
    odds = odds_with_codes(t.odds_lines, t.team_codes)
    qsum = F.col("q1") + F.col("q2") + F.col("q3") + F.col("q4")
    out = (odds.join(box, ["code", "game_date"], "left")
           .select("src_row", qsum.alias("quarter_sum"), (F.col("final") - qsum).alias("overtime_points"),
                   "box_pts", "final"))
    status = (F.when(F.col("overtime_points") < 0, "bad_quarters").when(F.col("box_pts").isNull(), "no_box")
              .when(F.col("final") != F.col("box_pts"), "final_mismatch").otherwise("ok"))
    return out.select("src_row", "quarter_sum", "overtime_points", "box_pts", status.alias("status"))


def _versions(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: its season and whether two of its rows differ outside src_row and scraped_at.

    Rows are compared by a 64-bit hash of the other columns and of which of them are null,
    so the aggregate needs two numbers per key.
    """
    others = [c for c in df.columns if c not in ("src_row", "scraped_at", "d")]
    version = F.xxhash64(*others, *[F.col(c).isNull() for c in others])
    return (df.withColumn("version", version).groupBy(*keys, "season")
            .agg((F.min("version") != F.max("version")).alias("changed")).select("season", "changed"))


def late_corrections_job(spark: SparkSession, root: str) -> DataFrame:
    """Per table and season: rows, rows scraped late, keys with a second different version."""
    t = RawTables(spark, root)
    late = F.col("scraped_at") > F.col("d").cast("timestamp_ntz") + F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAYS")
    parts = []
    for name, df, keys in [("team_box", t.team_box, ["team", "game_date"]),
                           ("player_box", t.player_box, ["player", "team", "game_date"])]:
        dated = df.withColumn("d", parse_game_date("game_date")).where(F.col("d").isNotNull()) \
                  .withColumn("season", season_of("d"))
        counts = dated.groupBy("season").agg(F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"))
        changed = (_versions(dated, keys).groupBy("season")
                   .agg(F.count_if("changed").alias("changed_keys")))
        parts.append(counts.join(changed, "season", "left").select(F.lit(name).alias("table_name"), "season", "rows",
                                                                   "late_rows", "changed_keys"))
    odds = (t.odds_lines.withColumn("d", odds_game_date("season", "date")).where(F.col("d").isNotNull())
            .groupBy("season").agg(F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"))
            .select(F.lit("odds_lines").alias("table_name"), "season", "rows", "late_rows",
                    F.lit(None).cast("bigint").alias("changed_keys")))
    return parts[0].unionByName(parts[1]).unionByName(odds)


def box_score_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """Each team box score against the sum of its published player rows."""
    t = RawTables(spark, root)
    team = first_per_key(t.team_box.select("src_row", "team", "game_date", "pts", "reb"),
                         ["team", "game_date"], ["src_row"])
    players = (t.player_box.groupBy("player", "team", "game_date")
               .agg(*[F.min_by(c, "src_row").alias(c) for c in ("pts", "reb")])
               .groupBy("team", "game_date")
               .agg(F.count(F.lit(1)).alias("player_rows"), F.sum("pts").alias("player_pts"),
                    F.sum("reb").alias("player_reb")))
    out = team.join(players, ["team", "game_date"], "left").select(
        "team", "game_date", F.col("pts").alias("team_pts"), "reb",
        F.coalesce("player_pts", F.lit(0)).cast("bigint").alias("player_pts"),
        F.coalesce("player_reb", F.lit(0)).cast("bigint").alias("player_reb"),
        F.coalesce("player_rows", F.lit(0)).cast("bigint").alias("player_rows"))
    status = (F.when(F.col("player_rows") == 0, "no_players")
              .when((F.col("player_pts") == F.col("team_pts")) & (F.col("player_reb") == F.col("reb")), "match")
              .otherwise("mismatch"))
    return out.select("team", "game_date", "team_pts", "player_pts", "player_reb", "player_rows",
                      status.alias("status"))


def odds_line_movement(matched: DataFrame, games: DataFrame) -> DataFrame:
    """Per game with exactly two matched rows: how total and spread moved from open to close.

    The underdog's row (as for the closing total) holds the total, the other
    row the spread, where ``pk`` means an even game. ``toward_score`` says
    whether the total closed strictly nearer to the final score than it
    opened. Without any moneyline it is unknown which row is which.
    """
    ml = to_number("ml")
    rank = F.struct(ml.isNotNull(), F.coalesce(ml, F.lit(0.0)), -F.col("odds_src_row"))

    def spread(c: str) -> F.Column:
        return F.when(F.lower(strip_ws(c)) == "pk", 0.0).otherwise(to_number(c))

    total_row = F.struct(to_number("open").alias("open"), to_number("close").alias("close"), "final", "opponent",
                         "game_date")
    spread_row = F.struct(spread("open").alias("open"), spread("close").alias("close"))
    lines = (matched.groupBy("game_id")
             .agg(F.count(F.lit(1)).alias("n_rows"), F.bool_or(ml.isNotNull()).alias("known"),
                  F.max_by(total_row, rank).alias("t"), F.min_by(spread_row, rank).alias("s"))
             .where(F.col("n_rows") == 2)
             .select("game_id", *[F.when(F.col("known"), F.col(c)).alias(c) for c in ("t", "s")]))
    lines = lines.select("game_id", F.col("t.open").alias("total_open"), F.col("t.close").alias("total_close"),
                         F.col("s.open").alias("spread_open"), F.col("s.close").alias("spread_close"), "t.final",
                         "t.opponent", "t.game_date")
    points = games.select(F.col("team").alias("opponent"), "game_date", "pts")
    score = F.col("total_score")
    return (lines.join(points, ["opponent", "game_date"], "left")
            .withColumn("total_score", (F.col("final") + F.col("pts")).cast("int"))
            .select("game_id", "total_open", "total_close", (F.col("total_close") - F.col("total_open")).alias("total_move"),
                    "spread_open", "spread_close", (F.col("spread_close") - F.col("spread_open")).alias("spread_move"),
                    "total_score",
                    (F.abs(F.col("total_close") - score) < F.abs(F.col("total_open") - score)).alias("toward_score")))


def odds_line_movement_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    typed = typed_team_box(t.team_box)
    matched = matched_odds(typed, odds_with_codes(t.odds_lines, t.team_codes), ("open",))
    return odds_line_movement(matched, team_games(typed))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

DATE_OVERLAP_SQL = f"""
WITH box AS (SELECT {q.season('d')} AS season, d FROM (SELECT {q.box_date('game_date')} AS d FROM team_box)
             WHERE d IS NOT NULL),
lines AS (SELECT season, d FROM (SELECT season, {q.odds_date('season', 'date')} AS d FROM odds_lines)
          WHERE d IS NOT NULL),
ranges AS (SELECT b.season, greatest(b.lo, o.lo) AS lo, least(b.hi, o.hi) AS hi
           FROM (SELECT season, min(d) lo, max(d) hi FROM box GROUP BY season) b
           JOIN (SELECT season, min(d) lo, max(d) hi FROM lines GROUP BY season) o USING (season))
SELECT r.season, r.lo, r.hi,
       (SELECT count(*) FROM box b WHERE b.season = r.season AND b.d BETWEEN r.lo AND r.hi) AS box_rows,
       (SELECT count(*) FROM lines o WHERE o.season = r.season AND o.d BETWEEN r.lo AND r.hi) AS odds_rows
FROM ranges r"""

JOIN_COVERAGE_SQL = "WITH " + GRADED_CTE + """,
keys AS (SELECT DISTINCT code AS team, game_date FROM odds WHERE code IS NOT NULL AND game_date IS NOT NULL),
dates AS (SELECT b.season, b.game_date, bool_or(k.team IS NOT NULL) AS matched
          FROM tb b LEFT JOIN keys k ON k.team = b.team AND k.game_date = b.game_date GROUP BY b.season, b.game_date)
SELECT season, count(*) AS box_dates, count(*) FILTER (WHERE matched) AS matched_dates,
       count(*) FILTER (WHERE matched) / count(*) AS coverage
FROM dates GROUP BY season"""

TEAM_OVER_UNDER_RECORD_SQL = "WITH " + GRADED_CTE + """
SELECT team, season, count(*) AS games, count(*) FILTER (WHERE actual_over_under = 1) AS overs,
       count(*) FILTER (WHERE total_score < adjusted_close) AS unders,
       count(*) FILTER (WHERE total_score = adjusted_close) AS pushes,
       count(*) FILTER (WHERE actual_over_under = 1) / count(*) AS over_rate
FROM graded GROUP BY team, season"""

LINE_ERROR_METRICS_SQL = "WITH " + GRADED_CTE + """
SELECT season, count(*) AS rows, avg((total_score - adjusted_close) ^ 2) AS mse,
       avg(abs(total_score - adjusted_close)) AS mae,
       avg(CASE WHEN abs(total_score - adjusted_close) <= 1 THEN (total_score - adjusted_close) ^ 2 / 2
                ELSE abs(total_score - adjusted_close) - 0.5 END) AS huber,
       avg(CAST(actual_over_under AS DOUBLE)) AS over_rate
FROM graded GROUP BY season"""

SEASON_SPLIT_SQL = "WITH " + GRADED_CTE + f""",
split AS (SELECT *, CASE WHEN season <= {TRAIN_LAST_SEASON} THEN 'train' WHEN season = {VALIDATION_SEASON}
                         THEN 'validation' WHEN season = {TEST_SEASON} THEN 'test' END AS split FROM graded)
SELECT split, count(*) AS rows, count(DISTINCT game_id) AS games FROM split WHERE split IS NOT NULL GROUP BY split"""

QUARTER_SCORE_CHECK_SQL = "WITH " + GRADED_CTE + f""",
box AS (SELECT team AS code, d AS game_date, pts AS box_pts FROM (
          SELECT src_row, team, {q.box_date('game_date')} AS d, pts FROM team_box) WHERE d IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY team, d ORDER BY src_row) = 1),
chk AS (SELECT o.src_row, o.q1 + o.q2 + o.q3 + o.q4 AS quarter_sum, o.final - (o.q1 + o.q2 + o.q3 + o.q4)
               AS overtime_points, b.box_pts, o.final
        FROM odds o LEFT JOIN box b ON b.code = o.code AND b.game_date = o.game_date)
SELECT src_row, quarter_sum, overtime_points, box_pts,
       CASE WHEN overtime_points < 0 THEN 'bad_quarters' WHEN box_pts IS NULL THEN 'no_box'
            WHEN final <> box_pts THEN 'final_mismatch' ELSE 'ok' END AS status
FROM chk"""


def _late_sql(table: str, keys: list[str], others: list[str]) -> str:
    key = ", ".join(keys)
    return f"""
SELECT '{table}' AS table_name, c.season, c.rows, c.late_rows, coalesce(k.changed_keys, 0) AS changed_keys
FROM (SELECT season, count(*) AS rows, count(*) FILTER (WHERE scraped_at > d + INTERVAL {LATE_AFTER_DAYS} DAY)
             AS late_rows FROM {table}_dated GROUP BY season) c
LEFT JOIN (SELECT season, count(*) AS changed_keys FROM (
             SELECT {key}, season FROM (SELECT DISTINCT {key}, season, {', '.join(others)} FROM {table}_dated)
             GROUP BY {key}, season HAVING count(*) > 1) GROUP BY season) k USING (season)"""


_TEAM_OTHERS = ["team", "match_up", "game_date", "wl", "min", "pts", "fgm", "fga", "fgp", "three_pm", "three_pa",
                "three_pp", "ftm", "fta", "ftp", "oreb", "dreb", "reb", "ast", "stl", "blk", "tov", "pf",
                "plus_minus"]
LATE_CORRECTIONS_SQL = f"""
WITH team_box_dated AS (SELECT *, {q.season('d')} AS season FROM (
        SELECT *, {q.box_date('game_date')} AS d FROM team_box) WHERE d IS NOT NULL),
player_box_dated AS (SELECT *, {q.season('d')} AS season FROM (
        SELECT *, {q.box_date('game_date')} AS d FROM player_box) WHERE d IS NOT NULL)
""" + _late_sql("team_box", ["team", "game_date"], _TEAM_OTHERS) + "\nUNION ALL" + _late_sql(
    "player_box", ["player", "team", "game_date"], ["player"] + _TEAM_OTHERS + ["fp"]) + f"""
UNION ALL
SELECT 'odds_lines', season, count(*), count(*) FILTER (WHERE scraped_at > d + INTERVAL {LATE_AFTER_DAYS} DAY),
       CAST(NULL AS BIGINT)
FROM (SELECT season, scraped_at, {q.odds_date('season', 'date')} AS d FROM odds_lines) WHERE d IS NOT NULL
GROUP BY season"""

BOX_SCORE_RECONCILIATION_SQL = """
WITH team AS (SELECT * FROM team_box QUALIFY row_number() OVER (PARTITION BY team, game_date ORDER BY src_row) = 1),
p AS (SELECT * FROM player_box
      QUALIFY row_number() OVER (PARTITION BY player, team, game_date ORDER BY src_row) = 1),
s AS (SELECT team, game_date, count(*) AS n, sum(pts) AS pts, sum(reb) AS reb FROM p GROUP BY team, game_date)
SELECT t.team, t.game_date, t.pts AS team_pts, CAST(coalesce(s.pts, 0) AS BIGINT) AS player_pts,
       CAST(coalesce(s.reb, 0) AS BIGINT) AS player_reb, CAST(coalesce(s.n, 0) AS BIGINT) AS player_rows,
       CASE WHEN coalesce(s.n, 0) = 0 THEN 'no_players'
            WHEN coalesce(s.pts, 0) = t.pts AND coalesce(s.reb, 0) = t.reb THEN 'match' ELSE 'mismatch' END AS status
FROM team t LEFT JOIN s USING (team, game_date)"""


def _spread_sql(c: str) -> str:
    return f"CASE WHEN lower({q.strip(c)}) = 'pk' THEN 0.0 ELSE {q.number(c)} END"


ODDS_LINE_MOVEMENT_SQL = "WITH " + GRADED_CTE + f""",
ranked AS (
  SELECT m.*, o.open, row_number() OVER (PARTITION BY game_id ORDER BY ({q.number('m.ml')}) IS NULL,
                                         {q.number('m.ml')} DESC, odds_src_row) AS place,
         count(*) OVER (PARTITION BY game_id) AS n_rows,
         count({q.number('m.ml')}) OVER (PARTITION BY game_id) > 0 AS known
  FROM matched m JOIN odds_lines o ON o.src_row = m.odds_src_row),
t AS (SELECT game_id, known, {q.number('open')} AS total_open, {q.number('close')} AS total_close,
             CAST(final + g.pts AS INTEGER) AS total_score
      FROM ranked r LEFT JOIN team_games g ON g.team = r.opponent AND g.game_date = r.game_date
      WHERE n_rows = 2 AND place = 1),
s AS (SELECT game_id, {_spread_sql('open')} AS spread_open, {_spread_sql('close')} AS spread_close
      FROM ranked WHERE n_rows = 2 AND place = 2)
SELECT game_id, CASE WHEN known THEN total_open END, CASE WHEN known THEN total_close END,
       CASE WHEN known THEN total_close - total_open END, CASE WHEN known THEN spread_open END,
       CASE WHEN known THEN spread_close END, CASE WHEN known THEN spread_close - spread_open END,
       CASE WHEN known THEN total_score END,
       CASE WHEN known THEN abs(total_close - total_score) < abs(total_open - total_score) END
FROM t JOIN s USING (game_id)"""
