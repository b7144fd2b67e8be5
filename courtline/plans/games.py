"""Team-games, betting lines and graded games.

The backbone every other job builds on:

* typed box scores: match-up split into team, opponent and venue side,
  dates parsed, text stats coerced to numbers;
* team-games: one row per team and date (the first scraped row);
* odds rows with a team code and a calendar date;
* the odds join on team, date and venue side;
* closing totals and graded team-games (total score against the line).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions.dates import odds_game_date, parse_game_date, season_of
from courtline.functions.ids import game_id
from courtline.functions.matchup import split_match_up
from courtline.functions.text import clean_player_name, to_number
from courtline.operators.dedupe import first_per_key
from courtline.plans import sqltext as q
from courtline.schemas import BOX_STATS, TEXT_STATS
from courtline.sources.tables import RawTables

# Box-score stats copied onto the other side of a game (all but minutes).
OPPONENT_STATS = [c for c in BOX_STATS if c != "min"]


def _typed_stats():
    return [to_number(c).alias(c) if c in TEXT_STATS else F.col(c) for c in BOX_STATS]


def _parsed(raw: DataFrame) -> DataFrame:
    return raw.withColumns({"_mu": split_match_up("match_up"), "_date": parse_game_date("game_date")})


def _is_parsed() -> F.Column:
    return F.col("_mu").isNotNull() & F.col("_date").isNotNull()


def _quarantined(raw: DataFrame) -> DataFrame:
    return (_parsed(raw).where(~_is_parsed())
            .select("src_row", "match_up", "game_date",
                    F.when(F.col("_mu").isNull(), F.lit("malformed match_up"))
                    .otherwise(F.lit("unparseable game_date")).alias("reason")))


def _side_columns():
    return [F.col("_mu.team").alias("team"), F.col("_mu.opponent").alias("opponent"),
            F.col("_mu.location").alias("location"), F.col("_date").alias("game_date"),
            season_of("_date").alias("season")]


def typed_team_box(raw: DataFrame) -> DataFrame:
    """Team box rows whose match-up and date parse, typed; repeats are kept."""
    return (_parsed(raw).where(_is_parsed())
            .select("src_row", *_side_columns(), "wl", *_typed_stats(), "scraped_at"))


def quarantined_team_box(raw: DataFrame) -> DataFrame:
    """Team box rows whose match-up or date does not parse, with the raw text."""
    return _quarantined(raw)


def typed_player_box(raw: DataFrame) -> DataFrame:
    """Player box rows whose match-up and date parse, typed, with the player key."""
    return (_parsed(raw).where(_is_parsed())
            .select("src_row", "player", clean_player_name("player").alias("player_key"),
                    *_side_columns(), "wl", *_typed_stats(), "fp", "scraped_at"))


def quarantined_player_box(raw: DataFrame) -> DataFrame:
    """Player box rows whose match-up or date does not parse, with the raw text."""
    return _quarantined(raw)


def team_games(typed_team: DataFrame) -> DataFrame:
    """One row per team and date: the one scraped first (smallest src_row)."""
    return first_per_key(typed_team, ["team", "game_date"], ["src_row"])


def with_opponent(games: DataFrame, cols=OPPONENT_STATS, suffix: str = "_opponent") -> DataFrame:
    """Copy the opponent team-game's columns onto each row (left join, null if missing).

    The opponent row is the team-game whose team is this row's opponent on the
    same date; codes are compared as scraped.
    """
    opp = games.select(F.col("team").alias("opponent"), "game_date",
                       *[F.col(c).alias(f"{c}{suffix}") for c in cols])
    return games.join(opp, ["opponent", "game_date"], "left")


def odds_with_codes(odds_raw: DataFrame, codes: DataFrame) -> DataFrame:
    """Odds rows with the team code of their city (null if unknown) and a date.

    The city dictionary is tiny; Spark broadcasts it on its own size check.
    """
    dictionary = codes.select(F.col("city").alias("team"), "code")
    return (odds_raw.join(dictionary, "team", "left")
            .withColumn("game_date", odds_game_date("season", "date")))


def matched_odds(typed_team: DataFrame, odds_coded: DataFrame, more_odds: tuple[str, ...] = ()) -> DataFrame:
    """Pairs of team box rows and odds rows with equal team, date and venue side.

    ``more_odds`` names odds columns to keep besides the final score, close and moneyline.

    A key repeated on both sides yields every pair; a neutral-site or
    unknown-city odds row never matches.
    """
    box = typed_team.select(F.col("src_row").alias("box_src_row"), "team", "opponent",
                            "game_date", "location")
    odds = (odds_coded.where(F.col("code").isNotNull() & F.col("game_date").isNotNull())
            .select(F.col("src_row").alias("odds_src_row"), F.col("code").alias("team"), "game_date",
                    F.col("vh").alias("location"), "final", "close", "ml", *more_odds))
    return (box.join(odds, ["team", "game_date", "location"], "inner")
            .withColumn("game_id", game_id("game_date", "team", "opponent")))


def with_closing_total(matched: DataFrame) -> DataFrame:
    """Add the game's matched-row count, each row's place on its side, and the line.

    The closing total is the numeric close of the underdog's row (larger
    numeric moneyline; a missing moneyline loses; ties go to the smaller odds
    src_row). Computed as window aggregates over the game id, so the matched
    rows are shuffled once and never joined back to an aggregate.
    """
    w = Window.partitionBy("game_id")
    ml = to_number("ml")
    rank = F.struct(ml.isNotNull(), F.coalesce(ml, F.lit(0.0)), -F.col("odds_src_row"))
    return matched.withColumns({
        "n_rows": F.count(F.lit(1)).over(w),
        "side_row": F.row_number().over(Window.partitionBy("game_id", "team").orderBy("box_src_row", "odds_src_row")),
        "closing_total": F.max_by(to_number("close"), rank).over(w),
    })


def closing_totals(matched: DataFrame) -> DataFrame:
    """One row per game with exactly two matched rows: game_id and closing_total."""
    return (with_closing_total(matched).where(F.col("n_rows") == 2)
            .select("game_id", "closing_total").dropDuplicates(["game_id"]))


def graded_games(matched: DataFrame, games: DataFrame) -> DataFrame:
    """Graded team-games: the total score against the closing total.

    Rows are matched pairs of games with exactly two matched rows and a numeric
    line; where both are on one side, the first stands for it. total_score is this row's odds final plus the
    opponent team-game's points; without an opponent team-game there is no
    row. A total equal to the line counts as under.
    """
    lines = (with_closing_total(matched)
             .where((F.col("n_rows") == 2) & (F.col("side_row") == 1) & F.col("closing_total").isNotNull()))
    opp_pts = games.select(F.col("team").alias("opponent"), "game_date", F.col("pts").alias("opponent_pts"))
    total = (F.col("final") + F.col("opponent_pts")).cast("int")
    return (lines.join(opp_pts, ["opponent", "game_date"], "inner")
            .select("game_id", "team", "opponent", "game_date", season_of("game_date").alias("season"),
                    "box_src_row", "odds_src_row", "final", "opponent_pts",
                    F.col("closing_total").alias("adjusted_close"),
                    total.alias("total_score"),
                    F.when(total > F.col("closing_total"), 1).otherwise(0).alias("actual_over_under")))


def load_graded(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(graded team-games, team-games) from the raw tables under ``root``."""
    t = RawTables(spark, root)
    typed = typed_team_box(t.team_box)
    games = team_games(typed)
    matched = matched_odds(typed, odds_with_codes(t.odds_lines, t.team_codes))
    return graded_games(matched, games), games


# ---------------------------------------------------------------------------
# Jobs


def join_odds_job(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of a team box row and an odds row of the same team, date and side."""
    t = RawTables(spark, root)
    m = matched_odds(typed_team_box(t.team_box), odds_with_codes(t.odds_lines, t.team_codes))
    return m.select("box_src_row", "odds_src_row", "team", "game_date", "location", "final", "close", "ml")


def closing_total_job(spark: SparkSession, root: str) -> DataFrame:
    """Each game's closing over/under total."""
    t = RawTables(spark, root)
    m = matched_odds(typed_team_box(t.team_box), odds_with_codes(t.odds_lines, t.team_codes))
    return closing_totals(m)


def game_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Each graded team-game: total score, line and over/under label."""
    graded, _ = load_graded(spark, root)
    return graded.select("game_id", "team", "game_date", "adjusted_close", "total_score", "actual_over_under")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over views named after the raw tables.

TEXT_STAT_SQL = ", ".join(q.number(c) + f" AS {c}" if c in TEXT_STATS else c for c in BOX_STATS)

# Parsed and typed team box rows (repeats kept), as a CTE named tb.
TYPED_TEAM_BOX_CTE = f"""
tb_parsed AS (
  SELECT src_row, {q.match_up_cols('match_up')}, {q.box_date('game_date')} AS game_date, wl,
         {TEXT_STAT_SQL}, scraped_at
  FROM team_box),
tb AS (
  SELECT src_row, team, opponent, location, game_date, {q.season('game_date')} AS season, wl,
         {', '.join(BOX_STATS)}, scraped_at
  FROM tb_parsed WHERE location IS NOT NULL AND game_date IS NOT NULL)"""

# One row per team and date, as a CTE named team_games.
TEAM_GAMES_CTE = TYPED_TEAM_BOX_CTE + """,
team_games AS (
  SELECT * FROM tb QUALIFY row_number() OVER (PARTITION BY team, game_date ORDER BY src_row) = 1)"""

# Odds rows with code and date, as a CTE named odds.
ODDS_CTE = f"""
odds AS (
  SELECT l.*, c.code, {q.odds_date('l.season', 'l.date')} AS game_date
  FROM odds_lines l LEFT JOIN team_codes c ON l.team = c.city)"""

# Matched pairs, closing lines and graded games, as CTEs matched, lined and graded.
GRADED_CTE = TEAM_GAMES_CTE + "," + ODDS_CTE + f""",
matched AS (
  SELECT b.src_row AS box_src_row, o.src_row AS odds_src_row, b.team, b.opponent, b.game_date,
         b.location, o.final, o.close, o.ml, {q.game_id('b.game_date', 'b.team', 'b.opponent')} AS game_id
  FROM tb b JOIN odds o ON b.team = o.code AND b.game_date = o.game_date AND b.location = o.vh),
lined AS (
  SELECT *, count(*) OVER (PARTITION BY game_id) AS n_rows,
         row_number() OVER (PARTITION BY game_id, team ORDER BY box_src_row, odds_src_row) AS side_row,
         first_value({q.number('close')}) OVER (PARTITION BY game_id
             ORDER BY ({q.number('ml')}) IS NULL, {q.number('ml')} DESC, odds_src_row) AS closing_total
  FROM matched),
graded AS (
  SELECT l.game_id, l.team, l.opponent, l.game_date, {q.season('l.game_date')} AS season,
         l.closing_total AS adjusted_close, CAST(l.final + g.pts AS INTEGER) AS total_score,
         CASE WHEN l.final + g.pts > l.closing_total THEN 1 ELSE 0 END AS actual_over_under
  FROM lined l JOIN team_games g ON g.team = l.opponent AND g.game_date = l.game_date
  WHERE l.n_rows = 2 AND l.side_row = 1 AND l.closing_total IS NOT NULL)"""

JOIN_ODDS_SQL = "WITH " + GRADED_CTE + """
SELECT box_src_row, odds_src_row, team, game_date, location, final, close, ml FROM matched"""

CLOSING_TOTAL_SQL = "WITH " + GRADED_CTE + """
SELECT DISTINCT game_id, closing_total FROM lined WHERE n_rows = 2"""

GAME_TOTALS_SQL = "WITH " + GRADED_CTE + """
SELECT game_id, team, game_date, adjusted_close, total_score, actual_over_under FROM graded"""
