"""Properties of the column functions and jobs, checked on generated input.

Each example is a batch of generated values evaluated in one DataFrame, and
compared with a plain-Python statement of the same rule.
"""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courtline.functions.ids import game_id
from courtline.functions.matchup import split_match_up
from courtline.functions.text import NUMERAL, WHITESPACE_CHARS, strip_ws, to_number
from courtline.operators.windows import rolling_mean, rolling_mean_chunked
from courtline.plans import form, games
from courtline.sources.tables import RawTables
from tests.compare import rows_of_spark
from tests.conftest import data_dir

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
padded_text = st.text(alphabet=st.sampled_from(list("ab .-'é") + list(WHITESPACE_CHARS)), max_size=12)
codes = st.text(alphabet="ABCDEFGHIJKLMNOPQRSTUVWXYZ", min_size=2, max_size=4)


@SETTINGS
@given(st.lists(padded_text, min_size=1, max_size=40))
def test_strip_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    assert [r.t for r in df.select(strip_ws("s").alias("t")).collect()] == [v.strip() for v in values]


numberish = st.one_of(
    st.floats(allow_nan=False, allow_infinity=False, width=32).map(repr),
    st.integers(-10**6, 10**6).map(str),
    st.sampled_from(["DNP", "-", "", " 45.5 ", ".5", "5.", "1e3", "+2", "NaN", "inf", "1,000", "12:30"]))


@SETTINGS
@given(st.lists(numberish, min_size=1, max_size=40))
def test_to_number_matches_a_plain_parse(spark, values):
    def plain(v):
        s = v.strip()
        return float(s) if re.match(NUMERAL, s) else None
    df = spark.createDataFrame([(v,) for v in values], "s string")
    assert [r.n for r in df.select(to_number("s").alias("n")).collect()] == [plain(v) for v in values]


@SETTINGS
@given(st.lists(st.tuples(codes, codes, st.sampled_from([" @ ", " vs. ", " - ", "@", " VS. "])), min_size=1,
                max_size=30))
def test_match_up_forms(spark, triples):
    df = spark.createDataFrame([(a + sep + b,) for a, b, sep in triples], "m string")
    got = [r.p for r in df.select(split_match_up("m").alias("p")).collect()]
    side = {" @ ": "V", " vs. ": "H"}
    for (a, b, sep), p in zip(triples, got):
        if sep in side:
            assert (p.team, p.opponent, p.location) == (a, b, side[sep])
        else:
            assert p is None


@SETTINGS
@given(st.lists(st.tuples(st.dates(dt.date(2018, 1, 1), dt.date(2024, 1, 1)), codes, codes), min_size=1,
                max_size=30))
def test_game_ids_are_symmetric(spark, games_):
    df = spark.createDataFrame(games_, "d date, a string, b string")
    rows = df.select(game_id("d", "a", "b").alias("x"), game_id("d", "b", "a").alias("y")).collect()
    assert all(r.x == r.y for r in rows)


def test_later_games_never_change_earlier_rolling_means(spark):
    games_ = form.load_team_games(spark, data_dir("sf0.001"))
    cut = dt.date(2021, 1, 1)
    full = form.rolling_team_form(games_).where(F.col("game_date") < cut)
    # Ratings need the opponent's row, which shares the game's date, so earlier rows keep it.
    early = form.rolling_team_form(games_.where(F.col("game_date") < cut))
    cols = ["team", "game_date"] + [f"{c}_rolling_avg" for c in form.FORM_STATS]
    assert rows_of_spark(full.select(*cols)) == rows_of_spark(early.select(*cols))


def test_rolling_mean_brute_force(spark):
    rows = [("A", i, float(v)) for i, v in enumerate([3, 1, 4, 1, 5, 9, 2])] + [("B", 0, 7.0), ("B", 1, 1.0)]
    df = spark.createDataFrame(rows, "k string, t int, v double")
    got = {(r.k, r.t): r.v_rolling_avg for r in rolling_mean(df, ["k"], ["t"], ["v"]).collect()}
    for k in ("A", "B"):
        vals = [v for kk, _, v in rows if kk == k]
        for i in range(len(vals)):
            window = vals[max(0, i - 2): i + 1]
            assert abs(got[(k, i)] - sum(window) / len(window)) < 1e-12


def test_closing_totals_survive_repartitioning(spark):
    t = RawTables(spark, data_dir("odd"))
    typed = games.typed_team_box(t.team_box)
    odds = games.odds_with_codes(t.odds_lines, t.team_codes)
    base = games.closing_totals(games.matched_odds(typed, odds))
    shuffled = games.closing_totals(games.matched_odds(typed.repartition(7), odds.repartition(3, "date")))
    assert rows_of_spark(base) == rows_of_spark(shuffled)


def test_chunked_rolling_mean_matches_brute_force(spark):
    import random
    rng = random.Random(7)
    # One hot key spread over many chunks with several rows each, and a few small keys.
    rows = []
    for key, n_rows in [("HOT", 300), ("a", 5), ("b", 1), ("c", 12)]:
        for r in range(n_rows):
            rows.append((key, rng.randint(1, 40), r, float(rng.randint(0, 30)), float(rng.random())))
    df = spark.createDataFrame(rows, "k string, day int, src long, x double, y double")
    ordered = {}
    for k, day, src, x, y in sorted(rows, key=lambda t: (t[0], t[1], t[2])):
        ordered.setdefault(k, []).append((src, x, y))
    for include_current in (True, False):
        got = rolling_mean_chunked(
            df, ["k"], "day", "src", ["x", "y"], n=3, include_current=include_current).collect()
        got = {(r.k, r.src): (r.x_rolling_avg, r.y_rolling_avg) for r in got}
        for k, seq in ordered.items():
            for i, (src, _, _) in enumerate(seq):
                frame = seq[max(0, i - 2): i + 1] if include_current else seq[max(0, i - 3): i]
                if not frame:
                    assert got[(k, src)] == (None, None)
                    continue
                want = (sum(f[1] for f in frame) / len(frame), sum(f[2] for f in frame) / len(frame))
                assert all(abs(a - b) < 1e-9 for a, b in zip(got[(k, src)], want)), (k, src, include_current)
