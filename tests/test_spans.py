from pyspark.sql import functions as F

from courtline.functions.dates import parse_game_date, season_of
from courtline.functions.text import clean_player_name
from courtline.plans import spans
from courtline.sources.tables import RawTables
from tests.conftest import data_dir


def test_every_span_is_within_five_percent(spark):
    box = RawTables(spark, data_dir("odd")).player_box
    seen = {}
    for r in box.select(season_of(parse_game_date("game_date")).alias("s"), clean_player_name("player").alias("p")).distinct().collect():
        if r["s"] is not None:
            seen.setdefault(r["s"], set()).add(r["p"])
    got = {(r[0], r[1]): r[2] for r in spans.players_by_season_range_job(spark, data_dir("odd")).collect()}
    assert set(got) == {(a, b) for a in seen for b in seen if a <= b}
    for (a, b), n in got.items():
        exact = len(set().union(*(players for s, players in seen.items() if a <= s <= b)))
        assert abs(n - exact) <= 0.05 * exact


def test_repeats_and_new_seasons_leave_summaries_alone(spark):
    box = RawTables(spark, data_dir("sf0.001")).player_box
    one, two = ({r["season"]: bytes(r["players"]) for r in spans.season_summaries(b).collect()}
                for b in (box.where(~F.col("game_date").endswith("2023")), box.union(box)))
    early = set(one) - {2023}
    assert early and {s: one[s] for s in early} == {s: two[s] for s in early} and set(two) > early
