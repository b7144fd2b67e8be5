from collections import Counter
from itertools import combinations

from courtline.plans import lineups
from courtline.sources.tables import RawTables
from tests.conftest import data_dir


def test_groups_equal_counting_all_of_them(spark):
    rows = lineups.lineups(RawTables(spark, data_dir("odd")).player_box).collect()
    games, wins, totals = Counter(), Counter(), Counter()
    for r in rows:
        totals[r["team"], r["season"]] += 1
        for size in range(2, 7):
            for group in combinations(sorted(r["players"], key=str.encode), size):
                games[r["team"], r["season"], group] += 1
                wins[r["team"], r["season"], group] += r["won"]
    want = {k: (n, n / totals[k[:2]], wins[k]) for k, n in games.items() if n >= 2 and 10 * n >= totals[k[:2]]}
    got = lineups.frequent_lineups_job(spark, data_dir("odd")).collect()
    assert {(r["team"], r["season"], tuple(r["players"])): (r["games"], r["share"], r["wins"]) for r in got} == want
    assert len(got) == len(want) > 100


def test_a_group_counts_whoever_else_plays(spark):
    rows = spark.createDataFrame([("T", 2021, list(p), p == "ABC") for p in ("ABC", "ABD", "ACD")],
                                 "team string, season int, players array<string>, won boolean")
    got = {"".join(r["players"]): (r["games"], r["wins"]) for r in lineups.frequent_lineups(rows).collect()}
    assert got == {"AB": (2, 1), "AC": (2, 1), "AD": (2, 0)}


def test_only_lineups_are_shuffled_not_their_groups(spark):
    rows = spark.createDataFrame([("T", 2021, ["A", "B"], True)], "team string, season int, players array<string>, won boolean")
    plan = lineups.frequent_lineups(rows)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and all("REPARTITION_BY_NUM" in line for line in shuffles)
