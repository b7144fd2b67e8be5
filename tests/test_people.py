import pytest

from courtline.plans import people
from tests.compare import assert_same
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, folder):
    root = data_dir(folder)
    assert_same(people.identify_players_job(spark, root), root, people.IDENTIFY_PLAYERS_SQL)


def test_spelling_differences_and_namesakes(spark):
    """Invented people: two who share a name on different teams, and two with names that are near each other."""
    rosters = spark.createDataFrame(
        [(1, 2021, "PHX", 10, "José Álvar Jr.", "G", None), (2, 2021, "BOS", 20, "JOSE ALVAR", "G", None),
         (3, 2021, "BOS", 30, "Tim Rold", "F", None), (4, 2021, "BOS", 40, "Tim Rolf", "F", None)],
        "roster_row long, season int, team string, player_id long, player_name string, position string, born date")
    asked = {("Jose Alvar III", "PHO"): (10, 0, "exact"), ("J.o.s.e  Alvár", "BOS"): (20, 1, "near"),
             ("TIM ROLD", "BOS"): (30, 0, "exact"), ("Tim Rol", "BOS"): (None, None, "ambiguous"),
             ("Tim Rold", "PHX"): (None, None, "unknown"), ("Tim Roldman", "BOS"): (None, None, "unknown"),
             ("José Alvar IV", "PHX"): (10, 0, "exact")}
    names = spark.createDataFrame([("box", name, team, 2021) for name, team in asked],
                                  "source string, name string, team string, season int")
    got = {(r["name"], r["team"]): (r["player_id"], r["distance"], r["status"])
           for r in people.identify_players(names, rosters).collect()}
    assert got == asked
