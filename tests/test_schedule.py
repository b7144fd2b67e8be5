import pytest

from courtline.plans import schedule
from tests.compare import assert_same
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, folder):
    root = data_dir(folder)
    assert_same(schedule.schedule_features_job(spark, root), root, schedule.SCHEDULE_FEATURES_SQL)


def test_streaks_of_one_team(spark):
    """An invented season: two wins, a loss, a win and a game without a result."""
    days = [(1, "W", "V"), (2, "W", "V"), (5, "L", "H"), (9, "W", "V"), (10, None, "V"), (20, "W", "H")]
    games = spark.createDataFrame([("A", "B", f"2021-01-{d:02}", 2021, side, wl) for d, wl, side in days],
                                  "team string, opponent string, game_date string, season int, location string, wl string")
    rows = schedule.schedule_features(games.withColumn("game_date", games["game_date"].cast("date"))).orderBy("game_date").collect()
    assert [r["streak"] for r in rows] == [0, 1, 2, -1, 1, 0]
    assert [r["rest_days"] for r in rows] == [None, 0, 2, 3, 0, 9]
    assert [r["road_game"] for r in rows] == [1, 2, 0, 1, 2, 0]
    assert [r["games_last_7_days"] for r in rows] == [0, 1, 2, 2, 2, 0] and {r["rest_advantage"] for r in rows} == {None}
