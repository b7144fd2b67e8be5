import pytest

from courtline.plans import games
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    (games.join_odds_job, games.JOIN_ODDS_SQL),
    (games.closing_total_job, games.CLOSING_TOTAL_SQL),
    (games.game_totals_job, games.GAME_TOTALS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), root, sql)


def test_graded_key_is_unique(spark):
    graded, _ = games.load_graded(spark, data_dir("sf0.01"))
    assert graded.groupBy("game_id", "team").count().where("count > 1").count() == 0
