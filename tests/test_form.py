import pytest

from courtline.plans import form as f
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    (f.team_ratings_job, f.TEAM_RATINGS_SQL),
    (f.mirror_opponent_job, f.MIRROR_OPPONENT_SQL),
    (f.rolling_team_form_job, f.ROLLING_TEAM_FORM_SQL),
    (f.rolling_opponent_form_job, f.ROLLING_OPPONENT_FORM_SQL),
    (f.pregame_team_form_job, f.PREGAME_TEAM_FORM_SQL),
    (f.team_form_vs_line_job, f.TEAM_FORM_VS_LINE_SQL),
    (f.home_advantage_job, f.HOME_ADVANTAGE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), root, sql)
