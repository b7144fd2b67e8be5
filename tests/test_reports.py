import pytest

from courtline.plans import reports as r
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    (r.odds_line_movement_job, r.ODDS_LINE_MOVEMENT_SQL),
    (r.date_overlap_job, r.DATE_OVERLAP_SQL),
    (r.join_coverage_job, r.JOIN_COVERAGE_SQL),
    (r.team_over_under_record_job, r.TEAM_OVER_UNDER_RECORD_SQL),
    (r.line_error_metrics_job, r.LINE_ERROR_METRICS_SQL),
    (r.season_split_job, r.SEASON_SPLIT_SQL),
    (r.quarter_score_check_job, r.QUARTER_SCORE_CHECK_SQL),
    (r.late_corrections_job, r.LATE_CORRECTIONS_SQL),
    (r.box_score_reconciliation_job, r.BOX_SCORE_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), root, sql)
