import pytest

from courtline.plans import cleaning as c
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    (c.parse_matchup_job, c.PARSE_MATCHUP_SQL),
    (c.parse_matchup_lenient_job, c.PARSE_MATCHUP_LENIENT_SQL),
    (c.season_of_date_job, c.SEASON_OF_DATE_SQL),
    (c.season_from_label_job, c.SEASON_FROM_LABEL_SQL),
    (c.odds_game_dates_job, c.ODDS_GAME_DATES_SQL),
    (c.odds_team_codes_job, c.ODDS_TEAM_CODES_SQL),
    (c.standardize_team_codes_job, c.STANDARDIZE_TEAM_CODES_SQL),
    (c.clean_player_names_job, c.CLEAN_PLAYER_NAMES_SQL),
    (c.game_ids_job, c.GAME_IDS_SQL),
    (c.league_constants_job, c.LEAGUE_CONSTANTS_SQL),
    (c.numeric_fill_job, c.NUMERIC_FILL_SQL),
    (c.null_profile_job, c.NULL_PROFILE_SQL),
    (c.dedupe_player_rows_job, c.DEDUPE_PLAYER_ROWS_SQL),
    (c.quarantine_team_box_job, c.QUARANTINE_TEAM_BOX_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), root, sql)
