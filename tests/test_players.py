import bisect

import pytest

from courtline.plans import players as p
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = [
    (p.player_identities_job, p.PLAYER_IDENTITIES_SQL),
    (p.top_players_job, p.TOP_PLAYERS_SQL),
    (p.rolling_player_form_job, p.ROLLING_PLAYER_FORM_SQL),
    (p.player_efficiency_job, p.PLAYER_EFFICIENCY_SQL),
    (p.rating_lookup_job, p.RATING_LOOKUP_SQL),
    (p.rating_match_report_job, p.RATING_MATCH_REPORT_SQL),
    (p.player_season_summary_job, p.PLAYER_SEASON_SUMMARY_SQL),
    (p.common_players_job, p.COMMON_PLAYERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), root, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_players_within_five_percent(spark, folder):
    root = data_dir(folder)
    exact = dict(duck(root).execute(p.EXACT_DISTINCT_PLAYERS_SQL).fetchall())
    got = {r["season"]: r["approx_players"] for r in p.approx_distinct_players_job(spark, root).collect()}
    assert set(got) == set(exact)
    for season, n in exact.items():
        assert abs(got[season] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_minutes_quantiles_rank_error(spark, folder):
    root = data_dir(folder)
    exact = dict(duck(root).execute(p.EXACT_MINUTES_SQL).fetchall())
    got = p.approx_minutes_quantiles_job(spark, root).collect()
    assert {r["season"] for r in got} == set(exact)
    for r in got:
        mins = exact[r["season"]]
        assert r["rows"] == len(mins)
        for qq, value in ((0.5, r["p50_min"]), (0.9, r["p90_min"])):
            lo, hi = bisect.bisect_left(mins, value), bisect.bisect_right(mins, value)
            target = qq * len(mins)
            dist = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert dist <= 0.01 * len(mins)
