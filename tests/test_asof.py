import pytest
from pyspark.sql import functions as F

from courtline.plans import asof
from courtline.sources.tables import RawTables
from tests.compare import assert_same, assert_same_frames
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, folder):
    root = data_dir(folder)
    assert_same(asof.features_as_of_game_day_job(spark, root), root, asof.FEATURES_AS_OF_GAME_DAY_SQL)


def test_later_scrapes_never_change_earlier_rows(spark):
    """Every row of a game after the cut is gone, and those before it were scraped again with other points."""
    t, cut = RawTables(spark, data_dir("sf0.001")), "2021-02-01 12:00:00"
    late = [b.where(F.col("scraped_at") < cut).withColumns({c: F.lit(999).cast("int"), "scraped_at": F.lit(cut).cast("timestamp_ntz"),
                                                            "src_row": F.col("src_row") + 10**9})
            for b, c in ((t.team_box, "pts"), (t.player_box, "fp"))]
    early = [b.where(F.col("scraped_at") < cut) for b in (t.team_box, t.player_box)]
    changed = asof.features_as_of_game_day(early[0].union(late[0]), early[1].union(late[1].withColumn("fp", F.col("fp").cast("double"))))
    before = F.col("game_date") < "2021-02-01"
    want = asof.features_as_of_game_day(t.team_box, t.player_box).join(changed.select("team", "game_date"), ["team", "game_date"], "left_semi")
    assert_same_frames(changed.where(before), want.where(before).select(*changed.columns))
    assert changed.where(before & (F.col("games_known") == 3)).count() > 100
