from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from courtline.plans import halftime
from courtline.schemas import RAW_SCHEMAS
from courtline.session import run_dir
from courtline.sources.sinks import stored
from courtline.sources.tables import RawTables
from tests.compare import counted
from tests.conftest import data_dir


def test_saved_model_is_right_more_often_than_not_and_scores_any_batch_alike(spark):
    rows = stored(halftime.halftime_rows(RawTables(spark, data_dir("sf0.01"))), "test_halftime")
    assert rows.count() == rows.select("game_id", "team").distinct().count() > 1000
    path = run_dir(spark, "test_halftime")
    halftime.fit_halftime_model(rows, path)
    model, test = PipelineModel.load(path), rows.where("season = 2023")
    whole = halftime.score(model, test)
    assert halftime.accuracy(whole) >= 0.65
    parts = [halftime.score(model, test.where(F.xxhash64("game_id") % 3 == i)) for i in (-2, -1, 0, 1, 2)]
    batches = {tuple(r) for part in parts for r in part.select("game_id", "team", "over_probability").collect()}
    assert batches == {tuple(r) for r in whole.select("game_id", "team", "over_probability").collect()}


def test_box_scores_and_lines_are_parsed_once(spark):
    # Both sides of one made-up game.
    box = spark.createDataFrame([(1, "AAA @ BBB", "1/5/2021", 100), (2, "BBB vs. AAA", "1/5/2021", 90)],
                                "src_row long, match_up string, game_date string, pts int")
    lines = spark.createDataFrame([(1, "V", "A", 20, 30, 100, "200", "-110", "101"), (2, "H", "B", 25, 20, 90, "5", "100", "3")],
                                  "src_row long, vh string, team string, q1 int, q2 int, final int, close string, ml string, h2 string")
    t = RawTables(spark, "")
    for name, rows in (("team_box", box), ("odds_lines", lines.selectExpr("*", "2021 season", "105 date"))):
        schema = RAW_SCHEMAS[name]
        setattr(t, name, rows.select(*[(F.col(c.name) if c.name in rows.columns else F.lit(None)).cast(c.dataType).alias(c.name)
                                       for c in schema]))
    t.team_codes = spark.createDataFrame([("A", "AAA"), ("B", "BBB")], "city string, code string")
    t.team_box, box_read = counted(t.team_box)
    t.odds_lines, lines_read = counted(t.odds_lines)
    got = halftime.halftime_rows(t).collect()
    assert {(r.team, r.half_points, r.adjusted_close, r.total_score) for r in got} == {("AAA", 95, 5.0, 190), ("BBB", 95, 5.0, 190)}
    assert (box_read.value, lines_read.value) == (2, 2)
