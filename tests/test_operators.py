"""Column, reshaping and merge operators on small rows built here, odd rows included."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from courtline.operators.columns import (conform, drop_missing, place_after, rename_positional, sort_by_date,
                                         suffix_columns)
from courtline.operators.reshape import (common_values, distinct_keys, expand_slots, union_seasons, union_splits,
                                         unpivot_slots)
from courtline.sources.tables import read_seasons


def test_rename_positional(spark):
    df = spark.createDataFrame([(1, 2.0)], "a int, b double")
    assert rename_positional(df, ["FGM", "FGP"]).columns == ["FGM", "FGP"]
    with pytest.raises(ValueError):
        rename_positional(df, ["only_one"])


def test_conform_orders_casts_and_fills(spark):
    df = spark.createDataFrame([("7", "x")], "pts string, extra string")
    layout = StructType([StructField("team", StringType()), StructField("pts", IntegerType())])
    out = conform(df, layout)
    assert out.schema == layout
    assert out.collect()[0].asDict() == {"team": None, "pts": 7}


def test_suffix_and_place_after(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "a int, b int, c int, d int")
    assert suffix_columns(df, ["b", "c"], "_team").columns == ["a", "b_team", "c_team", "d"]
    assert place_after(df, {"a": ["d"], "b": ["c"]}).columns == ["a", "d", "b", "c"]
    with pytest.raises(ValueError):
        place_after(df.drop("a"), {"a": ["d"]})


def test_drop_missing(spark):
    rows = [(1.0, 1), (None, 2), (float("nan"), 3), (4.0, None)]
    df = spark.createDataFrame(rows, "line double, x int")
    assert sorted(r.line for r in drop_missing(df, required=["line"], subset=["line"]).collect()) == [1.0, 4.0]
    assert [r.line for r in drop_missing(df, required=["line"]).collect()] == [1.0]


def test_sort_by_date(spark):
    d = dt.date
    df = spark.createDataFrame([(d(2020, 1, 2), "B"), (d(2020, 1, 1), "Z"), (d(2020, 1, 2), "A")],
                               "game_date date, team string")
    assert [r.team for r in sort_by_date(df).collect()] == ["Z", "A", "B"]


def test_unpivot_slots_and_distinct_keys(spark):
    df = spark.createDataFrame([("A", "B", None), ("B", None, "C"), ("A", "A", "A")],
                               "Player_1 string, Player_2 string, Player_3 string")
    got = sorted(r.player for r in unpivot_slots(df, slots=[1, 2, 3]).collect())
    assert got == ["A", "B", "C"]
    assert distinct_keys(df, ["Player_1"]).count() == 2


def test_unions_keep_duplicates_and_fill_missing(spark):
    a = spark.createDataFrame([(2019, 1), (2019, 1)], "season int, x int")
    b = spark.createDataFrame([(2020, "y")], "season int, extra string")
    u = union_seasons([a, b])
    assert u.count() == 3 and set(u.columns) == {"season", "x", "extra"}
    s = union_splits({"train": a, "test": a})
    assert sorted((r.split, r.x) for r in s.collect()) == [("test", 1)] * 2 + [("train", 1)] * 2


def test_common_values_is_a_distinct_intersection(spark):
    a = spark.createDataFrame([(2020, "AJ DOE"), (2020, "AJ DOE"), (2021, "B ROE")], "season int, k string")
    b = spark.createDataFrame([(2020, "AJ DOE"), (2021, "C POE")], "season int, k string")
    assert [tuple(r) for r in common_values(a, b, ["season", "k"]).collect()] == [(2020, "AJ DOE")]


def test_expand_slots(spark):
    sel = spark.createDataFrame([("Player_1_PTS",), ("Player_3_AST",), ("PTS_team",), ("Total_Score",)],
                                "feature string")
    got = sorted(r.feature for r in expand_slots(sel, "Total_Score", slots=[1, 2]).collect())
    assert got == ["PTS_team", "Player_1_PTS", "Player_2_PTS"]


def test_read_seasons_prunes_partitions(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="seasons-"), "t")
    df = spark.createDataFrame([(2019, 1.0), (2020, 2.0), (2021, 3.0)],
                               StructType([StructField("season", IntegerType()), StructField("x", DoubleType())]))
    df.write.partitionBy("season").parquet(path)
    got = read_seasons(spark, path, [2019, 2021])
    assert sorted((r.season, r.x) for r in got.collect()) == [(2019, 1.0), (2021, 3.0)]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2019" in plan


def test_replace_partitions_empties_a_date_and_keeps_others(spark):
    from courtline.sources.sinks import read_live, replace_partitions
    d1, d2, d3 = dt.date(2021, 1, 1), dt.date(2021, 1, 2), dt.date(2021, 1, 3)
    schema = "game_id string, v double, game_date date"
    path = os.path.join(tempfile.mkdtemp(prefix="replace-"), "t")
    first = spark.createDataFrame([("g1", 1.0, d1), ("g2", 2.0, d2), ("g3", 3.0, d3)], schema)
    replace_partitions(first, path, ["game_date"], first.select("game_date"))
    # d1 is recomputed with no rows left, d2 with a new value; d3 is not in scope.
    scope = spark.createDataFrame([(d1,), (d2,)], "game_date date")
    replace_partitions(spark.createDataFrame([("g2", 5.0, d2)], schema), path, ["game_date"], scope)
    got = sorted((r.game_id, r.v) for r in read_live(spark, path, first.schema, "game_id").collect())
    assert got == [("g2", 5.0), ("g3", 3.0)]


def test_land_batch_replay_does_not_duplicate(spark):
    from courtline.sources.sinks import land_batch
    path = os.path.join(tempfile.mkdtemp(prefix="land-"), "t")
    batch = spark.createDataFrame([(1, dt.date(2021, 1, 1)), (2, dt.date(2021, 1, 2))], "src_row long, game_date date")
    for batch_id in (0, 0, 1):
        land_batch(batch, path, ["game_date"], batch_id)
    rows = spark.read.parquet(path).collect()
    assert sorted((r.src_row, r.batch_id) for r in rows) == [(1, 0), (1, 1), (2, 0), (2, 1)]
