"""Shuffles get more tasks as tables grow, so that no task's sorts grow with them."""

import re

from courtline.operators.dealing import tasks_for
from courtline.plans import expected
from courtline.sources.tables import RawTables
from tests.conftest import data_dir


def shuffles(df) -> list[int]:
    """Numbers of tasks that the plan's rows are dealt to on purpose."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [int(n) for n in re.findall(r"hashpartitioning\(.*?, (\d+)\), REPARTITION_BY_NUM", plan)]


def test_large_tables_get_more_tasks(spark):
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert tasks_for(spark.range(1000), 1000) == least
    assert tasks_for(spark.range(1001), 10) == 101


def test_expected_lineup_tasks_grow_with_the_player_rows(spark, monkeypatch):
    t = RawTables(spark, data_dir("odd"))
    monkeypatch.setattr(expected, "ROWS_PER_TASK", -(-t.player_box.count() // 7))
    dealt = shuffles(expected.expected_lineup(t))
    assert len(dealt) > 3 and set(dealt) == {7}
