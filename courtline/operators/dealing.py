"""Shuffles into as many tasks as their rows need.

A fixed number of tasks gets more rows each as tables grow, until their sorts no longer fit in
memory and go through disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def tasks_for(rows: DataFrame, rows_per_task: int) -> int:
    """The session's number of shuffle partitions, or more where a task would get over ``rows_per_task``.

    ``rows`` are counted, so pass a table as stored.
    """
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, -(-rows.count() // rows_per_task))


def deal(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """``df`` shuffled by ``keys`` into ``tasks`` tasks; by default as many as the session sets."""
    return df.repartition(tasks, *keys) if tasks else df.repartition(*keys)
