import os
import tempfile

from pyspark.sql import functions as F

from courtline.sources import sinks


def _table(spark, values):
    return spark.createDataFrame(values, "k int, v int, day int")


def test_a_busy_partition_is_written_by_many_tasks(spark):
    rows = spark.range(4000).select(F.col("id").cast("int").alias("k"), F.when(F.col("id") < 3900, 1).otherwise(2)
                                    .alias("day"))
    tasks = (sinks.spread(rows, ["day"], rows_per_file=100).withColumn("task", F.spark_partition_id())
             .groupBy("day").agg(F.count_distinct("task").alias("tasks"), F.count(F.lit(1)).alias("rows")))
    got = {r.day: r for r in tasks.collect()}
    assert got[1].tasks == int(spark.conf.get("spark.sql.shuffle.partitions")) and got[1].rows == 3900
    assert got[2].tasks == 1 and got[2].rows == 100


def test_files_of_a_wide_table_hold_fewer_rows(spark, monkeypatch):
    monkeypatch.setattr(sinks, "VALUES_PER_FILE", 10_000)
    rows = spark.range(2000).select(F.lit(1).alias("day"), *[(F.col("id") + i).alias(f"c{i}") for i in range(99)])
    tasks = [df.withColumn("task", F.spark_partition_id()).agg(F.count_distinct("task")).first()[0]
             for df in (sinks.spread(rows, ["day"]), sinks.spread(rows.select("day", "c0"), ["day"]))]
    assert tasks[0] > 1 and tasks[1] == 1


def test_a_replacement_cut_short_is_finished_by_the_next_merge(spark, monkeypatch):
    path = os.path.join(tempfile.mkdtemp(prefix="keyed-"), "table")
    sinks.upsert_partitions(spark, path, _table(spark, [(1, 10, 1), (2, 20, 1), (3, 30, 2)]), ["k"], ["day"])

    def crash(session, staged, table, schema, partition_by):
        # The process dies after the old folder is gone and before the new one is in place.
        os.rename(f"{table}/day=1", f"{table}.lost")
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as m:
        m.setattr(sinks, "_replace_from", crash)
        try:
            sinks.upsert_partitions(spark, path, _table(spark, [(1, 11, 1)]), ["k"], ["day"])
        except RuntimeError:
            pass
    for _ in range(2):
        sinks.upsert_partitions(spark, path, _table(spark, [(1, 11, 1)]), ["k"], ["day"])
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("k", "v", "day").collect())
    assert got == [(1, 11, 1), (2, 20, 1), (3, 30, 2)]


def test_a_merge_shuffles_its_rows_once(spark, monkeypatch):
    dealt, merge = [], sinks.merge_latest
    monkeypatch.setattr(sinks, "merge_latest", lambda *a, **b: (dealt.append(merge(*a, **b)), dealt[-1])[1])
    path = os.path.join(tempfile.mkdtemp(prefix="keyed-"), "table")
    for v in (1, 2):
        sinks.upsert_partitions(spark, path, _table(spark, [(k, v, k % 2) for k in range(40)]), ["k"], ["day"])
    assert {tuple(r) for r in spark.read.parquet(path).select("k", "v", "day").collect()} == {(k, 2, k % 2) for k in range(40)}
    plan = dealt[-1]._jdf.queryExecution().executedPlan().toString()
    by_row = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "_piece" in line]
    assert len(by_row) == 1 and plan.count("SortMergeJoin") == 0
