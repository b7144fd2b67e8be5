"""Table writers: whole tables, keyed upserts and micro-batch landing.

The keyed writers keep Parquet tables partitioned by a column that new
rows cluster on (a game date, a season). Each write replaces only the
partitions it touches (dynamic partition overwrite, set per write), so the
cost of a batch grows with the partitions the batch reaches, not with the
table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators.dealing import tasks_for
from courtline.operators.merge import merge_latest
from courtline.session import run_dir


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet",
                mode: str = "overwrite") -> str:
    """Write ``df`` to ``path`` (Parquet by default), optionally partitioned.

    With ``spark.sql.sources.partitionOverwriteMode=dynamic`` an overwrite
    replaces only the partitions present in ``df``.
    """
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    if fmt == "parquet":
        writer = writer.option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, for plans that use its rows several times."""
    spark = df.sparkSession
    path = f"{run_dir(spark, name)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


# Values (rows times columns) that one file of a partitioned table holds, about; a larger partition gets several files.
VALUES_PER_FILE = 20_000_000


def write_parallelism(df: DataFrame) -> int:
    """Tasks for a partitioned write: the session's shuffle partition count.

    Passed to ``repartition`` explicitly, so adaptive execution keeps it
    instead of coalescing a small shuffle into one task that would write
    every partition folder in turn.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, partition_by: Sequence[str], rows_per_file: int | None = None) -> DataFrame:
    """``df`` shuffled for a partitioned write: a partition's rows go to as many tasks as it fills files.

    One busy game date may hold most rows of a batch; its rows are dealt by
    a hash of the whole row. By default a file holds fewer rows the more columns they have, so
    that a wide table's tasks stay small. ``df`` is read twice, so pass stored rows.
    """
    rows_per_file = rows_per_file or max(1, VALUES_PER_FILE // len(df.columns))
    pieces = (df.groupBy(*partition_by).count()
              .select(*partition_by, F.ceil(F.col("count") / rows_per_file).alias("_pieces")))
    dealt = df.join(pieces, list(partition_by), "left").withColumn(
        "_piece", F.pmod(F.xxhash64(*df.columns), F.coalesce("_pieces", F.lit(1))))
    return dealt.repartition(write_parallelism(df), *partition_by, "_piece").select(*df.columns)


def file_counts(rows: Sequence[DataFrame], partition_by: Sequence[str], rows_per_file: int) -> DataFrame:
    """One row per partition of ``rows``, with the number of files that its rows fill as ``_pieces``."""
    counted = reduce(DataFrame.unionByName, [df.select(*partition_by) for df in rows])
    return (counted.groupBy(*partition_by).count()
            .select(*partition_by, F.ceil(F.col("count") / rows_per_file).alias("_pieces")))


def _write_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def hadoop_path(spark: SparkSession, path: str):
    """``path`` as Hadoop names it, and the file system that holds it."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def partition_values(df: DataFrame, partition_by: Sequence[str]) -> list[tuple]:
    """The distinct partition values of ``df``'s rows.

    They are few (the dates or seasons of one batch), so they are fetched to
    the driver, where they name the folders a merge reads and replaces.
    """
    return [tuple(r) for r in df.select(*partition_by).distinct().collect()]


def _folder(path: str, partition_by: Sequence[str], values: tuple) -> str:
    parts = [f"{c}={v.isoformat() if hasattr(v, 'isoformat') else v}" for c, v in zip(partition_by, values)]
    return "/".join([path.rstrip("/"), *parts])


def read_partitions(spark: SparkSession, path: str, schema, partition_by: Sequence[str],
                    values: Sequence[tuple]) -> DataFrame | None:
    """Rows of the listed partitions of the table at ``path``; None when none exists yet.

    Only the listed folders are opened, so the cost does not grow with the
    number of partitions in the table.
    """
    root, fs = hadoop_path(spark, path)
    if not fs.exists(root):
        return None
    present = {st.getPath().getName() for st in fs.listStatus(root)}
    folders = []
    for v in values:
        folder = _folder(path, partition_by, v)
        if folder[len(path.rstrip("/")) + 1:].split("/")[0] not in present:
            continue
        p, _ = hadoop_path(spark, folder)
        if len(partition_by) == 1 or fs.exists(p):
            folders.append(folder)
    if not folders:
        return None
    return spark.read.schema(schema).option("basePath", path).parquet(*folders)


def _replace_from(spark: SparkSession, staged: str, path: str, schema, partition_by: Sequence[str]) -> None:
    """Replace, in the table at ``path``, the partitions that the folder ``staged`` holds."""
    _write_partitions(spark.read.schema(schema).parquet(staged), path, partition_by)


def finish_replacement(spark: SparkSession, path: str, schema, partition_by: Sequence[str]) -> None:
    """Repeat a replacement that a crash cut short, so that no partition stays half replaced.

    Staged rows are complete once their folder has a success file. The
    folder of a crashed run is marked as applied and left for its owner.
    """
    pending, fs = hadoop_path(spark, f"{path}.pending")
    if not fs.exists(pending):
        return
    for status in fs.listStatus(pending):
        staged = status.getPath().toString()
        complete, applied = hadoop_path(spark, f"{staged}/_SUCCESS")[0], hadoop_path(spark, f"{staged}/_APPLIED")[0]
        if fs.exists(complete) and not fs.exists(applied):
            _replace_from(spark, staged, path, schema, partition_by)
            fs.create(applied).close()


def upsert_partitions(spark: SparkSession, path: str, updates: DataFrame, keys: Sequence[str],
                      partition_by: Sequence[str], order: Sequence[Column | str] = ()) -> None:
    """Merge ``updates`` into the keyed Parquet table at ``path``, which has one writer at a time.

    Per key the winner is chosen as in :func:`merge_latest`. Only the
    partitions that the updates reach are read, merged and rewritten; keys
    must determine the partition values, and partition values must not be
    null. Rows are shuffled once, by partition and a hash of their key: that
    brings a key's versions together and deals a large partition to several
    files. Merged rows are first written whole to a folder beside the table,
    then replace the stored partitions. A crash in between loses nothing:
    the next call repeats the replacement. Applying the same updates again
    leaves the table as it is. ``updates`` are read several times, so pass
    stored or persisted rows.
    """
    finish_replacement(spark, path, updates.schema, partition_by)
    values = partition_values(updates, partition_by)
    if not values:
        return
    stored_rows = read_partitions(spark, path, updates.schema, partition_by, values)
    versions = [updates] if stored_rows is None else [updates, stored_rows]
    rows_per_file = max(1, VALUES_PER_FILE // len(updates.columns))
    # One row per folder that is replaced, so it is small enough for every task.
    pieces = F.broadcast(file_counts(versions, partition_by, rows_per_file))
    tasks = max(tasks_for(df, rows_per_file) for df in versions)

    def dealt(df: DataFrame) -> DataFrame:
        return df.join(pieces, list(partition_by)).withColumn("_piece", F.pmod(F.xxhash64(*keys), "_pieces")).drop("_pieces")

    merged = merge_latest(None if stored_rows is None else dealt(stored_rows), dealt(updates), keys, order,
                          dealt_by=[*partition_by, "_piece"], tasks=tasks)
    staged = f"{path}.pending/{uuid.uuid4().hex}"
    (merged.select(*updates.columns).write.option("partitionOverwriteMode", "static").option("compression", "zstd")
     .partitionBy(*partition_by).parquet(staged))
    _replace_from(spark, staged, path, updates.schema, partition_by)
    folder, fs = hadoop_path(spark, staged)
    fs.delete(folder, True)


def land_batch(batch: DataFrame, path: str, partition_by: Sequence[str], batch_id: int) -> None:
    """Append one micro-batch's rows to a landing table, idempotently.

    Rows go to partitions ``(*partition_by, batch_id)``; a replay of the
    same batch overwrites exactly the folders of its first attempt, so rows
    never land twice. ``batch`` is read twice, so pass it persisted.
    """
    _write_partitions(spread(batch, partition_by).withColumn("batch_id", F.lit(int(batch_id))), path,
                      [*partition_by, "batch_id"])


def replace_partitions(result: DataFrame, path: str, partition_by: Sequence[str], scope: DataFrame) -> None:
    """Replace the partitions listed in ``scope`` with the rows of ``result``.

    ``result`` holds the recomputed rows of exactly the partitions in
    ``scope``. A partition of ``scope`` that no longer has any row gets one
    placeholder row (all columns null but the partition values), which
    replaces its old rows; :func:`read_live` drops such rows.
    """
    columns = result.columns
    result = result.persist()
    empty = scope.select(*partition_by).distinct().join(result.select(*partition_by).distinct(),
                                                       list(partition_by), "left_anti")
    placeholders = empty.select(*[F.col(c) if c in partition_by
                                  else F.lit(None).cast(result.schema[c].dataType).alias(c) for c in columns])
    try:
        _write_partitions(spread(result, partition_by).unionByName(placeholders), path, partition_by)
    finally:
        result.unpersist()


def read_live(spark: SparkSession, path: str, schema, key: str) -> DataFrame:
    """Rows of a table kept by :func:`replace_partitions`, placeholders dropped.

    ``key`` names a column that is never null in a real row.
    """
    return spark.read.schema(schema).parquet(path).where(F.col(key).isNotNull())
