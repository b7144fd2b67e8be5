"""Raw tables read as streams.

A raw table is a Parquet dataset ``<root>/<name>.parquet``: a folder of
part files as written by Spark, or a single file. The file-stream source
watches a folder, so a single-file table is watched through its parent
folder with a file-name filter. New part files are picked up as they land;
the source remembers the files it has read in the query's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtline.schemas import RAW_SCHEMAS
from courtline.sources.tables import table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_raw_stream(spark: SparkSession, root: str, name: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw table ``name`` under ``root``, with its declared schema.

    ``max_files_per_trigger`` bounds the files one micro-batch takes, so a
    backlog is worked off in several batches of bounded size.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, _, file_name = path.rpartition("/")
    return reader.option("pathGlobFilter", file_name).parquet(folder)
