"""Raw tables kept as CSV files, one or more per season, read into one typed table."""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from courtline.sources.sinks import hadoop_path

# Texts that stand for a missing value, exactly as written; the common ones of scraped CSV files.
MISSING_TEXTS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
                 "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]
# Quotes are doubled inside quoted text; white space, backslashes and line breaks belong to the text.
CSV_FORMAT = {"quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\n",
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def csv_files(spark: SparkSession, path: str) -> list[str]:
    """The CSV files at any depth under ``path``, plain or compressed with gzip."""
    folder, fs = hadoop_path(spark, path)
    found, files = fs.listFiles(folder, True), []
    while found.hasNext():
        name = found.next().getPath().toString()
        if name.endswith((".csv", ".csv.gz")):
            files.append(name)
    return sorted(files)


def header_of(spark: SparkSession, file: str) -> tuple[str, ...]:
    """Column names in the first line of ``file``; only its first block is opened."""
    where, fs = hadoop_path(spark, file)
    io, content = spark._jvm.java.io, fs.open(where)
    if file.endswith(".gz"):
        content = spark._jvm.java.util.zip.GZIPInputStream(content)
    reader = io.BufferedReader(io.InputStreamReader(content, "UTF-8"))
    try:
        return tuple(next(csv.reader([reader.readLine() or ""]), []))
    finally:
        reader.close()


def _typed(field: StructField) -> Column:
    text = F.when(~F.col(field.name).isin(MISSING_TEXTS), F.col(field.name))
    if field.dataType == StringType():
        return text
    if field.dataType.typeName() in ("integer", "long"):
        # Tools that hold missing integers as floats write 28 as 28.0.
        return F.coalesce(text.try_cast(field.dataType), text.try_cast("double").try_cast(field.dataType))
    return text.try_cast(field.dataType)


def read_season_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All CSV files under ``path`` as one table of ``schema``.

    Columns are found by header name, so files may order them differently;
    a column that a file lacks is null, one that ``schema`` lacks is
    dropped. Files with equal headers are read by one scan.
    """
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file in csv_files(spark, path):
        by_header.setdefault(header_of(spark, file), []).append(file)
    parts = []
    for header, files in by_header.items():
        text = (spark.read.schema(StructType([StructField(c, StringType()) for c in header]))
                .options(header="true", **CSV_FORMAT).csv(files))
        parts.append(text.select(*[(_typed(f) if f.name in header else F.lit(None).cast(f.dataType)).alias(f.name)
                                   for f in schema.fields]))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)
