"""Declared-schema readers for the raw tables.

Each raw table is one Parquet dataset ``<root>/<name>.parquet``. Reading
with the declared schema skips inference and lets Catalyst push filters
and column pruning into the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.schemas import RAW_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(root, name))


class RawTables:
    """Lazy handles on the raw tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @cached_property
    def team_box(self) -> DataFrame:
        return read_raw(self.spark, self.root, "team_box")

    @cached_property
    def player_box(self) -> DataFrame:
        return read_raw(self.spark, self.root, "player_box")

    @cached_property
    def odds_lines(self) -> DataFrame:
        return read_raw(self.spark, self.root, "odds_lines")

    @cached_property
    def player_ratings(self) -> DataFrame:
        return read_raw(self.spark, self.root, "player_ratings")

    @cached_property
    def league_averages(self) -> DataFrame:
        return read_raw(self.spark, self.root, "league_averages")

    @cached_property
    def team_codes(self) -> DataFrame:
        return read_raw(self.spark, self.root, "team_codes")

    @cached_property
    def stat_pages(self) -> DataFrame:
        return read_raw(self.spark, self.root, "stat_pages")

    @cached_property
    def rosters(self) -> DataFrame:
        return read_raw(self.spark, self.root, "rosters")


def read_seasons(spark: SparkSession, path: str, seasons=None, schema=None) -> DataFrame:
    """A table written partitioned by season, limited to ``seasons`` (all when None).

    The season filter is on the partition column, so only the listed season
    folders are scanned.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    return df if seasons is None else df.where(F.col("season").isin(list(seasons)))
