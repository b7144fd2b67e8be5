import gzip
import os
import tempfile

from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from courtline.sources.season_csv import read_season_csv

SCHEMA = StructType([StructField("id", IntegerType()), StructField("name", StringType()),
                     StructField("fp", DoubleType())])


def test_files_with_their_own_column_order(spark):
    folder = tempfile.mkdtemp(prefix="seasons-")
    files = {"2020.csv": 'id,name,fp\n1," O\'Neil, ""Big\\"" é\nJr. ",2.5\n2,NA,NaN\n3,DNP,\n',
             "2021.csv": 'extra,fp,id\nx,-1,4.0\n'}
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    got = sorted(tuple(r) for r in read_season_csv(spark, folder, SCHEMA).collect())
    assert got == [(1, ' O\'Neil, "Big\\" é\nJr. ', 2.5), (2, None, None), (3, "DNP", None), (4, None, -1.0)]


def test_an_empty_folder_gives_an_empty_table(spark):
    assert read_season_csv(spark, tempfile.mkdtemp(prefix="seasons-"), SCHEMA).schema == SCHEMA


def test_files_compressed_with_gzip(spark):
    folder = tempfile.mkdtemp(prefix="seasons-")
    with gzip.open(os.path.join(folder, "2020.csv.gz"), "wt", encoding="utf-8", newline="") as f:
        f.write('name,id\n"A\nB",1\n')
    assert [tuple(r) for r in read_season_csv(spark, folder, SCHEMA).collect()] == [(1, "A\nB", None)]
