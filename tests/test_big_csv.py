"""Quoted CSV files cut into blocks give the same rows as a read in one task."""

import random

import pytest
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from sparkload.sources import bigcsv, files

SCHEMA = StructType([StructField("k", IntegerType()), StructField("a", StringType()), StructField("b", StringType())])


@pytest.fixture
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_blocks_equal_the_read_in_one_task(spark, tmp_path, small_blocks):
    # Made-up text with every character that matters to the format.
    draw = random.Random(5)
    pieces = ["x", "é", ",", '"', "\n", "\n\n", " ", "word", '","', "\r\n"]
    text = lambda: draw.choice([None, "", "".join(draw.choices(pieces, k=draw.randrange(1, 12)))])
    rows = [(i, text(), text()) for i in range(1500)] + [(1500, "long\n" * 3000, "end")]
    folder = str(tmp_path / "csv")
    files.write_csv(spark.createDataFrame(rows, SCHEMA).repartition(2), folder)
    got = bigcsv.read_big_csv(spark, folder, SCHEMA)
    assert spark.read.text(folder).rdd.getNumPartitions() > 10
    assert sorted(got.collect(), key=lambda r: r.k) == sorted(files.read_csv(spark, folder, SCHEMA).collect(), key=lambda r: r.k)
    assert got.count() == len(rows)


@pytest.mark.parametrize("body", ['1,"open,b\n2,c,d\n', "x,a,b\n"])
def test_bad_files_fail(spark, tmp_path, body):
    (tmp_path / "bad.csv").write_text("k,a,b\n" + body)
    with pytest.raises(Exception):
        bigcsv.read_big_csv(spark, str(tmp_path / "bad.csv"), SCHEMA).collect()
