"""Large CSV files with line breaks in quoted fields, parsed by many tasks each.

Spark reads such a file in one task, as a line break may lie inside a field. Here the
file is read as lines in blocks. A line starts inside a field if the number of quotes
before it is odd, which follows from the counts of the blocks before and of its own
block. Whole records stay where they are; only lines of broken ones are brought together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkload.functions import pyudfs
from sparkload.sources.files import EMPTY_MARK

BLOCK = ["file", "block"]


def _running_sum(blocks: DataFrame, name: str) -> DataFrame:
    """The sum of ``n`` over the earlier blocks of each file, given one row per block."""
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.select(*BLOCK, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(name))


def _record_texts(spark: SparkSession, uri: str) -> DataFrame:
    """``(file, block, line_no, record)``: each record's text and where it starts."""
    meta = F.col("_metadata")
    raw = spark.read.option("lineSep", "\n").text(uri).select(
        meta["file_path"].alias("file"), meta["file_block_start"].alias("block"), "value"
    )
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    odd = (quotes % 2).cast("int").alias("odd")
    # Counted within each block, without moving any text.
    lines = raw.select(*BLOCK, "value", odd).mapInPandas(
        pyudfs.quote_parity, "file string, block long, value string, line_no long, inside int, odd int"
    )
    blocks = lines.groupBy(*BLOCK).agg(F.sum("odd").alias("n"))
    blocks = _running_sum(blocks, "quotes").select(*BLOCK, (F.col("quotes") % 2).cast("int").alias("shift"))
    # 1 if the line starts, or ends, inside a quoted field.
    starts = F.col("inside").bitwiseXOR(F.col("shift"))
    placed = lines.join(blocks, BLOCK).select(
        *BLOCK, "line_no", "value", starts.alias("starts"), starts.bitwiseXOR(F.col("odd")).alias("ends")
    )
    whole = placed.where("starts = 0 and ends = 0").select(*BLOCK, "line_no", F.col("value").alias("record"))
    # The lines of broken records, numbered by the first lines before them.
    broken = placed.where("starts = 1 or ends = 1")
    firsts = _running_sum(broken.groupBy(*BLOCK).agg(F.sum(1 - F.col("starts")).alias("n")), "earlier")
    in_block = Window.partitionBy(*BLOCK).orderBy("line_no")
    record_no = F.col("earlier") + F.sum(1 - F.col("starts")).over(in_block)
    broken = broken.join(firsts, BLOCK).withColumn("record_no", record_no)
    line = F.struct("block", "line_no", "value", "ends")
    joined = broken.groupBy("file", "record_no").agg(F.array_sort(F.collect_list(line)).alias("lines"))
    unclosed = F.raise_error(F.concat(F.lit("a quoted field has no end: "), F.col("file"))).cast("string")
    text = F.when(F.element_at("lines", -1)["ends"] == 0, F.array_join("lines.value", "\n")).otherwise(unclosed)
    return whole.unionByName(
        joined.select("file", F.col("lines")[0]["block"].alias("block"), F.col("lines")[0]["line_no"].alias("line_no"), text.alias("record"))
    )


def read_big_csv(spark: SparkSession, uri: str, schema: StructType) -> DataFrame:
    """The rows that ``files.read_csv`` gives for ``uri``, read by as many tasks as the
    files have blocks. Each file starts with a header line, which is left out. Quotes
    stand only around fields and doubled inside them. A malformed record, or a quoted
    field without an end, fails the read."""
    records = _record_texts(spark, uri).where("not (block = 0 and line_no = 0)")
    record = F.regexp_replace("record", r"\r\z", "")
    options = {"sep": ",", "quote": '"', "escape": '"', "mode": "FAILFAST", "nullValue": EMPTY_MARK, "emptyValue": "", "multiLine": "true"}
    parsed = records.select(record.alias("record")).where(F.trim("record") != "")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    return parsed.select(F.from_csv("record", columns, options).alias("r")).select("r.*")
