"""Task logs read from the folder tree in which a scheduler writes them.

Files lie at ``dag_id=D/run_id=R/task_id=T/[map_index=M/]attempt=N.log`` below one
root. Each is one row while it is read, so lines keep their order and numbers; a
single log file must fit into a task's memory.

There are far more log files than a driver can list. On a file system that all
machines mount, tasks list the folders and read the files themselves. In other
stores Spark's reader lists them, which takes memory on the driver for every file.
"""

from __future__ import annotations

import os
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkload.operators import tasklogs as tl

RECORD_COLUMNS = [*tl.IDENTITY, "line_no", *[f for f in tl.FIELDS if f != "has_error_detail"]]
# The scheme of a path, as in "file:/logs" and "file:///logs".
_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:/+"
# The folders on the way to a log file; those of mapped tasks have one more.
_LEVELS = ("dag_id=", "run_id=", "task_id=")
_MAPPED = "map_index="
# Tasks hand on file contents in batches of about this size.
_BATCH_BYTES = 4 << 20


def _qualified(spark: SparkSession, root: str) -> str:
    """``root`` with the scheme of its store."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def _below(spark: SparkSession, root: str) -> Column:
    """The path of the file a row comes from, below ``root``; NULL outside of it."""
    start = re.sub(_SCHEME, "/", _qualified(spark, root)).rstrip("/") + "/"
    # The path is URL-encoded, but for its plus signs.
    decoded = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    full = F.regexp_replace(decoded, _SCHEME, "/")
    return F.when(full.startswith(start), F.substring(full, F.lit(len(start) + 1), F.length(full)))


def _mounted_files(spark: SparkSession, root: str) -> DataFrame:
    """``(file_path, value)``: the log files below a mounted folder, listed and read by tasks."""

    def folders(level):
        def look(batches):
            for batch in batches:
                for folder in batch.column(0).to_pylist():
                    with os.scandir(os.path.join(root, folder)) as entries:
                        found = [os.path.join(folder, e.name) for e in entries if e.name.startswith(level) and e.is_dir()]
                    yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["folder"])

        return look

    def logs(folder):
        with os.scandir(os.path.join(root, folder)) as entries:
            for entry in entries:
                path = os.path.join(folder, entry.name)
                if entry.is_dir():
                    if entry.name.startswith(_MAPPED):
                        yield from logs(path)
                elif entry.name.endswith(".log"):
                    yield path

    def read(batches):
        paths, texts, size = [], [], 0

        def taken():
            return pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(texts, pa.binary())], ["file_path", "value"])

        for batch in batches:
            for folder in batch.column(0).to_pylist():
                for path in logs(folder):
                    with open(os.path.join(root, path), "rb") as file:
                        text = file.read()
                    if paths and size + len(text) > _BATCH_BYTES:
                        yield taken()
                        paths, texts, size = [], [], 0
                    paths.append(path)
                    texts.append(text)
                    size += len(text)
        yield taken()

    if not os.path.isdir(root):
        raise FileNotFoundError(root)
    found = spark.createDataFrame([("",)], "folder string")
    # A fixed number of partitions: the paths are small, but not the files behind them.
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for level in _LEVELS:
        found = found.mapInArrow(folders(level), "folder string").repartition(shares, "folder")
    return found.mapInArrow(read, "file_path string, value binary").withColumn("value", F.col("value").cast("string"))


def _records(named: DataFrame) -> DataFrame:
    named = named.where(F.col("file_path").rlike(tl.PATH_PATTERN))
    lines = named.select("file_path", F.posexplode(F.split("value", "\n")).alias("line_no", "line"))
    parsed = tl.parse_lines(lines.withColumn("line_no", F.col("line_no") + 1)).where(F.col("reason").isNull())
    return parsed.select(*tl.path_identity(F.col("file_path")), *RECORD_COLUMNS[len(tl.IDENTITY):])


def read_log_folder(spark: SparkSession, root: str) -> DataFrame:
    """Typed records of all log files below ``root``; files elsewhere than the
    layout says and lines that are no records are skipped."""
    whole = _qualified(spark, root)
    if whole.startswith("file:"):
        return _records(_mounted_files(spark, re.sub(_SCHEME, "/", whole)))
    files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.log")
    return _records(files.text(root, wholetext=True).select(_below(spark, root).alias("file_path"), "value"))


def stream_log_folder(spark: SparkSession, root: str) -> DataFrame:
    """``read_log_folder`` as a stream that takes each file once, so files must be
    complete when they appear."""
    files = spark.readStream.option("recursiveFileLookup", True).option("pathGlobFilter", "*.log")
    return _records(files.text(root, wholetext=True).select(_below(spark, root).alias("file_path"), "value"))
