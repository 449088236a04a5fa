"""Drop lines that many documents share, with a log-structured store of line hashes.

Line counts arrive in batches, as a crawl does. Each batch is written as a run
sorted by line hash. Once a level has several runs they are merged into one run
of the next level, so a hash is rewritten only a few times however many batches
follow. A line that has reached the limit moves to the run of common lines,
and later batches are anti-joined with that run before they add their own.
"""

from __future__ import annotations

from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sparkload.llm.columns import add_columns, as_bytes, byte_slices, lists, releasing, stored
from sparkload.session import read_table

MIN_DOCS = 10
BATCHES = 4
RUNS_PER_LEVEL = 3
# Up to this many common lines are sent to all tasks; more are joined by document.
SENT_LINES = 500_000

_SPACE = b" \t\n\v\f\r"


def line_keys(text: bytes) -> list[bytes]:
    """What makes lines equal: no outer white space, A-Z in lower case."""
    return [line.strip(_SPACE) for line in text.lower().split(b"\n")]


def hash_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``line_hashes array<long>``: the distinct lines of each
    text, blank ones left out, as 64-bit hashes."""

    def start():
        from xxhash import xxh64_intdigest as digest

        def compute(texts):
            found = [{*line_keys(t or b"")} - {b""} for t in texts]
            hashes = np.array([digest(k) for keys in found for k in keys], np.uint64).view(np.int64)
            return [lists(hashes, np.array([len(keys) for keys in found], np.int64))]

        return compute

    return add_columns(docs, "line_hashes array<long>", start, text)


class LineRuns:
    """Runs of (line, n): in how many documents a line was found, by levels."""

    def __init__(self, min_docs: int = MIN_DOCS):
        self.min_docs = min_docs
        self.levels: list[list[DataFrame]] = [[]]
        self.common: DataFrame | None = None

    def _write(self, run: DataFrame) -> DataFrame:
        return stored(run.sortWithinPartitions("line"), "line_runs")

    def add(self, batch: DataFrame) -> None:
        """Add a batch's counts (line, n), with one row per line."""
        if self.common is not None:
            batch = batch.join(self.common, "line", "left_anti")
        self.levels[0].append(self._write(batch))
        level = 0
        while len(self.levels[level]) >= RUNS_PER_LEVEL:
            self._merge(level)
            level += 1

    def _merge(self, level: int) -> None:
        """Merge the runs of all levels up to ``level`` into one of the next."""
        runs = [run for runs in self.levels[: level + 1] for run in runs]
        merged = self._write(reduce(DataFrame.unionByName, runs).groupBy("line").agg(F.sum("n").alias("n")))
        self.levels[: level + 1] = [[] for _ in range(level + 1)]
        if level + 1 == len(self.levels):
            self.levels.append([])
        self.levels[level + 1].append(merged.where(F.col("n") < self.min_docs))
        reached = merged.where(F.col("n") >= self.min_docs).select("line")
        self.common = reached if self.common is None else self.common.unionByName(reached)

    def common_lines(self) -> DataFrame:
        """The lines found in at least ``min_docs`` documents so far."""
        self._merge(len(self.levels) - 1)
        return self.common


def drop_common_lines(docs: DataFrame, min_docs: int = MIN_DOCS, sent_lines: int = SENT_LINES) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold.

    Such lines go from every document, the first included; blank lines stay.
    Each row counts as a document, whatever its ``doc_id``. New columns, which
    replace those of the same name: ``n_lines long`` before dropping and
    ``n_dropped long``. A null text has one blank line and stays null. Lines
    are compared by 64-bit hashes."""
    spark = docs.sparkSession
    # Rows without an id are told apart by their text. Rows that share a key share their
    # common lines, which changes nothing, as a common line goes from every document.
    document = F.coalesce(F.col("doc_id"), F.xxhash64("text"))
    hashed = hash_lines(docs.select("doc_id", "text")).select(
        document.alias("_doc"),
        (F.spark_partition_id() % BATCHES).alias("_batch"),
        "line_hashes",
    )
    hashed = stored(hashed, "line_hashes")
    counts = stored(
        hashed.select("_batch", F.explode("line_hashes").alias("line")).groupBy("_batch", "line").agg(F.count("*").alias("n")),
        "line_counts",
    )
    runs = LineRuns(min_docs)
    for batch in range(BATCHES):
        runs.add(counts.where(F.col("_batch") == batch).drop("_batch"))
    common = stored(runs.common_lines(), "common_lines")

    if common.count() <= sent_lines:
        lines = np.array([r[0] for r in common.collect()], np.int64)
        return _without_lines(docs, spark.sparkContext.broadcast(lines))
    own = (
        hashed.select("_doc", F.explode("line_hashes").alias("line"))
        .join(common, "line", "left_semi")
        .groupBy("_doc")
        .agg(F.collect_set("line").alias("_common"))
    )
    return _without_lines(docs.withColumn("_doc", document).join(own, "_doc", "left").drop("_doc"))


def _without_lines(docs: DataFrame, sent: Broadcast | None = None) -> DataFrame:
    """Drop the lines whose hash is in ``sent``, or in the row's own ``_common``."""
    docs = docs.drop("n_lines", "n_dropped")
    kept = [f for f in docs.schema.fields if f.name != "_common"]
    names = [f.name for f in kept]

    def run(batches):
        from xxhash import xxh64_intdigest as digest

        common = None if sent is None else {*sent.value.view(np.uint64).tolist()}
        for batch in batches:
            for part in byte_slices(batch, "text"):
                own = repeat(common) if sent else [
                    {*np.array(row or [], np.int64).view(np.uint64).tolist()}
                    for row in part.column(part.schema.get_field_index("_common")).to_pylist()
                ]
                texts, n_lines, n_kept = [], [], []
                for text, drop in zip(as_bytes(part, "text"), own):
                    lines = (text or b"").split(b"\n")
                    left = lines
                    if drop and text:
                        left = [l for l, k in zip(lines, line_keys(text)) if not k or digest(k) not in drop]
                    texts.append(None if text is None else b"\n".join(left).decode())
                    n_lines.append(len(lines))
                    n_kept.append(len(left))
                columns = [
                    pa.array(texts, pa.string()) if name == "text" else part.column(part.schema.get_field_index(name))
                    for name in names
                ]
                counts = [pa.array(n_lines, pa.int64()), pa.array(np.array(n_lines) - np.array(n_kept), pa.int64())]
                yield pa.RecordBatch.from_arrays([*columns, *counts], [*names, "n_lines", "n_dropped"])

    return docs.mapInArrow(
        releasing(run), StructType([*kept, StructField("n_lines", LongType()), StructField("n_dropped", LongType())])
    )


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that ten or more documents share: how
    many lines it had and lost, and a digest of the text that stays."""
    docs = drop_common_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
