"""Tables that a stream keeps as the changes of its micro-batches.

A job's folder holds the stream's checkpoint and ``changes/batch_id=<n>``, the
rows that micro-batch n changed. A batch that runs again after a failure
overwrites its own folder. Readers take the batches that the checkpoint lists as
finished, so they see all of a batch or nothing, and combine them with one
aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkload.sources.files import path_exists


class LostCheckpoint(RuntimeError):
    """A folder holds changes but not the checkpoint of the stream that wrote them."""


def run_stream(
    stream: DataFrame, folder: str, change: Callable[[DataFrame], DataFrame] = lambda batch: batch, mode: str = "update"
) -> None:
    """Consume what has landed, and keep ``change(batch)`` of each micro-batch.

    A new checkpoint would count its batches from 0 again and overwrite the
    stored ones, so a folder without its checkpoint is refused."""
    spark = stream.sparkSession
    if path_exists(spark, f"{folder}/changes") and not path_exists(spark, f"{folder}/checkpoint"):
        raise LostCheckpoint(f"{folder} holds changes without a checkpoint; use a new folder")

    def save(batch: DataFrame, batch_id: int) -> None:
        change(batch).write.mode("overwrite").parquet(f"{folder}/changes/batch_id={batch_id}")

    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(save)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_changes(spark: SparkSession, folder: str) -> DataFrame | None:
    """The rows of all finished micro-batches with their ``batch_id``; None before the first."""
    finished = f"{folder}/checkpoint/commits"
    if not path_exists(spark, finished):
        return None
    last = spark.read.text(finished).agg(F.max(F.col("_metadata.file_name").cast("int"))).head()[0]
    return None if last is None else spark.read.parquet(f"{folder}/changes").where(F.col("batch_id") <= last)


def newest(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """The last row of each key, without ``batch_id``."""
    columns = [c for c in changes.columns if c != "batch_id"]
    values = F.struct(*[c for c in columns if c not in key])
    rows = changes.groupBy(*key).agg(F.max_by(values, "batch_id").alias("_row"))
    return rows.select(*[c if c in key else f"_row.{c}" for c in columns])
