"""A keyed table in hash partitions, so that an upsert rewrites only those it touches.

The partition of a row follows from its key alone. Changes to a few keys therefore
read and replace a few folders, whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkload.sources.files import path_exists


def _part_column(parts: int) -> str:
    # The name holds the number, so a table can't be read or changed with another one.
    return f"part_of_{parts}"


def _with_part(rows: DataFrame, key: str, parts: int) -> DataFrame:
    return rows.withColumn(_part_column(parts), F.pmod(F.xxhash64(key), F.lit(parts)).cast("int"))


def _write(rows: DataFrame, path: str, parts: int, **options: str) -> None:
    part = _part_column(parts)
    writer = rows.hint("rebalance", F.col(part)).sortWithinPartitions(part).write
    writer.options(**options).partitionBy(part).parquet(path, mode="overwrite" if options else "errorifexists")


def create_keyed(rows: DataFrame, path: str, key: str, parts: int) -> None:
    """Write ``rows`` as a new keyed table of up to ``parts`` partitions."""
    _write(_with_part(rows, key, parts), path, parts)


def read_keyed(spark: SparkSession, path: str, parts: int) -> DataFrame:
    """The rows of a keyed table."""
    table = spark.read.parquet(path)
    if _part_column(parts) not in table.columns:
        raise ValueError(f"{path} is not a keyed table of {parts} partitions")
    return table.drop(_part_column(parts))


def upsert_keyed(
    changes: DataFrame,
    path: str,
    key: str,
    parts: int,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    merged_path: str,
) -> None:
    """Replace the partitions that hold keys of ``changes`` by ``merge(rows, changes)``.

    ``merge`` gets the present rows of these partitions and returns all that they
    shall hold; it may not delete every row of a partition. The result is first
    written to the new folder ``merged_path``. If the job stops while partitions are
    exchanged, the same call finishes the exchange from there. If it stops earlier,
    the table is unchanged, and the next call needs another folder. Only one upsert
    may run at a time."""
    spark = changes.sparkSession
    part = _part_column(parts)
    if not path_exists(spark, f"{merged_path}/_SUCCESS"):
        # At most ``parts`` numbers.
        touched = [r[0] for r in _with_part(changes, key, parts).select(part).distinct().collect()]
        if not touched:
            return
        table = spark.read.parquet(path)
        present = table.where(F.col(part).isin(touched)).drop(part)
        _write(_with_part(merge(present, changes), key, parts), merged_path, parts)
    _write(spark.read.parquet(merged_path), path, parts, partitionOverwriteMode="dynamic")
