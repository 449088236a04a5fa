"""User code over tables: SQL statement lists and Python batch functions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import udtf

from sparkload.functions import pyudfs


def run_sql(spark: SparkSession, statements: Sequence[str], args: dict | None = None) -> DataFrame | None:
    """Run SQL statements in order and return the last one's result.

    Named parameters (``:name``) are bound from ``args`` instead of being
    pasted into the text; table names can be bound with ``IDENTIFIER(:name)``."""
    result = None
    for stmt in statements:
        result = spark.sql(stmt, args=args) if args else spark.sql(stmt)
    return result


def map_batches(
    df: DataFrame,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Run ``fn`` on each Arrow batch of ``df`` as a pandas DataFrame; each call
    may return any number of rows in ``schema``. Batches never cross
    partitions, so the work spreads over the cluster with the input."""

    return df.mapInPandas(pyudfs.each_batch(fn), schema)


def scan_function(
    step: Callable[[Any, Row], tuple[Any, Iterable[tuple]]],
    end: Callable[[Any], Iterable[tuple]],
    schema: str,
):
    """A table function that scans the rows of each partition of its argument in order.

    ``step(state, row)`` returns the next state and any rows of ``schema`` to give out;
    ``end(state)`` returns the last ones. The state starts as None, and only it is kept in
    memory. Call the function with ``df.asTable().partitionBy(...).orderBy(...)``, or
    register it with ``spark.udtf.register(name, ...)`` and call it from SQL as
    ``SELECT * FROM name(TABLE(t) PARTITION BY ... ORDER BY ...)``."""
    return udtf(pyudfs.scanner(step, end), returnType=schema)
