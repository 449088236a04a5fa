"""Fetching HTTP payloads on the executors."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkload.functions import pyudfs
from sparkload.sources.files import path_exists

FETCH_SCHEMA = "request_id bigint, url string, status int, body string, error string"


def fetch_payloads(requests: DataFrame, transport=pyudfs.http_get, parallelism: int | None = None,
                   timeout: float = 10.0) -> DataFrame:
    """``(request_id, url, status, body, error)`` for each request row.

    Requests are spread over ``parallelism`` partitions, which bounds how many
    run at once against the API; each Python worker fetches its batch in turn.
    ``transport(url, timeout)`` returns ``(status, body, error)`` and can be
    replaced, for example by a recorded-reply transport in tests."""
    n = parallelism or requests.sparkSession.sparkContext.defaultParallelism
    spread = requests.select("request_id", "url").repartition(n)
    return spread.mapInPandas(pyudfs.fetch_batches(transport, timeout), FETCH_SCHEMA)


def store_fetched(fetched: DataFrame, uri: str) -> DataFrame:
    """Write fetched replies once, so later steps read them instead of fetching again."""
    fetched.withColumn("fetched_at", F.current_timestamp()).write.mode("overwrite").parquet(uri)
    return fetched.sparkSession.read.parquet(uri)


def fetch_in_rounds(
    requests: DataFrame, send: Callable[[DataFrame, int], DataFrame], usable: Column, key: Sequence[str], out_dir: str,
    retries: int = 3, wait: float = 1.0,
) -> DataFrame:
    """Send every request, and those without a usable answer again, at most
    ``retries`` times. Returns the last answer to each with ``n_attempts`` and ``ok``.

    ``send(requests, attempt)`` answers each row, by its columns ``key``, with
    further columns; ``usable`` judges them. Before a retry the job waits ``wait``
    seconds, then twice as long each time. The answers of a round are stored under
    ``out_dir`` before the next one starts. A job that was stopped and runs again
    with the same folder takes them from there and sends only what they leave open."""
    spark, rounds, pending = requests.sparkSession, [], requests
    for attempt in range(1, retries + 2):
        path = f"{out_dir}/attempt={attempt}"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            if attempt > 1:
                time.sleep(wait * 2 ** (attempt - 2))
            answers = send(pending, attempt).withColumn("ok", F.coalesce(usable, F.lit(False)))
            answers.write.mode("overwrite").parquet(path)
        rounds.append(spark.read.parquet(path).withColumn("n_attempts", F.lit(attempt)))
        failed = rounds[-1].where(~F.col("ok")).select(*key)
        if attempt > retries or failed.isEmpty():
            break
        pending = requests.join(failed, list(key), "left_semi")
    final = [answers.where("ok") for answers in rounds[:-1]] + rounds[-1:]
    return reduce(DataFrame.unionByName, final)
