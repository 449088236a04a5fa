"""Add columns computed from a text column by Arrow batches in Python workers."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from contextvars import ContextVar
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from sparkload.session import fresh_dir

# Text is handled in slices of about this size, which bounds a task's memory
# whatever the number of rows in an Arrow batch.
SLICE_BYTES = 4 << 20
# Spark hands rows to Python workers in batches of about this size.
BATCH_BYTES = 8 << 20
BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class Codes(dict):
    """Numbers keys in the order in which they are first looked up."""

    def __missing__(self, key):
        number = self[key] = len(self)
        return number

    def since(self, number: int) -> list:
        """The keys numbered from ``number`` on."""
        return list(islice(self, number, None))


def byte_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``column`` holds about ``limit`` bytes."""
    sizes = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(column))), 0)
    share = np.cumsum(sizes.to_numpy(zero_copy_only=False)) // limit
    cuts = [0, *(np.flatnonzero(np.diff(share)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def as_bytes(batch: pa.RecordBatch, column: str) -> list[bytes | None]:
    """A text column as UTF-8 bytes."""
    values = batch.column(batch.schema.get_field_index(column))
    return values.cast(pa.large_binary() if pa.types.is_large_string(values.type) else pa.binary()).to_pylist()


def releasing(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``run``, a function for ``mapInArrow``, that ends by returning free memory to the system.

    Python workers stay after their task, and the allocators would keep what
    it has freed from the executor and the next stages."""

    def task(batches):
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
        if trim:
            trim(0)

    return task


def add_columns(
    df: DataFrame, fields: str, start: Callable[[], Callable], text: str = "text", slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """``df`` with the columns ``fields`` (a DDL string), computed from ``text``.

    ``start()`` runs once in each task and returns the function that turns a
    list of UTF-8 texts (None for null) into one Arrow array per new column.
    Columns of ``df`` that have the name of a new one are replaced."""
    new = StructType.fromDDL(fields)
    kept = df.drop(*(f.name for f in new.fields if f.name.lower() != text.lower()))
    names = [f.name for f in [*kept.schema.fields, *new.fields]]

    def run(batches):
        compute = start()
        for batch in batches:
            for part in byte_slices(batch, text, slice_bytes):
                yield pa.RecordBatch.from_arrays([*part.columns, *compute(as_bytes(part, text))], names)
                del part
            del batch

    return kept.mapInArrow(releasing(run), StructType([*kept.schema.fields, *new.fields]))


def lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Consecutive runs of ``values``, ``counts[i]`` of them in row i, as lists."""
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


def gather_runs(flat: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``flat[starts[i] : starts[i] + counts[i]]`` for all i."""
    ends = np.cumsum(counts)
    shift = np.repeat(starts - (ends - counts), counts)
    return flat[shift + np.arange(ends[-1] if len(ends) else 0)]


# The folders that ``stored`` has made within the ``stored_result`` that runs.
_steps: ContextVar[list[str] | None] = ContextVar("steps", default=None)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on the shared storage and read it back, so
    that later steps reuse it and a lost executor cannot change it.

    Meanwhile the batches for Python workers are limited by their size and not
    only by their rows, unless the session has a limit of its own: long texts
    would fill a worker, and the executor beside it, with one batch."""
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    if (steps := _steps.get()) is not None:
        steps.append(path)
    limited = spark.conf.get(BATCH_CONF, None) is not None
    if not limited:
        spark.conf.set(BATCH_CONF, str(BATCH_BYTES))
    try:
        df.write.parquet(path, compression="zstd")  # texts and tokens take a quarter less space than by default
    finally:
        if not limited:
            spark.conf.unset(BATCH_CONF)
    return spark.read.schema(df.schema).parquet(path)


def stored_result(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """``stored`` for the table that ``build()`` returns, which frees the space of
    all tables that were stored to get there. Nothing else may read those."""
    outer, steps = _steps.get(), []
    token = _steps.set(steps)
    try:
        result = stored(build(), name)
    finally:
        _steps.reset(token)
    own = steps.pop()
    if outer is not None:
        outer.append(own)
    context = result.sparkSession.sparkContext
    for step in steps:
        folder = context._jvm.org.apache.hadoop.fs.Path(step)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
    return result
