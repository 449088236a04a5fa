"""Row-level evaluation helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, keep: list[str], **columns: Column) -> DataFrame:
    """Select ``keep`` plus the named ``columns``, computed once per row.

    The optimizer pushes filters below projections by substituting column
    definitions into the predicate. For costly definitions (JSON parsing,
    sorting arrays) that repeats the work, once in the filter and again in the
    projection, and once per use inside a lambda. Passing the values through a
    one-element ``inline`` generator keeps later filters above it, so each
    value is computed exactly once."""
    packed = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select(*keep, F.inline(F.array(packed)))
