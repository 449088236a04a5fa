"""Schedule periods, catch-up slots, fan-out and routing of rows.

A job schedule is one of ``@hourly``, ``@daily``, ``@weekly`` (Sunday 00:00),
``M H * * *`` (daily at H:M) or NULL (manual only). Periods are half-open
``[period_start, period_end)`` in UTC. Spark's own week truncation starts on
Monday and ``sequence`` counts down or raises for reversed bounds, so both are
guarded here.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkload.functions import dates

CRON_DAILY = r"^([0-9]{1,2}) ([0-9]{1,2}) \* \* \*$"


def _cron_offset_seconds(schedule: Column) -> Column:
    minute = F.regexp_extract(schedule, CRON_DAILY, 1).try_cast("int")
    hour = F.regexp_extract(schedule, CRON_DAILY, 2).try_cast("int")
    return F.when(schedule.rlike(CRON_DAILY), hour * 3600 + minute * 60)


def schedule_step(schedule: Column) -> Column:
    """Period length of a schedule as a day-time interval (NULL if unknown)."""
    return (
        F.when(schedule == "@hourly", F.expr("INTERVAL 1 HOUR"))
        .when(schedule == "@daily", F.expr("INTERVAL 1 DAY"))
        .when(schedule == "@weekly", F.expr("INTERVAL 7 DAYS"))
        .when(schedule.rlike(CRON_DAILY), F.expr("INTERVAL 1 DAY"))
    )


def period_of(ts: Column, schedule: Column) -> tuple[Column, Column]:
    """``(period_start, period_end)`` instants of the schedule period holding
    instant ``ts``. A NULL schedule uses UTC days."""
    w = dates.utc_wall_clock(ts)
    offset = _cron_offset_seconds(schedule)
    shifted = w - F.make_dt_interval(secs=F.coalesce(offset, F.lit(0)))
    start = (
        F.when(schedule == "@hourly", dates.whole_hour(w))
        .when(schedule.isNull() | (schedule == "@daily"), F.to_date(w).cast("timestamp_ntz"))
        .when(schedule == "@weekly", dates.sunday_week_start(F.to_date(w)).cast("timestamp_ntz"))
        .when(offset.isNotNull(), F.to_date(shifted).cast("timestamp_ntz") + F.make_dt_interval(secs=offset))
    ).cast("timestamp_ntz")
    step = F.coalesce(schedule_step(schedule), F.when(schedule.isNull(), F.expr("INTERVAL 1 DAY")))
    return dates.utc_instant(start), dates.utc_instant(start + step)


def interval_periods(df: DataFrame, ts: str, anchor: str, by: Sequence[str], length: timedelta, **counts: Column) -> DataFrame:
    """Half-open periods of ``length`` counted from each row's ``anchor`` date,
    from the first to the last that holds a row of the group ``by``.

    Adds ``period_start``, ``period_end`` and the sums of ``counts``, which are 0
    in a period without rows. Rows before their anchor are left out."""
    micros = length // timedelta(microseconds=1)
    if micros <= 0:
        raise ValueError("a period must have a length")
    start = F.unix_micros(dates.utc_instant(F.col(anchor).cast("timestamp_ntz")))
    number = F.floor((F.unix_micros(ts) - F.col("_anchor")) / F.lit(micros).cast("decimal(20,0)")).cast("long")
    placed = df.withColumn("_anchor", start).withColumn("_n", number).where("_n >= 0")
    sums = placed.groupBy(*by, "_anchor", "_n").agg(*[F.sum(c).alias(name) for name, c in counts.items()])
    span = sums.groupBy(*by, "_anchor").agg(F.explode(F.sequence(F.min("_n"), F.max("_n"))).alias("_n"))
    instant = F.col("_anchor") + F.col("_n") * micros
    return span.join(sums, [*by, "_anchor", "_n"], "left").select(
        *by, F.timestamp_micros(instant).alias("period_start"), F.timestamp_micros(instant + micros).alias("period_end"),
        *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in counts],
    )


def schedule_slots(specs: DataFrame, as_of: str) -> DataFrame:
    """Every slot start (UTC wall clock) of each job from its ``start_date``
    whose period ends at or before ``as_of`` (UTC text). Adds ``slot_start``."""
    schedule = F.col("schedule")
    start_day = F.col("start_date").cast("timestamp_ntz")
    offset = _cron_offset_seconds(schedule)
    first = (
        F.when(schedule == "@hourly", start_day)
        .when(schedule == "@daily", start_day)
        .when(
            schedule == "@weekly",
            F.date_add(F.col("start_date"), (8 - F.dayofweek("start_date")) % 7).cast("timestamp_ntz"),
        )
        .when(offset.isNotNull(), start_day + F.make_dt_interval(secs=offset))
    )
    step = schedule_step(schedule)
    last = F.lit(as_of).cast("timestamp_ntz") - step
    slots = F.when(first <= last, F.sequence(first, last, step))
    return specs.withColumn("slot_start", F.explode(slots))


def pending_periods(
    spec: DataFrame,
    done: DataFrame,
    as_of: str,
    keys: Sequence[str],
    start_col: str = "start_date",
    period_col: str = "ds",
    catchup: bool = True,
) -> DataFrame:
    """Per dataset, the daily periods from its start to ``as_of`` (inclusive)
    with no row in ``done``. Without catch-up only ``as_of`` itself is a
    candidate. A start after ``as_of`` gives nothing."""
    as_of_d = F.lit(as_of).cast("date")
    if catchup:
        days = F.when(F.col(start_col) <= as_of_d, F.sequence(F.col(start_col), as_of_d, F.expr("INTERVAL 1 DAY")))
        cand = spec.select(*keys, F.explode(days).alias(period_col))
    else:
        cand = spec.where(F.col(start_col) <= as_of_d).select(*keys, as_of_d.alias(period_col))
    return cand.join(done.select(*keys, period_col).distinct(), [*keys, period_col], "left_anti")


def fan_out(df: DataFrame, n: int, label_prefix: str = "Task ") -> DataFrame:
    """Each row repeated ``n`` times with ``idx`` 0..n-1 and ``label``
    ``<prefix><idx>``; ``n = 0`` gives no rows and a negative ``n`` is an error."""
    if n < 0:
        raise ValueError("fan_out needs n >= 0")
    if n == 0:
        return df.withColumn("idx", F.lit(None).cast("int")).withColumn("label", F.lit(None).cast("string")).limit(0)
    out = df.withColumn("idx", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    return out.withColumn("label", F.concat(F.lit(label_prefix), F.col("idx").cast("string")))


def route_rows(df: DataFrame, rules: Sequence[tuple[str, Column]], default: str, col: str = "branch") -> DataFrame:
    """Assign each row the branch of the first rule whose condition is true;
    NULL or false conditions do not match, and unmatched rows get ``default``."""
    expr = None
    for branch, cond in rules:
        c = F.coalesce(cond, F.lit(False))
        expr = F.when(c, F.lit(branch)) if expr is None else expr.when(c, F.lit(branch))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return df.withColumn(col, expr)
