"""Task log lines: records, attempts, task instances and runs.

A log file lives at ``dag_id=D/run_id=R/task_id=T/[map_index=M/]attempt=N.log``
and holds one JSON object per line. Identity comes from the path, so it is
recovered with one regular expression instead of partition discovery (which
fails when only some paths carry ``map_index``).

Summaries are plain aggregations: an attempt is a group of records, a task
instance a group of attempts, a run a group of instances. Each step shrinks the
data by orders of magnitude before the next shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkload.functions import jsontext
from sparkload.functions.rows import evaluate_once

PATH_PATTERN = r"^dag_id=([^/]+)/run_id=([^/]+)/task_id=([^/]+)/(?:map_index=(-?[0-9]+)/)?attempt=([0-9]+)\.log$"
# ISO-8601 instant in UTC, written with 'Z' or '+00:00'.
UTC_TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|\+00:00)$"

RECORD_SCHEMA = (
    "struct<timestamp:string, level:string, event:string, logger:string, filename:string, "
    "lineno:int, ti:string, category:string, exit_code:int, signal:int, signal_name:string, "
    "error_detail:array<struct<exc_type:string, exc_value:string, is_cause:boolean, "
    "frames:array<struct<filename:string, lineno:int, name:string>>>>>"
)

IDENTITY = ["dag_id", "run_id", "task_id", "map_index", "attempt"]
INSTANCE = ["dag_id", "run_id", "task_id", "map_index"]
RUN = ["dag_id", "run_id"]

NOT_JSON = "not_json"
MISSING_FIELD = "missing_field"


def path_identity(path: Column) -> list[Column]:
    """dag_id, run_id, task_id, map_index (-1 when absent) and attempt."""
    def g(i: int) -> Column:
        return F.regexp_extract(path, PATH_PATTERN, i)

    idx = g(4)
    return [
        F.when(g(1) != "", g(1)).alias("dag_id"),
        F.when(g(2) != "", g(2)).alias("run_id"),
        F.when(g(3) != "", g(3)).alias("task_id"),
        F.when(idx == "", F.lit(-1)).otherwise(idx.try_cast("int")).alias("map_index"),
        g(5).try_cast("int").alias("attempt"),
    ]


def utc_timestamp(text: Column) -> Column:
    """ISO-8601 text ending in 'Z' or '+00:00' as an instant; NULL otherwise."""
    return F.when(text.rlike(UTC_TS_PATTERN), text.try_cast("timestamp"))


FIELDS = (
    "ts", "level", "event", "logger", "filename", "lineno", "category",
    "exit_code", "signal", "signal_name", "has_error_detail", "exc_type",
)
# What an attempt summary needs from each record.
ATTEMPT_FIELDS = ("ts", "level", "signal", "has_error_detail", "exc_type")


def parse_lines(task_logs: DataFrame) -> DataFrame:
    """Each line with its parse: ``reason`` (NULL for a record) and the record
    fields. Copies of a line are not removed here."""
    lines = task_logs.select("file_path", "line_no", "line")
    lines = lines.withColumn("_rec", jsontext.strict_parse(F.col("line"), RECORD_SCHEMA))
    lines = lines.withColumn("_ts", utc_timestamp(F.col("_rec.timestamp")))
    is_object = F.col("_rec").isNotNull() & F.col("line").rlike(r"^\s*\{")
    complete = (
        F.col("_ts").isNotNull()
        & jsontext.is_text_member(F.col("line"), "level", F.col("_rec.level"))
        & jsontext.is_text_member(F.col("line"), "event", F.col("_rec.event"))
        & jsontext.is_text_member(F.col("line"), "logger", F.col("_rec.logger"))
    )
    reason = F.when(~F.coalesce(is_object, F.lit(False)), F.lit(NOT_JSON)).when(~complete, F.lit(MISSING_FIELD))
    fields = {
        "ts": F.col("_ts"),
        "level": F.col("_rec.level"),
        "event": F.col("_rec.event"),
        "logger": F.col("_rec.logger"),
        "filename": F.col("_rec.filename"),
        "lineno": F.col("_rec.lineno"),
        "category": F.col("_rec.category"),
        "exit_code": F.col("_rec.exit_code"),
        "signal": F.col("_rec.signal"),
        "signal_name": F.col("_rec.signal_name"),
        "has_error_detail": F.col("_rec.error_detail").isNotNull(),
        "exc_type": F.get(F.col("_rec.error_detail"), 0)["exc_type"],
    }
    return evaluate_once(lines, ["file_path", "line_no", "line"], reason=reason, **fields)


def record_fields(task_logs: DataFrame, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """``file_path``, ``line_no`` and the chosen record ``fields``, once per
    (file_path, line_no). Copies of a line are equal rows, so the distinct rows
    of the projection are one per line; projecting first keeps the
    de-duplicating shuffle narrow."""
    parsed = parse_lines(task_logs).where(F.col("reason").isNull())
    return parsed.select("file_path", "line_no", *fields).distinct()


def records(task_logs: DataFrame) -> DataFrame:
    """Typed records with their identity recovered from the path."""
    recs = record_fields(task_logs)
    return recs.select(*path_identity(F.col("file_path")), "file_path", "line_no", *FIELDS)


def malformed_lines(task_logs: DataFrame) -> DataFrame:
    """Lines that are not records, once per (file_path, line_no), with
    ``reason`` and ``length`` in characters."""
    return (
        parse_lines(task_logs)
        .where(F.col("reason").isNotNull())
        .select("file_path", "line_no", "reason", F.length("line").cast("int").alias("length"))
        .distinct()
    )


def attempt_status(killed: Column, failed: Column) -> Column:
    return F.when(killed, F.lit("killed")).when(failed, F.lit("failed")).otherwise(F.lit("ok"))


def attempts(task_logs: DataFrame) -> DataFrame:
    """One row per attempt: start_ts, end_ts, duration_s, n_records, exc_type
    (from the earliest record with error detail) and status.

    A log file is one attempt, so records are grouped by ``file_path`` and the
    identity is parsed once per file after the aggregation."""
    recs = record_fields(task_logs, ATTEMPT_FIELDS)
    first_error = F.when(F.col("has_error_detail"), F.struct("ts", "line_no"))
    agg = recs.groupBy("file_path").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).cast("int").alias("n_records"),
        F.min_by("exc_type", first_error).alias("exc_type"),
        F.max(F.col("signal").isNotNull()).alias("_killed"),
        F.max(F.col("level").isin("error", "critical")).alias("_failed"),
    )
    duration = (F.unix_micros("end_ts") - F.unix_micros("start_ts")) / F.lit(1e6)
    return agg.select(
        *path_identity(F.col("file_path")),
        "start_ts",
        "end_ts",
        duration.alias("duration_s"),
        "n_records",
        "exc_type",
        attempt_status(F.col("_killed"), F.col("_failed")).alias("status"),
    ).where(F.col("dag_id").isNotNull())


def instances(atts: DataFrame) -> DataFrame:
    """One row per task instance with ``n_attempts``, ``final_attempt``,
    ``final_status`` (of the highest attempt) and ``any_not_ok``."""
    return atts.groupBy(*INSTANCE).agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.max("attempt").alias("final_attempt"),
        F.max_by("status", "attempt").alias("final_status"),
        F.max(F.col("status") != "ok").alias("any_not_ok"),
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
    )


def runs(atts: DataFrame) -> DataFrame:
    """One row per run: n_tasks, n_attempts, retries, run_start, run_end,
    span_seconds and status ('ok' when every instance's final attempt is)."""
    inst = instances(atts)
    agg = inst.groupBy(*RUN).agg(
        F.count(F.lit(1)).cast("int").alias("n_tasks"),
        F.sum("n_attempts").cast("int").alias("n_attempts"),
        F.min("start_ts").alias("run_start"),
        F.max("end_ts").alias("run_end"),
        F.max(F.col("final_status") != "ok").alias("_bad"),
    )
    span = (F.unix_micros("run_end") - F.unix_micros("run_start")) / F.lit(1e6)
    return agg.select(
        *RUN,
        "n_tasks",
        "n_attempts",
        (F.col("n_attempts") - F.col("n_tasks")).alias("retries"),
        "run_start",
        "run_end",
        span.alias("span_seconds"),
        F.when(F.col("_bad"), F.lit("failed")).otherwise(F.lit("ok")).alias("status"),
    )


def run_logical_ts(run_id: Column) -> Column:
    """The logical timestamp in a run id, ``<type>__<ISO timestamp with offset>``."""
    return F.regexp_extract(run_id, r"^.*?__(.*)$", 1).try_cast("timestamp")
