"""Incremental jobs on Structured Streaming.

Each job reads a table as a file stream, keeps its state (seen keys, running
aggregates) in the checkpoint, and stores the rows that each micro-batch
changes. Stopping and restarting a job resumes from the checkpoint: consumed
files are not read again and a replayed batch overwrites its own rows. A run
processes everything that has landed and stops, which is how a scheduler uses
these jobs.

For large state (every doc_id or log line ever seen) run the session with the
RocksDB state store provider, which keeps state on local disk and
checkpoints it incrementally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkload.functions import dates, money
from sparkload.operators import hourly
from sparkload.operators import orders as order_ops
from sparkload.operators import tasklogs as tl
from sparkload.plans import employees as emp
from sparkload.session import cut_lineage, fresh_dir
from sparkload.streaming.changes import newest, read_changes, run_stream


def table_stream(
    spark: SparkSession, folder: str, schema, name: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files in ``folder`` (only the table ``{name}.parquet``
    when a name is given) with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if name is not None:
        # Given as a pattern, a table may be one file or a folder of files.
        folder = f"{folder}/{name}[.]parquet"
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_order_totals(docs: DataFrame, folder: str) -> None:
    """Running per-customer totals of valid documents; each doc_id counts once."""
    parsed = order_ops.with_orders(docs).where(F.col("reason").isNull())
    once = parsed.select("doc_id", "customer_id", "n_orders", "total_exact").dropDuplicates(["doc_id"])
    totals = once.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.sum("n_orders").cast("bigint").alias("n_orders"),
        money.exact_sum("total_exact").alias("total_exact"),
    )
    run_stream(totals, folder)


def order_stream_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per-customer order totals maintained from the order documents stream."""
    work = fresh_dir(spark, "order_stream_totals")
    schema = spark.read.parquet(f"{base}/order_docs.parquet").schema
    run_order_totals(table_stream(spark, base, schema, "order_docs"), work)
    return order_totals_so_far(spark, work)


def order_totals_so_far(spark: SparkSession, folder: str) -> DataFrame:
    """The totals that ``run_order_totals`` keeps in ``folder``."""
    return newest(read_changes(spark, folder), ["customer_id"]).select(
        "customer_id", "n_docs", "n_orders", money.to_cents(F.col("total_exact")).alias("total_order_value")
    )


def run_latest_readings(replies: DataFrame, folder: str) -> None:
    """Latest reading per station and hour; the state keeps the best reply so
    far, so an older reply arriving later changes nothing."""
    rows = hourly.hourly_rows(replies, keep=("request_id", "location_id", "fetched_at"))
    order = F.struct("fetched_at", "request_id", "pos")
    value = F.struct("request_id", *hourly.MEASURES)
    latest = rows.groupBy("location_id", "time").agg(F.max_by(value, order).alias("_v")).select(
        "location_id", "time", "_v.request_id", *[f"_v.{m}" for m in hourly.MEASURES]
    )
    run_stream(latest, folder)


def aq_stream_latest_readings(spark: SparkSession, base: str) -> DataFrame:
    """Latest reading per station and hour, kept from the replies stream."""
    work = fresh_dir(spark, "aq_stream_latest_readings")
    schema = spark.read.parquet(f"{base}/aq_responses.parquet").schema
    run_latest_readings(table_stream(spark, base, schema, "aq_responses"), work)
    return newest(read_changes(spark, work), ["location_id", "time"])


def run_log_errors(logs: DataFrame, folder: str) -> None:
    """Error and critical records per job and UTC hour; each line counts once
    however late its copies arrive."""
    parsed = tl.parse_lines(logs).where(F.col("reason").isNull() & F.col("level").isin("error", "critical"))
    # Only these lines are remembered, to tell their copies.
    once = parsed.select("file_path", "line_no", "level", "ts").dropDuplicates(["file_path", "line_no"])
    bad = once.select(
        tl.path_identity(F.col("file_path"))[0], dates.utc_hour(F.col("ts")).alias("hour_start"), "level"
    )
    counts = bad.groupBy("dag_id", "hour_start").agg(
        F.count(F.when(F.col("level") == "error", 1)).alias("n_errors"),
        F.count(F.when(F.col("level") == "critical", 1)).alias("n_critical"),
    )
    run_stream(counts, folder)


def log_stream_errors(spark: SparkSession, base: str) -> DataFrame:
    """Error counts per job and hour from the task log stream."""
    work = fresh_dir(spark, "log_stream_errors")
    schema = spark.read.parquet(f"{base}/task_logs.parquet").schema
    run_log_errors(table_stream(spark, base, schema, "task_logs"), work)
    return newest(read_changes(spark, work), ["dag_id", "hour_start"])


def _first_and_last(accepted: DataFrame) -> DataFrame:
    """Of each serial's records, the first and the last to land; only these decide its row."""
    record, order = F.struct(*emp.APPLY_ORDER, "company_name", *emp.UPDATED), F.struct(*emp.APPLY_ORDER)
    ends = accepted.groupBy(emp.KEY).agg(F.array(F.min_by(record, order), F.max_by(record, order)).alias("ends"))
    return ends.select(emp.KEY, F.inline("ends"))


def run_employee_upsert(files: DataFrame, folder: str) -> None:
    """Keep the records of landed exports that decide the row of their serial.

    A micro-batch neither reads nor rewrites what earlier ones stored, and
    exports may arrive in any order."""
    run_stream(files, folder, lambda batch: _first_and_last(emp.accepted_records(batch)), "append")


def employees_so_far(employees: DataFrame, folder: str) -> DataFrame:
    """``employees`` after the exports that ``run_employee_upsert`` has consumed."""
    stored = read_changes(employees.sparkSession, folder)
    if stored is None:
        return employees.select(*[c for c, _ in emp.COLUMNS])
    return emp.apply_files(employees, stored)


def employee_stream_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The keyed employee table maintained from the exports stream."""
    work = fresh_dir(spark, "employee_stream_upsert")
    schema = spark.read.parquet(f"{base}/employee_files.parquet").schema
    run_employee_upsert(table_stream(spark, base, schema, "employee_files"), work)
    return employees_so_far(spark.read.parquet(f"{base}/employees.parquet"), work)


def run_employee_history(employees: DataFrame, files: DataFrame, folder: str) -> None:
    """Add the versions that newly landed exports start to the history in ``folder``.

    The first batch also stores the employee table as first versions. Exports may
    arrive in any order: a late one replays the records of its serials from its
    landing time on, and no others."""

    def change(batch: DataFrame) -> DataFrame:
        accepted = cut_lineage(emp.accepted_records(batch))
        stored = read_changes(batch.sparkSession, folder)
        if stored is None:
            start = emp.first_versions(employees)
            return start.unionByName(emp.replay_records(start, accepted))
        return emp.replay_records(newest(stored, emp.RECORD), accepted)

    run_stream(files, folder, change, "append")


def history_so_far(employees: DataFrame, folder: str) -> DataFrame:
    """The versions of every employee with their validity, from ``run_employee_history``."""
    stored = read_changes(employees.sparkSession, folder)
    return emp.with_validity(emp.first_versions(employees) if stored is None else newest(stored, emp.RECORD))


def employee_history(spark: SparkSession, base: str) -> DataFrame:
    """Version history of each employee record with validity intervals."""
    work = fresh_dir(spark, "employee_history")
    employees = spark.read.parquet(f"{base}/employees.parquet")
    schema = spark.read.parquet(f"{base}/employee_files.parquet").schema
    run_employee_history(employees, table_stream(spark, base, schema, "employee_files"), work)
    return history_so_far(employees, work)
