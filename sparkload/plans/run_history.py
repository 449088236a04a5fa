"""Job run history: reports over ``task_logs``, ``dag_specs`` and ``dag_tasks``.

Raw log lines become records, records become attempts (one per log file),
attempts become task instances and instances become runs. Each report below
takes ``(spark, base)`` with ``base`` the folder holding the tables.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkload.functions import dates
from sparkload.operators import calendars, periods
from sparkload.operators import tasklogs as tl
from sparkload.operators.graph import cyclic_graphs, reachability
from sparkload.session import cut_lineage, fresh_dir, read_table


def _logs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "task_logs")


def _specs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "dag_specs")


def _tasks(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "dag_tasks")


def attempts(spark: SparkSession, base: str) -> DataFrame:
    return tl.attempts(_logs(spark, base))


def task_log_records(spark: SparkSession, base: str) -> DataFrame:
    """Typed records with run identity from the path."""
    return tl.records(_logs(spark, base)).select(
        *tl.IDENTITY,
        "line_no",
        "ts",
        "level",
        "event",
        "logger",
        "filename",
        "lineno",
        "category",
        "exit_code",
        "signal",
        "signal_name",
        "exc_type",
    )


def malformed_log_lines_pipeline(spark: SparkSession, task_logs: DataFrame, out_dir: str) -> DataFrame:
    """Write the quarantine of malformed lines and return it read back."""
    tl.malformed_lines(task_logs).write.mode("overwrite").parquet(f"{out_dir}/malformed_lines")
    return spark.read.parquet(f"{out_dir}/malformed_lines")


def malformed_log_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines that cannot be read as records, with a reason."""
    return malformed_log_lines_pipeline(spark, _logs(spark, base), fresh_dir(spark, "malformed_log_lines"))


def task_attempts(spark: SparkSession, base: str) -> DataFrame:
    """One row per task attempt, written as the attempts table."""
    out = fresh_dir(spark, "task_attempts")
    attempts(spark, base).write.mode("overwrite").parquet(f"{out}/attempts")
    return spark.read.parquet(f"{out}/attempts")


def run_history_pipeline(spark: SparkSession, task_logs: DataFrame, specs: DataFrame, out_dir: str) -> DataFrame:
    """Records -> attempts -> runs. Writes ``malformed_lines``, ``attempts`` and
    ``runs`` under ``out_dir`` and returns the runs table."""
    tl.malformed_lines(task_logs).write.mode("overwrite").parquet(f"{out_dir}/malformed_lines")
    tl.attempts(task_logs).write.mode("overwrite").parquet(f"{out_dir}/attempts")
    atts = spark.read.parquet(f"{out_dir}/attempts")
    runs = tl.runs(atts)
    timeout = specs.select("dag_id", "timeout_minutes")
    timed_out = F.coalesce(F.col("span_seconds") > F.col("timeout_minutes") * 60, F.lit(False))
    out = runs.join(timeout, "dag_id", "left").select(
        "dag_id",
        "run_id",
        "n_tasks",
        "n_attempts",
        F.col("retries").cast("int").alias("retries"),
        "run_start",
        "run_end",
        "span_seconds",
        timed_out.alias("timed_out"),
        "status",
    )
    out.write.mode("overwrite").parquet(f"{out_dir}/runs")
    return spark.read.parquet(f"{out_dir}/runs")


def run_history(spark: SparkSession, base: str) -> DataFrame:
    """Per-run summary of task attempts, written with the attempts table."""
    return run_history_pipeline(spark, _logs(spark, base), _specs(spark, base), fresh_dir(spark, "run_history"))


def _all_runs(spark: SparkSession, base: str) -> DataFrame:
    paths = _logs(spark, base).select("file_path").distinct()
    return paths.select(*tl.path_identity(F.col("file_path"))).select(*tl.RUN).distinct().where(
        F.col("dag_id").isNotNull()
    )


def dag_interval_periods(spark: SparkSession, base: str, interval: timedelta = timedelta(hours=36)) -> DataFrame:
    """Runs per schedule period of fixed length, counted from each job's start
    date, with the idle periods between."""
    runs = _all_runs(spark, base).withColumn("logical_ts", tl.run_logical_ts(F.col("run_id")))
    runs = runs.join(_specs(spark, base).select("dag_id", "start_date"), "dag_id")
    manual = F.col("run_id").startswith("manual__").cast("int")
    return periods.interval_periods(runs, "logical_ts", "start_date", ["dag_id"], interval, n_runs=F.lit(1), n_manual=manual)


def run_logical_dates(spark: SparkSession, base: str) -> DataFrame:
    """Logical date, date plus seven days and date stamp of every run."""
    runs = _all_runs(spark, base)
    ts = tl.run_logical_ts(F.col("run_id"))
    ds = dates.utc_date(ts)
    return runs.select(
        "dag_id",
        "run_id",
        F.substring_index("run_id", "__", 1).alias("run_type"),
        ts.alias("logical_ts"),
        ds.alias("ds"),
        F.date_add(ds, 7).alias("ds_plus_7"),
        dates.stamp(ds).alias("stamp"),
    )


def dag_schedule_periods(spark: SparkSession, base: str) -> DataFrame:
    """Runs per job schedule period."""
    runs = _all_runs(spark, base).join(_specs(spark, base).select("dag_id", "schedule"), "dag_id")
    start, end = periods.period_of(tl.run_logical_ts(F.col("run_id")), F.col("schedule"))
    return (
        runs.select("dag_id", "run_id", start.alias("period_start"), end.alias("period_end"))
        .where(F.col("period_start").isNotNull())
        .groupBy("dag_id", "period_start")
        .agg(
            F.first("period_end").alias("period_end"),
            F.count(F.lit(1)).alias("n_runs"),
            F.count(F.when(F.col("run_id").startswith("manual__"), 1)).alias("n_manual"),
        )
    )


def run_start_delays(spark: SparkSession, base: str) -> DataFrame:
    """Per job: how long after the end of their schedule period its scheduled
    runs started. Growing delays show an overloaded schedule."""
    lines = tl.parse_lines(_logs(spark, base)).where(F.col("reason").isNull())
    # Copies of a line do not change a minimum, so they can stay.
    files = lines.groupBy("file_path").agg(F.min("ts").alias("ts"))
    runs = files.select(*tl.path_identity(F.col("file_path")), "ts").groupBy(*tl.RUN).agg(F.min("ts").alias("_start"))
    scheduled = runs.where(F.col("run_id").rlike(r"\Ascheduled__[0-9].*(?:Z|[+-][0-9]{2}:?[0-9]{2})\z"))
    begin = dates.utc_wall_clock(tl.run_logical_ts(F.col("run_id")))
    end = dates.utc_instant(begin + periods.schedule_step(F.col("schedule")))
    delays = (
        scheduled.join(_specs(spark, base).select("dag_id", "schedule"), "dag_id")
        .select("dag_id", "run_id", (F.unix_micros("_start") - F.unix_micros(end)).alias("_late"))
        .where(F.col("_late").isNotNull())
    )
    return delays.groupBy("dag_id").agg(
        F.count(F.lit(1)).alias("n_runs"),
        (F.avg("_late") / 1e6).alias("mean_delay_s"),
        (F.max("_late") / 1e6).alias("max_delay_s"),
        F.min_by("run_id", F.struct(-F.col("_late"), F.col("run_id"))).alias("worst_run_id"),
    )


def error_type_counts(spark: SparkSession, base: str) -> DataFrame:
    """Failed and killed attempts by job, task and exception type."""
    bad = attempts(spark, base).where(F.col("status").isin("failed", "killed"))
    return bad.groupBy("dag_id", "task_id", "exc_type").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.countDistinct("run_id").alias("n_runs"),
        F.min("start_ts").alias("first_seen"),
        F.max("end_ts").alias("last_seen"),
    )


def retry_rates(spark: SparkSession, base: str) -> DataFrame:
    """Per job: share of task instances that needed a retry or still failed."""
    inst = tl.instances(attempts(spark, base))
    agg = inst.groupBy("dag_id").agg(
        F.count(F.lit(1)).alias("n_instances"),
        F.count(F.when(F.col("final_attempt") > 1, 1)).alias("n_retried"),
        F.count(F.when(F.col("final_status") != "ok", 1)).alias("n_final_failed"),
    )
    return agg.withColumn("retry_rate", F.col("n_retried") / F.col("n_instances")).withColumn(
        "failure_rate", F.col("n_final_failed") / F.col("n_instances")
    )


def slowest_attempts(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k longest attempts of each job, ties included."""
    w = Window.partitionBy("dag_id").orderBy(F.col("duration_s").desc())
    return (
        attempts(spark, base)
        .withColumn("rank", F.rank().over(w))
        .where(F.col("rank") <= k)
        .select(*tl.IDENTITY, "duration_s", F.col("rank").cast("int").alias("rank"))
    )


def timed_out_runs(spark: SparkSession, base: str) -> DataFrame:
    """Runs whose logged span exceeded the job's timeout."""
    runs = tl.runs(attempts(spark, base))
    specs = _specs(spark, base).where(F.col("timeout_minutes").isNotNull()).select("dag_id", "timeout_minutes")
    over = F.col("span_seconds") - F.col("timeout_minutes") * 60
    return (
        runs.join(specs, "dag_id")
        .where(over > 0)
        .select("dag_id", "run_id", "span_seconds", "timeout_minutes", over.alias("over_seconds"))
    )


def missed_dag_runs(spark: SparkSession, base: str, as_of: str = "2025-12-01 00:00:00") -> DataFrame:
    """Scheduled slots with no logged run, honouring each job's catch-up."""
    specs = _specs(spark, base).where(F.col("schedule").isNotNull() & ~F.col("is_paused"))
    slots = periods.schedule_slots(specs.select("dag_id", "schedule", "start_date", "catchup"), as_of)
    run_id = F.concat(F.lit("scheduled__"), F.date_format("slot_start", "yyyy-MM-dd'T'HH:mm:ss"), F.lit("+00:00"))
    slots = slots.withColumn("run_id", run_id)
    runs = _all_runs(spark, base)
    missing = slots.join(runs, ["dag_id", "run_id"], "left_anti")
    latest = slots.groupBy("dag_id").agg(F.max("slot_start").alias("slot_start"))
    no_catchup = missing.where(~F.col("catchup")).join(latest, ["dag_id", "slot_start"], "left_semi")
    out = missing.where(F.col("catchup")).unionByName(no_catchup)
    return out.select("dag_id", dates.utc_instant(F.col("slot_start")).alias("slot_start"))


def _run_status(spark: SparkSession, base: str) -> DataFrame:
    runs = tl.runs(attempts(spark, base))
    return runs.select("dag_id", "run_id", "status", tl.run_logical_ts(F.col("run_id")).alias("logical_ts"))


def failure_streaks(spark: SparkSession, base: str, min_runs: int = 2) -> DataFrame:
    """Maximal streaks of consecutive failed runs per job (gaps and islands)."""
    runs = _run_status(spark, base)
    order = Window.partitionBy("dag_id").orderBy(F.col("logical_ts"), F.col("run_id"))
    runs = runs.withColumn("_i", F.row_number().over(order))
    failed = runs.where(F.col("status") == "failed")
    island = F.col("_i") - F.row_number().over(order)
    return (
        failed.withColumn("_island", island)
        .groupBy("dag_id", "_island")
        .agg(
            F.min_by("run_id", "_i").alias("first_run_id"),
            F.max_by("run_id", "_i").alias("last_run_id"),
            F.count(F.lit(1)).cast("int").alias("n_runs"),
        )
        .where(F.col("n_runs") >= min_runs)
        .drop("_island")
    )


def flaky_tasks(spark: SparkSession, base: str) -> DataFrame:
    """Tasks that failed and then succeeded on retry within a run."""
    inst = tl.instances(attempts(spark, base))
    flaky = F.col("any_not_ok") & (F.col("final_status") == "ok")
    agg = inst.groupBy("dag_id", "task_id").agg(
        F.count(F.lit(1)).alias("n_instances"), F.count(F.when(flaky, 1)).alias("n_flaky")
    )
    return agg.where(F.col("n_flaky") > 0).withColumn("flaky_rate", F.col("n_flaky") / F.col("n_instances"))


def concurrent_attempts_peak(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC hour, the largest number of attempts running at one instant.

    Each attempt is split into the hours it overlaps. Its start adds one and its
    end takes one away, after all starts of that instant because intervals are
    closed. The running count is swept within each second first, so that a busy
    hour spreads over many tasks; the seconds of an hour are then added up."""
    atts = attempts(spark, base).select("start_ts", "end_ts")
    first_hour = dates.utc_hour(F.col("start_ts"))
    last_hour = dates.utc_hour(F.col("end_ts"))
    hours = atts.withColumn("hour_start", F.explode(F.sequence(first_hour, last_hour, F.expr("INTERVAL 1 HOUR"))))
    hour_end = F.col("hour_start") + F.expr("INTERVAL 1 HOUR")
    start = F.struct(F.greatest("start_ts", "hour_start").alias("t"), F.lit(0).alias("kind"), F.lit(1).alias("delta"))
    end = F.when(F.col("end_ts") < hour_end, F.struct(F.col("end_ts").alias("t"), F.lit(1).alias("kind"), F.lit(-1).alias("delta")))
    events = (
        hours.select("hour_start", F.inline(F.array_compact(F.array(start, end))))
        .groupBy("hour_start", "t", "kind")
        .agg(F.sum("delta").alias("delta"))
        .withColumn("second", F.unix_seconds("t"))
    )
    within = Window.partitionBy("hour_start", "second").orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, 0)
    started = F.when(F.col("kind") == 0, F.struct(F.col("active"), (-F.unix_micros("t")).alias("_earliest"), "t"))
    seconds = (
        events.withColumn("active", F.sum("delta").over(within))
        .groupBy("hour_start", "second")
        .agg(F.sum("delta").alias("net"), F.max(started).alias("top"))
    )
    before = Window.partitionBy("hour_start").orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    running = seconds.withColumn("active", F.coalesce(F.sum("net").over(before), F.lit(0)) + F.col("top.active"))
    return running.where("top is not null").groupBy("hour_start").agg(
        F.max("active").cast("int").alias("peak"),
        F.min_by("top.t", F.struct(-F.col("active"), F.col("top.t"))).alias("at_ts"),
    )


HEX_RUN = r"(?<![0-9a-f])(?=[0-9a-f]*[0-9])[0-9a-f]{8,}(?![0-9a-f])"


def event_template(event):
    """Mask variable parts of an event: long hex runs, then digit runs."""
    return F.regexp_replace(F.regexp_replace(event, HEX_RUN, "<hex>"), "[0-9]+", "<n>")


def log_event_templates(spark: SparkSession, base: str) -> DataFrame:
    """Event templates per level with counts and an example."""
    recs = tl.records(_logs(spark, base))
    first = F.struct("ts", "file_path", "line_no")
    return (
        recs.withColumn("template", event_template(F.col("event")))
        .groupBy("level", "template")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.countDistinct("dag_id", "run_id").alias("n_runs"),
            F.min_by("event", first).alias("example"),
        )
    )


def log_level_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Records per UTC hour and level."""
    recs = tl.record_fields(_logs(spark, base), ("ts", "level")).select(
        "ts", "level", *tl.path_identity(F.col("file_path"))
    )
    return (
        recs.withColumn("hour_start", dates.utc_hour(F.col("ts")))
        .groupBy("hour_start", "level")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.countDistinct(*tl.IDENTITY).alias("n_attempts"),
        )
    )


def task_duration_percentiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile of attempt duration per job and task."""
    q = F.percentile_approx("duration_s", [0.5, 0.95], accuracy)
    return (
        attempts(spark, base)
        .groupBy("dag_id", "task_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("dag_id", "task_id", "n", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p95_s"))
    )


def log_distinct_runs_approx(spark: SparkSession, base: str, rsd: float = 0.004) -> DataFrame:
    """Approximate distinct runs and task instances per logical day."""
    paths = _logs(spark, base).select("file_path").distinct()
    ids = paths.select(*tl.path_identity(F.col("file_path"))).where(F.col("dag_id").isNotNull())
    day = dates.utc_date(tl.run_logical_ts(F.col("run_id")))
    return (
        ids.withColumn("day", day)
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.approx_count_distinct(F.struct("dag_id", "run_id"), rsd).alias("approx_runs"),
            F.approx_count_distinct(F.struct("dag_id", "run_id", "task_id", "map_index"), rsd).alias(
                "approx_instances"
            ),
        )
    )


def _edges(spark: SparkSession, base: str) -> DataFrame:
    tasks = _tasks(spark, base).select("dag_id", "task_id", "upstream").distinct()
    return tasks.select(
        F.col("dag_id").alias("graph"), F.explode("upstream").alias("u"), F.col("task_id").alias("v")
    ).distinct()


def downstream_impact(spark: SparkSession, base: str) -> DataFrame:
    """Tasks downstream of a failed task that left no log in that run."""
    atts = attempts(spark, base)
    inst = tl.instances(atts)
    failed = cut_lineage(
        inst.where(F.col("final_status") != "ok").select("dag_id", "run_id", F.col("task_id").alias("failed_task")).distinct()
    )
    sources = failed.select(F.col("dag_id").alias("graph"), F.col("failed_task").alias("src")).distinct()
    closure = reachability(_edges(spark, base), sources).select(
        F.col("graph").alias("dag_id"), F.col("src").alias("failed_task"), F.col("dst").alias("blocked_task"), "depth"
    )
    logged = _logs(spark, base).select("file_path").distinct().select(*tl.path_identity(F.col("file_path")))
    logged = logged.select("dag_id", "run_id", F.col("task_id").alias("blocked_task")).distinct()
    return (
        failed.join(closure, ["dag_id", "failed_task"])
        .join(logged, ["dag_id", "run_id", "blocked_task"], "left_anti")
        .select("dag_id", "run_id", "failed_task", "blocked_task", F.col("depth").cast("int").alias("depth"))
    )


def recovery_waves(failed: DataFrame, edges: DataFrame) -> DataFrame:
    """``(dag_id, tasks, task_id, reason, wave)``: what to run again after ``tasks`` failed.

    ``failed`` has distinct (dag_id, tasks), of jobs without a cycle. All that can be reached from a failed
    task is in the plan, so the longest path to a task starts at a failed one, and
    following all paths step by step gives both the plan and its waves."""
    edges = edges.select(F.col("graph").alias("dag_id"), F.col("u").alias("task_id"), F.col("v").alias("_next"))
    reached = ends = cut_lineage(failed.select("dag_id", "tasks", F.explode("tasks").alias("task_id"), F.lit(1).alias("wave")))
    while not ends.isEmpty():
        ends = cut_lineage(
            ends.join(edges, ["dag_id", "task_id"])
            .select("dag_id", "tasks", F.col("_next").alias("task_id"), (F.col("wave") + 1).alias("wave")).distinct()
        )
        reached = reached.unionByName(ends)
    return reached.groupBy("dag_id", "tasks", "task_id").agg(
        F.when(F.min("wave") == 1, "failed").otherwise("downstream").alias("reason"), F.max("wave").alias("wave")
    )


def run_recovery_plan(spark: SparkSession, base: str) -> DataFrame:
    """Per run with failed tasks, the tasks to run again in waves that respect dependencies."""
    final = tl.instances(attempts(spark, base)).where(F.col("final_status") != "ok")
    # A run's failed tasks are at most the tasks of its job. Runs that failed alike share a plan.
    runs = cut_lineage(final.groupBy("dag_id", "run_id").agg(F.array_sort(F.collect_set("task_id")).alias("tasks")))
    edges = cut_lineage(_edges(spark, base).where("u is not null"))
    runs = runs.join(cyclic_graphs(edges).withColumnRenamed("graph", "dag_id"), "dag_id", "left_anti")
    plans = recovery_waves(runs.select("dag_id", "tasks").distinct(), edges)
    return runs.join(plans, ["dag_id", "tasks"]).select("dag_id", "run_id", "task_id", "reason", "wave")


def incidents(atts: DataFrame, gap: timedelta) -> DataFrame:
    """Failed attempts of all jobs, grouped where they lie no more than ``gap`` apart.

    Attempts that start within one slot as long as ``gap`` always belong together.
    So only slots are put in order, of which there are no more than the time span
    has room for, however many attempts there are."""
    length = max(1, gap // timedelta(microseconds=1))
    bad = atts.where(F.col("status").isin("failed", "killed")).select(
        (F.unix_micros("start_ts") - F.pmod(F.unix_micros("start_ts"), F.lit(length))).alias("slot"),
        "dag_id", "run_id", "exc_type", "start_ts", "end_ts",
    )
    bad = cut_lineage(
        bad.groupBy("slot", "dag_id", "run_id", "exc_type").agg(
            F.count("*").alias("n"), F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts")
        )
    )
    slots = bad.groupBy("slot").agg(F.min("start_ts").alias("first"), F.max("end_ts").alias("last"))
    in_order = Window.orderBy("slot")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.unix_micros("first") - F.unix_micros(reached) > gap // timedelta(microseconds=1), F.lit(True))
    slots = slots.withColumn("opens", opens.cast("int")).select("slot", F.sum("opens").over(in_order).alias("incident"))
    placed = bad.join(slots, "slot")
    causes = (
        placed.where("exc_type is not null").groupBy("incident", "exc_type").agg(F.sum("n").alias("n"))
        .groupBy("incident").agg(F.min_by("exc_type", F.struct(-F.col("n"), "exc_type")).alias("top_exc_type"))
    )
    return (
        placed.groupBy("incident").agg(
            F.min("start_ts").alias("incident_start"), F.max("end_ts").alias("incident_end"),
            F.sum("n").alias("n_attempts"), F.countDistinct("dag_id", "run_id").alias("n_runs"),
            F.countDistinct("dag_id").alias("n_jobs"),
        )
        .join(causes, "incident", "left").drop("incident")
    )


def failure_incidents(spark: SparkSession, base: str, gap: timedelta = timedelta(minutes=10)) -> DataFrame:
    """Times at which attempts failed close together, which tells shared outages from single faults."""
    return incidents(attempts(spark, base), gap)


def failures_per_shift(spark: SparkSession, base: str, shifts: str = "0 6,14,22 * * 1-5") -> DataFrame:
    """Task attempts that ended in each on-call shift, and how many of them failed.

    Shifts begin at the times of the cron schedule ``shifts`` (UTC); by default the
    last one of a week runs on until Monday."""
    ended = attempts(spark, base).select("dag_id", "status", "end_ts", F.lit(shifts).alias("schedule"))
    bad = F.col("status") != "ok"
    return (
        calendars.cron_periods(ended, "end_ts")
        .groupBy(F.col("period_start").alias("shift_start"), F.col("period_end").alias("shift_end"))
        .agg(
            F.count("*").alias("n_attempts"), F.count_if(bad).alias("n_failed"),
            F.count_distinct(F.when(bad, F.col("dag_id"))).alias("n_failed_jobs"),
        )
    )


def dag_critical_path(spark: SparkSession, base: str) -> DataFrame:
    """Per run, the chain of dependent logged tasks with the largest total time.

    Dynamic programming over the job graph by iterated joins: ``best(t)`` is
    the heaviest path ending at ``t``; each round extends the paths that the
    last one changed by one edge. For equal sums the lexicographically smallest
    task list wins, which per-node minima preserve because no path to a node
    can be a proper prefix of another path to the same node."""
    atts = attempts(spark, base)
    times = atts.groupBy("dag_id", "run_id", "task_id").agg(
        # Whole microseconds, so that equal sums are equal in any order.
        (F.unix_micros(F.max("end_ts")) - F.unix_micros(F.min("start_ts"))).alias("micros")
    )
    times = cut_lineage(times)
    edges = _edges(spark, base).select(F.col("graph").alias("dag_id"), F.col("u").alias("up"), F.col("v").alias("task_id"))
    best = cut_lineage(times.select("dag_id", "run_id", "task_id", F.col("micros").alias("total"), F.array("task_id").alias("path")))

    def pick(df: DataFrame) -> DataFrame:
        return df.groupBy("dag_id", "run_id", "task_id").agg(
            F.min_by(F.struct("total", "path"), F.struct(-F.col("total"), F.col("path"))).alias("_b")
        ).select("dag_id", "run_id", "task_id", "_b.total", "_b.path")

    changed = best
    while True:
        ext = (
            changed.withColumnRenamed("task_id", "up")
            .join(edges, ["dag_id", "up"])
            .join(times, ["dag_id", "run_id", "task_id"])
            .where(~F.array_contains("path", F.col("task_id")))
            .select(
                "dag_id",
                "run_id",
                "task_id",
                (F.col("total") + F.col("micros")).alias("total"),
                F.concat("path", F.array("task_id")).alias("path"),
            )
        )
        new = cut_lineage(pick(best.unionByName(ext)))
        changed = cut_lineage(
            new.join(best.select("dag_id", "run_id", "task_id", F.col("path").alias("_old")), ["dag_id", "run_id", "task_id"])
            .where(F.col("path") != F.col("_old"))
            .drop("_old")
        )
        best = new
        if changed.isEmpty():
            break
    per_run = best.groupBy("dag_id", "run_id").agg(
        F.min_by(F.struct("total", "path"), F.struct(-F.col("total"), F.col("path"))).alias("_b")
    )
    return per_run.select("dag_id", "run_id", (F.col("_b.total") / 1_000_000).alias("critical_seconds"), F.col("_b.path").alias("path"))


# DuckDB SQL stating the expected result of run_logical_dates.
RUN_LOGICAL_DATES_SQL = """
WITH runs AS (
  SELECT DISTINCT regexp_extract(file_path, '^dag_id=([^/]+)/', 1) AS dag_id,
                  regexp_extract(file_path, '/run_id=([^/]+)/', 1) AS run_id
  FROM task_logs
), ts AS (
  SELECT dag_id, run_id, split_part(run_id, '__', 1) AS run_type,
         CAST(substr(run_id, strpos(run_id, '__') + 2) AS TIMESTAMPTZ) AS logical_ts FROM runs
)
SELECT dag_id, run_id, run_type, logical_ts, CAST(timezone('UTC', logical_ts) AS DATE) AS ds,
       CAST(CAST(timezone('UTC', logical_ts) AS DATE) + 7 AS DATE) AS ds_plus_7,
       strftime(timezone('UTC', logical_ts), '%Y%m%d') AS stamp
FROM ts
"""
