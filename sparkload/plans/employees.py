"""Employee exports: CSV downloads validated and merged into a keyed table.

Downloads are CSV documents in ``employee_files.body``. A file is accepted
only when its status is 2xx, it has a body, every record parses into five
typed fields and no serial number is empty or repeated. Accepted files apply
in landing order: unknown serials are inserted whole, known serials take
``employee_markme``, ``description`` and ``leave_days`` (NULLs included) and
keep ``company_name``; nothing is deleted.

Applying files one after another is equivalent to a set-based rule, which is
what runs here: a serial's last accepted file (by ``landed_at``, ``file_id``)
decides the three updated columns, and its company name is the starting
table's, or for a new serial the one of the first file that inserted it. That
is one aggregation per serial and one join with the starting table, instead
of one merge per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from sparkload.functions import dates, pyudfs
from sparkload.operators import csvtext
from sparkload.operators.hourly import is_success
from sparkload.session import fresh_dir, read_table
from sparkload.sources import files as io
from sparkload.sources import keyed

KEY = "serial_number"
UPDATED = ["employee_markme", "description", "leave_days"]
COLUMNS = [
    ("serial_number", "bigint"),
    ("company_name", "string"),
    ("employee_markme", "string"),
    ("description", "string"),
    ("leave_days", "int"),
]
SCHEMA = "serial_number bigint, company_name string, employee_markme string, description string, leave_days int"
REASON_NAMES = {"bad_serial_number": "bad_serial", "bad_leave_days": "bad_leave"}
APPLY_ORDER = ["landed_at", "file_id"]


def _files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "employee_files")


def _employees(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "employees")


def file_verdicts(files: DataFrame) -> DataFrame:
    """Each file with ``records`` (typed), ``n_records``, ``reason`` (NULL when
    accepted) and ``bad_record``."""
    parsed = csvtext.parse_documents(files, "body", COLUMNS, key=KEY)
    csv_reason = F.col("csv_reason")
    for raw, name in REASON_NAMES.items():
        csv_reason = F.when(csv_reason == raw, F.lit(name)).otherwise(csv_reason)
    reason = (
        F.when(~is_success(F.col("status")), F.lit("bad_status"))
        .when(F.col("body").isNull(), F.lit("no_body"))
        .otherwise(csv_reason)
    )
    early = ~is_success(F.col("status")) | F.col("body").isNull()
    return parsed.withColumn("reason", reason).withColumn(
        "bad_record", F.when(early, F.lit(None).cast("int")).otherwise(F.col("bad_record"))
    ).drop("csv_reason")


def _records(verdicts: DataFrame, cols: list[str]) -> DataFrame:
    return verdicts.select(*cols, F.explode("records").alias("_r")).select(
        *cols, "_r.record_no", *[f"_r.{c}" for c, _ in COLUMNS]
    )


def parsed_records(files: DataFrame) -> DataFrame:
    """Records of files whose records all parse (key problems allowed)."""
    v = file_verdicts(files).where(
        is_success(F.col("status"))
        & F.col("body").isNotNull()
        & (F.col("reason").isNull() | F.col("reason").isin("null_key", "repeated_key"))
    )
    return _records(v, ["file_id"])


def distinct_verdicts(files: DataFrame) -> DataFrame:
    """``file_verdicts`` where records that are equal in every column count once,
    so that only differing records of one serial number repeat a key."""
    v = file_verdicts(files)
    # Only files with a repeated key can hold equal records.
    names = [c for c, _ in COLUMNS]
    once = F.array_distinct(F.transform("records", lambda r: F.struct(*[r[c].alias(c) for c in names])))
    numbered = F.transform(
        once, lambda r, i: F.struct((i + 1).cast("int").alias("record_no"), *[r[c].alias(c) for c in names])
    )
    v = v.withColumn("records", F.when(F.col("reason") == "repeated_key", numbered).otherwise(F.col("records")))
    keys = F.transform("records", lambda r: r[KEY])
    repeated = F.exists(keys, lambda k: k.isNull()) | (F.size(F.array_distinct(keys)) < F.size(keys))
    return v.withColumn("reason", F.when((F.col("reason") != "repeated_key") | repeated, F.col("reason")))


def accepted_records(files: DataFrame) -> DataFrame:
    """Records of accepted files with the file's landing order columns."""
    v = file_verdicts(files).where(F.col("reason").isNull())
    return _records(v, ["file_id", "landed_at"])


def apply_files(employees: DataFrame, accepted: DataFrame) -> DataFrame:
    """The keyed table after applying accepted records in landing order."""
    order = F.struct(*APPLY_ORDER)
    per_key = accepted.groupBy(KEY).agg(
        F.min_by("company_name", order).alias("_first_company"),
        F.max_by(F.struct(*UPDATED), order).alias("_last"),
    )
    base = employees.select(*[c for c, _ in COLUMNS]).withColumn("_in_base", F.lit(True))
    joined = base.join(per_key, KEY, "full")
    in_base = F.coalesce(F.col("_in_base"), F.lit(False))
    touched = F.col("_last").isNotNull()
    return joined.select(
        KEY,
        F.when(in_base, F.col("company_name")).otherwise(F.col("_first_company")).alias("company_name"),
        *[F.when(touched, F.col(f"_last.{c}")).otherwise(F.col(c)).alias(c) for c in UPDATED],
    )


def employee_csv_rows(spark: SparkSession, base: str) -> DataFrame:
    """Typed records of every export whose records all parse."""
    return parsed_records(_files(spark, base))


def employee_csv_errors(spark: SparkSession, base: str) -> DataFrame:
    """Rejected exports with reason and first bad record; the raw rejected
    files are kept in a quarantine folder."""
    out = fresh_dir(spark, "employee_csv_errors")
    v = file_verdicts(_files(spark, base)).where(F.col("reason").isNotNull())
    v.select("file_id", "url", "fetched_at", "landed_at", "status", "body", "reason", "bad_record").write.mode(
        "overwrite"
    ).parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine").select("file_id", "reason", "bad_record")


def employee_key_violations(spark: SparkSession, base: str) -> DataFrame:
    """Empty or repeated serial numbers per parsed export."""
    recs = parsed_records(_files(spark, base))
    others = F.struct("company_name", "employee_markme", "description", "leave_days")
    agg = recs.groupBy("file_id", KEY).agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct(others).alias("_variants")
    )
    return agg.where(F.col(KEY).isNull() | (F.col("n_rows") >= 2)).select(
        "file_id",
        KEY,
        "n_rows",
        F.when(F.col(KEY).isNull(), F.lit("null_key")).otherwise(F.lit("repeated_key")).alias("reason"),
        (F.col("_variants") > 1).alias("conflicting"),
    )


def employee_staged_distinct(spark: SparkSession, base: str) -> DataFrame:
    """Exact duplicate records collapsed within each parsed export."""
    recs = parsed_records(_files(spark, base))
    return recs.groupBy("file_id", *[c for c, _ in COLUMNS]).agg(F.count(F.lit(1)).alias("n_copies"))


def employee_load_pipeline(
    spark: SparkSession, employees: DataFrame, files: DataFrame, work_dir: str, strict: bool = True
) -> DataFrame:
    """Land, validate, stage and merge, then publish a new target version.

    With ``strict``, a record that is repeated within its file rejects the file;
    otherwise equal records count once.

    The target is written to a new folder and read back; the folder being read
    is never overwritten, and a failure before the final write leaves the
    previous version as it was."""
    target = f"{work_dir}/target"
    io.ensure_table(spark, f"{target}/v0", SCHEMA, employees)
    landing = f"{work_dir}/landing"
    io.land_bodies(files, landing, key="file_id")
    landed = io.read_landed(spark, landing, key="file_id")
    meta = files.select("file_id", "status", "landed_at", "url", "fetched_at")
    judge = file_verdicts if strict else distinct_verdicts
    verdicts = judge(meta.join(landed, "file_id", "left")).persist()
    try:
        staged = _records(verdicts.where(F.col("reason").isNull()), ["file_id", "landed_at"])
        staged.write.mode("overwrite").parquet(f"{work_dir}/staging")
        merged = apply_files(spark.read.parquet(f"{target}/v0"), spark.read.parquet(f"{work_dir}/staging"))
        merged.write.mode("overwrite").parquet(f"{target}/v1")
    finally:
        verdicts.unpersist()
    return spark.read.parquet(f"{target}/v1")


def employee_load(spark: SparkSession, base: str) -> DataFrame:
    """The keyed employee table after every landed export, in landing order."""
    return employee_load_pipeline(spark, _employees(spark, base), _files(spark, base), fresh_dir(spark, "employee_load"))


def employee_load_distinct(spark: SparkSession, base: str) -> DataFrame:
    """``employee_load`` where a record repeated by mistake doesn't cost its whole file."""
    work = fresh_dir(spark, "employee_load_distinct")
    return employee_load_pipeline(spark, _employees(spark, base), _files(spark, base), work, strict=False)


def employee_keyed_upsert(spark: SparkSession, base: str, parts: int = 64) -> DataFrame:
    """The employee table after every landed export, kept in hash partitions of
    which a load rewrites only those that hold its serial numbers."""
    work = fresh_dir(spark, "employee_keyed_upsert")
    keyed.create_keyed(_employees(spark, base).select(*[c for c, _ in COLUMNS]), f"{work}/employees", KEY, parts)
    # Parsed once, as the upsert reads its changes twice.
    accepted_records(_files(spark, base)).write.parquet(f"{work}/staging")
    staged = spark.read.parquet(f"{work}/staging")
    keyed.upsert_keyed(staged, f"{work}/employees", KEY, parts, apply_files, f"{work}/merged")
    return keyed.read_keyed(spark, f"{work}/employees", parts)


def employees_as_of(spark: SparkSession, base: str, as_of: str = "2025-10-15 00:00:00") -> DataFrame:
    """The employee table as it stood at ``as_of`` (UTC)."""
    files = _files(spark, base).where(dates.utc_wall_clock(F.col("landed_at")) <= F.lit(as_of).cast("timestamp_ntz"))
    return apply_files(_employees(spark, base), accepted_records(files))


def _changed(a: str, b: str) -> list:
    return [~F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in UPDATED]


def employee_change_audit(spark: SparkSession, base: str) -> DataFrame:
    """What the load did to each serial number."""
    employees = _employees(spark, base)
    accepted = accepted_records(_files(spark, base))
    after = apply_files(employees, accepted)
    n_files = accepted.groupBy(KEY).agg(F.countDistinct("file_id").cast("int").alias("n_files"))
    before = employees.select(KEY, F.struct(*UPDATED).alias("b"))
    now = after.select(KEY, F.struct(*UPDATED).alias("a"))
    j = now.join(before, KEY, "full").join(n_files, KEY, "left")
    diffs = _changed("a", "b")
    changed_cols = F.filter(
        F.array(*[F.when(d, F.lit(c)) for d, c in zip(diffs, UPDATED)]), lambda x: x.isNotNull()
    )
    action = (
        F.when(F.col("b").isNull(), F.lit("inserted"))
        .when(F.size(changed_cols) > 0, F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    return j.select(
        KEY,
        action.alias("action"),
        F.when(F.col("b").isNull(), F.array().cast("array<string>")).otherwise(changed_cols).alias("changed_columns"),
        F.coalesce(F.col("n_files"), F.lit(0)).alias("n_files"),
    )


def _file_steps(employees: DataFrame, accepted: DataFrame) -> DataFrame:
    """Each accepted (file, serial) with the state just before it: the
    previous accepted file holding that serial, or the starting table."""
    base = employees.select(KEY, F.struct(*UPDATED).alias("_base"))
    w = Window.partitionBy(KEY).orderBy(*APPLY_ORDER)
    steps = accepted.withColumn("_new", F.struct(*UPDATED)).withColumn("_prev_file", F.lag("_new").over(w))
    steps = steps.join(base, KEY, "left")
    prev = F.coalesce(F.col("_prev_file"), F.col("_base"))
    inserted = F.col("_prev_file").isNull() & F.col("_base").isNull()
    differs = F.lit(False)
    for c in UPDATED:
        differs = differs | ~F.col(f"_new.{c}").eqNullSafe(prev[c])
    kind = F.when(inserted, F.lit("inserted")).when(differs, F.lit("changed")).otherwise(F.lit("unchanged"))
    return steps.withColumn("kind", kind).withColumn("_state", F.struct(*UPDATED))


def employee_file_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Per landed export: accepted or not, and serials inserted, changed or
    left equal when applied in landing order."""
    files = _files(spark, base)
    verdicts = file_verdicts(files).select("file_id", "landed_at", "reason", "n_records")
    accepted = accepted_records(files)
    steps = _file_steps(_employees(spark, base), accepted)
    counts = steps.groupBy("file_id").agg(
        *[F.count(F.when(F.col("kind") == k, 1)).cast("int").alias(k) for k in ("inserted", "changed", "unchanged")]
    )
    ok = F.col("reason").isNull()
    return verdicts.join(counts, "file_id", "left").select(
        "file_id",
        "landed_at",
        ok.alias("accepted"),
        F.when(ok, F.col("n_records")).alias("n_records"),
        *[F.when(ok, F.coalesce(F.col(k), F.lit(0))).otherwise(F.lit(0)).alias(k) for k in ("inserted", "changed", "unchanged")],
    )


def employee_load_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC landing day: files accepted and rejected, and the serials that
    they inserted or changed. A day on which either count jumps shows a faulty
    export before its rows are used."""
    files = _files(spark, base)
    day = dates.utc_date(F.col("landed_at")).alias("landing_day")
    ok = F.col("reason").isNull()
    loads = file_verdicts(files).groupBy(day).agg(
        F.count(F.when(ok, 1)).alias("n_accepted"), F.count(F.when(~ok, 1)).alias("n_rejected")
    )
    # A serial counts once a day, however many files change it.
    steps = _file_steps(_employees(spark, base), accepted_records(files)).select(day, KEY, "kind").distinct()
    serials = steps.groupBy("landing_day").agg(
        F.count(F.when(F.col("kind") == "inserted", 1)).alias("n_inserted"),
        F.count(F.when(F.col("kind") == "changed", 1)).alias("n_changed"),
    )
    return loads.join(serials, "landing_day", "left").na.fill(0, ["n_inserted", "n_changed"])


# What tells one stored record of the history from another.
RECORD = [KEY, "source_file_id", "valid_from", "record_company", *UPDATED]


def first_versions(employees: DataFrame) -> DataFrame:
    """The employee table as first versions, which no file has started."""
    return employees.select(
        KEY, F.lit(None).cast("bigint").alias("source_file_id"), F.lit(None).cast("timestamp").alias("valid_from"),
        F.col("company_name").alias("record_company"), *UPDATED, "company_name", F.lit(True).alias("is_version"),
    )


def replay_records(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    """The accepted records, and those in ``stored`` that landed after them, with
    whether each starts a version.

    Only serials with accepted records are replayed, each from the first of them
    on. A serial keeps the company name of its first version. The result has
    the columns of ``stored``; its rows replace those with the same RECORD."""
    since = accepted.groupBy(KEY).agg(F.min(F.struct(*APPLY_ORDER)).alias("_since"))
    touched = stored.join(since, KEY)
    from_file = F.col("source_file_id").isNotNull()
    later = from_file & (F.struct(F.col("valid_from").alias("landed_at"), F.col("source_file_id").alias("file_id")) >= F.col("_since"))
    before = (
        touched.where(~later & F.col("is_version")).groupBy(KEY)
        .agg(F.max_by(F.struct("company_name", *UPDATED), F.struct("valid_from", "source_file_id")).alias("_v"))
        .select(KEY, "_v.*")
    )
    again = touched.where(later).select(
        KEY, F.col("source_file_id").alias("file_id"), F.col("valid_from").alias("landed_at"),
        F.col("record_company").alias("company_name"), *UPDATED,
    )
    records = again.unionByName(accepted.select(*again.columns)).distinct()
    in_order = Window.partitionBy(KEY).orderBy(*APPLY_ORDER)
    records = records.withColumn("_first_company", F.first("company_name").over(in_order))
    kept = before.select(KEY, F.col("company_name").alias("_kept"), F.lit(True).alias("_known"))
    return _file_steps(before, records).join(kept, KEY, "left").select(
        KEY,
        F.col("file_id").alias("source_file_id"),
        F.col("landed_at").alias("valid_from"),
        F.col("company_name").alias("record_company"),
        *UPDATED,
        F.when(F.col("_known"), F.col("_kept")).otherwise(F.col("_first_company")).alias("company_name"),
        (F.col("kind") != "unchanged").alias("is_version"),
    )


def with_validity(records: DataFrame) -> DataFrame:
    """The versions among ``records`` with the instant at which the next one of the serial starts."""
    # A serial's versions: at most one per accepted file holding it.
    w = Window.partitionBy(KEY).orderBy(F.col("valid_from").asc_nulls_first(), F.col("source_file_id").asc_nulls_first())
    return records.where("is_version").withColumn("valid_to", F.lead("valid_from").over(w)).select(
        KEY, "source_file_id", "valid_from", "valid_to", "company_name", *UPDATED,
        F.col("valid_to").isNull().alias("is_current"),
    )


DUMP_HEADER = ("Serial Number", "Company Name", "Employee Markme", "Description", "Leave")


class RejectedDump(ValueError):
    """A dump with an empty or repeated serial number."""


def write_dump(employees: DataFrame, path: str) -> None:
    """Write the employee table as CSV files, each with a header."""
    names = zip((c for c, _ in COLUMNS), DUMP_HEADER)
    io.write_csv(employees.select(*[F.col(c).alias(title) for c, title in names]), path)


def reload_staging(spark: SparkSession, dump: str, table: str, out_dir: str) -> DataFrame:
    """Empty the staging table, then fill it with all records of a CSV dump.

    A malformed record fails the read, and an empty or repeated serial number
    raises ``RejectedDump``. The table is then left empty."""
    schema = ", ".join(f"{c} {t}" for c, t in COLUMNS)
    io.replace_table(spark.createDataFrame([], schema), table, f"{out_dir}/empty")
    io.read_csv(spark, dump, schema).write.parquet(f"{out_dir}/loaded")
    loaded = spark.read.parquet(f"{out_dir}/loaded")
    bad = loaded.groupBy(KEY).count().where(F.col(KEY).isNull() | (F.col("count") > 1)).head()
    if bad is not None:
        raise RejectedDump(f"serial number {bad[0]} is on {bad[1]} records")
    return io.point_table(spark, table, f"{out_dir}/loaded")


def employee_staging_reload(spark: SparkSession, base: str) -> DataFrame:
    """The employee table dumped to CSV and loaded into the emptied staging table."""
    out = fresh_dir(spark, "employee_staging_reload")
    write_dump(_employees(spark, base), f"{out}/dump")
    reload_staging(spark, f"{out}/dump", "employee_staging", out)
    return spark.read.parquet(f"{out}/loaded")


def leave_by_company(spark: SparkSession, base: str) -> DataFrame:
    """Leave days by exact company name."""
    e = _employees(spark, base)
    return e.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("n_employees"),
        F.count("leave_days").alias("n_with_leave"),
        F.coalesce(F.sum("leave_days"), F.lit(0)).cast("bigint").alias("total_leave"),
        F.avg("leave_days").alias("avg_leave"),
    )


normal_name = pandas_udf(pyudfs.normal_names, StringType())


def company_name_variants(spark: SparkSession, base: str) -> DataFrame:
    """Company names that differ only in case, white space or Unicode form.

    Names are counted first, so the Python normaliser runs once per distinct
    name rather than once per employee."""
    names = _employees(spark, base).where(F.col("company_name").isNotNull()).groupBy("company_name").agg(
        F.count(F.lit(1)).alias("_n")
    )
    normed = names.withColumn("normal_name", normal_name("company_name"))
    agg = normed.groupBy("normal_name").agg(
        F.count(F.lit(1)).cast("int").alias("n_variants"),
        F.sum("_n").alias("n_rows"),
        F.array_sort(F.collect_list("company_name")).alias("variants"),
    )
    return agg.where(F.col("n_variants") >= 2)


def land_employee_downloads(spark: SparkSession, base: str) -> DataFrame:
    """Land every non-NULL body under its own file_id folder and report it."""
    out = fresh_dir(spark, "land_employee_downloads")
    files = _files(spark, base).where(F.col("body").isNotNull())
    io.land_bodies(files, f"{out}/landing", key="file_id")
    landed = io.read_landed(spark, f"{out}/landing", key="file_id")
    body = F.col("body")
    n_lf = F.length(body) - F.length(F.replace(body, F.lit("\n"), F.lit("")))
    n_lines = n_lf + F.when((F.length(body) > 0) & ~body.endswith("\n"), 1).otherwise(0)
    return landed.join(files.select("file_id", "status"), "file_id").select(
        "file_id", "status", F.octet_length(body).cast("bigint").alias("n_bytes"), n_lines.cast("bigint").alias("n_lines")
    )


def batch_python_transform(spark: SparkSession, base: str) -> DataFrame:
    """A user Python function run over the employee table in Arrow batches:
    each description becomes one row per comma-separated part."""
    from sparkload.operators.batches import map_batches

    e = _employees(spark, base).select("serial_number", "description")
    return map_batches(e, pyudfs.description_parts, "serial_number bigint, part_no int, part string")


# DuckDB SQL stating the expected result of leave_by_company.
LEAVE_BY_COMPANY_SQL = """
SELECT company_name, count(*) AS n_employees, count(leave_days) AS n_with_leave,
       CAST(coalesce(sum(leave_days), 0) AS BIGINT) AS total_leave, avg(leave_days) AS avg_leave
FROM employees GROUP BY company_name
"""

# DuckDB SQL stating the expected result of employee_staged_distinct, given employee_csv_rows as csv_rows.
STAGED_DISTINCT_SQL = """
SELECT file_id, serial_number, company_name, employee_markme, description, leave_days, count(*) AS n_copies
FROM csv_rows GROUP BY ALL
"""
