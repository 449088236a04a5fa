"""Readers and writers for Parquet tables, text landings, CSV and snapshots.

Writes always go to paths given by the caller. A job that replaces a table it
also reads writes the new version to a new folder, because overwriting the
folder a plan is reading deletes its input before the plan has read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_parquet(spark: SparkSession, uri: str, schema: StructType | str | None = None) -> DataFrame:
    """All rows and columns of the Parquet data at ``uri``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(uri)


# Marks a field that was written as "" so it stays an empty string. U+0001 does
# not occur in text exports.
EMPTY_MARK = "\u0001"


def read_csv(spark: SparkSession, uri: str, schema: StructType | str, multi_line: bool = True) -> DataFrame:
    """Typed bulk read of CSV files with a header, comma separator and double
    quotes (doubled inside quoted fields). A malformed row fails the read.

    Unquoted empty fields become NULL and quoted empty fields the empty string:
    Spark reads both as NULL unless ``nullValue`` is something else, so empty
    quoted fields are read as the empty string by keeping ``emptyValue`` and
    setting ``nullValue`` to a character that never occurs. ``multi_line``
    allows line breaks in quoted fields; such files cannot be split, so
    parallelism comes from the number of files."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "FAILFAST")
        .option("nullValue", EMPTY_MARK)
        .option("emptyValue", "")
        .option("encoding", "UTF-8")
        .csv(uri)
    )


def write_csv(df: DataFrame, uri: str) -> None:
    """Write CSV files that ``read_csv`` reads back unchanged: NULL as an empty
    field and the empty string as ``""``."""
    (
        df.write.option("header", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(uri)
    )


def land_bodies(df: DataFrame, uri: str, key: str, body: str = "body") -> DataFrame:
    """Store each row's raw ``body`` as a text file under ``{uri}/{key}=<value>/``.

    Landing a key again replaces that key's folder only (dynamic partition
    overwrite); other keys stay as they are. Rows with a NULL body land
    nothing. Returns the landed rows."""
    rows = df.where(F.col(body).isNotNull()).select(F.col(body).alias("value"), F.col(key))
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(key)
        .text(uri)
    )
    return rows


def read_landed(spark: SparkSession, uri: str, key: str, body: str = "body") -> DataFrame:
    """Read landed bodies back byte for byte as ``(key, body)``.

    The text writer ends every value with one line feed; exactly that one is
    removed again."""
    raw = spark.read.text(uri, wholetext=True)
    return raw.select(
        F.col(key).cast("bigint").alias(key), F.regexp_replace("value", r"\n\z", "").alias(body)
    )


def ensure_table(spark: SparkSession, path: str, schema: str, initial: DataFrame | None = None) -> bool:
    """Create the typed table at ``path`` if it does not exist, holding
    ``initial`` cast to ``schema`` (or no rows). An existing table is left
    alone. Returns whether it was created."""
    if path_exists(spark, path):
        return False
    empty = spark.createDataFrame([], schema)
    src = empty if initial is None else initial.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in empty.schema.fields]
    )
    src.write.mode("errorifexists").parquet(path)
    return True


def write_dated_snapshot(df: DataFrame, base: str, ds_col: str = "ds") -> None:
    """Write one Parquet snapshot per logical date under ``{base}/ds=<date>/``.

    Only dates present in ``df`` are replaced; every other date keeps its
    files. Writing the same rows again gives the same snapshot."""
    # Rebalancing gathers each date into few files and still splits a hot date;
    # sorting within tasks keeps one open file per task.
    (
        df.hint("rebalance", F.col(ds_col))
        .sortWithinPartitions(ds_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(ds_col)
        .parquet(base)
    )


def snapshot_prints(rows: DataFrame, *by: str) -> DataFrame:
    """Count and order-free fingerprint of the rows per ``by``; equal rows have equal ones."""
    columns = sorted(c for c in rows.columns if c not in by)
    # A hash skips NULLs, so which columns are NULL is hashed too.
    digest = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    return rows.groupBy(*by).agg(F.count("*").alias("n"), F.sum(digest.cast("decimal(20,0)")).alias("print"))


def read_snapshots(spark: SparkSession, base: str, ds_col: str = "ds") -> DataFrame:
    """All dated snapshots under ``base``, with ``ds`` as a date column."""
    df = spark.read.option("basePath", base).parquet(base)
    return df.withColumn(ds_col, F.col(ds_col).cast("date"))


def point_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Make ``name`` show the Parquet data at ``path``, as a view in the catalog.

    An existing view is altered in one step, so a reader sees the old rows or the new ones
    and never a missing table. What it showed before stays on disk. A stored table
    of that name is left alone, and the call fails."""
    quoted = path.replace("`", "``")
    # CREATE OR REPLACE drops the old view before it creates the new one.
    verb = "ALTER" if spark.catalog.tableExists(name) else "CREATE"
    spark.sql(f"{verb} VIEW {name} AS SELECT * FROM parquet.`{quoted}`")
    return spark.table(name)


def replace_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and make ``name`` show it, with its
    rows and schema."""
    df.write.parquet(path)
    return point_table(df.sparkSession, name, path)
