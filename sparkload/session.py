"""Session helpers: shared work folders and table loading.

Jobs that write intermediate or output tables place them under the folder the
cluster names in ``spark.checkpoint.dir``. That folder must be on shared storage
(HDFS, object store) so that every executor and a restarted driver see it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, registering it with
    the SparkContext so that ``DataFrame.checkpoint()`` uses it too."""
    base = spark.conf.get(CHECKPOINT_CONF, None)
    sc = spark.sparkContext
    if not base:
        base = sc.getCheckpointDir()
    if not base:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a shared folder for job outputs"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared checkpoint folder for one run."""
    return f"{shared_dir(spark)}/sparkload/{name}/{uuid.uuid4().hex}"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{base}/{name}.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage.

    Used by iterative jobs (graph propagation) whose plans would otherwise grow
    with every round. A reliable checkpoint survives executor loss."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
