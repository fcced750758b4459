"""Session-level helpers: the shared work folder and tables written to it."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this must be set (a machine-local folder would not survive the
    loss of an executor). Only a local-mode session without the setting gets a
    fresh temporary folder, which is then also made the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
    local = tempfile.mkdtemp(prefix="snapmart-")
    sc.setCheckpointDir(local)
    return local


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one job's tables."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table under the checkpoint folder and read it back.

    Used before a table is overwritten from data read out of it, and to give
    later steps a short lineage that survives the loss of executors. Unlike an
    unpersisted ``checkpoint()``, the plan is computed once.
    """
    folder = new_work_dir(df.sparkSession, "stage")
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def write_parallelism(spark: SparkSession) -> int:
    """Tasks used to write a partitioned table: the session's shuffle partition count."""
    value = spark.conf.get("spark.sql.shuffle.partitions", "200") or "200"
    try:
        return max(int(value), 1)
    except ValueError:
        return 200
