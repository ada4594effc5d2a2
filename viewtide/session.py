"""Session helpers: UTC clock and the shared working folder.

Jobs that write (published tables, streaming checkpoints, landed responses)
put their files under the folder the cluster names in ``spark.checkpoint.dir``.
Only a local-mode session without that setting gets a private temporary
folder, which is what tests use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOCAL_DIR: str | None = None


def use_utc(spark: SparkSession) -> None:
    """All dates in this package are UTC calendar dates."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """Folder for job outputs and checkpoints, shared by all executors."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    global _LOCAL_DIR
    if _LOCAL_DIR is None:
        _LOCAL_DIR = tempfile.mkdtemp(prefix="viewtide-")
        spark.sparkContext.setCheckpointDir(os.path.join(_LOCAL_DIR, "rdd"))
    return _LOCAL_DIR


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure `DataFrame.checkpoint()` has a reliable folder to write to."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")


def staged(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a step's rows to the shared folder and read them back.

    Cuts the lineage: if an executor is lost later, the step is read again,
    not computed again.
    """
    return staged_at(spark, df, run_dir(spark, name))


def staged_at(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Like `staged`, in a folder from `run_dir`; rows of an earlier round there are replaced."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_below(df: DataFrame, rows: int, most: int) -> DataFrame:
    """Mark a join side for broadcast only if its counted rows are at most `most`; else it is shuffled."""
    return F.broadcast(df) if rows <= most else df
