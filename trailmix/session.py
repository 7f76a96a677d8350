"""Spark session settings and the shared work folder.

Jobs that write tables or checkpoints put them under the folder the cluster
names in ``spark.checkpoint.dir``. Only a local session without that setting
gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_WORK_DIRS: dict[str, str] = {}


def build_session(master: str | None = None, app_name: str = "trailmix", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings these jobs are written for: adaptive execution
    (partition coalescing and skew-join splitting), UTC and no web UI."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables, checkpoints and stream state.

    Reads ``spark.checkpoint.dir``. A local session without it gets one fresh
    temporary folder (registered as the checkpoint folder); a cluster session
    without it is an error, since a machine-local folder would not survive the
    loss of an executor.
    """
    conf = spark.sparkContext.getConf()
    configured = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured.rstrip("/") + "/checkpoints")
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
    key = spark.sparkContext.applicationId
    if key not in _LOCAL_WORK_DIRS:
        path = tempfile.mkdtemp(prefix="trailmix-")
        spark.sparkContext.setCheckpointDir(os.path.join(path, "checkpoints"))
        _LOCAL_WORK_DIRS[key] = path
    return _LOCAL_WORK_DIRS[key]


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder."""
    return "/".join([work_dir(spark), *parts])


def write_table(df: DataFrame, *name: str) -> DataFrame:
    """``df`` written to a new folder of its own under the work folder and read back.

    Earlier tables of the same name stay readable, and a write that stops part-way
    leaves them as they are.
    """
    path = work_path(df.sparkSession, "tables", *name, uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
