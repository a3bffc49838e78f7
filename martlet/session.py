"""Spark session settings and the shared working folder.

The settings favour large inputs: adaptive execution re-plans joins and
partition counts at run time, splits skewed join partitions, and the session time
zone is pinned so that day boundaries never depend on the machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
    # Running totals of streams lie on the executors' disks, not in their memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def get_session(master: str | None = None, app_name: str = "martlet",
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's settings applied.

    ``master`` is only needed outside a cluster launcher (for example
    ``local[8]`` on one machine).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Intermediate tables and streaming progress go under this folder so that
    they survive the loss of any executor. The setting is read from the
    session (or the checkpoint folder already set on the context). Only a
    local session (``local[...]`` master) without either gets a fresh folder
    of its own, since there the driver's disk is the executors' disk; on a
    cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set for this session")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="martlet-"))
        path = sc.getCheckpointDir()
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    base = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{base}/checkpoints")
    return base


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed once: written as a table of its own under the shared folder, and read from there."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
