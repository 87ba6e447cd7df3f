"""Session helpers: a tuned local session for development and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "tapwise.output.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with UTC time, AQE and no web UI, for local runs and tests.

    On a cluster the session comes from the platform; jobs only read settings from it.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName("tapwise")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs.

    Taken from the ``tapwise.output.dir`` setting, else a ``tapwise`` folder under the
    session's warehouse directory, which on a cluster lives on shared storage.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    return warehouse.rstrip("/") + "/tapwise"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, so reruns never overwrite each other."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the cluster; one under the work root if none is set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    path = conf_dir or f"{work_root(spark)}/checkpoints"
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir() or path


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local folders can be listed with the standard library."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


def checkpointed(df):
    """Write ``df`` to the reliable checkpoint folder and return it with its lineage cut.

    The frame is cached while the checkpoint is written so its plan runs once, not twice.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out
