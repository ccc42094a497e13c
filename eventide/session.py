"""Session helpers: a tuned local session for tests and tools, and the shared
folder for checkpoints and published tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, shuffle_partitions: int = 8,
                  app_name: str = "eventide") -> SparkSession:
    """A session with AQE on, UTC as the session zone and the web UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = (
        builder
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession, sub: str = "") -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Checkpoints, published snapshots and stream state go below it, so that they
    survive the loss of any executor. It must be set by whoever owns the
    session; nothing here falls back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return os.path.join(root, sub) if sub else root


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which on a cluster is storage that every machine reaches.

    Without the setting, the context's checkpoint folder serves. A local session that
    has none gets a new temporary one; on a cluster that is an error.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not context.getCheckpointDir():
        if not root and not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder that all machines reach")
        context.setCheckpointDir(root or tempfile.mkdtemp(prefix="eventide-shared-"))
    return (root or context.getCheckpointDir()).rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder below the shared one that no other run uses."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, written once below the shared folder and read from there."""
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
