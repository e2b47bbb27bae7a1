"""Spark session construction and the shared working folder.

Jobs that must write intermediate or final tables (staged tables, saved
layers, streaming checkpoints) write below ``spark.checkpoint.dir``: the
shared folder the cluster names for reliable checkpoints. A local session
without that setting gets a fresh temporary folder; a cluster session
without it is an error, because a machine-local folder is not visible to
other executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "tessera",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the settings these jobs assume.

    Adaptive execution is on so that shuffle partitions coalesce and skewed
    join partitions split at run time; timestamps are UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Point-in-polygon stages are CPU-heavy per byte: keep small inputs
        # spread over several tasks instead of coalescing them into one.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only for local runs."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; set it to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="tessera-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def _base_dir(spark: SparkSession) -> str:
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(
        CHECKPOINT_CONF, None)
    if configured:
        ensure_checkpoint_dir(spark)
        return configured.rstrip("/")
    ensure_checkpoint_dir(spark)
    return (spark.conf.get(CHECKPOINT_CONF, None) or "").rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for this application's outputs below the shared folder.

    The application id keeps concurrent applications apart; within one
    application the same name always maps to the same folder, so a rerun
    replaces its earlier output.
    """
    app = spark.sparkContext.applicationId or "app"
    return "/".join([_base_dir(spark), "tessera", app, *parts])


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A folder name never used before in this application."""
    return work_dir(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def local_path(path: str) -> str | None:
    """The local file system path behind ``path``, if it is one."""
    if path.startswith("file:"):
        return path[len("file:"):].replace("///", "/", 1) if path.startswith("file:///") else path[5:]
    if "://" in path:
        return None
    return os.path.abspath(path)
