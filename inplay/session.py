"""Session helpers: a local session for development and the shared folder jobs write to."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.inplay.workDir"


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "inplay") -> SparkSession:
    """A local session with adaptive execution, UTC time and no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a fresh scratch folder only on a local master."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    folder = tempfile.mkdtemp(prefix="inplay-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_dir(spark: SparkSession) -> str:
    """Root folder for published tables: ``spark.inplay.workDir``, else beside the checkpoints."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    root = checkpoint_dir(spark).rstrip("/")
    if root.startswith("file:"):
        root = root[len("file:"):]
    parent = os.path.dirname(root) if "/" in root else root
    folder = f"{parent}/inplay-work"
    spark.conf.set(WORK_DIR_CONF, folder)
    return folder


def job_dir(spark: SparkSession, name: str) -> str:
    """The folder one named job publishes to; a rerun writes the same folder again."""
    return f"{work_dir(spark)}/{name}"


def folder_tag(folder: str) -> str:
    """A short name for an input folder, to keep what belongs to it apart from that of others."""
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a frame in the shared checkpoint folder so later stages do not recompute it."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
