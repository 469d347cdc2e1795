"""Session helpers: building a session and finding shared storage for written tables.

Every table the jobs write (marts, checkpoints, streaming state) lives under the
folder the cluster names in ``spark.checkpoint.dir``; that folder is shared by all
executors, so a job survives the loss of any executor. The setting is read from the
session and only filled in when it is unset (local runs and tests).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "sunledger", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with adaptive execution on and the UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Uses ``spark.checkpoint.dir`` when the cluster sets it. A local session without
    the setting gets a fresh folder of its own; a cluster session without it is an
    error, because a machine-local folder is not visible to other executors.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="sunledger-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set(CHECKPOINT_KEY, folder)
    return folder


def new_run_dir(spark: SparkSession, label: str) -> str:
    """Path of a fresh folder below the shared folder for one run of one job."""
    base = shared_dir(spark)
    return f"{base}/sunledger/{label}-{uuid.uuid4().hex[:12]}"
