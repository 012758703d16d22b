"""Settings shared by every job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Reporting clock used when a job is not given one.  Jobs never read the wall
# clock, so a rerun over the same tables gives the same rows.
DEFAULT_AS_OF = "2026-12-01 00:00:00"

# Days a recycle-bin entry is kept before the purge job drops it.
BIN_RETENTION_DAYS = 30


def build_session(master: str | None = None, app: str = "rollbook", partitions: int | None = None) -> SparkSession:
    """Session with the settings every job assumes: UTC, ANSI on, adaptive execution.

    On a cluster, pass ``master=None`` and let spark-submit choose; the shuffle
    partition count then follows the cluster default unless given.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        # Adaptive execution: measured join sides decide broadcast vs shuffle, small
        # shuffle partitions are coalesced and skewed ones (a very large school) split.
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
        # Scan splits of about 256 MB keep tasks few but within executor memory.
        .config("spark.sql.files.maxPartitionBytes", "256m")
        .config("spark.ui.enabled", "false")
    )
    if partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written intermediate tables, as the URI Spark was given.

    Reads the context's checkpoint directory or ``spark.checkpoint.dir``.  Only
    a local-mode session without one gets a fresh private folder; a cluster
    session without a shared folder is an error, because a machine-local path
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        root = tempfile.mkdtemp(prefix="rollbook-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A path under the shared checkpoint root that no earlier run used; Spark's writers create it."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
