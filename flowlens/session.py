"""Session-level settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables and streaming checkpoints below it.  On a
    local master with nothing configured a fresh folder is created and set, so
    unit tests and laptops work; on a cluster the setting must be present,
    because a machine-local folder would not survive the loss of a node.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a shared folder (HDFS, S3, ...)"
        )
    local = tempfile.mkdtemp(prefix="flowlens-")
    spark.conf.set(CHECKPOINT_KEY, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, job: str) -> str:
    """The path of a new folder for one run of ``job``; the first write creates it."""
    return f"{shared_dir(spark)}/flowlens/{job}/{uuid.uuid4().hex}"
