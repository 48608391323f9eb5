"""Session settings and workspace resolution.

The library never builds a session on its own; callers pass one in.  ``tuned``
applies the settings the jobs are designed for (UTC session time zone, adaptive
execution with skew-join splitting and partition coalescing) to a builder.
Jobs that write tables take their output folder as an argument; ``workspace``
derives one from the cluster's shared ``spark.checkpoint.dir`` when the caller
has none.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

SETTINGS: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def tuned(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply :data:`SETTINGS` to a session builder."""
    for key, value in SETTINGS.items():
        builder = builder.config(key, value)
    return builder


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    return sc.getConf().get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, creating a private one only for local sessions.

    On a cluster the folder must be shared by all executors, so an unset value
    is an error there rather than a silently machine-local folder.
    """
    current = checkpoint_dir(spark)
    if current:
        return current
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="vitrine-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder for one job run, under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/vitrine/{label}-{uuid.uuid4().hex[:12]}"


def job_folder(spark: SparkSession, label: str, source: str) -> str:
    """The folder of one job over one input folder, so that a later run replaces what an earlier one stored."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/vitrine/{label}-{hashlib.sha1(source.rstrip('/').encode()).hexdigest()[:12]}"
