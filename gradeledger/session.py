"""Session settings and run folders.

Jobs that write (appends, staging, checkpoints) put their files under the
folder the cluster names in ``spark.checkpoint.dir``.  On a cluster this
must be shared storage; the library never invents a machine-local folder
there.  Only a local-mode session without the setting (tests, laptops) gets
a fresh temporary folder, which is then registered as its checkpoint dir.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on (UTC wall clock, AQE)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and run outputs."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # Spark appends a random subfolder; its parent is the configured folder.
        return os.path.dirname(current.rstrip("/"))
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so "
            "staged batches and checkpoints survive executor loss"
        )
    folder = tempfile.mkdtemp(prefix="gradeledger-")
    sc.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder for one run of one job."""
    root = checkpoint_root(spark)
    return os.path.join(root, "runs", f"{label}-{uuid.uuid4().hex[:12]}")
