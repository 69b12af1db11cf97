"""Session-level helpers: where a job may write intermediate and output tables.

Jobs never pick a machine-local folder on a cluster.  Written tables go below the
folder the cluster names in ``spark.checkpoint.dir``; only a local-mode session
without that setting gets a fresh temporary folder (as in tests).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only when unset in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for written tables"
        )
    local = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A folder path, unique to this call, below the checkpoint root (not yet created)."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
