"""Session helpers: shared folders for checkpoints and job outputs.

Jobs that cut lineage or write intermediate tables put them under the folder the
cluster names in ``spark.checkpoint.dir``. Job outputs without an explicit path go
to ``spark.vecshard.workDir`` when set, else to a ``vecshard`` folder beside the
checkpoints. A fresh sub-folder is taken for every run, so no run ever needs to
clear an earlier one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.vecshard.workDir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, setting it from the session config.

    The folder must be shared by all executors. On a local master with nothing
    configured, a private temporary folder is used, which is only safe there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="vecshard-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_root(spark: SparkSession) -> str:
    """Folder under which jobs create their per-run output folders."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/vecshard-work"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder for one run of job ``name``."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex}"
