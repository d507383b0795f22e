"""Where jobs keep their outputs and lineage cuts.

Jobs write stage tables under the shared folder that the cluster names in
``spark.checkpoint.dir``. Only a local-mode session without that setting (a
test or a laptop) gets a fresh local folder of its own; on a cluster the
setting is required, since a machine-local folder is not shared.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local one only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by the cluster; jobs keep lineage cuts and outputs there"
            )
        configured = tempfile.mkdtemp(prefix="curvewise-checkpoints-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/curvewise-runs/{job}-{uuid.uuid4().hex[:12]}"
