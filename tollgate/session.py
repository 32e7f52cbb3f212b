"""Session helpers: the shared work folder and per-run output locations.

Jobs that write tables (quarantine, target tables, validation history,
streaming checkpoints) put them under one shared folder. On a cluster that
folder is the one named by ``spark.checkpoint.dir`` (or an explicit
``spark.tollgate.workspace``), so every executor and a restarted driver see
the same files. Only a local-mode session without either setting gets a
fresh folder under the system temp directory.
"""

from __future__ import annotations

import tempfile
import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "spark.tollgate.workspace"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, setting one only for local runs."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder shared by the cluster"
            )
        configured = tempfile.mkdtemp(prefix="tollgate-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the reliable checkpoint folder and cut its lineage.

    Later plans read the checkpointed rows instead of recomputing them, and a
    lost executor costs a re-read of those files, not a replay of the lineage.
    """
    checkpoint_dir(df.sparkSession)
    cached = df.persist()
    try:
        # The rows are computed once, cached, and written to the checkpoint
        # folder from the cache rather than by recomputing the plan.
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def workspace(spark: SparkSession) -> str:
    """Root folder for tables written by jobs."""
    configured = spark.conf.get(WORKSPACE_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get(CHECKPOINT_CONF, None)
    if not base:
        base = checkpoint_dir(spark)
    root = base.rstrip("/") + "/tollgate"
    spark.conf.set(WORKSPACE_CONF, root)
    return root


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique location under the workspace for one job run."""
    return f"{workspace(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def results_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where a job over ``data_dir`` keeps a written result by default: the same place on every run."""
    return f"{workspace(spark)}/{name}-{zlib.crc32(data_dir.rstrip('/').encode()):08x}"
