"""Where jobs write: a fresh folder per run under the cluster's shared checkpoint folder.

Jobs that materialise intermediate tables or write results never use a
machine-local temporary folder on a cluster. They take the shared folder named
by ``spark.checkpoint.dir`` from the session; only a local-mode session with no
such setting (a laptop or a test) gets a private temporary folder instead.
Every run writes into a new uniquely named sub-folder, and nothing outside it
is ever removed.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's work, creating a local one only in local mode."""
    root = _checkpoint_dir(spark)
    if root:
        return root
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="uptake-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder path for one run of job ``name``."""
    return run_dir(os.path.join(shared_root(spark), "uptake"), name)


def run_dir(root: str, name: str) -> str:
    """A new folder path for one run of job ``name`` under ``root``."""
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back, cutting its lineage.

    A lost executor then costs a re-read of the written files, not a rerun of
    the whole plan that produced them.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
