"""Session settings the jobs rely on, applied to a session the caller owns.

Jobs never build their own SparkSession: they receive one, set the few
runtime options their results depend on (UTC clock, adaptive execution) and
keep every file they write under the session's checkpoint folder, which on a
cluster is shared storage named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Options every job sets on the session it is given.
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# The load time stamped on rows when a run is not given one. A fixed value
# keeps reruns identical; production runs pass their own.
DEFAULT_LOAD_TIME = dt.datetime(2026, 7, 6, 0, 0, 0)


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime options the jobs need and return the session."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and run tables.

    Uses the folder the cluster configured (``spark.checkpoint.dir``). Only a
    local session without one gets a private folder; on a cluster every
    executor would write such a folder to its own disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="paddock-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def kept(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back, so
    that several steps can use it without repeating the work."""
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_name(label: str) -> str:
    """A unique identifier for catalog objects of one run."""
    return f"{label}_{uuid.uuid4().hex[:12]}"
