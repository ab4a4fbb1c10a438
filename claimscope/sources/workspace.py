"""Where jobs write their tables.

Jobs write to the shared folder the cluster names in ``spark.checkpoint.dir``;
when it is unset they fall back to the session's warehouse folder. Each run gets
its own sub-folder, so concurrent or repeated runs never touch each other's files.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession


def workspace_root(spark: SparkSession) -> str:
    """The shared folder for job outputs, read from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, under the workspace root."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{workspace_root(spark)}/claimscope/{label}/{stamp}-{uuid.uuid4().hex[:8]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext`` checkpoints at the workspace if none is set yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{workspace_root(spark)}/claimscope/checkpoints")
