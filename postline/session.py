"""Where jobs keep checkpoints, state tables and staged results.

Streaming checkpoints, capture points and versioned tables must live in a folder that every
executor and the Spark driver can reach. That folder is the cluster's `spark.checkpoint.dir`.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, as configured for the session.

    On a cluster `spark.checkpoint.dir` must be set. A local session without it (a laptop, a unit
    test) gets a fresh folder of its own, which is also registered for `DataFrame.checkpoint()`.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    context = spark.sparkContext
    if context.getCheckpointDir():
        return context.getCheckpointDir().rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="postline-")
    context.setCheckpointDir(local)
    return local


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def default_parallelism(spark: SparkSession) -> int:
    """Number of shuffle partitions the session is configured for."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
