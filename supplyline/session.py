"""Session settings the jobs rely on, and the shared folder for written state.

Jobs that persist state (raw and serving tables, stream checkpoints, model
files, lineage cuts) write under the folder the cluster names in
``spark.checkpoint.dir``, which must be shared storage visible to every
executor. It is read from the session, never invented here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings for large runs: adaptive execution re-plans joins and shuffle
# partition counts from runtime sizes and splits skewed join partitions.
# The advisory size lets a job start with many shuffle partitions (sized
# for the largest stage) and merge the small ones, so partitions stay near
# 128 MB whatever the input size and spill stays rare.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended runtime settings to an existing session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (``spark.checkpoint.dir``)."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return value.rstrip("/")


def ensure_lineage_checkpoints(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint()`` at the session's shared checkpoint folder.

    The context reads ``spark.checkpoint.dir`` only at start-up; a session
    that received the setting later still needs it handed to the context.
    """
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def shared_dir(spark: SparkSession, label: str, unique: bool = True) -> str:
    """A folder for ``label`` under the shared checkpoint folder (fresh per call when ``unique``)."""
    suffix = f"-{uuid.uuid4().hex[:12]}" if unique else ""
    return f"{checkpoint_root(spark)}/supplyline/{label}{suffix}"
