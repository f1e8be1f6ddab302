"""Where jobs keep the tables, checkpoints and outputs they write.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``, never under a machine-local temporary folder,
so every executor and a restarted driver see the same files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error if none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            root = None
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, prefix: str = "run") -> str:
    """A fresh folder name under the shared root for one job run."""
    return f"{shared_root(spark)}/cabstar/{prefix}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes a table to the shared folder and reads it back, so later steps don't repeat the earlier ones."""
    folder = new_run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
