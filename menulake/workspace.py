"""Where jobs put what they write: a folder under the cluster's checkpoint directory.

Jobs never invent a machine-local scratch folder.  The shared location comes from
``spark.checkpoint.dir`` (or the SparkContext's checkpoint directory); a session that
names none gets a folder in its warehouse, which all executors share as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory named by the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint directory."""
    return f"{checkpoint_root(spark)}/menulake/{job}/{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, job: str) -> str:
    """A stable folder for ``job`` (state that must survive restarts)."""
    return f"{checkpoint_root(spark)}/menulake/{job}"
