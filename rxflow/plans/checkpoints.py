"""Lineage cuts for iterative plans, written to the cluster's shared checkpoint folder.

The folder comes from the session (``spark.checkpoint.dir``, or one already
set on the context). Only a local-mode session without one gets a fresh
temporary folder; on a cluster a missing setting is an error, since a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


class CheckpointFolderMissing(RuntimeError):
    """Set ``spark.checkpoint.dir`` to a shared folder (HDFS, S3, ...) for this job."""


def checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise CheckpointFolderMissing("spark.checkpoint.dir is not set")
        configured = tempfile.mkdtemp(prefix="rxflow-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder and return the re-read frame."""
    checkpoint_dir(spark)
    return df.checkpoint(eager=True)
