"""Session-level helpers: where jobs keep their checkpoints and outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint
    folder). Jobs never fall back to a machine-local temporary folder: on a
    cluster such a folder is not visible to other executors, so a missing
    setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running jobs"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run, under the checkpoint root.

    Each call gets a new unique name, so two runs never share output or
    streaming checkpoints by accident.
    """
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint()`` at the session's checkpoint root.

    ``spark.checkpoint.dir`` set after the SparkContext started does not
    reach the context; set the context's folder from it when it has none.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{checkpoint_root(spark)}/dataframes")
