"""Where jobs keep their outputs and checkpoints.

Jobs that write (archives, quarantine tables, stream sinks and their checkpoints) place their
files under the shared folder the cluster names in ``spark.checkpoint.dir``, which every executor
can reach. A machine-local temporary folder would not survive the loss of an executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (``spark.checkpoint.dir``)."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{work_root(spark)}/postflow/{job}/{uuid.uuid4().hex}"
