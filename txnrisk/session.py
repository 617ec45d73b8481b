"""Session helpers: where jobs keep their tables, models and checkpoints.

Jobs write their intermediate and final tables under the shared folder the
cluster names in ``spark.checkpoint.dir``. Each run takes a fresh sub-folder,
so a job never overwrites or deletes anything it did not create itself.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    When neither is set and Spark runs in local mode, a private folder is
    created and registered; on a cluster an unset folder is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get(_CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir is not set; set it to a folder shared by the cluster"
        )
    root = tempfile.mkdtemp(prefix="txnrisk-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(_CHECKPOINT_CONF, root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark)
    return f"{root}/txnrisk/{job}/run-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
