"""Session helpers: the shared work folder used for checkpoints and job outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _beside_warehouse(master: str, warehouse: str) -> str:
    """The folder for a session without ``spark.checkpoint.dir``; an error if executors would not share it."""
    if not master.startswith("local") and warehouse.startswith("file:"):
        raise ValueError(f"{warehouse} may be a folder of one machine only: set spark.checkpoint.dir to shared storage")
    return warehouse.rstrip("/") + "/_checkpoints"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, the shared folder for lineage cuts.

    The folder comes from ``spark.checkpoint.dir`` (or an earlier
    ``setCheckpointDir``).  A session without one uses a folder beside the tables
    of ``spark.sql.warehouse.dir``; on a cluster that must be shared storage too.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = _beside_warehouse(sc.master, spark.conf.get("spark.sql.warehouse.dir"))
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared work folder, unique to this run."""
    return f"{checkpoint_root(spark)}/outputs/{label}-{uuid.uuid4().hex[:12]}"
