"""Where jobs write: a fresh folder per run under the cluster's shared checkpoint folder.

The root is the session's ``spark.checkpoint.dir`` (or the checkpoint folder set on
the SparkContext). When neither is set and Spark runs on one machine, the jobs use a
``_hamper`` folder under ``spark.sql.warehouse.dir`` and register it as the checkpoint
folder. On a cluster they raise, since executors do not share a local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class NoSharedFolderError(RuntimeError):
    """The session runs on a cluster and names no folder that all executors share."""


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs write under; set as checkpoint folder when unset on one machine."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.conf.get("spark.master", "local").partition("[")[0] != "local":
        raise NoSharedFolderError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_hamper"
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder no other run uses: ``<root>/<label>-<random>``."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def unique_name(label: str) -> str:
    """A catalog name (database or table) no other run uses."""
    return f"{label}_{uuid.uuid4().hex[:10]}"


def stored(df: DataFrame, label: str = "step") -> DataFrame:
    """The rows of `df`, written once to a fresh folder and read back, for steps that are read again.

    Unlike a checkpoint, the written table also drops what the optimiser has derived about the
    rows, which in long loops of joins grows with every step.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
