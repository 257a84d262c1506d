"""Where a job keeps the tables it writes.

Published tables and exports go under the shared folder the cluster names in
``spark.checkpoint.dir``, read from the session. Only a local session without that setting
gets a fresh temporary folder of its own, which is then also set as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, or a new local one for a local session."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for the warehouse's tables")
        root = tempfile.mkdtemp(prefix="tillhouse-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def warehouse_folder(spark: SparkSession) -> str:
    """Where the published tables live: the setting ``tillhouse.warehouse.dir``, else a folder under the shared root."""
    return spark.conf.get("tillhouse.warehouse.dir", None) or f"{shared_root(spark)}/warehouse"


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder name under the shared root for one run's tables."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame) -> DataFrame:
    """The frame's rows, kept in the shared checkpoint folder, so that a lost executor costs nothing."""
    shared_root(df.sparkSession)
    return df.checkpoint()
