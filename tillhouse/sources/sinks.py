"""Writing tables and answers. Every write replaces its target, so a rebuild is repeatable.

A table is a folder of versions and a pointer to the current one. Earlier versions stay until
whoever runs the storage removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

MARKS = "_current"  # Spark's readers pass over names that begin with an underscore


# Keys are hexadecimal text, which this codec stores in half its length.
STORED_AS = {"compression": "zstd"}


def together(jobs: list[Callable[[], object]]) -> list:
    """Runs jobs that do not need each other at the same time, so that one fills the cores that another leaves idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return list(pool.map(lambda job: job(), jobs))


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at path with df in one step.

    Rows are written to a new folder under path, and only a finished one becomes the current
    version. A write that stops half-way leaves the table as it was, and so does a reader that has
    begun with an earlier version, since no version's files are ever touched again.
    """
    version = uuid.uuid4().hex[:12]
    w = df.write.options(**STORED_AS)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{path}/{version}")
    switch(df.sparkSession, path, version)


def write_clustered(df: DataFrame, path: str, key: str, buckets: int, partition_by: list[str] | None = None) -> DataFrame:
    """Write df to a folder in buckets of a key, in place of what it held, and return it as Spark reads it by these buckets.

    Joins and groups by the key then need no shuffle. Spark keeps bucketing in its catalog, so the folder gets a
    name there; whoever reads the folder alone gets the same rows without the buckets.
    """
    name = f"tillhouse_{uuid.uuid4().hex}"
    w = df.repartition(buckets, key).write.format("parquet").options(**STORED_AS).option("path", path)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.bucketBy(buckets, key).sortBy(key).mode("overwrite").saveAsTable(name)
    stored = df.sparkSession.table(name)
    if not partition_by and stored.isEmpty():  # no bucket, so no file that tells the columns to who reads the folder
        df.limit(0).write.mode("append").parquet(path)
        return df.sparkSession.read.parquet(path)
    return stored


def publish_clustered(df: DataFrame, path: str, key: str, buckets: int, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at path as ``publish`` does, in buckets of a key, and return it as ``write_clustered`` does."""
    version = uuid.uuid4().hex[:12]
    stored = write_clustered(df, f"{path}/{version}", key, buckets, partition_by)
    switch(df.sparkSession, path, version)
    return stored


def versions(spark: SparkSession, root: str) -> list[str]:
    """The versions that have been current under root, in order; the last one is."""
    folder = f"{root}/{MARKS}"
    if not exists(spark, folder):
        return []
    target = spark._jvm.org.apache.hadoop.fs.Path(folder)
    names = sorted(f.getPath().getName() for f in target.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(target))
    return [name.split("-", 1)[1] for name in names if "-" in name]


def switch(spark: SparkSession, root: str, version: str) -> None:
    """Makes the folder root/version the current one.

    The pointer is the name of an empty file, numbered one above the last, so it appears at once or
    not at all on any file system.
    """
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/{MARKS}/{len(versions(spark, root)):010d}-{version}")
    if not mark.getFileSystem(spark._jsc.hadoopConfiguration()).createNewFile(mark):
        raise RuntimeError(f"{mark} exists already")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at path; a store that can't be read raises its error."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def partitions(spark: SparkSession, path: str) -> list[int]:
    """The values of a stored table's whole-number partition column, from its folder names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = target.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(target)
    return [int(name.split("=")[1]) for name in (f.getPath().getName() for f in found) if "=" in name]


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a published table."""
    found = versions(spark, path)
    if not found:
        raise FileNotFoundError(f"no table has been published at {path}")
    return spark.read.parquet(f"{path}/{found[-1]}")


def export_csv(df: DataFrame, path: str) -> None:
    """Replace a small answer with one headed CSV file, keeping the answer's row order.

    Only for reports whose size is bounded (venues times months, a few buckets): the rows pass
    through the driver in order and are written as one partition, which alone promises that order.
    """
    rows = df.sparkSession.createDataFrame(df.collect(), df.schema)
    rows.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
