"""Versioned mirror storage on Parquet.

Parquet has no MERGE, so a merged mirror is written to a *new* version folder
and never over the version being read.  The newest complete version is the
current mirror; a version counts only once its write committed (Spark writes
``_SUCCESS`` last), so a lost executor or a killed job leaves the previous
version current.  Folders are listed through Hadoop's FileSystem API, so the
same code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def list_children(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders directly below ``root`` (empty when it does not exist)."""
    fs, p, _ = _fs(spark, root)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def committed(spark: SparkSession, path: str) -> bool:
    fs, p, jvm = _fs(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def versions(spark: SparkSession, root: str, before: str | None = None) -> list[str]:
    """Committed version folders below ``root`` in order, optionally only those
    named before ``v=<before>``."""
    names = [n for n in list_children(spark, root) if n.startswith("v=")]
    if before is not None:
        names = [n for n in names if n < f"v={before}"]
    return [n for n in names if committed(spark, f"{root.rstrip('/')}/{n}")]


def current_path(spark: SparkSession, root: str, before: str | None = None) -> str | None:
    v = versions(spark, root, before)
    return f"{root.rstrip('/')}/{v[-1]}" if v else None


def read_current(spark: SparkSession, root: str, before: str | None = None) -> DataFrame | None:
    """The newest committed version below ``root`` (or before a tag), None when there is none."""
    path = current_path(spark, root, before)
    return spark.read.parquet(path) if path else None


def write_version(df: DataFrame, root: str, tag: str | None = None, partition_by: str | None = None) -> str:
    """Write ``df`` as a new version below ``root`` and return its path.

    ``tag`` names the version (a streaming batch id makes a replay overwrite the
    same version, so it is idempotent); by default the current time is used.
    """
    name = f"v={tag}" if tag is not None else f"v={time.time_ns():020d}"
    path = f"{root.rstrip('/')}/{name}"
    df.write.mode("overwrite").parquet(path, partitionBy=partition_by)
    return path
