"""Keyed mirrors stored in buckets, of which a merge rewrites only those that change.

A row's bucket is a hash of its key.  Every write adds a version folder that holds the changed
buckets alone; the mirror is the newest committed folder of each bucket.  So a merge costs as
much as the buckets it touches, a reader never sees half of one, and a failed write leaves the
mirror as it was.  Older folders of a bucket are left for the caller to expire.

Each row carries its place in the order of changes in ``_order``; the greatest wins, or the
least in a mirror that keeps the first.  The number of buckets must stay the same for the life
of a mirror; choose it so that one bucket is a comfortable piece of work for a task.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.operators.ordering import pick_per_key
from erpflow.session import checkpoint_root
from erpflow.sources.mirror import list_children, versions, write_version

BUCKETS = 64


def bucket_of(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def bucket_paths(spark: SparkSession, root: str) -> dict[int, str]:
    """The newest committed folder of each bucket."""
    root, found = root.rstrip("/"), {}
    for version in reversed(versions(spark, root)):
        for name in list_children(spark, f"{root}/{version}"):
            if name.startswith("bucket="):
                found.setdefault(int(name.split("=", 1)[1]), f"{root}/{version}/{name}")
    return found


def read_buckets(spark: SparkSession, root: str, only: Collection[int] | None = None) -> DataFrame | None:
    """All rows of the mirror, or of the buckets ``only``, with ``_order`` and ``bucket``; None if nothing is stored."""
    paths = [p for b, p in bucket_paths(spark, root).items() if only is None or b in only]
    return spark.read.option("basePath", root.rstrip("/")).parquet(*paths).drop("v") if paths else None


def write_buckets(df: DataFrame, root: str, tag: str | None = None) -> str:
    """Write rows with a ``bucket`` as the new state of all buckets they name."""
    return write_version(df.hint("rebalance", "bucket"), root, tag, partition_by="bucket")


def pick(rows: DataFrame, keys: Sequence[str], first: bool = False) -> DataFrame:
    """One row per key: the last by ``_order``, or the first."""
    return pick_per_key(rows, ["bucket", *keys], ["_order"], latest=not first)


def merge_buckets(spark: SparkSession, root: str, rows: DataFrame, keys: Sequence[str], order: Sequence[str],
                  first: bool = False, buckets: int = BUCKETS) -> list[int]:
    """Merge ``rows`` into the mirror below ``root`` and return the buckets that changed.

    A row counts only if it comes after the stored one of its key by ``order`` (before it in a
    mirror that keeps the ``first``), so merging the same rows again writes nothing.  ``keys`` must
    not be null; ``order`` columns must not be among the keys.
    """
    checkpoint_root(spark)
    new = pick(rows.withColumn("_order", F.struct(*order)).withColumn("bucket", bucket_of(keys, buckets)), keys, first)
    stored = read_buckets(spark, root)
    if stored is not None:
        known = stored.select("bucket", *keys, F.col("_order").alias("_known"))
        wins = F.col("_order") < F.col("_known") if first else F.col("_order") > F.col("_known")
        new = new.join(known, ["bucket", *keys], "left").where(F.col("_known").isNull() | wins).drop("_known")
    # Two passes read the new rows: which buckets change (at most ``buckets`` values), then the write.
    new = new.checkpoint()
    changed = sorted(r.bucket for r in new.select("bucket").distinct().collect())
    if changed:
        before = read_buckets(spark, root, changed)
        write_buckets(new if before is None else pick(before.unionByName(new), keys, first), root)
    return changed
