"""Intermediate tables, blockwise comparison and connected components for the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpflow.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts the lineage, so a lost executor costs one stage and not the whole history,
    and gives the planner true sizes.  The rows also lose their partitioning: a later join
    shuffles both sides itself, which lets adaptive execution split hot keys.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def block_pairs(left: DataFrame, right: DataFrame, key: str, size: int) -> DataFrame:
    """Rows ``left``, ``right`` that together hold every pair of items under one key, in blocks.

    Both inputs have the columns ``key``, ``item`` (a struct with an ``id``) and ``cost``.  The
    items of a key are cut into blocks with a total cost of about ``size``, and each left block
    meets each right block once, so no row or task grows with the number of items of a key.
    """
    def in_blocks(items: DataFrame, block: str) -> tuple[DataFrame, DataFrame]:
        """The items in blocks, and the keys with more than one; stored, so the planner knows how few these are."""
        many = stored(items.groupBy(key).agg(F.ceil(F.sum("cost") / size).cast("int").alias("blocks")).where("blocks > 1"), "many-blocks")
        # Dealt by key and block, or one key with very many items would fill one task.
        return (items.join(many, key, "left")
                .withColumn(block, F.expr("cast(pmod(xxhash64(item.id), coalesce(blocks, 1)) as int)")).repartition(key, block)
                .groupBy(key, block).agg(F.collect_list("item").alias("items"))), many

    lefts, rights = in_blocks(left, "i")[0], in_blocks(right, "j")
    lefts = stored(lefts.select(key, F.col("items").alias("left")), "left-blocks")
    return (lefts.join(rights[1], key, "left").withColumn("j", F.explode(F.expr("sequence(0, coalesce(blocks, 1) - 1)"))).drop("blocks")
            .join(stored(rights[0].withColumnRenamed("items", "right"), "right-blocks"), [key, "j"]).select("left", "right"))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable over the links ``a`` - ``b``.

    Nodes without a link to another node have no row.  Large-star and small-star steps
    alternate until each node hangs on its smallest one; a step keeps the links linear in
    number, and only the smallest neighbour of a node is gathered, never its whole list.
    """
    edges = stored(links.where(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        edges = stored(both.where("other > node").join(least, "node")
                       .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct(), "large-star")
        least = edges.groupBy("high").agg(F.min("low").alias("least"))
        edges = stored(edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), "least")
                       .union(least).toDF("high", "low").distinct(), "small-star")
    roots = edges.select(F.col("low").alias("node")).distinct()
    return edges.toDF("node", "component").union(roots.select("node", F.col("node").alias("component")))
