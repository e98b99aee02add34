"""Ordering operators: latest/first row per key, skew-safe numbering and running totals.

Row numbers and running sums are usually written as a window over the whole
group.  A window puts every row of a group into one task, so one hot key (an
item with a third of all movements, a company owning most rows) would land in a
single task.  The functions here cut the rows into slices of (group, order) at
split points that follow from the data, number or sum rows within each slice, and
add per-slice offsets that are computed from a small table of slice totals (one row
per slice and group).  No task ever holds more than one slice, no global window runs
over the rows, and no job runs before a result is asked for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName],
                 latest: bool = True) -> DataFrame:
    """One row per key: the greatest (``latest``) or least row by ``order``.

    Ordering treats NULL as lowest.  Ties on ``order`` are broken by the other
    column values, so the choice is deterministic.  Implemented as a hash
    aggregate over one struct, so it combines map-side and a hot key never
    gathers its rows in one task.
    """
    payload = [c for c in df.columns if c not in keys]
    order_fields = [_c(o).alias(f"_o{i}") for i, o in enumerate(order)]
    packed = F.struct(*order_fields, *[F.col(c) for c in payload])
    agg = F.max(packed) if latest else F.min(packed)
    out = df.groupBy(*keys).agg(agg.alias("_pick"))
    return out.select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in payload])


def _sliced(df: DataFrame, place: Column, slices: int) -> DataFrame:
    """Add ``_p``, the number of the slice that ``place`` falls into: a function of the row alone.

    The split points are the places of the ``slices - 1`` rows with the smallest hashes: a fair
    sample that is the same however often the rows are read.  They are found when a result is asked for.
    """
    sample = df.select(place.alias("at")).orderBy(F.xxhash64("at"), "at").limit(slices - 1)
    points = sample.agg(F.sort_array(F.collect_list("at"))).scalar()
    out = df.withColumn("_p", F.lit(0))
    # Binary search for the number of split points below the row's place.
    for i in reversed(range((slices - 1).bit_length())):
        further = F.col("_p") + (1 << i)
        out = out.withColumn("_p", F.when(F.get(points, further - 1) < place, further).otherwise(F.col("_p")))
    return out


def _ranged_prefix(df: DataFrame, group_cols: Sequence[str], order: Sequence[str],
                   value: Column | None, num_partitions: int | None):
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    gk = F.struct(*[F.col(g) for g in group_cols]) if group_cols else F.lit(0)
    # Slices keep whole groups together when they are small and split a hot group when it is large.
    place = F.struct(gk.alias("g"), *[F.col(o).alias(f"o{i}") for i, o in enumerate(order)])
    sliced = _sliced(df, place, n).withColumn("_gk", gk).withColumn("_v", value if value is not None else F.lit(1))
    slice_w = Window.partitionBy("_p", "_gk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = sliced.withColumn("_local", F.sum("_v").over(slice_w))
    totals = sliced.groupBy("_p", "_gk").agg(F.sum("_v").alias("_slice"))
    before = Window.partitionBy("_gk").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("_gk")
    offsets = (totals.withColumn("_off", F.coalesce(F.sum("_slice").over(before), F.lit(0)))
               .withColumn("_total", F.sum("_slice").over(whole))
               .select(F.col("_p").alias("_op"), F.col("_gk").alias("_ogk"), "_off", "_total"))
    if not group_cols:
        # At most one row per slice: a size bounded by the partition count.
        offsets = F.broadcast(offsets)
    return local.join(offsets, F.col("_p").eqNullSafe(F.col("_op")) & F.col("_gk").eqNullSafe(F.col("_ogk"))).drop("_op", "_ogk")


def ordinal(df: DataFrame, group_cols: Sequence[str], order: Sequence[ColumnOrName], name: str,
            total_name: str | None = None, num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group by ``order``.

    ``order`` must be a total order within a group (end it with a unique key).
    ``total_name`` optionally adds the group's row count.  Without group columns
    this numbers the whole table consecutively.
    """
    joined = _ranged_prefix(df, group_cols, order, None, num_partitions)
    out = joined.withColumn(name, (F.col("_local") + F.col("_off")).cast("long"))
    if total_name:
        out = out.withColumn(total_name, F.col("_total").cast("long"))
    return out.drop("_p", "_gk", "_v", "_local", "_off", "_total")


def running_total(df: DataFrame, group_cols: Sequence[str], order: Sequence[ColumnOrName],
                  value: ColumnOrName, name: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's rows up to and including this one."""
    joined = _ranged_prefix(df, group_cols, order, F.coalesce(_c(value), F.lit(0)), num_partitions)
    out = joined.withColumn(name, F.col("_local") + F.col("_off"))
    return out.drop("_p", "_gk", "_v", "_local", "_off", "_total")


def dense_number(df: DataFrame, col: str, name: str) -> DataFrame:
    """Number the distinct values of ``col`` from 1 in ascending order (NULLs left out)."""
    distinct = df.select(col).where(F.col(col).isNotNull()).distinct()
    return ordinal(distinct, [], [col], name)


def take_first(df: DataFrame, key: str, n: int, pos_name: str = "batch_pos") -> DataFrame:
    """Rows whose ``key`` is among the ``n`` smallest distinct values, with that value's position.

    The limit is exact.  The chosen keys are at most ``n`` rows, so they are
    broadcast to the join.
    """
    chosen = (df.select(key).where(F.col(key).isNotNull()).distinct()
              .orderBy(key).limit(n))
    chosen = chosen.withColumn(pos_name, F.row_number().over(Window.orderBy(key)).cast("int"))
    return df.join(F.broadcast(chosen), key)


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Merge alternative sources of the same rows and drop exact repeats."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out.distinct()
