"""Lookups and joins with the ERP's matching rules.

Every dimension is reduced to one row per lookup key *before* it is joined
(count and value), so a join never multiplies the left side and a key with
many matches costs one aggregated row, not a fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Lookup:
    """One "must match exactly once" lookup.

    ``dim`` holds candidate rows; ``dim_keys`` are matched to ``left_keys`` of the
    input; ``value`` is the column whose distinct values count as matches.
    """

    name: str
    dim: DataFrame
    left_keys: Sequence[str]
    dim_keys: Sequence[str]
    value: str
    out: str


def lookup_exactly_one(df: DataFrame, lookups: Sequence[Lookup], errors_col: str = "errors") -> DataFrame:
    """Resolve each lookup to its single value or report ``name: none`` / ``name: several``.

    Checking continues after a failure, so a row lists all its errors in lookup
    order; an empty list means every lookup resolved.
    """
    out = df
    errs: list[Column] = []
    for i, lk in enumerate(lookups):
        reduced = (lk.dim.where(F.col(lk.value).isNotNull())
                   .groupBy(*[F.col(k).alias(f"_k{i}_{j}") for j, k in enumerate(lk.dim_keys)])
                   .agg(F.count_distinct(lk.value).alias(f"_n{i}"), F.min(lk.value).alias(f"_v{i}")))
        cond = [out[lk.left_keys[j]] == reduced[f"_k{i}_{j}"] for j in range(len(lk.left_keys))]
        out = out.join(reduced, cond, "left")
        n = F.coalesce(F.col(f"_n{i}"), F.lit(0))
        out = (out.withColumn(lk.out, F.when(n == 1, F.col(f"_v{i}")))
               .withColumn(f"_e{i}", F.when(n == 0, F.lit(f"{lk.name}: none"))
                           .when(n > 1, F.lit(f"{lk.name}: several")))
               .drop(*[f"_k{i}_{j}" for j in range(len(lk.dim_keys))], f"_n{i}", f"_v{i}"))
        errs.append(F.col(f"_e{i}"))
    out = out.withColumn(errors_col, F.array_compact(F.array(*errs)))
    return out.drop(*[f"_e{i}" for i in range(len(lookups))])


def anti_join_null_safe(source: DataFrame, staged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``source`` not yet in ``staged``, treating NULL key parts as equal."""
    cond = [source[k].eqNullSafe(staged[k]) for k in keys]
    return source.join(staged.select(*keys), cond, "left_anti")


def lookup_split(rows: DataFrame, dim: DataFrame, keys: Sequence[str], spread_by: str, rows_per_task: int = 5_000_000) -> DataFrame:
    """Left join of ``rows`` with ``dim``, which has one row per key, that deals the rows of a heavy key to many tasks.

    Keys with more than ``rows_per_task`` rows are found first; there can be no more of them than
    the table has such portions, so their list is small and goes to every task.  Their rows are dealt
    by a hash of ``spread_by``, and their row of ``dim`` is repeated for each deal; other keys are left as they are.
    """
    counts = rows.groupBy(*keys).agg(F.ceil(F.count("*") / rows_per_task).cast("int").alias("_deals"))
    heavy = F.broadcast(counts.where("_deals > 1"))
    deals = F.coalesce("_deals", F.lit(1))
    dealt = rows.join(heavy, list(keys), "left").withColumn("_deal", F.pmod(F.xxhash64(spread_by), deals).cast("int")).drop("_deals")
    repeated = dim.join(heavy, list(keys), "left").withColumn("_deal", F.explode(F.sequence(F.lit(0), deals - 1))).drop("_deals")
    return dealt.join(repeated, [*keys, "_deal"], "left").drop("_deal")


def match_prefixed_ids(remote: DataFrame, remote_col: str, local: DataFrame, local_col: str,
                       width: int = 8) -> DataFrame:
    """Match remote reference ids to local numeric ids, allowing a ``width``-character prefix.

    A remote text exactly ``width`` characters longer than the local id's text
    matches when it ends with it; otherwise it matches when its numeric value
    equals the local id.  The theta condition is turned into an equi-join on two
    candidate keys per remote id (the suffix and the whole value), so no nested
    loop is planned.
    """
    r = remote.withColumn("_cand", F.explode(F.array(
        F.struct(F.lit("suffix").alias("kind"), F.substring(F.col(remote_col), width + 1, 1 << 20).alias("key")),
        F.struct(F.lit("whole").alias("kind"),
                 F.col(remote_col).try_cast("bigint").cast("string").alias("key")))))
    r = r.where(F.col("_cand.key").isNotNull() & (F.col("_cand.key") != ""))
    loc = local.select(F.col(local_col), F.col(local_col).cast("string").alias("_ltext")).distinct()
    joined = r.join(loc, F.col("_cand.key") == F.col("_ltext"))
    prefixed = F.length(F.col(remote_col)) == F.length(F.col("_ltext")) + width
    keep = ((F.col("_cand.kind") == "suffix") & prefixed) | ((F.col("_cand.kind") == "whole") & ~prefixed)
    return joined.where(keep).drop("_cand", "_ltext")


def first_match(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """One row per key: the values of ``cols`` from the least row by ``order``."""
    packed = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in cols])
    g = df.groupBy(*keys).agg(F.min(packed).alias("_f"))
    return g.select(*keys, *[F.col(f"_f.{c}").alias(c) for c in cols])


def count_and_value(dim: DataFrame, keys: Sequence[str], value: str, prefix: str) -> DataFrame:
    """Reduce a dimension to (keys, number of distinct values, least value)."""
    return (dim.where(F.col(value).isNotNull()).groupBy(*keys)
            .agg(F.count_distinct(value).alias(f"{prefix}_n"), F.min(value).alias(f"{prefix}_v")))


@dataclass(frozen=True)
class Fallback:
    """One step of a fallback lookup.

    ``dim`` rows matched on ``dim_keys`` (against the input's ``left_keys``) give
    the trimmed ``value``.  A plain step takes the greatest matching value; a
    ``unique`` step counts only when exactly one distinct value matches.
    """

    dim: DataFrame
    left_keys: Sequence[str]
    dim_keys: Sequence[str]
    value: str
    unique: bool = False


def lookup_with_fallback(df: DataFrame, steps: Sequence[Fallback], out: str,
                         default: Column | None = None) -> DataFrame:
    """Add ``out``: the first step that resolves, else ``default``.

    Each map is reduced to one row per key before its left join, so the input
    keeps its row count whatever the maps hold, and a hot key costs one row.
    """
    result = df
    found: list[Column] = []
    for i, st in enumerate(steps):
        v = F.nullif(F.trim(F.col(st.value)), F.lit(""))
        keys = [F.col(k).alias(f"_fk{i}_{j}") for j, k in enumerate(st.dim_keys)]
        reduced = (st.dim.select(*keys, v.alias("_fv")).where(F.col("_fv").isNotNull())
                   .groupBy(*[f"_fk{i}_{j}" for j in range(len(st.dim_keys))])
                   .agg(F.max("_fv").alias(f"_fv{i}"), F.count_distinct("_fv").alias(f"_fn{i}")))
        cond = [result[st.left_keys[j]] == reduced[f"_fk{i}_{j}"] for j in range(len(st.left_keys))]
        result = result.join(reduced, cond, "left").drop(*[f"_fk{i}_{j}" for j in range(len(st.dim_keys))])
        found.append(F.when(F.col(f"_fn{i}") == 1, F.col(f"_fv{i}")) if st.unique else F.col(f"_fv{i}"))
    if default is not None:
        found.append(default)
    result = result.withColumn(out, F.coalesce(*found) if len(found) > 1 else found[0])
    return result.drop(*[c for i in range(len(steps)) for c in (f"_fv{i}", f"_fn{i}")])
