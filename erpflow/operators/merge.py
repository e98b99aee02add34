"""Keyed merges of a change set into a mirror, as pure functions of (target, changes).

Parquet has no MERGE, so each function returns the new mirror; the caller
writes it to a new location (see :mod:`erpflow.sources.mirror`).  Every merge is
a single union followed by one hash aggregate on the key: one shuffle, partial
aggregation on the map side, and no join that a hot key could unbalance.
Merging the same changes twice gives the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erpflow.functions.scalars import moment
from erpflow.operators.ordering import ColumnOrName, _c


def _tagged(target: DataFrame, changes: DataFrame) -> tuple[DataFrame, list[str]]:
    cols = target.columns
    both = (target.withColumn("_src", F.lit(0))
            .unionByName(changes.select(*cols).withColumn("_src", F.lit(1))))
    return both, cols


def _packed(order: Sequence[ColumnOrName], payload: Sequence[str]) -> Column:
    return F.struct(*[_c(o).alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in payload])


def upsert_replace(target: DataFrame, changes: DataFrame, keys: Sequence[str],
                   order: Sequence[ColumnOrName]) -> DataFrame:
    """Replace whole rows: a key with changes takes its last change (by ``order``,
    NULL lowest), NULLs included; stored times are not compared.  Other keys keep
    the stored row."""
    both, cols = _tagged(target, changes)
    payload = [c for c in cols if c not in keys]
    picked = both.groupBy(*keys).agg(F.max(F.struct(F.col("_src"), _packed(order, payload).alias("_r")))
                                     .alias("_m"))
    return picked.select(*keys, *[F.col(f"_m._r.{c}").alias(c) for c in payload])


def insert_if_absent(target: DataFrame, changes: DataFrame, keys: Sequence[str],
                     order: Sequence[ColumnOrName]) -> DataFrame:
    """Append keys not yet stored; stored rows never change and the first change
    (by ``order``) of a new key wins."""
    both, cols = _tagged(target, changes)
    payload = [c for c in cols if c not in keys]
    picked = both.groupBy(*keys).agg(F.min(F.struct(F.col("_src"), _packed(order, payload).alias("_r")))
                                     .alias("_m"))
    return picked.select(*keys, *[F.col(f"_m._r.{c}").alias(c) for c in payload])


def _split_sides(target: DataFrame, changes: DataFrame, keys: Sequence[str],
                 order: Sequence[ColumnOrName]):
    both, cols = _tagged(target, changes)
    payload = [c for c in cols if c not in keys]
    packed = _packed(order, payload)
    sides = both.groupBy(*keys).agg(
        F.max(F.when(F.col("_src") == 0, packed)).alias("_t"),
        F.max(F.when(F.col("_src") == 1, packed)).alias("_c"))
    return sides, payload


def upsert_columns(target: DataFrame, changes: DataFrame, keys: Sequence[str], cols: Sequence[str],
                   order: Sequence[ColumnOrName]) -> DataFrame:
    """Insert new keys whole; for a known key overwrite only ``cols`` from its last
    change, NULLs included, so the other stored values (local status) survive."""
    sides, payload = _split_sides(target, changes, keys, order)
    t_missing = F.col("_t").isNull()
    c_missing = F.col("_c").isNull()
    out = []
    for c in payload:
        if c in cols:
            expr = F.when(c_missing, F.col(f"_t.{c}")).otherwise(F.col(f"_c.{c}"))
        else:
            expr = F.when(t_missing, F.col(f"_c.{c}")).otherwise(F.col(f"_t.{c}"))
        out.append(expr.alias(c))
    return sides.select(*keys, *out)


def upsert_touch(target: DataFrame, changes: DataFrame, keys: Sequence[str],
                 order: Sequence[ColumnOrName], as_of, touched_col: str = "touched_at") -> DataFrame:
    """Insert new keys with their last change; known keys keep every stored value and
    only get ``touched_col`` = ``as_of`` when a change arrived (NULL otherwise)."""
    sides, payload = _split_sides(target, changes, keys, order)
    t_missing = F.col("_t").isNull()
    out = [F.when(t_missing, F.col(f"_c.{c}")).otherwise(F.col(f"_t.{c}")).alias(c) for c in payload]
    touched = F.when(F.col("_c").isNotNull(), moment(as_of)).alias(touched_col)
    return sides.select(*keys, *out, touched)


def apply_responses(work: DataFrame, outcomes: DataFrame, keys: Sequence[str],
                    order: Sequence[ColumnOrName], fields: Sequence[str]) -> DataFrame:
    """Write the latest outcome's ``fields`` (target id, status, message) back onto
    each work row whose key it echoes; rows without an outcome keep their values."""
    latest = outcomes.groupBy(*keys).agg(F.max(_packed(order, fields)).alias("_o"))
    joined = work.join(latest, list(keys), "left")
    out = []
    for c in work.columns:
        if c in fields:
            out.append(F.when(F.col("_o").isNotNull(), F.col(f"_o.{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    extra = [F.col(f"_o.{c}").alias(c) for c in fields if c not in work.columns]
    return joined.select(*out, *extra)


def cascade_errors(parents: DataFrame, children: DataFrame, key: str, error_col: str = "error",
                   status_col: str = "status") -> DataFrame:
    """Children of a failed parent take status ERROR and the parent's error; the
    others are PENDING with no error.  ``parents`` carries ``key`` and ``error_col``
    (NULL when the parent is fine)."""
    failed = parents.where(F.col(error_col).isNotNull()).select(key, F.col(error_col).alias("_perr"))
    joined = children.join(failed, key, "left")
    return (joined.withColumn(status_col, F.when(F.col("_perr").isNotNull(), "ERROR").otherwise("PENDING"))
            .withColumn(error_col, F.col("_perr")).drop("_perr"))


def purge_expired(df: DataFrame, as_of, days: int = 30, success_hours: int = 2,
                  time_col: str = "called_at", status_col: str = "status_code",
                  success_codes: Sequence[int] = (200, 201)) -> DataFrame:
    """Drop rows past retention: successful calls older than ``success_hours``, any
    row older than ``days``.  A NULL test keeps the row; NULL status is no success."""
    t = F.col(time_col)
    as_of_c = moment(as_of)
    ok = F.col(status_col).isin(*success_codes)
    expired = (ok & (t < as_of_c - F.expr(f"INTERVAL {int(success_hours)} HOURS"))) | \
              (t < as_of_c - F.make_dt_interval(F.lit(days)))
    return df.where(~F.coalesce(expired, F.lit(False)))


def scrub_payloads(calls: DataFrame, body_cols: Sequence[str] = ("body", "raw_body"),
                   consumed: Column | None = None) -> DataFrame:
    """Blank the body columns of consumed calls and keep their metadata."""
    flag = F.coalesce(consumed if consumed is not None else F.col("consumed"), F.lit(False))
    out = calls
    for c in body_cols:
        out = out.withColumn(c, F.when(flag, F.lit(None).cast(calls.schema[c].dataType)).otherwise(F.col(c)))
    return out
