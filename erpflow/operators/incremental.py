"""Watermarks and increments for polled feeds.

The watermark is the stored maximum change time of a mirror, not Spark's
event-time watermark.  It is one aggregate row; only that scalar ever needs to
reach the driver, and only when a caller wants a literal for file pruning.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpflow.functions.scalars import moment


def high_water_mark(mirror: DataFrame, cols: Sequence[str] = ("created_at", "updated_at"),
                    default: dt.datetime = dt.datetime(2021, 1, 1),
                    lookback: dt.timedelta = dt.timedelta(hours=2),
                    override: dt.datetime | None = None) -> DataFrame:
    """One row: ``mark`` = override, else the greatest of the column maxima less
    ``lookback``, else ``default`` for an empty mirror; plus the maxima and row count."""
    maxima = [F.max(c).alias(f"max_{c.split('_')[0]}") for c in cols]
    agg = mirror.agg(*maxima, F.count(F.lit(1)).alias("row_count"))
    names = [f"max_{c.split('_')[0]}" for c in cols]
    newest = F.greatest(*[F.col(n) for n in names]) if len(names) > 1 else F.col(names[0])
    secs = int(lookback.total_seconds())
    computed = F.coalesce(newest - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(secs)),
                          moment(default))
    mark = moment(override) if override is not None else computed
    return agg.select(mark.alias("mark"), *names, "row_count")


def incremental_slice(source: DataFrame, mark, col: str = "updated_at") -> DataFrame:
    """Rows changed at or after ``mark``.  ``mark`` is a literal so that Parquet
    row groups and partitions outside the window are skipped at the scan."""
    return source.where(F.col(col) >= moment(mark))
