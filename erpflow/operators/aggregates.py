"""Aggregations: valuation averages, duplicate detection, run reports, batch counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def weighted_average_cost(costs: DataFrame, keys: Sequence[str], cost: str = "unit_cost",
                          qty: str = "quantity", scale: int = 6) -> DataFrame:
    """Per key: total quantity and ``sum(cost*qty)/sum(qty)``.

    A NULL cost adds nothing to the numerator but its quantity stays in the
    divisor; when the quantities sum to 0 the plain average of the costs is
    used; all-NULL costs give NULL.  Rounded half up to ``scale``.  Partial
    aggregation runs map-side, so a hot item does not gather in one task.
    """
    g = costs.groupBy(*keys).agg(
        F.sum(qty).alias("_q"),
        F.sum(F.col(cost) * F.col(qty)).alias("_v"),
        F.avg(cost).alias("_a"))
    unit = F.when(F.col("_q") == 0, F.col("_a")).otherwise(F.try_divide(F.col("_v"), F.col("_q")))
    return g.select(*keys, F.round(unit, scale).cast(f"decimal(18,{scale})").alias(cost),
                    F.col("_q").cast("decimal(18,6)").alias(qty))


def duplicate_keys(df: DataFrame, keys: Sequence[str], name: str = "occurrences") -> DataFrame:
    """Keys that occur on more than one row, with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1)


def run_report(outcomes: DataFrame, by: Sequence[str], success: Column) -> DataFrame:
    """Counts of outcomes per group with an error flag (the run report as data)."""
    s = F.coalesce(success, F.lit(False))
    return (outcomes.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.count_if(s).alias("succeeded"),
                 F.count_if(~s).alias("failed"))
            .withColumn("has_errors", F.col("failed") > 0))


def batch_counts(work: DataFrame, batch_col: str, status_col: str = "status",
                 pending: str = "PENDING") -> DataFrame:
    """Rows per pending batch."""
    return (work.where(F.col(status_col) == pending).groupBy(batch_col)
            .agg(F.count(F.lit(1)).alias("rows")))
