"""Inventory valuation, stock cards, on-hand balances and cost-ledger summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.functions.scalars import moment
from erpflow.operators.aggregates import weighted_average_cost
from erpflow.operators.lookups import anti_join_null_safe
from erpflow.operators.ordering import pick_per_key, running_total
from erpflow.sources.tables import read_table

COST_GROUP = ["item_id", "org_id", "cost_org_code", "inv_org_code", "uom"]
COST_KEY = ["item_id", "val_unit_code"]
# Arrival order of cost versions: newest change time, then greater cost, then quantity.
COST_ORDER = ["updated_at", "unit_cost", "quantity"]
MOVE_COLS = ["transaction_id", "item_id", "org_id", "quantity", "unit_cost", "transaction_date",
             "created_at", "updated_at"]


def distinct_moves(moves: DataFrame, cols=None) -> DataFrame:
    """The ledger with overlapping-poll copies removed (copies share a transaction id
    and are identical, so one row per transaction id is kept)."""
    m = moves.select(*cols) if cols else moves
    return m.dropDuplicates(["transaction_id"])


# --------------------------------------------------------------------------- costs

def weighted_avg_item_cost(spark: SparkSession, root: str) -> DataFrame:
    """Weighted average cost over every row of the cost feed as given (no version picking)."""
    costs = read_table(spark, root, "cost_lines")
    return weighted_average_cost(costs, COST_GROUP)


def latest_cost_versions(costs: DataFrame) -> DataFrame:
    """One row per (item, valuation unit): its latest version (NULL ordered lowest)."""
    return pick_per_key(costs, COST_KEY, COST_ORDER)


def item_cost_view(spark: SparkSession, root: str) -> DataFrame:
    """Average cost per item, organisation and unit from the latest version of each cost line."""
    costs = read_table(spark, root, "cost_lines")
    return weighted_average_cost(latest_cost_versions(costs), COST_GROUP)


# Shared SQL pieces: half-up division of scaled decimals done on integers, because
# DuckDB divides decimals as doubles.
_AVG_COST_SQL = """
  SELECT {g}, CAST(CASE WHEN q = 0 THEN round(a, 6)
                     WHEN v IS NULL THEN NULL
                     ELSE sign(v) * sign(q) * ((2 * abs(CAST(v * 1000000000000 AS HUGEINT)) + abs(CAST(q * 1000000 AS HUGEINT)))
                          // (2 * abs(CAST(q * 1000000 AS HUGEINT)))) / 1000000.0 END AS DECIMAL(18,6)) AS unit_cost,
         CAST(q AS DECIMAL(18,6)) AS quantity
  FROM (SELECT {g}, sum(quantity) AS q, sum(unit_cost * quantity) AS v, avg(unit_cost) AS a
        FROM {src} GROUP BY {g})
"""

WEIGHTED_AVG_ITEM_COST_SQL = _AVG_COST_SQL.format(g=", ".join(COST_GROUP), src="cost_lines")

ITEM_COST_VIEW_SQL = _AVG_COST_SQL.format(g=", ".join(COST_GROUP), src="""(
    SELECT * FROM cost_lines
    QUALIFY row_number() OVER (PARTITION BY item_id, val_unit_code
        ORDER BY updated_at DESC NULLS LAST, unit_cost DESC NULLS LAST, quantity DESC NULLS LAST,
                 org_id DESC NULLS LAST, cost_org_code DESC NULLS LAST, inv_org_code DESC NULLS LAST,
                 project_number DESC NULLS LAST, uom DESC NULLS LAST) = 1)""")


def cost_accounting_summary(spark: SparkSession, root: str) -> DataFrame:
    """Debit and credit totals of cost distribution lines over the fifteen accounting keys."""
    keys = ["transaction_id", "item_id", "org_id", "unit_cost", "seg1", "seg2", "seg3", "seg4", "seg5",
            "seg6", "seg7", "seg8", "accounting_date", "line_type", "cost_type"]
    d = read_table(spark, root, "cost_dists")
    return d.groupBy(*keys).agg(F.sum("dr").cast("decimal(28,6)").alias("dr"),
                                F.sum("cr").cast("decimal(28,6)").alias("cr"),
                                F.count(F.lit(1)).alias("line_count"))


COST_ACCOUNTING_SUMMARY_SQL = """
SELECT transaction_id, item_id, org_id, unit_cost, seg1, seg2, seg3, seg4, seg5, seg6, seg7, seg8,
       accounting_date, line_type, cost_type,
       CAST(sum(dr) AS DECIMAL(28,6)) AS dr, CAST(sum(cr) AS DECIMAL(28,6)) AS cr, count(*) AS line_count
FROM cost_dists
GROUP BY ALL
"""


def ledger_balance_by_source(spark: SparkSession, root: str, company: str = "01",
                             account: str = "120000") -> DataFrame:
    """Debit, credit and net per journal source and category for one company and account."""
    d = read_table(spark, root, "cost_dists").where((F.col("seg1") == company) & (F.col("seg2") == account))
    g = d.groupBy(F.col("line_type").alias("source"), F.col("cost_type").alias("category")).agg(
        F.sum(F.coalesce("dr", F.lit(0))).cast("decimal(38,6)").alias("dr"),
        F.sum(F.coalesce("cr", F.lit(0))).cast("decimal(38,6)").alias("cr"),
        F.count(F.lit(1)).alias("lines"))
    return g.withColumn("net", (F.col("dr") - F.col("cr")).cast("decimal(38,6)")).select(
        "source", "category", "dr", "cr", "net", "lines")


LEDGER_BALANCE_BY_SOURCE_SQL = """
SELECT line_type AS source, cost_type AS category,
       CAST(sum(coalesce(dr, 0)) AS DECIMAL(38,6)) AS dr, CAST(sum(coalesce(cr, 0)) AS DECIMAL(38,6)) AS cr,
       CAST(sum(coalesce(dr, 0)) - sum(coalesce(cr, 0)) AS DECIMAL(38,6)) AS net, count(*) AS lines
FROM cost_dists WHERE seg1 = '01' AND seg2 = '120000'
GROUP BY ALL
"""


# --------------------------------------------------------------------------- stock card

def _day_after(d: dt.date) -> dt.datetime:
    return dt.datetime.combine(d + dt.timedelta(days=1), dt.time())


def stock_card(spark: SparkSession, root: str, date_from: dt.date = dt.date(2024, 1, 1),
               date_to: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    """Opening, period and closing quantity and value per organisation and item.

    Movements after the period are cut at the scan (a pushed-down literal
    filter); one aggregate then produces all six figures with map-side partial
    sums, so a hot item is combined before the shuffle.
    """
    start = dt.datetime.combine(date_from, dt.time())
    end = _day_after(date_to)
    m = distinct_moves(read_table(spark, root, "stock_moves")
                       .select("transaction_id", "org_id", "item_id", "quantity", "unit_cost", "transaction_date")
                       .where(F.col("transaction_date") < moment(end)))
    opening = F.col("transaction_date") < moment(start)
    value = F.col("quantity") * F.col("unit_cost")
    zero = F.lit(0).cast("decimal(38,6)")
    g = m.groupBy("org_id", "item_id").agg(
        F.sum(F.when(opening, F.col("quantity"))).alias("oq"),
        F.sum(F.when(opening, value)).alias("ov"),
        F.sum(F.when(~opening, F.col("quantity"))).alias("pq"),
        F.sum(F.when(~opening, value)).alias("pv"),
        F.count_if(~opening).alias("period_moves"))
    out = g.select("org_id", "item_id",
                   *[F.coalesce(F.col(s).cast("decimal(38,6)"), zero).alias(n) for s, n in
                     (("oq", "opening_qty"), ("ov", "opening_value"), ("pq", "period_qty"), ("pv", "period_value"))],
                   "period_moves")
    return out.select("org_id", "item_id", "opening_qty", "opening_value", "period_qty", "period_value",
                      (F.col("opening_qty") + F.col("period_qty")).cast("decimal(38,6)").alias("closing_qty"),
                      (F.col("opening_value") + F.col("period_value")).cast("decimal(38,6)").alias("closing_value"),
                      "period_moves")


STOCK_CARD_SQL = """
WITH m AS (SELECT DISTINCT transaction_id, org_id, item_id, quantity, unit_cost, transaction_date
           FROM stock_moves WHERE transaction_date < TIMESTAMP '2024-04-01 00:00:00'),
g AS (SELECT org_id, item_id,
        coalesce(sum(quantity) FILTER (WHERE transaction_date < TIMESTAMP '2024-01-01'), 0) AS oq,
        coalesce(sum(quantity * unit_cost) FILTER (WHERE transaction_date < TIMESTAMP '2024-01-01'), 0) AS ov,
        coalesce(sum(quantity) FILTER (WHERE transaction_date >= TIMESTAMP '2024-01-01'), 0) AS pq,
        coalesce(sum(quantity * unit_cost) FILTER (WHERE transaction_date >= TIMESTAMP '2024-01-01'), 0) AS pv,
        count(*) FILTER (WHERE transaction_date >= TIMESTAMP '2024-01-01') AS period_moves
      FROM m GROUP BY org_id, item_id)
SELECT org_id, item_id, CAST(oq AS DECIMAL(38,6)) AS opening_qty, CAST(ov AS DECIMAL(38,6)) AS opening_value,
       CAST(pq AS DECIMAL(38,6)) AS period_qty, CAST(pv AS DECIMAL(38,6)) AS period_value,
       CAST(oq + pq AS DECIMAL(38,6)) AS closing_qty,
       CAST(ov AS DECIMAL(38,6)) + CAST(pv AS DECIMAL(38,6)) AS closing_value, period_moves
FROM g
"""


def stock_card_lines(spark: SparkSession, root: str, date_from: dt.date = dt.date(2024, 1, 1),
                     date_to: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    """The period's movement lines with the running quantity of their organisation and item.

    The running sum is skew-safe: a hot item's lines are split into range slices
    and each slice adds the totals of the slices before it (see
    :func:`erpflow.operators.ordering.running_total`); the opening balances are a
    map-side aggregate joined on (org, item).
    """
    start = dt.datetime.combine(date_from, dt.time())
    end = _day_after(date_to)
    moves = read_table(spark, root, "stock_moves").where(F.col("transaction_date") < moment(end))
    cols = ["transaction_id", "org_id", "item_id", "transaction_date", "type_name", "quantity", "unit_cost"]
    m = distinct_moves(moves, cols)
    opening = (m.where(F.col("transaction_date") < moment(start)).groupBy("org_id", "item_id")
               .agg(F.sum("quantity").alias("_open")))
    period = m.where(F.col("transaction_date") >= moment(start))
    run = running_total(period, ["org_id", "item_id"], ["transaction_date", "transaction_id"], "quantity", "_run")
    out = run.join(opening, ["org_id", "item_id"], "left")
    open_q = F.coalesce(F.col("_open"), F.lit(0)).cast("decimal(38,6)")
    return out.select("transaction_id", "org_id", "item_id", "transaction_date", "type_name", "quantity",
                      "unit_cost", (F.col("quantity") * F.col("unit_cost")).cast("decimal(38,6)").alias("value"),
                      open_q.alias("opening_qty"), (open_q + F.col("_run")).cast("decimal(38,6)").alias("running_qty"))


STOCK_CARD_LINES_SQL = """
WITH m AS (SELECT DISTINCT transaction_id, org_id, item_id, transaction_date, type_name, quantity, unit_cost
           FROM stock_moves WHERE transaction_date < TIMESTAMP '2024-04-01'),
o AS (SELECT org_id, item_id, sum(quantity) AS oq FROM m WHERE transaction_date < TIMESTAMP '2024-01-01'
      GROUP BY ALL)
SELECT p.transaction_id, p.org_id, p.item_id, p.transaction_date, p.type_name, p.quantity, p.unit_cost,
       CAST(p.quantity * p.unit_cost AS DECIMAL(38,6)) AS value,
       CAST(coalesce(o.oq, 0) AS DECIMAL(38,6)) AS opening_qty,
       CAST(coalesce(o.oq, 0) + sum(p.quantity) OVER (PARTITION BY p.org_id, p.item_id
            ORDER BY p.transaction_date, p.transaction_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(38,6)) AS running_qty
FROM m p LEFT JOIN o ON p.org_id = o.org_id AND p.item_id = o.item_id
WHERE p.transaction_date >= TIMESTAMP '2024-01-01'
"""


# --------------------------------------------------------------------------- on-hand

ONHAND_KEYS = ["org_code", "item_id", "subinventory", "locator", "project", "task"]


def onhand_positions(moves: DataFrame, as_of: dt.datetime, out_of_scope=("XX9",)) -> DataFrame:
    """On-hand quantity and average material cost per stock position at ``as_of``."""
    m = distinct_moves(moves.where(F.col("transaction_date") < moment(as_of))
                       .where(~F.col("org_code").isin(*out_of_scope)))
    m = m.withColumn("subinventory", F.nullif(F.upper(F.trim("subinventory")), F.lit("")))
    has_cost = F.col("unit_cost").isNotNull()
    g = m.groupBy(*ONHAND_KEYS).agg(
        F.sum("quantity").alias("_q"),
        F.sum(F.when(has_cost, F.col("quantity") * F.col("unit_cost"))).alias("_v"),
        F.count(F.lit(1)).alias("moves"))
    g = g.where(F.col("_q") != 0)
    cost = F.round(F.try_divide(F.col("_v"), F.col("_q")), 6).cast("decimal(38,6)")
    return g.select(*ONHAND_KEYS, F.col("_q").cast("decimal(38,6)").alias("quantity"),
                    cost.alias("material_cost"), "moves")


def onhand_snapshot(spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2024, 1, 1)) -> DataFrame:
    """On-hand quantity per stock position at the cut-over time, from the movement ledger."""
    return onhand_positions(read_table(spark, root, "stock_moves"), as_of)


def stage_onhand(snapshot: DataFrame, staged: DataFrame | None) -> DataFrame:
    """Positions to stage as PENDING: each position once, skipping those already
    staged (NULL-safe on every key)."""
    new = snapshot if staged is None else anti_join_null_safe(snapshot, staged, ONHAND_KEYS)
    return new.withColumn("status", F.lit("PENDING"))


ONHAND_SNAPSHOT_SQL = """
WITH m AS (SELECT DISTINCT ON (transaction_id) * FROM stock_moves
           WHERE transaction_date < TIMESTAMP '2024-01-01' AND org_code <> 'XX9'),
g AS (SELECT org_code, item_id, nullif(upper(trim(subinventory)), '') AS subinventory, locator, project, task,
             sum(quantity) AS q, sum(quantity * unit_cost) AS v, count(*) AS moves
      FROM m GROUP BY ALL)
SELECT org_code, item_id, subinventory, locator, project, task, CAST(q AS DECIMAL(38,6)) AS quantity,
       CAST(CASE WHEN v IS NULL THEN NULL ELSE
         sign(v) * sign(q) * ((2 * abs(CAST(v * 1000000000000 AS HUGEINT)) + abs(CAST(q * 1000000 AS HUGEINT)))
           // (2 * abs(CAST(q * 1000000 AS HUGEINT)))) / 1000000.0 END AS DECIMAL(38,6)) AS material_cost,
       moves
FROM g WHERE q <> 0
"""


# --------------------------------------------------------------------------- increments

def high_water_mark(spark: SparkSession, root: str, lookback: dt.timedelta = dt.timedelta(hours=2),
                    default: dt.datetime = dt.datetime(2021, 1, 1), override: dt.datetime | None = None
                    ) -> DataFrame:
    """The movement mirror's change-time watermark less the lookback."""
    from erpflow.operators.incremental import high_water_mark as hwm
    return hwm(read_table(spark, root, "stock_moves"), ("created_at", "updated_at"), default, lookback, override)


HIGH_WATER_MARK_SQL = """
SELECT coalesce(greatest(max(created_at), max(updated_at)) - INTERVAL 2 HOUR, TIMESTAMP '2021-01-01') AS mark,
       max(created_at) AS max_created, max(updated_at) AS max_updated, count(*) AS row_count
FROM stock_moves
"""


def incremental_slice(spark: SparkSession, root: str, mark: dt.datetime = dt.datetime(2024, 6, 1)) -> DataFrame:
    """Movements changed at or after the watermark: the increment one refresh reads."""
    from erpflow.operators.incremental import incremental_slice as slice_
    return slice_(read_table(spark, root, "stock_moves"), mark).select(*MOVE_COLS)


INCREMENTAL_SLICE_SQL = f"""
SELECT {", ".join(MOVE_COLS)} FROM stock_moves WHERE updated_at >= TIMESTAMP '2024-06-01'
"""
