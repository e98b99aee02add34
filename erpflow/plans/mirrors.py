"""Keyed mirror maintenance over the cost feed and the movement ledger.

A feed is split at a change time into the stored mirror (before) and the
increment (at or after); the merge modes of the integration then apply.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.functions.scalars import moment
from erpflow.operators import merge
from erpflow.operators.ordering import pick_per_key
from erpflow.plans.inventory import COST_KEY, COST_ORDER, MOVE_COLS
from erpflow.sources.mirror import write_version
from erpflow.sources.tables import read_table

COST_MIRROR_COLS = ["item_id", "val_unit_code", "org_id", "cost_org_code", "inv_org_code", "project_number",
                    "unit_cost", "quantity", "uom", "updated_at"]


def cost_target_and_changes(costs: DataFrame, split: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Stored cost mirror (latest version per key before ``split``) and the change set."""
    c = costs.select(*COST_MIRROR_COLS)
    before = F.col("updated_at") < moment(split)
    target = pick_per_key(c.where(before), COST_KEY, COST_ORDER)
    return target, c.where(~before)


def upsert_replace(spark: SparkSession, root: str, split: dt.datetime = dt.datetime(2023, 1, 1)) -> DataFrame:
    """Cost mirror after replacing whole rows with the last arriving change per key."""
    target, changes = cost_target_and_changes(read_table(spark, root, "cost_lines"), split)
    return merge.upsert_replace(target, changes, COST_KEY, COST_ORDER).select(*COST_MIRROR_COLS)


def run_upsert_replace(spark: SparkSession, root: str, mirror_root: str,
                       split: dt.datetime = dt.datetime(2023, 1, 1)) -> str:
    """Write the merged cost mirror to a new version, never over the one being read."""
    return write_version(upsert_replace(spark, root, split), mirror_root)


def upsert_columns(spark: SparkSession, root: str, split: dt.datetime = dt.datetime(2023, 1, 1),
                   cols=("unit_cost", "quantity", "updated_at")) -> DataFrame:
    """Cost mirror after overwriting only the listed columns of known keys."""
    target, changes = cost_target_and_changes(read_table(spark, root, "cost_lines"), split)
    return merge.upsert_columns(target, changes, COST_KEY, list(cols), COST_ORDER).select(*COST_MIRROR_COLS)


def upsert_touch(spark: SparkSession, root: str, split: dt.datetime = dt.datetime(2023, 1, 1),
                 as_of: dt.datetime = dt.datetime(2024, 7, 1)) -> DataFrame:
    """Cost mirror where new keys are inserted and known keys only get a touch time."""
    target, changes = cost_target_and_changes(read_table(spark, root, "cost_lines"), split)
    out = merge.upsert_touch(target, changes, COST_KEY, COST_ORDER, as_of)
    return out.select("item_id", "val_unit_code", "org_id", "unit_cost", "quantity", "updated_at",
                      F.col("touched_at").cast("timestamp_ntz").alias("touched_at"))


def insert_if_absent(spark: SparkSession, root: str, split: dt.datetime = dt.datetime(2024, 1, 1)) -> DataFrame:
    """Movement mirror after appending transaction ids not yet stored (first arrival wins)."""
    m = read_table(spark, root, "stock_moves").select(*MOVE_COLS)
    before = F.col("created_at") < moment(split)
    target = m.where(before).dropDuplicates(["transaction_id"])
    return merge.insert_if_absent(target, m.where(~before), ["transaction_id"],
                                  ["created_at", "updated_at"]).select(*MOVE_COLS)


_COST_RANKED = """
WITH c AS (SELECT {cols} FROM cost_lines),
t AS (SELECT * FROM c WHERE updated_at < TIMESTAMP '2023-01-01'
      QUALIFY row_number() OVER (PARTITION BY item_id, val_unit_code ORDER BY updated_at DESC NULLS LAST,
          unit_cost DESC NULLS LAST, quantity DESC NULLS LAST, org_id DESC NULLS LAST,
          cost_org_code DESC NULLS LAST, inv_org_code DESC NULLS LAST, project_number DESC NULLS LAST,
          uom DESC NULLS LAST) = 1),
ch AS (SELECT * FROM c WHERE updated_at >= TIMESTAMP '2023-01-01'
      QUALIFY row_number() OVER (PARTITION BY item_id, val_unit_code ORDER BY updated_at DESC NULLS LAST,
          unit_cost DESC NULLS LAST, quantity DESC NULLS LAST, org_id DESC NULLS LAST,
          cost_org_code DESC NULLS LAST, inv_org_code DESC NULLS LAST, project_number DESC NULLS LAST,
          uom DESC NULLS LAST) = 1)
""".format(cols=", ".join(COST_MIRROR_COLS))

UPSERT_REPLACE_SQL = _COST_RANKED + """
SELECT * FROM ch
UNION ALL
SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM ch WHERE ch.item_id = t.item_id AND ch.val_unit_code = t.val_unit_code)
"""

UPSERT_COLUMNS_SQL = _COST_RANKED + """
SELECT coalesce(t.item_id, ch.item_id) AS item_id, coalesce(t.val_unit_code, ch.val_unit_code) AS val_unit_code,
       CASE WHEN t.item_id IS NULL THEN ch.org_id ELSE t.org_id END AS org_id,
       CASE WHEN t.item_id IS NULL THEN ch.cost_org_code ELSE t.cost_org_code END AS cost_org_code,
       CASE WHEN t.item_id IS NULL THEN ch.inv_org_code ELSE t.inv_org_code END AS inv_org_code,
       CASE WHEN t.item_id IS NULL THEN ch.project_number ELSE t.project_number END AS project_number,
       CASE WHEN ch.item_id IS NULL THEN t.unit_cost ELSE ch.unit_cost END AS unit_cost,
       CASE WHEN ch.item_id IS NULL THEN t.quantity ELSE ch.quantity END AS quantity,
       CASE WHEN t.item_id IS NULL THEN ch.uom ELSE t.uom END AS uom,
       CASE WHEN ch.item_id IS NULL THEN t.updated_at ELSE ch.updated_at END AS updated_at
FROM t FULL OUTER JOIN ch ON t.item_id = ch.item_id AND t.val_unit_code = ch.val_unit_code
"""

UPSERT_TOUCH_SQL = _COST_RANKED + """
SELECT coalesce(t.item_id, ch.item_id) AS item_id, coalesce(t.val_unit_code, ch.val_unit_code) AS val_unit_code,
       CASE WHEN t.item_id IS NULL THEN ch.org_id ELSE t.org_id END AS org_id,
       CASE WHEN t.item_id IS NULL THEN ch.unit_cost ELSE t.unit_cost END AS unit_cost,
       CASE WHEN t.item_id IS NULL THEN ch.quantity ELSE t.quantity END AS quantity,
       CASE WHEN t.item_id IS NULL THEN ch.updated_at ELSE t.updated_at END AS updated_at,
       CASE WHEN ch.item_id IS NOT NULL THEN TIMESTAMP '2024-07-01' END AS touched_at
FROM t FULL OUTER JOIN ch ON t.item_id = ch.item_id AND t.val_unit_code = ch.val_unit_code
"""

INSERT_IF_ABSENT_SQL = """
WITH m AS (SELECT DISTINCT {cols} FROM stock_moves),
t AS (SELECT * FROM m WHERE created_at < TIMESTAMP '2024-01-01'),
ch AS (SELECT * FROM m WHERE created_at >= TIMESTAMP '2024-01-01'
       QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_at, updated_at) = 1)
SELECT * FROM t
UNION ALL
SELECT * FROM ch WHERE transaction_id NOT IN (SELECT transaction_id FROM t)
""".format(cols=", ".join(MOVE_COLS))
