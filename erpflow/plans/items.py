"""Item master migration: prices, weights, load order, templates, flags and eligibility."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erpflow.functions.scalars import moment, upper_trim
from erpflow.operators import rules
from erpflow.operators.lookups import Fallback, lookup_with_fallback
from erpflow.operators.ordering import take_first
from erpflow.sources.tables import read_table

MASTER = "M00"


def _items(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "item_orgs")


# --------------------------------------------------------------------------- prices and weights

def convert_legacy_currency(spark: SparkSession, root: str) -> DataFrame:
    """Legacy kuna list prices in euro at the fixed rate, rounded with the 0.01 floor."""
    i = _items(spark, root)
    return i.select("item_id", "org_code", "list_price", rules.list_price_eur("list_price").alias("list_price_eur"))


CONVERT_LEGACY_CURRENCY_SQL = """
SELECT item_id, org_code, list_price,
  CAST(CASE WHEN list_price IS NULL THEN NULL WHEN list_price = 0 THEN 0
       ELSE greatest(sign(list_price) * ((2 * abs(CAST(list_price * 1000000 AS HUGEINT)) + 75345)
                     // (2 * 75345)) / 100.0, 0.01) END AS DECIMAL(18,2)) AS list_price_eur
FROM item_orgs
"""


def fill_master_weight(spark: SparkSession, root: str, master: str = MASTER) -> DataFrame:
    """Master rows take their own weight or the item's largest weight over all
    organisations; the unit is kg whenever a weight results."""
    i = _items(spark, root)
    heaviest = i.groupBy("item_id").agg(F.max("unit_weight").alias("_max"))
    j = i.join(heaviest, "item_id", "left")
    w = F.when(F.col("org_code") == master, F.coalesce(F.col("unit_weight"), F.col("_max")))
    return j.select("item_id", "org_code", w.cast("decimal(18,6)").alias("weight"),
                    F.when(w.isNotNull(), F.lit("kg")).alias("weight_uom"))


FILL_MASTER_WEIGHT_SQL = """
SELECT item_id, org_code, w AS weight, CASE WHEN w IS NOT NULL THEN 'kg' END AS weight_uom
FROM (SELECT item_id, org_code,
        CASE WHEN org_code = 'M00' THEN coalesce(unit_weight, max(unit_weight) OVER (PARTITION BY item_id)) END AS w
      FROM item_orgs)
"""


# --------------------------------------------------------------------------- ordering and batches

def dependency_order(spark: SparkSession, root: str, master: str = MASTER,
                     named: Sequence[str] = ("ZG1", "ST2")) -> DataFrame:
    """Load order of an item's organisation rows: master, named organisations,
    rows without a source organisation, then the rest."""
    i = _items(spark, root)
    rank = F.when(F.col("org_code") == master, 1)
    for k, org in enumerate(named):
        rank = rank.when(F.col("org_code") == org, 2 + k)
    rank = rank.when(F.col("source_org_code").isNull(), 2 + len(named)).otherwise(3 + len(named))
    ranked = i.select("item_id", "org_code", rank.cast("int").alias("rank_class"))
    # An item has one row per organisation, so this window is bounded by the organisation count.
    w = Window.partitionBy("item_id").orderBy("rank_class", "org_code")
    return ranked.withColumn("seq", F.row_number().over(w).cast("int"))


DEPENDENCY_ORDER_SQL = """
SELECT item_id, org_code, rank_class, CAST(row_number() OVER (PARTITION BY item_id ORDER BY rank_class, org_code) AS INT) AS seq
FROM (SELECT item_id, org_code,
        CAST(CASE WHEN org_code = 'M00' THEN 1 WHEN org_code = 'ZG1' THEN 2 WHEN org_code = 'ST2' THEN 3
                  WHEN source_org_code IS NULL THEN 4 ELSE 5 END AS INT) AS rank_class FROM item_orgs)
"""


def take_first_entities(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The first ``n`` distinct item numbers with all their organisation rows, as one batch."""
    i = _items(spark, root).select("item_id", "org_code", "item_number")
    return take_first(i, "item_number", n).select("item_id", "org_code", "item_number",
                                                  F.col("batch_pos").cast("int").alias("batch_pos"))


TAKE_FIRST_ENTITIES_SQL = """
WITH k AS (SELECT item_number, CAST(row_number() OVER (ORDER BY item_number) AS INT) AS batch_pos
           FROM (SELECT DISTINCT item_number FROM item_orgs WHERE item_number IS NOT NULL)
           ORDER BY item_number LIMIT 100)
SELECT i.item_id, i.org_code, i.item_number, k.batch_pos FROM item_orgs i JOIN k USING (item_number)
"""


# --------------------------------------------------------------------------- drift and translations

def item_type_drift(spark: SparkSession, root: str, master: str = MASTER) -> DataFrame:
    """Organisation rows whose item type differs from the master row's type."""
    i = _items(spark, root)
    m = i.where(F.col("org_code") == master).select("item_id", F.col("item_type").alias("master_type"))
    o = i.where(F.col("org_code") != master).select("item_id", "org_code", "item_type")
    return o.join(m, "item_id").where(F.col("item_type") != F.col("master_type"))


ITEM_TYPE_DRIFT_SQL = """
SELECT o.item_id, o.org_code, o.item_type, m.item_type AS master_type
FROM item_orgs o JOIN item_orgs m ON o.item_id = m.item_id AND m.org_code = 'M00'
WHERE o.org_code <> 'M00' AND o.item_type <> m.item_type
"""


def translation_diffs(spark: SparkSession, root: str, master: str = MASTER) -> DataFrame:
    """Master items whose second-language text differs from the first (exact comparison)."""
    i = _items(spark, root)
    return (i.where((F.col("org_code") == master) & F.col("description_en").isNotNull()
                    & ~F.col("description_en").eqNullSafe(F.col("description")))
            .select("item_id", "item_number", "description", "description_en"))


TRANSLATION_DIFFS_SQL = """
SELECT item_id, item_number, description, description_en FROM item_orgs
WHERE org_code = 'M00' AND description_en IS NOT NULL AND description_en IS DISTINCT FROM description
"""


# --------------------------------------------------------------------------- templates and flags

# Number prefixes that mark a service item (compared after trimming and upper-casing).
SERVICE_PREFIXES = ("U", "IU", "1USLUGA")
# Goods template per legacy item type.
TYPE_TEMPLATES = {
    "RAW_MATERIAL": "RAW_MATERIAL", "GOODS": "GOODS", "SPARE_PART": "SPARE_PART", "PACKAGING": "PACKAGING",
    "PRODUCT": "PRODUCT", "SCRAP": "SCRAP", "OFFICE": "OFFICE_SUPPLIES", "FOOD": "FOOD", "TYRES": "TYRES",
    "FA_PURCHASED": "FA_PURCHASED", "FA_OWN_MADE": "FA_OWN_MADE", "TOOL_OWN_MADE": "TOOL_OWN_MADE",
}
# Organisation overrides applied after the type: (organisation, template) -> template.
ORG_TEMPLATE_OVERRIDES = {("ZD6", "GOODS"): "GOODS_RETAIL", ("VK7", "PRODUCT"): "FA_SOLD"}


def item_templates(items: DataFrame, services: Sequence[str] = (),
                   type_templates: Mapping[str, str] = TYPE_TEMPLATES,
                   org_overrides: Mapping[tuple[str, str], str] = ORG_TEMPLATE_OVERRIDES) -> DataFrame:
    """Add ``is_service``, ``template`` and ``error`` ('no template') to item rows.

    Services are picked by number prefix: purchased when on the service list,
    sold and purchased when purchasable, else sold.  Goods map by type and then
    by organisation override.  The first matching rule wins.
    """
    num = upper_trim("item_number")
    is_service = F.lit(False)
    for p in SERVICE_PREFIXES:
        is_service = is_service | num.startswith(p)
    listed = num.isin(*[s.upper() for s in services]) if services else F.lit(False)
    service_t = (F.when(listed, F.lit("SERVICE_PURCHASED"))
                 .when(F.coalesce(F.col("purchasable"), F.lit(False)), F.lit("SERVICE_BOTH"))
                 .otherwise(F.lit("SERVICE_SOLD")))
    goods_t = rules.map_code(F.col("item_type"), type_templates)
    over = goods_t
    for (org, tpl), new in org_overrides.items():
        over = F.when((F.col("org_code") == org) & (goods_t == tpl), F.lit(new)).otherwise(over)
    template = F.when(is_service, service_t).otherwise(over)
    return (items.withColumn("is_service", is_service).withColumn("template", template)
            .withColumn("error", F.when(F.col("template").isNull(), F.lit("no template"))))


def classify_items(spark: SparkSession, root: str) -> DataFrame:
    """Target template of each item and organisation row; missing templates are errors."""
    t = item_templates(_items(spark, root))
    return t.select("item_id", "org_code", "item_number", "item_type", "is_service", "template", "error")


# Templates for which each flag group is false (every other template has it true).
FLAG_RULES = {
    "purchasing": ("PRODUCT", "FA_OWN_MADE", "TOOL_OWN_MADE", "SCRAP", "SERVICE_SOLD"),
    "customer_order": ("TYRES", "FOOD", "OFFICE_SUPPLIES", "SERVICE_PURCHASED", "SERVICE_TRANSPORT"),
    "internal_order": ("FOOD", "SERVICE_PURCHASED", "SERVICE_SOLD", "SERVICE_BOTH", "SERVICE_TRANSPORT"),
    "shippable": ("FOOD", "SERVICE_PURCHASED", "SERVICE_TRANSPORT"),
    "inventory_item": ("SERVICE_PURCHASED", "SERVICE_SOLD", "SERVICE_BOTH", "SERVICE_TRANSPORT"),
    "stocked": ("FA_PURCHASED", "FA_SOLD", "SERVICE_PURCHASED", "SERVICE_SOLD", "SERVICE_BOTH",
                "SERVICE_TRANSPORT"),
    "invoiced": ("FOOD", "SERVICE_PURCHASED"),
    "costing": ("FA_SOLD", "SERVICE_PURCHASED", "SERVICE_SOLD", "SERVICE_BOTH", "SERVICE_TRANSPORT"),
}
# Organisation roles for the flag rules.
NON_SALES_ORGS = ("RI3", "OS4")
EXPENSE_ORGS = ("DU1",)
INSPECTION_ORGS = ("ZG1",)
TWO_WAY_ORGS = ("PU5",)


def item_flags(templated: DataFrame) -> DataFrame:
    """Purchase, sale, stock, ship, invoice and costing flags from the template, then
    the organisation rules in order; match level is 4-way, 2-way or 3-way."""
    t = F.col("template")
    flags = {name: F.when(t.isNull(), F.lit(None)).otherwise(~t.isin(*false_for))
             for name, false_for in FLAG_RULES.items()}
    org = F.col("org_code")
    flags["customer_order"] = F.when(org.isin(*NON_SALES_ORGS), F.lit(False)).otherwise(flags["customer_order"])
    flags["stocked"] = F.when(org.isin(*EXPENSE_ORGS), F.lit(False)).otherwise(flags["stocked"])
    flags["web_order"] = flags["customer_order"]
    match = (F.when(org.isin(*INSPECTION_ORGS) & flags["stocked"], F.lit(4))
             .when(org.isin(*TWO_WAY_ORGS), F.lit(2)).otherwise(F.lit(3)))
    out = templated
    for name, expr in flags.items():
        out = out.withColumn(name, expr)
    return out.withColumn("match_level", match)


def derive_item_flags(spark: SparkSession, root: str) -> DataFrame:
    """Item flags per item and organisation from its template and organisation rules."""
    f = item_flags(item_templates(_items(spark, root)))
    return f.select("item_id", "org_code", "template", *FLAG_RULES.keys(), "web_order", "match_level")


# --------------------------------------------------------------------------- eligibility

TARGET_ORGS = ("M00", "ZG1", "ST2", "RI3", "OS4", "PU5", "ZD6", "VK7", "SK8", "DU1", "KA9")
ORG_ALIASES = {"KA9": "ZG1"}
COST_EXEMPT_ORGS = ("M00",)
CLONED_ORG, CLONE_ORIGIN = "KA9", "ZG1"
# Organisations that take every purchasable item which the master takes.
VALIDATING_ORGS = ("ZG1", "ST2")


def item_evidence(items: DataFrame, moves: DataFrame, orders: DataFrame, state: DataFrame,
                  since: dt.datetime = dt.datetime(2019, 1, 1),
                  ordered_since: dt.datetime = dt.datetime(2021, 8, 1)) -> DataFrame:
    """Evidence per (item, organisation), reduced to one row per key and joined back.

    ``moved``: a movement on or after ``since``; ``received``: a goods receipt after it;
    ``onhand``: a non-zero balance; ``ordered``: an order of the item since ``ordered_since``;
    ``origin_loaded``: the target holds the item in the organisation that clones copy;
    ``for_master``, ``for_all``, ``for_service`` and ``for_orgs``: the lists that name it.
    """
    ledger = moves.select("transaction_id", "item_id", "org_code", "transaction_date", "quantity") \
        .dropDuplicates(["transaction_id"])
    facts = ledger.select("item_id", "org_code", (F.col("transaction_date") >= moment(since)).alias("moved"),
                          F.lit(False).alias("received"), "quantity")
    receipts = state.where(F.col("entity") == "RECEIPT").select(
        "item_id", "org_code", F.lit(False).alias("moved"), (F.col("received_at") > moment(since)).alias("received"),
        F.lit(0).cast("decimal(18,6)").alias("quantity"))
    per_org = facts.unionByName(receipts).groupBy("item_id", "org_code").agg(
        F.max("moved").alias("moved"), F.max("received").alias("received"), (F.sum("quantity") != 0).alias("onhand"))
    ordered = (orders.where(F.col("ordered_at") >= moment(ordered_since)).select("item_id").distinct()
               .withColumn("ordered", F.lit(True)))
    origin = (loaded_items(state).where(F.col("org_code") == CLONE_ORIGIN).select("item_id")
              .withColumn("origin_loaded", F.lit(True)))
    entity = F.col("entity")
    lists = state.where(entity.isin("MASTER", "ALL_ORGS", "PER_ORG", "SERVICE")).groupBy(upper_trim("item_number").alias("_num")).agg(
        F.max(entity == "MASTER").alias("for_master"), F.max(entity == "ALL_ORGS").alias("for_all"),
        F.max(entity == "SERVICE").alias("for_service"),
        F.collect_set(F.when(entity == "PER_ORG", F.col("org_code"))).alias("for_orgs"))
    return (items.withColumn("_num", upper_trim("item_number")).join(per_org, ["item_id", "org_code"], "left")
            .join(ordered, "item_id", "left").join(origin, "item_id", "left").join(lists, "_num", "left").drop("_num"))


def loaded_items(state: DataFrame) -> DataFrame:
    """(item_id, org_code) of the items that the target holds."""
    return state.where((F.col("entity") == "ITEM") & (F.col("status") == "S")).select("item_id", "org_code").distinct()


def eligibility(items: DataFrame, moves: DataFrame, orders: DataFrame, state: DataFrame) -> DataFrame:
    """The ordered ten-rule migration decision per item and organisation, with the deciding rule.

    ``orders`` has the ``item_id`` and ``ordered_at`` of each order line; ``state`` holds what
    the target has loaded, the goods receipts and the lists of items to migrate in any case.
    "Here" means this organisation, or any organisation for the master row.
    Rules 8 and 9 defer to the master's verdict.  Facts about the whole item
    (evidence anywhere, which organisations are clone sources, the master's
    verdict) are windows over the item's rows: at most one row per organisation,
    a fixed list, so the group stays small however many movements an item has,
    and the movement ledger is scanned and aggregated once.
    """
    ev = item_evidence(item_templates(items), moves, orders, state)
    item_w = Window.partitionBy("item_id")
    ev = (ev.withColumn("_m_any", F.max("moved").over(item_w))
          .withColumn("_r_any", F.max("received").over(item_w))
          .withColumn("_o_any", F.max("onhand").over(item_w))
          .withColumn("_is_source", F.array_contains(F.collect_set("source_org_code").over(item_w), F.col("org_code"))))
    is_master = F.col("org_code") == MASTER
    aliased = rules.remap(F.col("org_code"), ORG_ALIASES)

    def here(c: str, a: str):
        return F.coalesce(F.when(is_master, F.col(a)).otherwise(F.col(c)), F.lit(False))

    def known(c: str):
        return F.coalesce(F.col(c), F.lit(False))

    listed_here = F.coalesce(F.when(is_master, F.size("for_orgs") > 0)
                             .otherwise(F.array_contains("for_orgs", F.col("org_code"))), F.lit(False))
    steps = [
        (1, ~aliased.isin(*TARGET_ORGS), F.lit(False)),
        (2, F.col("cost_category").isNull() & ~F.col("org_code").isin(*COST_EXEMPT_ORGS), F.lit(False)),
        (3, F.col("org_code") == CLONED_ORG, known("origin_loaded")),
        (4, is_master & known("for_master"), F.lit(True)),
        (5, known("for_all") | listed_here, F.lit(True)),
        (6, F.col("is_service") & (known("for_service") | known("ordered")), F.lit(True)),
        (7, ~F.col("is_service") & (here("moved", "_m_any") | here("received", "_r_any") | here("onhand", "_o_any")),
         F.lit(True)),
    ]
    rule = F.lit(None)
    verdict = F.lit(None)
    for k, cond, v in reversed(steps):
        rule = F.when(cond, F.lit(k)).otherwise(rule)
        verdict = F.when(cond, v).otherwise(verdict)
    j = (ev.withColumn("_rule", rule).withColumn("_verdict", verdict)
         .withColumn("_master_v", F.max(F.when(is_master, F.col("_verdict"))).over(item_w)))
    defer8 = ~F.col("is_service") & F.coalesce(F.col("_is_source"), F.lit(False)) & ~is_master
    defer9 = F.col("org_code").isin(*VALIDATING_ORGS) & F.coalesce(F.col("purchasing_enabled"), F.lit(False)) & ~is_master
    master_v = F.coalesce(F.col("_master_v"), F.lit(False))
    final_rule = (F.when(F.col("_rule").isNotNull(), F.col("_rule")).when(defer8, F.lit(8))
                  .when(defer9, F.lit(9)).otherwise(F.lit(10)))
    final_v = (F.when(F.col("_rule").isNotNull(), F.col("_verdict")).when(defer8 | defer9, master_v)
               .otherwise(F.lit(False)))
    return j.withColumn("rule", final_rule.cast("int")).withColumn("migrate", final_v)


def order_dates(spark: SparkSession, root: str) -> DataFrame:
    """``item_id`` and ``ordered_at`` of each order line."""
    heads = read_table(spark, root, "order_heads").select("header_id", "ordered_at")
    return read_table(spark, root, "order_lines").select("header_id", "item_id").join(heads, "header_id").drop("header_id")


def item_eligibility(spark: SparkSession, root: str) -> DataFrame:
    """Migrate or not per item and organisation, by the ordered rule list, with the deciding rule."""
    e = eligibility(_items(spark, root), read_table(spark, root, "stock_moves"), order_dates(spark, root),
                    read_table(spark, root, "load_state"))
    return e.select("item_id", "org_code", "item_number", "migrate", "rule")


# --------------------------------------------------------------------------- categories

# Purchasing category remap (legacy seg1.seg2 -> target) and accounting category remap.
PURCHASING_CATEGORY_MAP = {"100.01": "MAT.SIROVINE", "100.02": "MAT.REZERVNI", "300.01": "USL.ODRZAVANJE",
                           "300.02": "USL.TRANSPORT", "300.03": "Multiple"}
COST_CATEGORY_MAP = {"SIT": "SITNI_INVENTAR", "USL": "USLUGE", "AMB": "AMBALAZA"}


def item_categories(spark: SparkSession, root: str, item_overrides: Mapping[str, str] | None = None,
                    category_map: Mapping[str, str] = PURCHASING_CATEGORY_MAP) -> DataFrame:
    """Purchasing category for master rows (``Multiple`` rejects) and accounting
    category for every row (unmapped codes become UNDEFINED).

    The purchasing category is looked up in order: an override for the item
    number, then the category map when it gives exactly one target, else the
    legacy code is sent as it is.
    """
    i = _items(spark, root).withColumn("_num", F.trim(F.col("item_number"))) \
        .withColumn("_code", F.trim(F.col("purchasing_category")))
    steps = []
    if item_overrides:
        steps.append(Fallback(spark.createDataFrame(list(item_overrides.items()), "item_number string, target string"),
                              ["_num"], ["item_number"], "target"))
    steps.append(Fallback(spark.createDataFrame(list(category_map.items()), "code string, target string"),
                          ["_code"], ["code"], "target", unique=True))
    i = lookup_with_fallback(i, steps, "_purch", default=F.col("_code"))
    purch = F.when(F.col("org_code") == MASTER, F.col("_purch"))
    acct = rules.remap(F.split(F.trim(F.col("cost_category")), r"\.").getItem(0), COST_CATEGORY_MAP,
                       "default", "UNDEFINED")
    out = i.select("item_id", "org_code", "purchasing_category", purch.alias("purchasing_target"),
                   "cost_category", acct.alias("accounting_target"))
    return out.withColumn("error", F.when(F.col("purchasing_target") == "Multiple",
                                          F.lit("ambiguous purchasing category")))
