"""Stock and item migration: code remapping, opening balances, item load set, inventory sync."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.functions.scalars import moment, upper_trim
from erpflow.operators import merge, rules
from erpflow.operators.lookups import anti_join_null_safe, count_and_value, lookup_split
from erpflow.plans import documents, items, reports
from erpflow.plans.inventory import ONHAND_KEYS, distinct_moves
from erpflow.sources.tables import read_table

# Legacy organisation -> target company (an unmapped organisation is an error).
ORG_COMPANY = {"M00": "01", "ZG1": "01", "ST2": "01", "RI3": "01", "OS4": "02", "PU5": "02", "ZD6": "03",
               "VK7": "03", "SK8": "04", "DU1": "04", "KA9": "01"}
# Organisation aliases in the target.
ORG_ALIASES = {"KA9": "ZG1"}
# Default locator per organisation for stock without one.
DEFAULT_LOCATOR = "DEFAULT.0.0"
# Subinventory renames (others are kept).
SUBINVENTORY_MAP = {"STORES": "SKLADISTE", "RAW": "SIROVINE", "MAIN": "GLAVNO"}
# Item type overrides per organisation: (organisation, type) -> type.
TYPE_OVERRIDES = {("ZD6", "GOODS"): "GOODS_RETAIL", ("DU1", "SPARE_PART"): "EXPENSE"}
# Cost category overrides by item-number prefix.
COST_CATEGORY_BY_PREFIX = {"IU": "USL", "U": "USL"}
# Opening-balance account segments after the company.
OPENING_ACCOUNT = ("120000", "000000", "000000", "000000", "0000000", "000000")


def remap_movements(moves: DataFrame, item_rows: DataFrame, org_company: Mapping[str, str] = ORG_COMPANY,
                    rows_per_task: int = 5_000_000) -> DataFrame:
    """Movements with target codes: company (unmapped organisation rejects), organisation
    alias, subinventory and locator (defaulted), item type and cost category overrides."""
    m = distinct_moves(moves).select("transaction_id", "item_id", "org_code", "subinventory", "locator")
    it = item_rows.select("item_id", "org_code", "item_number", "item_type", "cost_category").dropDuplicates(["item_id", "org_code"])
    j = lookup_split(m, it, ["item_id", "org_code"], "transaction_id", rows_per_task)
    company = rules.map_code(F.col("org_code"), org_company)
    sub = F.nullif(upper_trim("subinventory"), F.lit(""))
    itype = F.col("item_type")
    for (org, t), new in TYPE_OVERRIDES.items():
        itype = F.when((F.col("org_code") == org) & (F.col("item_type") == t), F.lit(new)).otherwise(itype)
    num = upper_trim("item_number")
    cat = F.col("cost_category")
    for prefix, c in sorted(COST_CATEGORY_BY_PREFIX.items(), key=lambda kv: len(kv[0])):
        cat = F.when(num.startswith(prefix), F.lit(c)).otherwise(cat)
    return j.select("transaction_id", "item_id", "org_code",
                    rules.remap(F.col("org_code"), ORG_ALIASES).alias("target_org"), company.alias("company"),
                    rules.remap(sub, SUBINVENTORY_MAP).alias("subinventory"),
                    F.coalesce("locator", F.lit(DEFAULT_LOCATOR)).alias("locator"),
                    itype.alias("item_type"), cat.alias("cost_category"),
                    F.when(company.isNull(), F.lit("ERROR")).otherwise(F.lit("PENDING")).alias("status"),
                    F.when(company.isNull(), F.lit("unmapped organisation")).alias("error"))


def remap_codes(spark: SparkSession, root: str) -> DataFrame:
    """Ledger movements mapped to target companies, organisations, subinventories and
    locators, with item type and cost category overrides; unmapped organisations reject."""
    return remap_movements(read_table(spark, root, "stock_moves"), read_table(spark, root, "item_orgs"))


def opening_positions(moves: DataFrame, as_of: dt.datetime, out_of_scope=("XX9",)) -> DataFrame:
    """On-hand positions at the cut-over with the average cost in euro (kuna costs
    converted unrounded before averaging)."""
    m = distinct_moves(moves.where(F.col("transaction_date") < moment(as_of))
                       .where(~F.col("org_code").isin(*out_of_scope)))
    m = m.withColumn("subinventory", F.nullif(upper_trim("subinventory"), F.lit("")))
    cost = F.when(F.col("currency") == "HRK", rules.hrk_to_eur("unit_cost")).otherwise(F.col("unit_cost"))
    g = m.groupBy(*ONHAND_KEYS).agg(F.sum("quantity").alias("quantity"),
                                    F.sum(F.col("quantity") * cost).alias("_v"))
    g = g.where(F.col("quantity") != 0)
    return g.withColumn("cost_eur", F.try_divide(F.col("_v"), F.col("quantity")).cast("decimal(38,10)")).drop("_v")


def opening_transactions(positions: DataFrame, item_rows: DataFrame, as_of: dt.datetime,
                         existing: DataFrame | None = None) -> DataFrame:
    """Each pending position becomes an opening receipt at the cut-over date with the
    company account, a default locator and the euro cost.  The item must resolve to
    exactly one master number; a new row replaces any row with the same reference."""
    masters = count_and_value(item_rows.where(F.col("org_code") == items.MASTER), ["item_id"], "item_number", "_item")
    p = positions if existing is None else anti_join_null_safe(
        positions, existing.where(F.col("status") == "DONE"), ONHAND_KEYS)
    j = p.join(masters, "item_id", "left")
    company = rules.map_code(F.col("org_code"), ORG_COMPANY)
    account = F.concat_ws(".", company, *[F.lit(s) for s in OPENING_ACCOUNT])
    ref = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ONHAND_KEYS])
    n = F.coalesce(F.col("_item_n"), F.lit(0))
    error = (F.when(company.isNull(), F.lit("unmapped organisation"))
             .when(n == 0, F.lit("item: none")).when(n > 1, F.lit("item: several")))
    rows = j.select(ref.alias("reference"), F.lit("OPENING").alias("batch"),
                    rules.remap(F.col("org_code"), ORG_ALIASES).alias("org_name"),
                    F.col("_item_v").alias("item_number"), F.lit("Miscellaneous receipt").alias("type_name"),
                    F.col("quantity").cast("decimal(18,6)").alias("quantity"),
                    moment(as_of).alias("transaction_date"),
                    F.coalesce(F.col("subinventory"), F.lit("GLAVNO")).alias("subinventory"),
                    F.coalesce(F.col("locator"), F.lit(DEFAULT_LOCATOR)).alias("locator"),
                    F.when(company.isNotNull(), account).alias("account"), F.lit(False).alias("use_current_cost"),
                    F.col("cost_eur").cast("decimal(18,6)").alias("cost"), "project", "task",
                    F.when(error.isNull(), F.lit("PENDING")).otherwise(F.lit("ERROR")).alias("status"),
                    error.alias("error"))
    if existing is None:
        return rows
    return merge.upsert_replace(existing.select(*rows.columns), rows, ["reference"], [F.lit(1)])


def opening_stock_transactions(spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2024, 1, 1)
                               ) -> DataFrame:
    """Opening receipt transactions for the on-hand balances at the cut-over."""
    pos = opening_positions(read_table(spark, root, "stock_moves"), as_of)
    return opening_transactions(pos, read_table(spark, root, "item_orgs"), as_of)


# --------------------------------------------------------------------------- items

def item_load_rows(item_rows: DataFrame, moves: DataFrame, orders: DataFrame, state: DataFrame) -> DataFrame:
    """The item outbox: ineligible rows SKIPPED, rows already in the target DONE,
    missing templates ERROR, else a master CREATE or organisation ASSIGN document
    with filled master weight, in dependency order (``wave``)."""
    from pyspark.sql import Window
    e = items.eligibility(item_rows, moves, orders, state).select("item_id", "org_code", "migrate", "rule", "template", "error")
    heaviest = item_rows.groupBy("item_id").agg(F.max("unit_weight").alias("_max"))
    filled = item_rows.join(heaviest, "item_id", "left").withColumn(
        "unit_weight", F.when(F.col("org_code") == items.MASTER, F.coalesce("unit_weight", "_max"))).drop("_max")
    d = documents.item_documents(filled).select(F.split("key", ":").getItem(0).cast("bigint").alias("item_id"),
                                                F.split("key", ":").getItem(1).alias("org_code"), "action", "payload",
                                                F.col("error").alias("_document_error"))
    # An item that passes the rules but has no valid document, as with an ambiguous category, is an error too.
    j = e.join(d, ["item_id", "org_code"]).withColumn("error", F.coalesce("error", "_document_error"))
    j = j.join(items.loaded_items(state).withColumn("_exists", F.lit(True)), ["item_id", "org_code"], "left")
    rank = F.when(F.col("org_code") == items.MASTER, 1).when(F.col("org_code") == "ZG1", 2) \
        .when(F.col("org_code") == "ST2", 3).otherwise(4)
    # An item has one row per organisation: the window is bounded by the organisation count.
    wave = F.row_number().over(Window.partitionBy("item_id").orderBy(rank, "org_code"))
    status = (F.when(~F.col("migrate"), F.lit("SKIPPED")).when(F.col("_exists"), F.lit("DONE"))
              .when(F.col("error").isNotNull(), F.lit("ERROR")).otherwise(F.lit("SENT")))
    return j.select("item_id", "org_code", wave.alias("wave"), "action", "rule", status.alias("status"), "error",
                    F.when(status == "SENT", F.col("payload")).alias("payload"))


def item_load_set(spark: SparkSession, root: str) -> DataFrame:
    """Items to migrate as outbox rows with their outcome class and document."""
    return item_load_rows(read_table(spark, root, "item_orgs"), read_table(spark, root, "stock_moves"),
                          items.order_dates(spark, root), read_table(spark, root, "load_state"))


def cross_references(codes: DataFrame, state: DataFrame) -> DataFrame:
    """A document for each catalogue and tariff number of the master items that the target holds.

    ``codes`` has ``item_id``, ``item_number``, ``catalogue_number`` and ``tariff_number``;
    the numbers are trimmed, and empty ones give no document.
    """
    loaded = items.loaded_items(state).where(F.col("org_code") == items.MASTER)
    refs = F.explode(F.array(F.struct(F.lit("CATALOGUE").alias("xref_type"), F.trim("catalogue_number").alias("value")),
                             F.struct(F.lit("TARIFF").alias("xref_type"), F.trim("tariff_number").alias("value"))))
    x = codes.join(loaded.select("item_id"), "item_id", "left_semi").select("item_id", "item_number", refs.alias("_x")) \
        .select("item_id", "item_number", "_x.*").where(F.col("value") != "")
    doc = F.to_json(F.struct(F.trim("item_number").alias("ItemNumber"), F.col("xref_type").alias("CrossReferenceType"),
                             F.col("value").alias("CrossReference")))
    return x.withColumn("payload", doc)


def item_cross_references(spark: SparkSession, root: str) -> DataFrame:
    """Cross-reference documents from the catalogue and tariff numbers in the item-relation replies."""
    replies = read_table(spark, root, "reply_log")
    numbers = reports.latest(reports.records(replies, reports.RELATIONS), reports.RELATIONS).where("ITEM_RELATIONSHIP_TYPE = 'ITEM_XREF'")
    kinds = [F.col("INVENTORY_ITEM_ID").try_cast("bigint").alias("item_id")] + [
        F.when(F.col("SUB_TYPE") == sub_type, F.col("CROSS_REFERENCE")).alias(name)
        for sub_type, name in (("KATALOG", "catalogue_number"), ("TARIFA", "tariff_number"))]
    masters = read_table(spark, root, "item_orgs").where(F.col("org_code") == items.MASTER).groupBy("item_id").agg(F.min("item_number").alias("item_number"))
    return cross_references(numbers.select(*kinds).join(masters, "item_id"), read_table(spark, root, "load_state"))


# --------------------------------------------------------------------------- receipts and ledger

RECON_KEYS = ["period", "company", "account", "cost_center", "source", "category", "shipment_line", "item_id",
              "org_id", "receipt_line", "receipt_date", "receipt_cost", "receipt_type", "posting_line_type"]


def receipt_reconciliation(dists: DataFrame, company: str = "01", account: str = "120000") -> DataFrame:
    """Goods-receipt postings for one company and account joined to the receiving
    lines of the same shipment line, grouped by fourteen keys.  A posting repeats
    for each receiving line of its shipment line, as in the ledger query.

    Both sides are summed before the join, so it meets one row per group on each side."""
    postings = dists.where((F.col("seg1") == company) & (F.col("seg2") == account))
    receipts = dists.where(F.col("cost_type") == "RECEIPT").select(
        F.col("transaction_id").alias("shipment_line"), F.col("line_id").alias("receipt_line"),
        F.col("accounting_date").alias("receipt_date"), F.col("unit_cost").alias("receipt_cost"),
        F.col("line_type").alias("receipt_type"))
    p = postings.select(F.date_format("accounting_date", "yyyy-MM").alias("period"), F.col("seg1").alias("company"),
                        F.col("seg2").alias("account"), F.col("seg3").alias("cost_center"),
                        F.col("line_type").alias("source"), F.col("cost_type").alias("category"),
                        F.col("transaction_id").alias("shipment_line"), "item_id", "org_id",
                        F.col("line_type").alias("posting_line_type"), "dr", "cr")
    posted = p.groupBy(*[c for c in p.columns if c not in ("dr", "cr")]).agg(
        F.sum(F.coalesce("dr", F.lit(0))).alias("dr"), F.sum(F.coalesce("cr", F.lit(0))).alias("cr"), F.count("*").alias("postings"))
    received = receipts.groupBy(*receipts.columns).agg(F.count("*").alias("times"))
    times = F.col("times").cast("decimal(10,0)")
    return posted.join(received, "shipment_line").select(
        *RECON_KEYS, (F.col("dr") * times).cast("decimal(38,6)").alias("dr"), (F.col("cr") * times).cast("decimal(38,6)").alias("cr"),
        (F.col("postings") * F.col("times")).alias("postings"))


def receipt_ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Goods-receipt postings reconciled against receiving lines by shipment line."""
    return receipt_reconciliation(read_table(spark, root, "cost_dists"))


RECEIPT_LEDGER_RECONCILIATION_SQL = """
WITH p AS (SELECT strftime(accounting_date, '%Y-%m') AS period, seg1 AS company, seg2 AS account, seg3 AS cost_center,
                  line_type AS source, cost_type AS category, transaction_id AS shipment_line, item_id, org_id,
                  line_type AS posting_line_type, dr, cr
           FROM cost_dists WHERE seg1 = '01' AND seg2 = '120000'),
r AS (SELECT transaction_id AS shipment_line, line_id AS receipt_line, accounting_date AS receipt_date,
             unit_cost AS receipt_cost, line_type AS receipt_type FROM cost_dists WHERE cost_type = 'RECEIPT')
SELECT period, company, account, cost_center, source, category, shipment_line, item_id, org_id, receipt_line,
       receipt_date, receipt_cost, receipt_type, posting_line_type,
       CAST(sum(coalesce(dr, 0)) AS DECIMAL(38,6)) AS dr, CAST(sum(coalesce(cr, 0)) AS DECIMAL(38,6)) AS cr,
       count(*) AS postings
FROM p JOIN r USING (shipment_line) GROUP BY ALL
"""
