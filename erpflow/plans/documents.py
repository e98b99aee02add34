"""Outbound documents and bulk files: order JSON, item and account XML, mapping files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.functions.scalars import format_decimal, upper_trim
from erpflow.operators import rules
from erpflow.operators.ordering import ordinal
from erpflow.plans import items as item_plans
from erpflow.plans.workorders import COMPANY_VALUE_SETS, quoted_csv_line
from erpflow.sources import outbound as out
from erpflow.sources.tables import read_table

# --------------------------------------------------------------------------- order JSON

def order_documents(heads: DataFrame, lines: DataFrame, ship_from_master: Sequence[str] = ("ZD6", "VK7", "SK8"),
                    master: str = "M00") -> DataFrame:
    """One nested JSON document per order: header fields, an optional sales-credit
    block (only with a salesperson), bill-to and ship-to blocks, and the lines in
    line-number order.  Absent blocks are left out; NULL fields are ``null``."""
    h = heads.select("header_id", "order_number", "order_type", "org_id", "customer_id", "bill_to_use_id",
                     "ship_to_use_id", "currency", "payment_terms", "salesperson", "ordered_at")
    l2 = lines.join(h.select("header_id", F.col("currency").alias("_cur")), "header_id")
    line_doc = F.struct(
        F.col("line_number").alias("LineNumber"), F.col("item_id").alias("ItemId"),
        F.when(F.col("org_code").isin(*ship_from_master), F.lit(master)).otherwise(F.col("org_code")).alias("ShipFrom"),
        format_decimal(F.when(F.col("quantity") == 0, F.col("cancelled_quantity")).otherwise(F.col("quantity")))
        .alias("Quantity"),
        format_decimal(rules.order_price_eur("unit_price", "_cur")).alias("UnitPrice"),
        F.col("line_type").alias("LineType"), F.substring("description", 1, 150).alias("Description"))
    docs = out.attach_json(h, l2, ["header_id"], ["line_number", "line_id"], out.json_document(line_doc), "lines")
    doc = F.struct(
        F.col("order_number").alias("OrderNumber"), F.col("order_type").alias("TransactionType"),
        F.col("org_id").alias("BusinessUnitId"), F.col("customer_id").alias("BuyingPartyId"),
        F.when(F.col("currency") == "HRK", F.lit("EUR")).otherwise(F.col("currency")).alias("CurrencyCode"),
        F.col("payment_terms").alias("PaymentTerms"),
        F.date_format("ordered_at", "yyyy-MM-dd'T'HH:mm:ss").alias("OrderedDate"))

    def site_use(column: str):
        return F.when(F.col(column).isNotNull(), F.to_json(F.array(F.struct(F.col(column).alias("SiteUseId")))))

    credit = F.to_json(F.struct(F.col("salesperson").alias("Salesperson"), F.lit(100).alias("Percent")))
    blocks = {"salesCredits": F.when(F.col("salesperson").isNotNull(), credit), "billToCustomer": site_use("bill_to_use_id"),
              "shipToCustomer": site_use("ship_to_use_id"), "lines": F.col("lines")}
    return docs.select(F.lit("ORDER").alias("entity"), F.col("header_id").alias("key"), F.lit("CREATE").alias("action"),
                       out.json_document(doc, blocks).alias("payload"))


def build_json_documents(spark: SparkSession, root: str) -> DataFrame:
    """One nested JSON document per sales order for the outbox."""
    return order_documents(read_table(spark, root, "order_heads"), read_table(spark, root, "order_lines"))


# --------------------------------------------------------------------------- item and account XML

def item_documents(items: DataFrame) -> DataFrame:
    """One XML document per item and organisation row, with its category assignments;
    item texts are wrapped in CDATA."""
    t = item_plans.item_templates(items)
    mapped = rules.remap(F.trim(F.col("purchasing_category")), item_plans.PURCHASING_CATEGORY_MAP)
    ambiguous = (F.col("org_code") == item_plans.MASTER) & (mapped == "Multiple")
    t = t.withColumn("error", F.coalesce("error", F.when(ambiguous, F.lit("ambiguous purchasing category"))))
    purch = mapped
    acct = rules.remap(F.trim(F.col("cost_category")), item_plans.COST_CATEGORY_MAP, "default", "UNDEFINED")
    cats = F.concat(
        F.when((F.col("org_code") == item_plans.MASTER) & purch.isNotNull(), out.xml_record("ItemCategory", [
            out.xml_element("CategorySetName", F.lit("PURCHASING")), out.xml_element("CategoryCode", purch)]))
        .otherwise(F.lit("")),
        out.xml_record("ItemCategory", [out.xml_element("CategorySetName", F.lit("COSTING")),
                                        out.xml_element("CategoryCode", acct)]))
    doc = out.xml_record("Item", [
        out.xml_element("ItemNumber", F.trim("item_number")), out.xml_element("OrganizationCode", F.col("org_code")),
        out.xml_element("ItemClass", F.col("template")),
        out.xml_element("ItemDescription", F.col("description"), as_cdata=True),
        out.xml_element("LongDescription", F.col("description_en"), as_cdata=True),
        out.xml_element("ListPrice", format_decimal(rules.list_price_eur("list_price"))),
        out.xml_element("UnitWeight", format_decimal(F.col("unit_weight"))), cats])
    return t.select(F.lit("ITEM").alias("entity"), F.concat_ws(":", F.col("item_id").cast("string"), "org_code").alias("key"),
                    F.when(F.col("org_code") == item_plans.MASTER, F.lit("CREATE")).otherwise(F.lit("ASSIGN")).alias("action"),
                    F.when(F.col("error").isNull(), doc).alias("payload"), "error")


def account_documents(sites: DataFrame, uses: DataFrame) -> DataFrame:
    """One XML document per customer account, holding its sites and each site's uses."""
    use_xml = out.xml_record("SiteUse", [
        out.xml_element("SiteUseCode", F.col("use_code")), out.xml_element("PrimaryFlag", F.col("is_primary")),
        out.xml_element("Status", upper_trim("status"))])
    site_uses = out.gather_text(uses, ["site_id"], ["use_id"], use_xml, "_uses")
    s = sites.join(site_uses, "site_id", "left")
    site_xml = out.xml_record("Site", [
        out.xml_element("SiteNumber", F.col("site_number")),
        out.xml_element("SiteName", F.col("site_name"), as_cdata=True),
        out.xml_element("Country", rules.corrected_country("country", "state")),
        out.xml_element("Status", upper_trim("status")),
        F.col("_uses")])
    accounts = out.gather_text(s, ["account_id", "party_id", "party_name"], ["site_id"], site_xml, "_sites")
    doc = out.xml_record("Account", [
        out.xml_element("AccountId", F.col("account_id")), out.xml_element("PartyId", F.col("party_id")),
        out.xml_element("PartyName", F.col("party_name"), as_cdata=True), F.col("_sites")])
    return accounts.select(F.lit("ACCOUNT").alias("entity"), F.col("account_id").cast("string").alias("key"),
                           F.lit("CREATE").alias("action"), doc.alias("payload"), F.lit(None).cast("string").alias("error"))


def build_xml_documents(spark: SparkSession, root: str) -> DataFrame:
    """Item documents with categories and account documents with sites and uses."""
    return item_documents(read_table(spark, root, "item_orgs")).unionByName(
        account_documents(read_table(spark, root, "party_sites"), read_table(spark, root, "site_uses")))


# --------------------------------------------------------------------------- account mapping files

# Enabled mapping definitions: short name, source column (1 number, 2 sales order,
# 3 cost centre), the account segment the mapping fills, and the application if it is not ``APPLICATION``.
MAPPING_DEFINITIONS = (
    {"mapping": "SALES_ORDER", "short_name": "MAP_SALES_ORDER", "source_column": 2, "segment": "SEGMENT7",
     "enabled": True},
    {"mapping": "COST_CENTER", "short_name": "MAP_COST_CENTER", "source_column": 3, "segment": "SEGMENT3",
     "enabled": True},
    {"mapping": "WORK_ORDER", "short_name": "MAP_WORK_ORDER", "source_column": 1, "segment": "SEGMENT8",
     "enabled": False},
)
# Chart of accounts per value set of the company.
CHARTS = {"VS_A": "COA_A", "VS_B": "COA_B", "VS_C": "COA_C"}
APPLICATION = "Cost Management"


def mapping_rows(work_orders: DataFrame, definitions: Sequence[Mapping] = MAPPING_DEFINITIONS,
                 company_sets: Mapping[str, str] = COMPANY_VALUE_SETS, charts: Mapping[str, str] = CHARTS) -> DataFrame:
    """Bulk mapping rows: for each enabled definition its source column is picked, rows
    are batched by chart of accounts and laid out as the 23 fields of the mapping file.
    A row without a chart or with an invalid source column is an error and has no line."""
    wo = work_orders.where(F.col("status") == "S").select(
        "work_order_id", "company", F.array(F.col("number"), F.trim("sales_order"), F.trim("cost_center")).alias("_src"))
    defs = [d for d in definitions if d["enabled"]]
    per_def = F.explode(F.array(*[F.struct(F.lit(d["mapping"]).alias("mapping"), F.lit(d["short_name"]).alias("short"),
                                           F.lit(d["source_column"]).alias("col"), F.lit(d["segment"]).alias("segment"),
                                           F.lit(d.get("application", APPLICATION)).alias("application"))
                                  for d in defs]))
    e = wo.select("*", per_def.alias("_d"))
    col_ok = F.col("_d.col").between(1, 3)
    source = F.when(col_ok, F.element_at("_src", F.col("_d.col")))
    e = e.withColumn("out_value", source).withColumn("error", F.when(~col_ok, F.lit("invalid source column")))
    e = e.where(F.col("error").isNotNull() | (F.col("out_value").isNotNull() & (F.col("out_value") != "")))
    chart = rules.map_code(rules.map_code(upper_trim("company"), company_sets), charts)
    e = e.withColumn("chart", chart).withColumn(
        "error", F.coalesce("error", F.when(F.col("chart").isNull(), F.lit("company without chart of accounts"))))
    failed = e.where(F.col("error").isNotNull()).withColumn("line_num", F.lit(None).cast("long"))
    numbered = ordinal(e.where(F.col("error").isNull()), ["chart"], ["work_order_id", "_d.mapping"], "line_num")
    e = numbered.withColumn("line_num", F.col("line_num").cast("long")).unionByName(failed)
    fields = [F.col("line_num").cast("string"), F.col("_d.application"), F.col("_d.short"), F.col("chart"), F.lit(None),
              F.col("_d.segment"), F.lit(None), F.lit(None), F.col("out_value"), F.element_at("_src", 1)] + \
        [F.lit(None)] * 11 + [F.lit("N"), F.lit("END")]
    names = [f"f{i:02d}" for i in range(1, 24)]
    laid = e.select("work_order_id", F.col("_d.mapping").alias("mapping"), "chart", "line_num", "error",
                    *[f.cast("string").alias(n) for f, n in zip(fields, names)])
    return laid.withColumn("csv_line", F.when(F.col("error").isNull(), quoted_csv_line(laid, names))).withColumn(
        "status", F.when(F.col("error").isNotNull(), F.lit("ERROR")).otherwise(F.lit("PENDING")))


def mapping_set_rows(spark: SparkSession, root: str) -> DataFrame:
    """The 23-field bulk mapping rows of the enabled definitions, batched by chart of accounts."""
    return mapping_rows(read_table(spark, root, "work_orders"))


def export_batch_archives(spark: SparkSession, root: str) -> DataFrame:
    """One zip archive per batch (chart of accounts) with one CSV file of its mapping rows,
    base64-encoded for upload."""
    rows = mapping_rows(read_table(spark, root, "work_orders")).where(F.col("status") == "PENDING")
    z = out.zip_batches(rows, ["chart"], "line_num", "csv_line", file_name="XlaMappingsImport.csv")
    return z.withColumn("status", F.lit("SENT"))

