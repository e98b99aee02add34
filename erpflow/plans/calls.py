"""Jobs over the web-service call log: reply decoding, report mirrors, outcomes, retention."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.functions.scalars import instant_text_to_utc, local_date_of, moment
from erpflow.operators import merge
from erpflow.operators.aggregates import run_report as outcome_counts
from erpflow.operators.incremental import high_water_mark as hwm
from erpflow.operators.lookups import match_prefixed_ids as match_ids
from erpflow.operators.ordering import pick_per_key
from erpflow.sources import documents as docs
from erpflow.sources.mirror import read_current, write_version
from erpflow.sources.tables import read_table

CALL_META = ["call_id", "called_at", "protocol", "service", "status_code", "reason", "content_type",
             "encoding", "body", "raw_body"]


def _calls(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "call_log")


# --------------------------------------------------------------------------- decoding

def decode_response_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Stored reply bodies as clean text (gunzipped, multipart and prolog stripped)."""
    c = _calls(spark, root).where(F.col("body").isNotNull() | F.col("raw_body").isNotNull())
    d = docs.decode_bodies(c.select("call_id", "body", "raw_body", "encoding", "content_type"))
    return d.select("call_id", F.when(F.col("ok"), F.col("text")).alias("text"), "ok")


def unwrap_report(spark: SparkSession, root: str) -> DataFrame:
    """The decoded report document of each SOAP report reply, or why there is none."""
    c = _calls(spark, root)
    u = docs.unwrap_reports(c.where(docs.is_report_reply(c)).select(*CALL_META))
    return u.select("call_id", "service", "document", "ok", "error")


def classify_responses(spark: SparkSession, root: str) -> DataFrame:
    """Success or failure of each call, with its error text."""
    r = docs.classify_responses(_calls(spark, root).select(*CALL_META))
    return r.select("call_id", "protocol", "status_code", "success", "message")


def run_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts of call outcomes per service with an error flag."""
    r = docs.classify_responses(_calls(spark, root).select(*CALL_META))
    return outcome_counts(r, ["service"], F.col("success")).select(
        "service", "calls", "succeeded", "failed", "has_errors")


def explode_fault_details(spark: SparkSession, root: str) -> DataFrame:
    """One row per fault and per nested fault detail of SOAP error replies."""
    return docs.explode_fault_details(_calls(spark, root).select(*CALL_META))


def shred_json_records(spark: SparkSession, root: str) -> DataFrame:
    """Account and address records of customer-account JSON replies."""
    c = _calls(spark, root).where((F.col("service") == "CUSTOMER_ACCOUNTS") & F.col("status_code").isin(200, 201))
    return docs.shred_json_records(c.select("call_id", "body"))


def match_prefixed_ids(spark: SparkSession, root: str) -> DataFrame:
    """Reference ids echoed in account replies matched to local parties, allowing the
    eight-digit prefix that rehearsal loads add."""
    recs = shred_json_records(spark, root).where((F.col("kind") == "account") & F.col("orig_ref").isNotNull())
    local = read_table(spark, root, "party_sites").select("party_id")
    m = match_ids(recs.select("call_id", "pos", "orig_ref"), "orig_ref", local, "party_id")
    return m.select("call_id", "pos", "orig_ref", "party_id").distinct()


# --------------------------------------------------------------------------- retention

def purge_expired(spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2024, 7, 1),
                  days: int = 30) -> DataFrame:
    """Call-log rows still within retention."""
    c = _calls(spark, root).select("call_id", "called_at", "protocol", "service", "status_code", "consumed")
    return merge.purge_expired(c, as_of, days)


PURGE_EXPIRED_SQL = """
SELECT call_id, called_at, protocol, service, status_code, consumed FROM call_log
WHERE NOT coalesce((status_code IN (200, 201) AND called_at < TIMESTAMP '2024-07-01' - INTERVAL 2 HOUR)
                   OR called_at < TIMESTAMP '2024-07-01' - INTERVAL 30 DAY, false)
"""


def scrub_payloads(spark: SparkSession, root: str) -> DataFrame:
    """The call log with bodies of consumed calls blanked."""
    c = _calls(spark, root).select("call_id", "called_at", "service", "status_code", "consumed", "body", "raw_body")
    s = merge.scrub_payloads(c)
    return s.withColumn("has_body", F.col("body").isNotNull() | F.col("raw_body").isNotNull())


SCRUB_PAYLOADS_SQL = """
SELECT call_id, called_at, service, status_code, consumed,
       CASE WHEN consumed THEN NULL ELSE body END AS body,
       CASE WHEN consumed THEN NULL ELSE raw_body END AS raw_body,
       NOT coalesce(consumed, false) AND (body IS NOT NULL OR raw_body IS NOT NULL) AS has_body
FROM call_log
"""


# --------------------------------------------------------------------------- report mirrors

def report_candidates(calls: DataFrame, service: str, fields: list[str]) -> tuple[DataFrame, DataFrame]:
    """(candidate rows, rejected calls) for one report service with status 200.

    Each report row element of a usable document is a candidate carrying its
    call's (called_at, call_id) and its position; calls whose payload is missing
    or malformed go to the rejects with the reason.
    """
    c = calls.where((F.col("service") == service) & (F.col("status_code") == 200))
    u = docs.unwrap_reports(c.select(*CALL_META), fields)
    rejects = u.where(~F.col("ok")).select("call_id", "service", "called_at", "error")
    rows = docs.shred_report_rows(u, fields)
    return rows, rejects


ITEM_COST_FIELDS = ["INVENTORY_ITEM_ID", "VAL_UNIT_CODE", "INV_ORGANIZATION_ID", "COST_ORG_CODE", "INV_ORG_CODE",
                    "UNIT_COST_AVERAGE", "QUANTITY_ONHAND", "UOM_CODE", "LAST_UPDATE_DATE"]


def item_cost_changes(calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows, rejects = report_candidates(calls, "INV_ITEM_COSTS", ITEM_COST_FIELDS)
    typed = rows.select(
        F.col("INVENTORY_ITEM_ID").try_cast("bigint").alias("item_id"),
        F.col("VAL_UNIT_CODE").alias("val_unit_code"),
        F.col("INV_ORGANIZATION_ID").try_cast("bigint").alias("org_id"),
        F.col("COST_ORG_CODE").alias("cost_org_code"), F.col("INV_ORG_CODE").alias("inv_org_code"),
        F.col("UNIT_COST_AVERAGE").try_cast("decimal(18,6)").alias("unit_cost"),
        F.col("QUANTITY_ONHAND").try_cast("decimal(18,6)").alias("quantity"),
        F.col("UOM_CODE").alias("uom"),
        instant_text_to_utc(F.col("LAST_UPDATE_DATE")).alias("updated_at"),
        "call_id", "called_at", "pos")
    return typed.where(F.col("item_id").isNotNull() & F.col("val_unit_code").isNotNull()), rejects


ITEM_COST_MIRROR_COLS = ["item_id", "val_unit_code", "org_id", "cost_org_code", "inv_org_code", "unit_cost",
                         "quantity", "uom", "updated_at", "call_id"]


def mirror_item_costs(spark: SparkSession, root: str) -> DataFrame:
    """The item-cost mirror built from cost report replies: the latest arrival per item
    and valuation unit wins (latest call, then last row of that call's report)."""
    changes, _ = item_cost_changes(_calls(spark, root))
    latest = pick_per_key(changes, ["item_id", "val_unit_code"], ["called_at", "call_id", "pos"])
    return latest.select(*ITEM_COST_MIRROR_COLS)


def run_mirror_item_costs(spark: SparkSession, root: str, mirror_root: str, rejects_root: str,
                          scrubbed_root: str) -> dict:
    """Apply cost replies to the stored mirror: merge by key (replace whole rows),
    write a new mirror version, record unusable replies, blank applied payloads."""
    calls = _calls(spark, root)
    changes, rejects = item_cost_changes(calls)
    current = read_current(spark, mirror_root)
    changes = changes.select(*ITEM_COST_MIRROR_COLS, "called_at", "pos")
    if current is None:
        merged = pick_per_key(changes, ["item_id", "val_unit_code"], ["called_at", "call_id", "pos"])
    else:
        tgt = current.withColumn("called_at", F.lit(None).cast("timestamp_ntz")).withColumn("pos", F.lit(None).cast("int"))
        merged = merge.upsert_replace(tgt.select(*changes.columns), changes, ["item_id", "val_unit_code"],
                                      ["called_at", "call_id", "pos"])
    mirror_path = write_version(merged.select(*ITEM_COST_MIRROR_COLS), mirror_root)
    rejects_path = write_version(rejects, rejects_root)
    applied = changes.select("call_id").distinct().withColumn("_applied", F.lit(True))
    scrubbed = merge.scrub_payloads(calls.join(applied, "call_id", "left"),
                                    consumed=F.coalesce(F.col("consumed"), F.lit(False)) | F.coalesce(F.col("_applied"), F.lit(False)))
    scrubbed_path = write_version(scrubbed.drop("_applied"), scrubbed_root)
    return {"mirror": mirror_path, "rejects": rejects_path, "calls": scrubbed_path}


MOVEMENT_FIELDS = ["TRANSACTION_ID", "INVENTORY_ITEM_ID", "ORGANIZATION_ID", "SUBINVENTORY_CODE",
                   "TRANSACTION_QUANTITY", "TRANSACTION_DATE"]
MOVEMENT_MIRROR_COLS = ["transaction_id", "item_id", "org_id", "subinventory", "quantity", "transaction_date",
                        "call_id"]


def movement_changes(calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows, rejects = report_candidates(calls, "INV_MATERIAL_TXNS", MOVEMENT_FIELDS)
    typed = rows.select(
        F.col("TRANSACTION_ID").try_cast("bigint").alias("transaction_id"),
        F.col("INVENTORY_ITEM_ID").try_cast("bigint").alias("item_id"),
        F.col("ORGANIZATION_ID").try_cast("bigint").alias("org_id"),
        F.col("SUBINVENTORY_CODE").alias("subinventory"),
        F.col("TRANSACTION_QUANTITY").try_cast("decimal(18,6)").alias("quantity"),
        instant_text_to_utc(F.col("TRANSACTION_DATE")).alias("transaction_date"),
        "call_id", "called_at", "pos")
    return typed.where(F.col("transaction_id").isNotNull()), rejects


def mirror_movements(spark: SparkSession, root: str) -> DataFrame:
    """The insert-only movement mirror from material-transaction replies: the first
    arrival of each transaction id is kept and later copies never change it."""
    changes, _ = movement_changes(_calls(spark, root))
    first = pick_per_key(changes, ["transaction_id"], ["called_at", "call_id", "pos"], latest=False)
    return first.select(*MOVEMENT_MIRROR_COLS)


def run_mirror_movements(spark: SparkSession, root: str, mirror_root: str, rejects_root: str) -> dict:
    """Append only new transaction ids to the stored movement mirror; record unusable replies."""
    changes, rejects = movement_changes(_calls(spark, root))
    changes = changes.select(*MOVEMENT_MIRROR_COLS, "called_at", "pos")
    current = read_current(spark, mirror_root)
    if current is None:
        merged = pick_per_key(changes, ["transaction_id"], ["called_at", "call_id", "pos"], latest=False)
    else:
        tgt = (current.withColumn("called_at", F.lit(None).cast("timestamp_ntz"))
               .withColumn("pos", F.lit(None).cast("int")).select(*changes.columns))
        merged = merge.insert_if_absent(tgt, changes, ["transaction_id"], ["called_at", "call_id", "pos"])
    return {"mirror": write_version(merged.select(*MOVEMENT_MIRROR_COLS), mirror_root),
            "rejects": write_version(rejects, rejects_root)}


PROJECT_FIELDS = ["PROJECT_ID", "PROJECT_NUMBER", "NAME", "START_DATE", "LAST_UPDATE_DATE"]
PROJECT_COLS = ["project_id", "project_number", "name", "start_date", "updated_at", "call_id"]


def project_changes(calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows, rejects = report_candidates(calls, "PROJECTS", PROJECT_FIELDS)
    typed = rows.select(
        F.col("PROJECT_ID").try_cast("bigint").alias("project_id"),
        F.col("PROJECT_NUMBER").alias("project_number"), F.col("NAME").alias("name"),
        local_date_of(F.col("START_DATE")).alias("start_date"),
        instant_text_to_utc(F.col("LAST_UPDATE_DATE")).alias("updated_at"),
        "call_id", "called_at", "pos")
    return typed.where(F.col("project_id").isNotNull()), rejects


def sync_projects(spark: SparkSession, root: str) -> DataFrame:
    """The project mirror refreshed from project report replies (latest arrival wins)."""
    changes, _ = project_changes(_calls(spark, root))
    return pick_per_key(changes, ["project_id"], ["called_at", "call_id", "pos"]).select(*PROJECT_COLS)


def run_sync_projects(spark: SparkSession, root: str, mirror_root: str, rejects_root: str,
                      lookback: dt.timedelta = dt.timedelta(hours=2)) -> dict:
    """One project refresh: watermark less the lookback, replies since then merged
    column-wise into the mirror, unusable replies recorded."""
    calls = _calls(spark, root)
    current = read_current(spark, mirror_root)
    if current is not None:
        mark = hwm(current, ("updated_at",), lookback=lookback).first()["mark"]
        calls = calls.where(F.col("called_at") >= moment(mark))
    changes, rejects = project_changes(calls)
    latest = pick_per_key(changes, ["project_id"], ["called_at", "call_id", "pos"]).select(*PROJECT_COLS)
    if current is None:
        merged = latest
    else:
        merged = merge.upsert_columns(current.select(*PROJECT_COLS), latest, ["project_id"],
                                      ["project_number", "name", "start_date", "updated_at", "call_id"],
                                      ["updated_at", "call_id"])
    return {"mirror": write_version(merged, mirror_root), "rejects": write_version(rejects, rejects_root)}


SUPPLY_FIELDS = ["HEADER_ID", "ORDER_NUMBER", "LINE_ID", "QTY", "STATUS"]
SUPPLY_COLS = ["line_id", "header_id", "order_number", "quantity", "status", "call_id"]


def supply_request_changes(calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows, rejects = report_candidates(calls, "SUPPLY_REQUESTS", SUPPLY_FIELDS)
    typed = rows.select(
        F.col("LINE_ID").try_cast("bigint").alias("line_id"),
        F.col("HEADER_ID").try_cast("bigint").alias("header_id"),
        F.col("ORDER_NUMBER").alias("order_number"),
        F.col("QTY").try_cast("decimal(18,6)").alias("quantity"),
        F.col("STATUS").alias("status"), "call_id", "called_at", "pos")
    return typed.where(F.col("line_id").isNotNull()), rejects


def sync_supply_requests(spark: SparkSession, root: str) -> DataFrame:
    """Supply-request lines from their report replies, renamed, latest arrival per line."""
    changes, _ = supply_request_changes(_calls(spark, root))
    return pick_per_key(changes, ["line_id"], ["called_at", "call_id", "pos"]).select(*SUPPLY_COLS)


def supply_request_headers(lines: DataFrame) -> DataFrame:
    """Header mirror rows derived from the line mirror (one per header and order number)."""
    return pick_per_key(lines.select("header_id", "order_number", "call_id"),
                        ["header_id", "order_number"], ["call_id"])


def run_sync_supply_requests(spark: SparkSession, root: str, lines_root: str, headers_root: str,
                             rejects_root: str) -> dict:
    """Merge header and line mirrors column-wise from the replies; record unusable replies."""
    changes, rejects = supply_request_changes(_calls(spark, root))
    latest = pick_per_key(changes, ["line_id"], ["called_at", "call_id", "pos"]).select(*SUPPLY_COLS)
    cur_lines = read_current(spark, lines_root)
    lines = latest if cur_lines is None else merge.upsert_columns(
        cur_lines.select(*SUPPLY_COLS), latest, ["line_id"], ["header_id", "order_number", "quantity", "status",
                                                                "call_id"], ["call_id"])
    heads = supply_request_headers(latest)
    cur_heads = read_current(spark, headers_root)
    heads = heads if cur_heads is None else merge.upsert_columns(
        cur_heads.select(*heads.columns), heads, ["header_id", "order_number"], ["call_id"], ["call_id"])
    return {"lines": write_version(lines, lines_root), "headers": write_version(heads, headers_root),
            "rejects": write_version(rejects, rejects_root)}
