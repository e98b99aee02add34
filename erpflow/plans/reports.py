"""Mirrors of items, suppliers, projects, costs and movements, refreshed from report replies.

Every feed is a report service with the elements and key of its records.  A record replaces
the earlier one of its key whole, in the order of calls and of the document; the check copy of
movements keeps the first instead.  The jobs build their result from the replies at hand;
``refresh`` keeps a feed's mirror in buckets and reads only calls from its watermark on.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.functions.scalars import instant_text_to_utc, local_date_of
from erpflow.session import scratch_path
from erpflow.sources import documents as docs
from erpflow.sources.buckets import merge_buckets, read_buckets
from erpflow.sources.tables import read_table


class Feed(NamedTuple):
    """A report service, its record elements, and whether the first record of a key stays."""

    service: str
    keys: tuple[str, ...]
    fields: tuple[str, ...]
    row_tag: str = "G_1"
    keep_first: bool = False


ITEMS = Feed("INV_ITEMS", ("ORGANIZATION_ID", "INVENTORY_ITEM_ID"),
             ("ITEM_NUMBER", "DESCRIPTION", "PRIMARY_UOM_CODE", "UNIT_WEIGHT"))
ORGANISATIONS = Feed("INV_ORGANIZATIONS", ("ORGANIZATION_ID",), ("ORGANIZATION_CODE", "NAME"))
RELATIONS = Feed("INV_ITEM_RELATIONS", ("ITEM_RELATIONSHIP_ID",),
                 ("ITEM_RELATIONSHIP_TYPE", "INVENTORY_ITEM_ID", "SUB_TYPE", "CROSS_REFERENCE"))
TRANSACTION_TYPES = Feed("INV_TRANSACTION_TYPES", ("TRANSACTION_TYPE_ID",), ("TRANSACTION_TYPE_NAME_HR",))
CHECKED_MOVES = Feed("INV_CHECK_TXNS", ("TRANSACTION_ID",),
                     ("INVENTORY_ITEM_ID", "ORGANIZATION_ID", "TRANSACTION_TYPE_ID", "PRIMARY_QUANTITY"), keep_first=True)
DISTRIBUTIONS = Feed("INV_COST_DISTS", ("DISTRIBUTION_LINE_ID",),
                     ("INV_TRANSACTION_ID", "SEG1_COMPANY", "SEG2_ACCOUNT", "ACCOUNTING_DATE", "LAST_UPDATE_DATE_CHAR",
                      "ACCOUNTED_DR", "ACCOUNTED_CR"))
MOVES = Feed("INV_MATERIAL_TXNS", ("TRANSACTION_ID",),
             ("INVENTORY_ITEM_ID", "ORGANIZATION_ID", "SUBINVENTORY_CODE", "TRANSACTION_QUANTITY", "TRANSACTION_DATE"), keep_first=True)
COSTS = Feed("INV_ITEM_COSTS", ("INVENTORY_ITEM_ID", "VAL_UNIT_CODE"),
             ("INV_ORGANIZATION_ID", "COST_ORG_CODE", "INV_ORG_CODE", "UNIT_COST_AVERAGE", "QUANTITY_ONHAND", "UOM_CODE", "LAST_UPDATE_DATE"))
SUPPLIERS = Feed("SUPPLIERS", ("VENDOR_ID",), ("VENDOR_NAME", "SUPPLIER_NUMBER", "VAT_NUMBER", "INACTIVE_DATE"))
ADDRESSES = Feed("SUPPLIER_ADDRESSES", ("LOCATION_ID",), ("VENDOR_ID", "PARTY_SITE_ID", "VENDOR_SITE_ID", "CITY", "COUNTRY"))
SITES = Feed("SUPPLIER_SITES", ("VENDOR_SITE_ID", "BU_NAME"), ("VENDOR_ID", "VENDOR_SITE_CODE", "PARTY_SITE_ID", "INACTIVE_DATE"))
CONTACTS = Feed("SUPPLIER_CONTACTS", ("VENDOR_CONTACT_ID",),
                ("VENDOR_ID", "PARTY_SITE_ID", "PERSON_LAST_NAME", "EMAIL_ADDRESS", "INACTIVE_DATE"))
PROJECTS = Feed("PROJECT_PLAN", ("ID",), ("NUMBER", "NAME"), "PROJECT")
TASKS = Feed("PROJECT_PLAN", ("TASK_ID", "PROJ_ID"), ("TASK_NUMBER", "TASK_NAME", "START_DATE", "END_DATE"), "TASK")

# The mirrors of the full inventory and supplier refreshes.  The site of a supplier address is
# left out: the target's sites are linked to addresses anew.
INVENTORY_MIRRORS = {"organisations": ORGANISATIONS, "transaction_types": TRANSACTION_TYPES, "items": ITEMS, "relations": RELATIONS,
                     "movements": MOVES, "movement_check": CHECKED_MOVES, "costs": COSTS, "distributions": DISTRIBUTIONS}
SUPPLIER_MIRRORS = {"suppliers": SUPPLIERS, "sites": SITES, "contacts": CONTACTS,
                    "addresses": ADDRESSES._replace(fields=("VENDOR_ID", "PARTY_SITE_ID", "CITY", "COUNTRY"))}

_ORDER = ("called_at", "call_id", "pos")


def _number(name: str, kind: str = "bigint"):
    return F.trim(F.col(name)).try_cast(kind)


def unwrap(calls: DataFrame, feed: Feed) -> DataFrame:
    """The feed's successful report replies with their ``document``, or an ``error``."""
    own = calls.where((F.col("service") == feed.service) & (F.col("status_code") == 200))
    for name, kind in (("encoding", "string"), ("content_type", "string"), ("raw_body", "binary")):
        if name not in own.columns:
            own = own.withColumn(name, F.lit(None).cast(kind))
    # A compressed reply shows only once it is unpacked whether it holds a report.
    return docs.unwrap_reports(own.where("contains(body, 'reportBytes') or (body is null and raw_body is not null)"))


def records(calls: DataFrame, feed: Feed) -> DataFrame:
    """All records with a whole key, as text, with the call and position they came in."""
    names = feed.keys + feed.fields
    options = {**docs.XML_OPTS, "ignoreSurroundingSpaces": "false"}
    parsed = unwrap(calls, feed).where("ok").select(
        "called_at", "call_id", F.from_xml("document", docs.report_row_schema(names, feed.row_tag), options).alias("_doc"))
    rows = parsed.select("called_at", "call_id", F.posexplode_outer(f"_doc.{feed.row_tag}").alias("pos", "_r"))
    rows = rows.select(*_ORDER, *[F.nullif(F.col(f"_r.{n}"), F.lit("")).alias(n) for n in names])
    return rows.where(" and ".join(f"{k} is not null" for k in feed.keys))


def latest(rows: DataFrame, feed: Feed) -> DataFrame:
    """One record per key: the last one, or the first where the feed keeps it."""
    pick = F.min if feed.keep_first else F.max
    packed = F.struct(*_ORDER, *feed.fields)
    return rows.groupBy(*feed.keys).agg(pick(packed).alias("_r")).select(*feed.keys, "_r.*")


def refresh(spark: SparkSession, calls: DataFrame, feed: Feed, mirror: str, rejects: str) -> DataFrame:
    """Merge new replies into the feed's mirror and add replies that cannot be read to the rejects.

    Calls older than the latest one in either are not read again, but for the last two hours.  Only
    buckets in which a record changes are rewritten; running it twice changes nothing.  Returns the mirror.
    """
    marks = [df.agg(F.max("called_at").alias("at")) for df in (read_buckets(spark, mirror), read_buckets(spark, rejects)) if df is not None]
    if marks:
        mark = marks[0] if len(marks) == 1 else marks[0].union(marks[1])
        since = mark.agg((F.max("at") - F.expr("interval 2 hours")).cast("string")).first()[0]
        calls = calls.where(F.col("called_at") >= F.lit(since).cast("timestamp_ntz"))
    rows = records(calls, feed)
    merge_buckets(spark, mirror, rows, feed.keys, _ORDER, first=feed.keep_first)
    unread = unwrap(calls, feed).where("not ok").select("call_id", "called_at", "service", "error")
    merge_buckets(spark, rejects, unread, ["call_id"], ["called_at"])
    stored = read_buckets(spark, mirror)
    return (rows.limit(0) if stored is None else stored).select(*feed.keys, *_ORDER, *feed.fields)


def refresh_mirrors(spark: SparkSession, calls: DataFrame, feeds: Mapping[str, Feed], folder: str) -> DataFrame:
    """Refresh the mirror of each feed below ``folder``, from its own watermark and by its own merge mode.

    Returns the rows of all mirrors: ``feed``, ``key``, the ``record`` as JSON, and the call it came with.
    """
    parts = []
    for name, feed in feeds.items():
        mirror = refresh(spark, calls, feed, f"{folder}/{name}/mirror", f"{folder}/{name}/rejects")
        parts.append(mirror.select(F.lit(name).alias("feed"), F.concat_ws(":", *feed.keys).alias("key"),
                                   F.to_json(F.struct(*feed.fields)).alias("record"), "called_at", "call_id"))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows


def reply_calls(spark: SparkSession, root: str) -> DataFrame:
    """The calls of both logs."""
    columns = ("call_id", "called_at", "service", "status_code", "content_type", "encoding", "body", "raw_body")
    return read_table(spark, root, "call_log").select(*columns).unionByName(
        read_table(spark, root, "reply_log").select("call_id", "called_at", "service", "status_code", "body"), allowMissingColumns=True)


def sync_inventory(spark: SparkSession, root: str) -> DataFrame:
    """The rows of all inventory mirrors after a first refresh into a new folder."""
    return refresh_mirrors(spark, reply_calls(spark, root), INVENTORY_MIRRORS, scratch_path(spark, "inventory-mirrors"))


def refresh_suppliers(spark: SparkSession, calls: DataFrame, folder: str) -> DataFrame:
    """Refresh the supplier mirrors; their sites are marked ``imported``."""
    return refresh_mirrors(spark, calls, SUPPLIER_MIRRORS, folder).withColumn("imported", F.col("feed") == "sites")


def sync_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """The rows of all supplier mirrors after a first refresh into a new folder."""
    return refresh_suppliers(spark, reply_calls(spark, root), scratch_path(spark, "supplier-mirrors"))


def blank_applied(calls: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """The calls with the bodies of applied replies blanked; rejected ones keep theirs."""
    applied = None
    for feed in feeds:
        own = unwrap(calls, feed).where("ok").select("call_id")
        applied = own if applied is None else applied.union(own)
    done = applied.distinct().withColumn("_done", F.lit(True))
    return calls.join(done, "call_id", "left").withColumn("body", F.when(F.col("_done").isNull(), F.col("body"))).drop("_done")


def mirror_cost_distributions(spark: SparkSession, root: str) -> DataFrame:
    """Cost distribution lines, each as its latest reply has it."""
    d = latest(records(read_table(spark, root, "reply_log"), DISTRIBUTIONS), DISTRIBUTIONS)
    return d.select(_number("DISTRIBUTION_LINE_ID").alias("line_id"), _number("INV_TRANSACTION_ID").alias("transaction_id"),
                    F.col("SEG1_COMPANY").alias("company"), F.col("SEG2_ACCOUNT").alias("account"),
                    instant_text_to_utc("ACCOUNTING_DATE").alias("accounting_at"),
                    instant_text_to_utc("LAST_UPDATE_DATE_CHAR").alias("updated_at"),
                    _number("ACCOUNTED_DR", "decimal(18,6)").alias("dr"), _number("ACCOUNTED_CR", "decimal(18,6)").alias("cr"), "call_id")


def item_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Items per organisation with their catalogue and tariff numbers."""
    calls = read_table(spark, root, "reply_log")
    items, organisations, relations = (latest(records(calls, f), f) for f in (ITEMS, ORGANISATIONS, RELATIONS))
    numbers = (relations.where("ITEM_RELATIONSHIP_TYPE = 'ITEM_XREF' and trim(CROSS_REFERENCE) != ''")
               .groupBy("INVENTORY_ITEM_ID").agg(F.array_sort(F.collect_set(F.trim("CROSS_REFERENCE"))).alias("numbers")))
    return (items.join(organisations.select("ORGANIZATION_ID", "ORGANIZATION_CODE"), "ORGANIZATION_ID", "left")
            .join(numbers, "INVENTORY_ITEM_ID", "left")
            .select(_number("ORGANIZATION_ID").alias("org_id"), _number("INVENTORY_ITEM_ID").alias("item_id"),
                    F.col("ORGANIZATION_CODE").alias("org_code"), F.col("ITEM_NUMBER").alias("item_number"),
                    F.col("DESCRIPTION").alias("description"), F.col("PRIMARY_UOM_CODE").alias("uom"),
                    _number("UNIT_WEIGHT", "decimal(18,6)").alias("unit_weight"),
                    F.coalesce("numbers", F.array().cast("array<string>")).alias("cross_references")))


def migrated_movement_check(spark: SparkSession, root: str) -> DataFrame:
    """Migrated movements against the legacy ledger, per organisation and transaction type.

    Each side is counted under its own organisation and type; ``equal_moves`` counts the
    transactions that agree in item, organisation, type and quantity.
    """
    calls = read_table(spark, root, "reply_log")
    types = latest(records(calls, TRANSACTION_TYPES), TRANSACTION_TYPES).select(
        _number("TRANSACTION_TYPE_ID", "int").alias("type_id"), F.col("TRANSACTION_TYPE_NAME_HR").alias("type_name"))
    columns = ("item_id", "org_id", "type_id", "quantity")
    copied = latest(records(calls, CHECKED_MOVES), CHECKED_MOVES).select(
        _number("TRANSACTION_ID").alias("id"), F.struct(
            _number("INVENTORY_ITEM_ID").alias("item_id"), _number("ORGANIZATION_ID").alias("org_id"),
            _number("TRANSACTION_TYPE_ID", "int").alias("type_id"),
            _number("PRIMARY_QUANTITY", "decimal(18,6)").alias("quantity")).alias("copy"))
    ledger = (read_table(spark, root, "stock_moves").groupBy(F.col("transaction_id").alias("id"))
              .agg(F.min(F.struct(*columns)).alias("move")))
    both = ledger.join(copied, "id", "full")
    same = F.coalesce(F.col("move") == F.col("copy"), F.lit(False))
    sides = F.array(F.struct(F.lit(True).alias("legacy"), F.col("move").alias("m"), same.alias("same")),
                    F.struct(F.lit(False).alias("legacy"), F.col("copy").alias("m"), F.lit(False).alias("same")))
    rows = both.select(F.explode(sides).alias("s")).select("s.legacy", "s.m.*", "s.same", F.col("s.m").isNotNull().alias("there")).where("there")

    def total(legacy: bool):
        value = F.when(F.col("legacy") == legacy, F.col("quantity"))
        return F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,6)")

    counts = rows.groupBy("org_id", "type_id").agg(
        F.count_if("legacy").alias("ledger_moves"), F.count_if(~F.col("legacy")).alias("copied_moves"),
        F.count_if("same").alias("equal_moves"), total(True).alias("ledger_quantity"), total(False).alias("copied_quantity"))
    return counts.join(types, "type_id", "left").select(
        "org_id", "type_id", "type_name", "ledger_moves", "copied_moves", "equal_moves", "ledger_quantity", "copied_quantity")


def supplier_directory(spark: SparkSession, root: str) -> DataFrame:
    """Supplier sites with their supplier, address and number of contacts."""
    calls = read_table(spark, root, "reply_log")
    suppliers, addresses, sites, contacts = (latest(records(calls, f), f) for f in (SUPPLIERS, ADDRESSES, SITES, CONTACTS))
    address = addresses.groupBy("PARTY_SITE_ID").agg(F.min(F.struct(_number("LOCATION_ID").alias("id"), "CITY", "COUNTRY")).alias("a"))
    people = contacts.groupBy("PARTY_SITE_ID").agg(F.count("*").alias("contacts"))
    return (sites.join(suppliers.select("VENDOR_ID", "VENDOR_NAME", "VAT_NUMBER"), "VENDOR_ID", "left")
            .join(address, "PARTY_SITE_ID", "left").join(people, "PARTY_SITE_ID", "left")
            .select(_number("VENDOR_SITE_ID").alias("site_id"), F.col("BU_NAME").alias("unit"),
                    F.col("VENDOR_SITE_CODE").alias("site_code"), _number("VENDOR_ID").alias("vendor_id"),
                    F.col("VENDOR_NAME").alias("vendor_name"), F.col("VAT_NUMBER").alias("vat_number"),
                    F.col("a.CITY").alias("city"), F.col("a.COUNTRY").alias("country"),
                    F.coalesce("contacts", F.lit(0)).cast("bigint").alias("contacts")))


def sync_project_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Project tasks with the number and name of their project."""
    calls = read_table(spark, root, "reply_log")
    projects, tasks = (latest(records(calls, f), f) for f in (PROJECTS, TASKS))
    return (tasks.join(projects.select(F.col("ID").alias("PROJ_ID"), "NUMBER", "NAME"), "PROJ_ID", "left")
            .select(_number("TASK_ID").alias("task_id"), _number("PROJ_ID").alias("project_id"),
                    F.col("TASK_NUMBER").alias("task_number"), F.col("TASK_NAME").alias("task_name"),
                    local_date_of("START_DATE").alias("start_date"), local_date_of("END_DATE").alias("end_date"),
                    F.col("NUMBER").alias("project_number"), F.col("NAME").alias("project_name")))
