"""Outbound stock transactions: work rows, transaction documents, rejects and reply write-back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.functions.scalars import format_decimal
from erpflow.operators import merge
from erpflow.operators.ordering import ordinal
from erpflow.sources import documents as docs
from erpflow.sources.tables import read_table

def stock_work_rows(work: DataFrame) -> DataFrame:
    """The stock work waiting to be sent, one row per ``interface_id``."""
    return work.where(F.col("status") == "NEW").dropDuplicates(["work_id"]).select(
        F.col("work_id").alias("interface_id"), F.col("org_code").alias("org_name"), "item_number", "type_name",
        "quantity", "uom", "transaction_date", F.nullif(F.upper(F.trim("subinventory")), F.lit("")).alias("subinventory"),
        "locator", "project", "task", "account", (F.col("use_current_cost") == "Y").alias("use_current_cost"),
        F.col("unit_cost").alias("cost"), "reference")


def transaction_documents(work: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(outbox, rejects): a JSON transaction document per valid work row, and the rows
    rejected for a missing locator.  The cost block is present only when the row
    carries its own cost; numbers are plain decimal text."""
    bad = F.col("locator").isNull()
    rejects = work.where(bad).withColumn("status", F.lit("ERROR")).withColumn("error", F.lit("missing locator"))
    ok = work.where(~bad)
    cost_block = F.when(~F.col("use_current_cost") & F.col("cost").isNotNull(), F.array(F.struct(
        F.lit("Material").alias("CostComponentCode"), format_decimal(F.col("cost")).alias("Cost"))))
    doc = F.struct(
        F.col("org_name").alias("OrganizationName"), F.trim("item_number").alias("ItemNumber"),
        F.col("type_name").alias("TransactionTypeName"), format_decimal(F.col("quantity")).alias("TransactionQuantity"),
        F.col("uom").alias("TransactionUnitOfMeasure"),
        F.date_format("transaction_date", "yyyy-MM-dd'T'HH:mm:ss.SSS").alias("TransactionDate"),
        F.col("subinventory").alias("SubinventoryCode"), F.col("locator").alias("Locator"),
        F.col("project").alias("ProjectNumber"), F.col("task").alias("TaskNumber"),
        F.col("account").alias("DistributionAccount"), F.col("interface_id").alias("TransactionInterfaceId"), F.col("reference").alias("SourceCode"),
        F.when(F.col("use_current_cost"), F.lit("true")).otherwise(F.lit("false")).alias("UseCurrentCostFlag"),
        cost_block.alias("costs"))
    outbox = ok.withColumn("payload", F.to_json(doc, {"ignoreNullFields": "true"})) \
        .withColumn("status", F.lit("SENT")).withColumn("error", F.lit(None).cast("string"))
    return outbox, rejects


def plain_replies(calls: DataFrame) -> DataFrame:
    """Replies logged as text only, with the columns that compressed replies have."""
    text = [F.lit(None).cast("string").alias(c) for c in ("encoding", "content_type", "reason")]
    return calls.select("*", *text, F.lit(None).cast("binary").alias("raw_body"))


def apply_replies(outbox: DataFrame, calls: DataFrame) -> DataFrame:
    """Write each reply's outcome back onto the outbox row whose interface id it echoes;
    the latest reply per id wins."""
    replies = docs.classify_responses(calls.where(F.col("service") == "INV_TRANSACTIONS"))
    replies = docs.extract_response_fields(replies, {"interface_id": "TransactionInterfaceId"}, {"interface_id": "bigint"})
    outcomes = replies.select(
        "interface_id", "called_at", "call_id",
        F.when(F.col("success"), F.lit("DONE")).otherwise(F.lit("ERROR")).alias("status"),
        F.col("message").alias("error")).where(F.col("interface_id").isNotNull())
    return merge.apply_responses(outbox, outcomes, ["interface_id"], ["called_at", "call_id"], ["status", "error"])


def stock_transaction_outbox(spark: SparkSession, root: str) -> DataFrame:
    """Pending stock work rendered as transaction documents in date order (``seq``),
    rows without a locator rejected, and replies applied to the sent rows."""
    # Only the pending rows are numbered, before they carry documents and replies.
    work = ordinal(stock_work_rows(read_table(spark, root, "stock_work")), [], ["transaction_date", "interface_id"], "seq")
    outbox, rejects = transaction_documents(work)
    applied = apply_replies(outbox, plain_replies(read_table(spark, root, "reply_log")))
    both = applied.unionByName(rejects.withColumn("payload", F.lit(None).cast("string")))
    return both.select("seq", "interface_id", "org_name", "item_number", "transaction_date", "status", "error", "payload")
