"""Payroll tax lines and expense requests: pending rows, regions, amounts due, ids and payments."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpflow.functions.scalars import truncate_bytes
from erpflow.operators import merge
from erpflow.operators.lookups import Lookup, lookup_exactly_one
from erpflow.operators.ordering import ordinal

# Fixed income and contribution codes on payroll tax lines.
INCOME_CODES = {"income_code": "0001", "contribution_code": "1", "receiver_code": "0001"}


def payroll_tax_rows(payments: DataFrame, entities: DataFrame, employees: DataFrame,
                     codes: Mapping[str, str] = INCOME_CODES) -> DataFrame:
    """Pending payroll tax payments (no status, or an error to retry) with the employer
    id and work region of their legal entity, the employee's home region and the
    fixed income codes.  An unknown entity or employee is an error on that row alone."""
    pending = payments.where(F.col("status").isNull() | (F.col("status") == "E"))
    looked = lookup_exactly_one(pending, [
        Lookup("entity", entities, ["entity_id"], ["entity_id"], "employer_id", "employer_id"),
        Lookup("work region", entities, ["entity_id"], ["entity_id"], "work_region", "work_region"),
        Lookup("home region", employees, ["person_number"], ["person_number"], "home_region", "home_region")])
    return looked.select("invoice_id", "entity_id", "period", "person_number", "amount", "employer_id", "work_region",
                         "home_region", *[F.lit(v).alias(k) for k, v in codes.items()], "errors",
                         F.when(F.size("errors") == 0, F.lit("PENDING")).otherwise(F.lit("ERROR")).alias("line_status"))


def unpaid_lines(requests: DataFrame, entities: DataFrame, stored: DataFrame | None, existing_max: int = 0) -> DataFrame:
    """Unpaid expense requests as lines: amount due (invoice minus paid, NULL as 0),
    year and month of the period start, a 20-byte reference and a new id after
    ``existing_max``.  Requests already stored are left out (insert only)."""
    due = F.col("invoice_amount") - F.coalesce(F.col("amount_paid"), F.lit(0))
    r = requests.where(due > 0)
    if stored is not None:
        r = r.join(stored.select("invoice_id"), "invoice_id", "left_anti")
    r = lookup_exactly_one(r, [Lookup("entity", entities, ["entity_id"], ["entity_id"], "employer_id", "employer_id")])
    r = r.select("invoice_id", "entity_id", "person_number", "employer_id", due.cast("decimal(18,2)").alias("amount_due"),
                 F.year("period").alias("period_year"), F.month("period").alias("period_month"),
                 truncate_bytes(F.concat_ws("/", F.col("person_number"), F.col("invoice_id").cast("string")), 20)
                 .alias("reference"), "errors")
    n = ordinal(r, [], ["invoice_id"], "_n")
    return n.withColumn("line_id", F.lit(existing_max) + F.col("_n")).drop("_n")


def payments(requests: DataFrame, existing_max: int = 0) -> DataFrame:
    """A numbered payment for the amount due of each request handed to payroll and not yet paid."""
    due = F.col("invoice_amount") - F.coalesce(F.col("amount_paid"), F.lit(0))
    r = requests.where((F.col("payroll_status") == "S") & ~F.col("status").eqNullSafe("PAID") & (due > 0))
    r = r.withColumn("amount_due", due.cast("decimal(18,2)"))
    n = ordinal(r, [], ["invoice_id"], "_n").withColumn("payment_number", F.lit(existing_max) + F.col("_n"))
    doc = F.to_json(F.struct(F.col("payment_number").alias("PaymentNumber"), F.col("invoice_id").alias("InvoiceId"),
                             F.col("amount_due").alias("PaymentAmount"), F.col("person_number").alias("PayeeNumber")))
    return n.select("invoice_id", "payment_number", "amount_due", doc.alias("payload"), F.lit("SENT").alias("status"))


def apply_payment_replies(sent: DataFrame, replies: DataFrame) -> DataFrame:
    """Write paid status back from payment replies (latest per invoice)."""
    return merge.apply_responses(sent, replies, ["invoice_id"], ["called_at"], ["status"])
