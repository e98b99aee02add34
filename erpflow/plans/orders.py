"""Sales orders: open-order migration, billing rules, period checks and outbound text formats."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.functions.scalars import format_decimal as fmt_decimal
from erpflow.functions.scalars import moment
from erpflow.functions.scalars import truncate_bytes as cut_bytes
from erpflow.operators import merge, rules
from erpflow.sources.tables import read_table


def _heads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_heads")


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_lines")


def header_errors(heads: DataFrame) -> DataFrame:
    """Header validation: a missing order type fails the header."""
    return heads.select("header_id", F.when(F.col("order_type").isNull(), F.lit("missing order type")).alias("error"))


def cascade_errors(spark: SparkSession, root: str) -> DataFrame:
    """Order lines inherit the error of their failed header."""
    lines = _lines(spark, root).select("line_id", "header_id")
    return merge.cascade_errors(header_errors(_heads(spark, root)), lines, "header_id").select(
        "line_id", "header_id", "status", "error")


CASCADE_ERRORS_SQL = """
SELECT l.line_id, l.header_id, CASE WHEN h.order_type IS NULL AND h.header_id IS NOT NULL THEN 'ERROR' ELSE 'PENDING' END AS status,
       CASE WHEN h.order_type IS NULL AND h.header_id IS NOT NULL THEN 'missing order type' END AS error
FROM order_lines l LEFT JOIN order_heads h ON l.header_id = h.header_id
"""


def check_open_period(spark: SparkSession, root: str, service_types: Sequence[str] = ("SERVICE_DOM", "SERVICE_EXP"),
                      open_periods: Sequence[str] = tuple(f"{m:02d}-2024" for m in range(1, 7))) -> DataFrame:
    """Service orders must fall in an open receivables period for their order month
    (calendar year, ``MM-yyyy``); others periods are closed or missing."""
    h = _heads(spark, root).where(F.col("order_type").isin(*service_types))
    period = F.date_format("ordered_at", "MM-yyyy")
    ok = period.isin(*open_periods)
    return h.select("header_id", period.alias("period"), ok.alias("ok"),
                    F.when(~ok, F.lit("period closed")).alias("error"))


CHECK_OPEN_PERIOD_SQL = """
SELECT header_id, strftime(ordered_at, '%m-%Y') AS period,
       strftime(ordered_at, '%m-%Y') IN ('01-2024','02-2024','03-2024','04-2024','05-2024','06-2024') AS ok,
       CASE WHEN strftime(ordered_at, '%m-%Y') NOT IN ('01-2024','02-2024','03-2024','04-2024','05-2024','06-2024')
            THEN 'period closed' END AS error
FROM order_heads WHERE order_type IN ('SERVICE_DOM', 'SERVICE_EXP')
"""


CREDIT_LINE_TYPES = ("RETURN", "CANCEL", "CREDIT_ONLY")


def default_billing_type(spark: SparkSession, root: str, exempt: Sequence[str] = ("TEST_A",)) -> DataFrame:
    """Billing kind per order line, decided per line: credit for return, cancel and
    credit-only lines, invoice otherwise; exempt types skip, a missing type fails."""
    lines = _lines(spark, root).select("line_id", "header_id", "line_type")
    j = lines.join(_heads(spark, root).select("header_id", "order_type"), "header_id", "left")
    t = F.col("order_type")
    kind = (F.when(t.isNull(), F.lit(None)).when(t.isin(*exempt), F.lit("exempt"))
            .when(F.col("line_type").isin(*CREDIT_LINE_TYPES), F.lit("credit")).otherwise(F.lit("invoice")))
    return j.select("line_id", "header_id", kind.alias("kind"),
                    F.when(t.isNull(), F.lit("missing order type")).alias("error"))


DEFAULT_BILLING_TYPE_SQL = """
SELECT l.line_id, l.header_id,
  CASE WHEN h.order_type IS NULL THEN NULL WHEN h.order_type = 'TEST_A' THEN 'exempt'
       WHEN l.line_type IN ('RETURN', 'CANCEL', 'CREDIT_ONLY') THEN 'credit' ELSE 'invoice' END AS kind,
  CASE WHEN h.order_type IS NULL THEN 'missing order type' END AS error
FROM order_lines l LEFT JOIN order_heads h ON l.header_id = h.header_id
"""


def format_decimal(spark: SparkSession, root: str) -> DataFrame:
    """Unit prices as plain decimal text for outbound documents."""
    return _lines(spark, root).select("line_id", "unit_price", fmt_decimal("unit_price").alias("price_text"))


FORMAT_DECIMAL_SQL = r"""
SELECT line_id, unit_price,
  regexp_replace(regexp_replace(CAST(unit_price AS VARCHAR), '0+$', ''), '\.$', '.0') AS price_text
FROM order_lines
"""


def truncate_bytes(spark: SparkSession, root: str, n: int = 40) -> DataFrame:
    """Line descriptions cut to ``n`` UTF-8 bytes without splitting a character."""
    return _lines(spark, root).select("line_id", cut_bytes("description", n).alias("short"))


TRUNCATE_BYTES_SQL = """
SELECT line_id,
  CASE WHEN description IS NULL THEN NULL ELSE
    (SELECT max_by(left(description, CAST(k AS BIGINT)), k) FROM range(0, length(description) + 1) t(k)
     WHERE octet_length(encode(left(description, CAST(k AS BIGINT)))) <= 40) END AS short
FROM order_lines
"""


def open_order_headers(spark: SparkSession, root: str, cutoff: dt.datetime = dt.datetime(2024, 1, 1),
                       in_house: Sequence[str] = ("INTERNAL",)) -> DataFrame:
    """Open sales orders to migrate: created after the cutoff, not in-house, with a
    line not closed; kuna orders move to euro."""
    h = _heads(spark, root).where((F.col("created_at") > moment(cutoff))
                                  & (F.col("order_type").isNull() | ~F.col("order_type").isin(*in_house)))
    open_lines = (_lines(spark, root).where(F.col("status") != "CLOSED").groupBy("header_id")
                  .agg(F.count(F.lit(1)).alias("open_lines")))
    j = h.join(open_lines, "header_id")
    return j.select("header_id", "order_number", "order_type", "customer_id",
                    F.when(F.col("currency") == "HRK", F.lit("EUR")).otherwise(F.col("currency")).alias("currency"),
                    "open_lines")


OPEN_ORDER_HEADERS_SQL = """
SELECT h.header_id, h.order_number, h.order_type, h.customer_id,
       CASE WHEN h.currency = 'HRK' THEN 'EUR' ELSE h.currency END AS currency, l.open_lines
FROM order_heads h JOIN (SELECT header_id, count(*) AS open_lines FROM order_lines WHERE status <> 'CLOSED' GROUP BY ALL) l
  ON h.header_id = l.header_id
WHERE h.created_at > TIMESTAMP '2024-01-01' AND (h.order_type IS NULL OR h.order_type <> 'INTERNAL')
"""


def open_order_lines(spark: SparkSession, root: str, ship_from_master: Sequence[str] = ("ZD6", "VK7", "SK8"),
                     master: str = "M00", description_len: int = 150) -> DataFrame:
    """Open lines of non-draft orders with quantity fallback, ship-from organisation,
    cut description and euro price; exactly one row per line."""
    lines = _lines(spark, root).where(~F.col("status").isin("CLOSED", "CANCELLED"))
    heads = _heads(spark, root).where(F.col("status") != "DRAFT").select("header_id", F.col("currency").alias("_cur"))
    j = lines.join(heads, "header_id")
    qty = F.when(F.col("quantity") == 0, F.col("cancelled_quantity")).otherwise(F.col("quantity"))
    ship = F.when(F.col("org_code").isin(*ship_from_master), F.lit(master)).otherwise(F.col("org_code"))
    price = rules.order_price_eur("unit_price", "_cur").cast("decimal(18,6)")
    return j.select("line_id", "header_id", qty.cast("decimal(18,6)").alias("quantity"), ship.alias("ship_from"),
                    F.substring("description", 1, description_len).alias("description"), price.alias("unit_price"))


OPEN_ORDER_LINES_SQL = """
SELECT l.line_id, l.header_id, CASE WHEN l.quantity = 0 THEN l.cancelled_quantity ELSE l.quantity END AS quantity,
       CASE WHEN l.org_code IN ('ZD6', 'VK7', 'SK8') THEN 'M00' ELSE l.org_code END AS ship_from,
       left(l.description, 150) AS description,
       CAST(CASE WHEN h.currency = 'HRK' AND l.unit_price IS NOT NULL
            THEN sign(l.unit_price) * ((2 * abs(CAST(l.unit_price * 1000000 AS HUGEINT)) + 75345) // (2 * 75345)) / 100.0
            ELSE l.unit_price END AS DECIMAL(18,6)) AS unit_price
FROM order_lines l JOIN order_heads h ON l.header_id = h.header_id
WHERE l.status NOT IN ('CLOSED', 'CANCELLED') AND h.status <> 'DRAFT'
"""
