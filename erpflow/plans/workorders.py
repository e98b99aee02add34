"""Work orders: account-segment values, account mappings, batches, ids and bulk files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.functions.scalars import upper_trim
from erpflow.operators import rules
from erpflow.operators.ordering import dense_number, ordinal
from erpflow.sources.tables import read_table

# Value set per company (company compared trimmed and upper-cased).
COMPANY_VALUE_SETS = {"TVRTKA A": "VS_A", "TVRTKA B": "VS_B", "TVRTKA C": "VS_C"}


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "work_orders")


def batches(rows: DataFrame, key: F.Column, order: str, key_name: str = "batch_key") -> DataFrame:
    """One batch per key value (numbered from 1 in ascending order) with line numbers
    restarting at 1 in each batch; rows with a NULL key are left out."""
    k = rows.withColumn(key_name, key).where(F.col(key_name).isNotNull())
    numbered = ordinal(k, [key_name], [order], "line_no")
    ids = dense_number(k, key_name, "batch_id")
    return numbered.join(ids, key_name)


def assign_batches(spark: SparkSession, root: str) -> DataFrame:
    """One batch per company with line numbers restarting at one."""
    b = batches(_orders(spark, root).select("work_order_id", "company"), upper_trim("company"), "work_order_id")
    return b.select("work_order_id", "batch_key", F.col("batch_id").cast("int"), F.col("line_no").cast("int"))


ASSIGN_BATCHES_SQL = """
SELECT work_order_id, batch_key, CAST(dense_rank() OVER (ORDER BY batch_key COLLATE "binary") AS INT) AS batch_id,
       CAST(row_number() OVER (PARTITION BY batch_key ORDER BY work_order_id) AS INT) AS line_no
FROM (SELECT work_order_id, upper(trim(company)) AS batch_key FROM work_orders WHERE company IS NOT NULL)
"""


def assign_surrogate_ids(spark: SparkSession, root: str, existing_max: int = 0) -> DataFrame:
    """Consecutive new ids after ``existing_max`` in (updated_at, work_order_id) order,
    numbered without a global window over the rows."""
    n = ordinal(_orders(spark, root).select("work_order_id", "updated_at"), [], ["updated_at", "work_order_id"], "_r")
    return n.select("work_order_id", (F.lit(existing_max) + F.col("_r")).cast("bigint").alias("new_id"))


ASSIGN_SURROGATE_IDS_SQL = """
SELECT work_order_id, CAST(row_number() OVER (ORDER BY updated_at, work_order_id) AS BIGINT) AS new_id FROM work_orders
"""


CSV_COLUMNS = ["work_order_id", "company", "number", "description", "cost_center", "sales_order", "status",
               "message", "updated_at"]


def quoted_csv_line(df: DataFrame, cols: Sequence[str], sep: str = ",",
                    ts_format: str = "yyyy/MM/dd HH:mm:ss") -> F.Column:
    """A CSV line with every field quoted, inner quotes doubled, NULL as ``""`` and
    white space kept; times in ``ts_format``."""
    parts = []
    for c in cols:
        dtype = df.schema[c].dataType.simpleString()
        v = F.date_format(F.col(c), ts_format) if dtype.startswith("timestamp") or dtype == "date" \
            else F.col(c).cast("string")
        parts.append(F.concat(F.lit('"'), F.replace(F.coalesce(v, F.lit("")), F.lit('"'), F.lit('""')), F.lit('"')))
    return F.concat_ws(sep, *parts)


def export_quoted_csv(spark: SparkSession, root: str) -> DataFrame:
    """The headerless, fully quoted CSV lines of the work-order table."""
    w = _orders(spark, root)
    return w.select("work_order_id", quoted_csv_line(w, CSV_COLUMNS).alias("line"))


EXPORT_QUOTED_CSV_SQL = """
SELECT work_order_id, concat_ws(',',
  '"' || replace(coalesce(CAST(work_order_id AS VARCHAR), ''), '"', '""') || '"',
  '"' || replace(coalesce(company, ''), '"', '""') || '"',
  '"' || replace(coalesce(number, ''), '"', '""') || '"',
  '"' || replace(coalesce(description, ''), '"', '""') || '"',
  '"' || replace(coalesce(cost_center, ''), '"', '""') || '"',
  '"' || replace(coalesce(sales_order, ''), '"', '""') || '"',
  '"' || replace(coalesce(status, ''), '"', '""') || '"',
  '"' || replace(coalesce(message, ''), '"', '""') || '"',
  '"' || coalesce(strftime(updated_at, '%Y/%m/%d %H:%M:%S'), '') || '"') AS line
FROM work_orders
"""


def write_quoted_csv(df: DataFrame, cols: Sequence[str], path: str) -> int:
    """Write ``df`` as a headerless quoted CSV at ``path`` and return the rows written.

    The count is observed during the write itself, so the data is read once.
    """
    from pyspark.sql import Observation
    obs = Observation("csv_rows")
    lines = df.select(quoted_csv_line(df, cols).alias("value")).observe(obs, F.count(F.lit(1)).alias("rows"))
    lines.write.mode("overwrite").text(path)
    return int(obs.get["rows"])


def pending_work_orders(w: DataFrame) -> DataFrame:
    """Work orders to send: no status yet, or an error other than 'already exists'."""
    return rules.select_pending(w, "status", "message", retry=True, permanent=("already exists",))


def value_set_members(spark: SparkSession, root: str,
                      company_sets: Mapping[str, str] = COMPANY_VALUE_SETS) -> DataFrame:
    """Pending work orders as account-segment values routed to a value set by company;
    an unmapped company rejects the row."""
    w = pending_work_orders(_orders(spark, root))
    vs = rules.map_code(upper_trim("company"), company_sets)
    out = w.select("work_order_id", vs.alias("value_set"), F.col("number").alias("value"), "description")
    return out.withColumn("status", F.when(F.col("value_set").isNull(), F.lit("ERROR")).otherwise(F.lit("PENDING"))) \
        .withColumn("error", F.when(F.col("value_set").isNull(), F.lit("unmapped company")))


VALUE_SET_MEMBERS_SQL = """
SELECT work_order_id, vs AS value_set, number AS value, description,
       CASE WHEN vs IS NULL THEN 'ERROR' ELSE 'PENDING' END AS status,
       CASE WHEN vs IS NULL THEN 'unmapped company' END AS error
FROM (SELECT *, CASE upper(trim(company)) WHEN 'TVRTKA A' THEN 'VS_A' WHEN 'TVRTKA B' THEN 'VS_B'
                                          WHEN 'TVRTKA C' THEN 'VS_C' END AS vs
      FROM work_orders
      WHERE status IS NULL OR (status = 'E' AND NOT contains(lower(coalesce(message, '')), 'already exists')))
"""


def record_outcomes(work: DataFrame, members: DataFrame) -> DataFrame:
    """Write status and message back onto each work order from the routing result
    (rejects become E with their error; routed rows stay pending)."""
    m = members.select("work_order_id", F.when(F.col("status") == "ERROR", F.lit("E")).alias("_st"),
                       F.col("error").alias("_msg"))
    j = work.join(m, "work_order_id", "left")
    return j.withColumn("status", F.coalesce(F.col("_st"), F.col("status"))) \
        .withColumn("message", F.when(F.col("_st").isNotNull(), F.col("_msg")).otherwise(F.col("message"))) \
        .drop("_st", "_msg")


MAPPING_KINDS = (("SALES_ORDER", "sales_order"), ("COST_CENTER", "cost_center"))


def mapping_candidates(w: DataFrame) -> DataFrame:
    """One row per loaded work order and mapping kind whose value is set (not blank)."""
    loaded = w.where(F.col("status") == "S")
    kinds = F.array(*[F.struct(F.lit(k).alias("mapping"), F.trim(F.col(c)).alias("out_value"))
                      for k, c in MAPPING_KINDS])
    e = loaded.select("work_order_id", F.col("number").alias("source_value"), F.explode(kinds).alias("_k"))
    e = e.select("work_order_id", F.col("_k.mapping").alias("mapping"), "source_value",
                 F.col("_k.out_value").alias("out_value"))
    return e.where(F.col("out_value").isNotNull() & (F.col("out_value") != ""))


def work_order_mappings(spark: SparkSession, root: str) -> DataFrame:
    """Sales-order and cost-centre account mappings of loaded work orders."""
    return mapping_candidates(_orders(spark, root))


def unsent_mappings(candidates: DataFrame, synced: DataFrame | None) -> DataFrame:
    """Mappings not yet synced, marked SENT (not DONE) until a load result arrives."""
    new = candidates if synced is None else candidates.join(
        synced.select("work_order_id", "mapping"), ["work_order_id", "mapping"], "left_anti")
    return new.withColumn("status", F.lit("SENT"))


WORK_ORDER_MAPPINGS_SQL = """
SELECT work_order_id, mapping, number AS source_value, out_value FROM (
  SELECT work_order_id, 'SALES_ORDER' AS mapping, number, trim(sales_order) AS out_value FROM work_orders WHERE status = 'S'
  UNION ALL
  SELECT work_order_id, 'COST_CENTER', number, trim(cost_center) FROM work_orders WHERE status = 'S')
WHERE out_value IS NOT NULL AND out_value <> ''
"""


# --------------------------------------------------------------------------- employees

EMPLOYEE_VALUE_SETS = {"TVRTKA A": "SUB_A", "TVRTKA B": "SUB_B", "TVRTKA C": "SUB_C"}


def employee_segment_values(spark: SparkSession, root: str,
                            company_sets: Mapping[str, str] = EMPLOYEE_VALUE_SETS) -> DataFrame:
    """Employees not loaded yet as account-segment values, routed to a value set by company;
    an unmapped company rejects the row."""
    e = read_table(spark, root, "employees").where(F.coalesce(F.col("status") != "S", F.lit(True)))
    vs = rules.map_code(upper_trim("company"), company_sets)
    return e.select("person_id", vs.alias("value_set"), F.concat(F.lit("1"), "employee_number").alias("value"),
                    F.col("full_name").alias("description"),
                    F.when(vs.isNull(), F.lit("ERROR")).otherwise(F.lit("PENDING")).alias("status"),
                    F.when(vs.isNull(), F.lit("unmapped company")).alias("error"))


EMPLOYEE_SEGMENT_VALUES_SQL = """
SELECT person_id, vs AS value_set, '1' || employee_number AS value, full_name AS description,
       CASE WHEN vs IS NULL THEN 'ERROR' ELSE 'PENDING' END AS status,
       CASE WHEN vs IS NULL THEN 'unmapped company' END AS error
FROM (SELECT *, CASE upper(trim(company)) WHEN 'TVRTKA A' THEN 'SUB_A' WHEN 'TVRTKA B' THEN 'SUB_B'
                                          WHEN 'TVRTKA C' THEN 'SUB_C' END AS vs
      FROM employees WHERE status IS DISTINCT FROM 'S')
"""
