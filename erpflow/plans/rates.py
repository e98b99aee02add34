"""Exchange rates: daily rate lists to a rate table, the bulk rate file, and load verification."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.functions.scalars import parse_locale_number
from erpflow.operators import merge
from erpflow.operators.ordering import pick_per_key
from erpflow.sources.tables import read_table

RATE_KEY = ["rate_date", "currency", "rate_type"]
RATE_COLS = ["rate_date", "currency", "rate_type", "unit", "buying", "middle", "selling", "feed_id"]
# Field names of one element of the published daily list.
FEED_FIELDS = {"rate_date": "datum_primjene", "currency": "valuta", "unit": "jedinica",
               "buying": "kupovni_tecaj", "middle": "srednji_tecaj", "selling": "prodajni_tecaj"}


def rate_rows(feed: DataFrame, rate_types: Sequence[str] = ("DAILY", "BANK"),
              fields: dict = FEED_FIELDS) -> DataFrame:
    """Every published element, once per rate type, with its document and position."""
    schema = "ARRAY<STRUCT<" + ", ".join(f"{v}: STRING" for v in fields.values()) + ">>"
    e = feed.select("feed_id", "published_at",
                    F.posexplode_outer(F.from_json("body", schema, {"mode": "PERMISSIVE"})).alias("pos", "_e"))
    # Outer form and a filter after it: the body is parsed once, not again in an inferred filter.
    e = e.where(F.col("pos").isNotNull()).select("feed_id", "published_at", "pos",
                 F.call_function("try_to_date", F.col(f"_e.{fields['rate_date']}"), F.lit("yyyy-MM-dd")).alias("rate_date"),
                 F.trim(F.col(f"_e.{fields['currency']}")).alias("currency"),
                 F.col(f"_e.{fields['unit']}").try_cast("int").alias("unit"),
                 *[parse_locale_number(F.col(f"_e.{fields[k]}")).alias(k) for k in ("buying", "middle", "selling")])
    e = e.where(F.col("rate_date").isNotNull() & F.col("currency").isNotNull())
    return e.withColumn("rate_type", F.explode(F.array(*[F.lit(t) for t in rate_types])))


def ingest(feed: DataFrame, rate_types: Sequence[str] = ("DAILY", "BANK")) -> DataFrame:
    """One rate per (date, currency, type): the first publication of a day wins."""
    first = pick_per_key(rate_rows(feed, rate_types), RATE_KEY, ["published_at", "feed_id", "pos"], latest=False)
    return first.select(*RATE_COLS)


def ingest_fx_rates(spark: SparkSession, root: str) -> DataFrame:
    """Daily rate lists as buying, middle and selling rates per date, currency and type."""
    return ingest(read_table(spark, root, "fx_feed"))


def insert_rates(rate_table: DataFrame, new_rates: DataFrame) -> DataFrame:
    """Add rates whose key is not stored yet; stored rates never change."""
    return merge.insert_if_absent(rate_table.select(*RATE_COLS), new_rates.select(*RATE_COLS), RATE_KEY, ["feed_id"])


_FEED_SQL = """
WITH j AS (SELECT feed_id, published_at,
             from_json(body, '[{"datum_primjene":"VARCHAR","valuta":"VARCHAR","jedinica":"VARCHAR","kupovni_tecaj":"VARCHAR","srednji_tecaj":"VARCHAR","prodajni_tecaj":"VARCHAR"}]') AS a
           FROM fx_feed),
e AS (SELECT feed_id, published_at, unnest(a) AS x, generate_subscripts(a, 1) AS pos FROM j),
p AS (SELECT feed_id, published_at, pos, TRY_CAST(x.datum_primjene AS DATE) AS rate_date, trim(x.valuta) AS currency,
             TRY_CAST(x.jedinica AS INTEGER) AS unit,
             @BUYING@ AS buying, @MIDDLE@ AS middle, @SELLING@ AS selling FROM e),
r AS (SELECT p.*, t.rate_type FROM p, (VALUES ('DAILY'), ('BANK')) t(rate_type)
      WHERE rate_date IS NOT NULL AND currency IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY rate_date, currency, rate_type ORDER BY published_at, feed_id, pos) = 1)
"""


def _num(field: str) -> str:
    t = (f"(CASE WHEN contains(trim(x.{field}), ',') THEN replace(replace(trim(x.{field}), '.', ''), ',', '.') "
         f"ELSE trim(x.{field}) END)")
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST({t} AS DECIMAL(18,6)) END")


RATES_CTE_SQL = (_FEED_SQL.replace("@BUYING@", _num("kupovni_tecaj")).replace("@MIDDLE@", _num("srednji_tecaj"))
                 .replace("@SELLING@", _num("prodajni_tecaj")))

INGEST_FX_RATES_SQL = RATES_CTE_SQL + """
SELECT rate_date, currency, rate_type, unit, buying, middle, selling, feed_id FROM r
"""


def export_rows(rates: DataFrame, as_of: dt.date, rate_type: str = "DAILY", base: str = "EUR") -> DataFrame:
    """That day's rates from the base currency and back, rounded half up to 8 places."""
    r = rates.where((F.col("rate_type") == rate_type) & (F.col("rate_date") == F.lit(as_of))
                    & F.col("middle").isNotNull() & (F.col("middle") != 0))
    unit = F.col("unit").cast("decimal(10,0)")
    return r.select(F.lit(base).alias("from_currency"), "currency", "rate_date",
                    F.round(F.col("middle") / unit, 8).cast("decimal(18,8)").alias("rate"),
                    F.round(unit / F.col("middle"), 8).cast("decimal(18,8)").alias("inverse_rate"),
                    F.col("rate_type"))


def daily_rate_export(spark: SparkSession, root: str, as_of: dt.date = dt.date(2024, 6, 28),
                      rate_type: str = "DAILY") -> DataFrame:
    """One day's rates from euro and back, as rows of the bulk rate file."""
    return export_rows(ingest_fx_rates(spark, root), as_of, rate_type).drop("rate_type")


DAILY_RATE_EXPORT_SQL = RATES_CTE_SQL + """
SELECT 'EUR' AS from_currency, currency, rate_date,
  CAST((2 * CAST(middle * 1000000 AS HUGEINT) * 100 + unit) // (2 * unit) / 100000000.0 AS DECIMAL(18,8)) AS rate,
  CAST((2 * CAST(unit AS HUGEINT) * 100000000000000 + CAST(middle * 1000000 AS HUGEINT))
       // (2 * CAST(middle * 1000000 AS HUGEINT)) / 100000000.0 AS DECIMAL(18,8)) AS inverse_rate
FROM r WHERE rate_type = 'DAILY' AND rate_date = DATE '2024-06-28' AND middle IS NOT NULL AND middle <> 0
"""


def rate_file_lines(export: DataFrame) -> DataFrame:
    """Lines of the bulk rate file: seven unquoted fields, each followed by a comma."""
    d = F.date_format("rate_date", "yyyy/MM/dd")
    fields = [F.col("from_currency"), F.col("currency"), d, d, F.col("rate_type"),
              F.col("rate").cast("string"), F.col("inverse_rate").cast("string")]
    return export.select(F.concat(*[F.concat(f, F.lit(",")) for f in fields]).alias("value"))


def write_rate_file(export: DataFrame, path: str) -> None:
    """Write the rate file with CR line ends (one text file per task; a cluster
    loader concatenates the parts)."""
    rate_file_lines(export).write.mode("overwrite").option("lineSep", "\r").text(path)


def mark_sent(rates: DataFrame, export: DataFrame) -> DataFrame:
    """Rate table with exported keys marked SENT (others PENDING)."""
    keys = export.select("currency", "rate_date", "rate_type").withColumn("_sent", F.lit(True))
    j = rates.join(keys, ["currency", "rate_date", "rate_type"], "left")
    return j.withColumn("status", F.when(F.col("_sent"), F.lit("SENT")).otherwise(F.lit("PENDING"))).drop("_sent")


def verify(local: DataFrame, remote: DataFrame) -> DataFrame:
    """Mark a local rate DONE when its currency, date and type appear in the target;
    values are not compared."""
    keys = remote.select("currency", "rate_date", "rate_type").distinct().withColumn("_found", F.lit(True))
    j = local.join(keys, ["currency", "rate_date", "rate_type"], "left")
    return j.withColumn("status", F.when(F.col("_found"), F.lit("DONE")).otherwise(F.col("status"))).drop("_found")


def loaded_rates_from_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a rate file back as the target's view of what loaded."""
    t = spark.read.option("lineSep", "\r").text(path)
    parts = F.split("value", ",")
    return t.select(parts.getItem(1).alias("currency"),
                    F.call_function("try_to_date", parts.getItem(2), F.lit("yyyy/MM/dd")).alias("rate_date"),
                    parts.getItem(4).alias("rate_type"))


def verify_loaded_rates(rates: DataFrame, target: DataFrame, as_of: dt.date = dt.date(2024, 6, 28)) -> DataFrame:
    """The day's rates: SENT if exported, PENDING if not, and DONE if ``target``, the rates that
    the target system reports, has their currency, date and type."""
    day = rates.where(F.col("rate_date") == F.lit(as_of))
    return verify(mark_sent(day, export_rows(day, as_of)), target).select("rate_date", "currency", "rate_type", "middle", "status")


def run_fx_rate_import(spark: SparkSession, root: str, rates_root: str, file_path: str,
                       as_of: dt.date = dt.date(2024, 6, 28)) -> DataFrame:
    """The daily rate run: ingest new keys into the rate table, write the day's rate
    file, then verify what the target loaded from that file."""
    from erpflow.sources.mirror import read_current, write_version
    new = ingest_fx_rates(spark, root)
    current = read_current(spark, rates_root)
    table = new if current is None else insert_rates(current, new)
    table_path = write_version(table, rates_root)
    table = spark.read.parquet(table_path)
    export = export_rows(table, as_of)
    write_rate_file(export, file_path)
    return verify(mark_sent(table.where(F.col("rate_date") == F.lit(as_of)), export),
                  loaded_rates_from_file(spark, file_path))


def fx_rate_import(rates: DataFrame, target: DataFrame, as_of: dt.date = dt.date(2024, 6, 28)) -> DataFrame:
    """The daily rate run as one plan: the day's rates with their status after verification
    against ``target``, and the rate-file line of each exported one."""
    lines = rate_file_lines(export_rows(rates, as_of)).select(
        F.split("value", ",").getItem(1).alias("currency"), F.split("value", ",").getItem(4).alias("rate_type"),
        F.col("value").alias("file_line"))
    return verify_loaded_rates(rates, target, as_of).join(lines, ["currency", "rate_type"], "left")
