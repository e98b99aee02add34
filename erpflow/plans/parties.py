"""Customer parties, sites and site uses: address rules, tax zones, lookups and site naming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.functions.scalars import concat_nullable
from erpflow.operators import rules
from erpflow.operators.aggregates import duplicate_keys as dup_keys
from erpflow.operators.lookups import Lookup, first_match, lookup_exactly_one as lookup_one
from erpflow.operators.ordering import ordinal
from erpflow.sources.tables import read_table

HOME = "HR"


def _sites(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "party_sites")


def normalize_addresses(spark: SparkSession, root: str, home: str = HOME) -> DataFrame:
    """Corrected site country and the derived address language."""
    s = _sites(spark, root).select("site_id", rules.corrected_country("country", "state", home).alias("country"))
    return s.withColumn("language", rules.address_language("country", home))


NORMALIZE_ADDRESSES_SQL = """
SELECT site_id, c AS country, CASE WHEN c = 'HR' THEN 'HR' WHEN c IN ('DE', 'AT') THEN 'D' ELSE 'US' END AS language
FROM (SELECT site_id, CASE WHEN country = 'HR' AND state IS NOT NULL AND state <> 'HR' THEN state
                           WHEN country = 'CS' THEN 'XK' ELSE country END AS c FROM party_sites)
"""


def classify_tax_zone(spark: SparkSession, root: str, home: str = HOME) -> DataFrame:
    """Domestic, EU or third-country tax zone of each site from its corrected country."""
    s = _sites(spark, root).select("site_id", rules.corrected_country("country", "state", home).alias("country"))
    return s.withColumn("zone", rules.tax_zone("country", home))


CLASSIFY_TAX_ZONE_SQL = """
SELECT site_id, c AS country,
  CASE WHEN c IS NULL THEN NULL WHEN c = 'HR' THEN 'DOMESTIC'
       WHEN c IN ('AT','BE','BG','CY','CZ','DE','DK','EE','ES','FI','FR','GR','HR','HU','IE','IT','LT','LU','LV',
                  'MT','NL','PL','PT','RO','SE','SI','SK') THEN 'EU' ELSE 'THIRD' END AS zone
FROM (SELECT site_id, CASE WHEN country = 'HR' AND state IS NOT NULL AND state <> 'HR' THEN state
                           WHEN country = 'CS' THEN 'XK' ELSE country END AS c FROM party_sites)
"""


def registration_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Tax registration number per site: country followed by tax id, a missing part empty."""
    s = _sites(spark, root)
    return s.select("site_id", "party_id", concat_nullable("country", "tax_id").alias("registration"))


REGISTRATION_NUMBERS_SQL = """
SELECT site_id, party_id,
  CASE WHEN country IS NULL AND tax_id IS NULL THEN NULL ELSE coalesce(country, '') || coalesce(tax_id, '') END
    AS registration
FROM party_sites
"""


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Site names used more than once within one party."""
    return dup_keys(_sites(spark, root), ["party_id", "site_name"])


DUPLICATE_KEYS_SQL = """
SELECT party_id, site_name, count(*) AS occurrences FROM party_sites GROUP BY ALL HAVING count(*) > 1
"""


def disambiguate_site_names(spark: SparkSession, root: str) -> DataFrame:
    """Unique site names within a party: when any name repeats, every site of the party
    gets a space and a countdown from n-1 (first by site id) to 0.

    Only the sites of such parties are numbered, with the skew-safe ordinal, so a party with
    a huge number of sites is split across tasks.
    """
    s = _sites(spark, root).select("site_id", "party_id", "site_name")
    affected = dup_keys(s, ["party_id", "site_name"]).select("party_id").distinct()
    numbered = ordinal(s.join(affected, "party_id", "left_semi"), ["party_id"], ["site_id"], "_k", total_name="_n")
    new = F.concat("site_name", F.lit(" "), (F.col("_n") - F.col("_k")).cast("string"))
    rest = s.join(affected, "party_id", "left_anti").withColumn("new_name", F.col("site_name"))
    return numbered.withColumn("new_name", new).unionByName(rest, allowMissingColumns=True).select(*s.columns, "new_name")


DISAMBIGUATE_SITE_NAMES_SQL = """
WITH a AS (SELECT DISTINCT party_id FROM party_sites GROUP BY party_id, site_name HAVING count(*) > 1)
SELECT s.site_id, s.party_id, s.site_name,
  CASE WHEN a.party_id IS NOT NULL THEN s.site_name || ' ' ||
       CAST(count(*) OVER (PARTITION BY s.party_id) - row_number() OVER (PARTITION BY s.party_id ORDER BY s.site_id) AS VARCHAR)
       ELSE s.site_name END AS new_name
FROM party_sites s LEFT JOIN a ON s.party_id = a.party_id
"""


def first_active_site(spark: SparkSession, root: str) -> DataFrame:
    """One deterministic active site per party: the smallest active site id."""
    s = _sites(spark, root).where(rules.is_active("status"))
    return first_match(s, ["party_id"], ["site_id"], ["site_id", "site_number", "country"])


FIRST_ACTIVE_SITE_SQL = """
SELECT party_id, site_id, site_number, country
FROM party_sites WHERE upper(trim(status)) = 'A'
QUALIFY row_number() OVER (PARTITION BY party_id ORDER BY site_id) = 1
"""


def link_ship_to_bill_to(spark: SparkSession, root: str) -> DataFrame:
    """Ship-to uses without a bill-to take the one bill-to use of their site."""
    u = read_table(spark, root, "site_uses")
    bills = (u.where(F.col("use_code") == "BILL_TO").groupBy("site_id")
             .agg(F.count(F.lit(1)).alias("_n"), F.min("use_id").alias("_b")))
    ships = u.where(F.col("use_code") == "SHIP_TO").select("use_id", "site_id", "bill_to_use_id")
    j = ships.join(bills, "site_id", "left")
    n = F.coalesce(F.col("_n"), F.lit(0))
    given = F.col("bill_to_use_id").isNotNull()
    return j.select("use_id", "site_id",
                    F.when(given, F.col("bill_to_use_id")).when(n == 1, F.col("_b")).alias("bill_to_use_id"),
                    F.when(given, F.lit("given")).when(n == 1, F.lit("linked")).when(n == 0, F.lit("missing"))
                    .otherwise(F.lit("ambiguous")).alias("source"))


LINK_SHIP_TO_BILL_TO_SQL = """
WITH b AS (SELECT site_id, count(*) AS n, min(use_id) AS b FROM site_uses WHERE use_code = 'BILL_TO' GROUP BY site_id)
SELECT u.use_id, u.site_id,
  CASE WHEN u.bill_to_use_id IS NOT NULL THEN u.bill_to_use_id WHEN coalesce(b.n, 0) = 1 THEN b.b END AS bill_to_use_id,
  CASE WHEN u.bill_to_use_id IS NOT NULL THEN 'given' WHEN coalesce(b.n, 0) = 1 THEN 'linked'
       WHEN coalesce(b.n, 0) = 0 THEN 'missing' ELSE 'ambiguous' END AS source
FROM site_uses u LEFT JOIN b ON u.site_id = b.site_id WHERE u.use_code = 'SHIP_TO'
"""


def lookup_site_attribute(spark: SparkSession, root: str) -> DataFrame:
    """The custom attribute of each order's bill-to use (NULL when absent)."""
    o = read_table(spark, root, "order_heads").select("header_id", "bill_to_use_id")
    u = read_table(spark, root, "site_uses").select(F.col("use_id").alias("bill_to_use_id"), "site_id", "attribute1")
    return o.join(u, "bill_to_use_id", "left").select("header_id", "bill_to_use_id", "site_id", "attribute1")


LOOKUP_SITE_ATTRIBUTE_SQL = """
SELECT o.header_id, o.bill_to_use_id, u.site_id, u.attribute1
FROM order_heads o LEFT JOIN site_uses u ON u.use_id = o.bill_to_use_id
"""


def lookup_exactly_one(spark: SparkSession, root: str) -> DataFrame:
    """Each advance receipt's customer account and bill-to site, reporting every
    lookup that finds none or several."""
    adv = read_table(spark, root, "advance_sheet").select("receipt_id", "customer_id", "org_id")
    sites = _sites(spark, root)
    bill_sites = read_table(spark, root, "site_uses").where(F.col("use_code") == "BILL_TO").select("site_id").distinct()
    active = sites.where(rules.is_active("status")).join(bill_sites, "site_id", "left_semi")
    out = lookup_one(adv, [
        Lookup("account", sites, ["customer_id", "org_id"], ["party_id", "org_id"], "account_id", "account_id"),
        Lookup("site", active, ["customer_id", "org_id"], ["party_id", "org_id"], "site_id", "site_id"),
    ])
    return out.select("receipt_id", "account_id", "site_id", "errors")


LOOKUP_EXACTLY_ONE_SQL = """
WITH acc AS (SELECT party_id, org_id, count(DISTINCT account_id) AS n, min(account_id) AS v FROM party_sites
             WHERE account_id IS NOT NULL GROUP BY ALL),
st AS (SELECT party_id, org_id, count(DISTINCT site_id) AS n, min(site_id) AS v FROM party_sites s
       WHERE upper(trim(status)) = 'A' AND EXISTS (SELECT 1 FROM site_uses u WHERE u.site_id = s.site_id AND u.use_code = 'BILL_TO')
       GROUP BY ALL)
SELECT a.receipt_id, CASE WHEN acc.n = 1 THEN acc.v END AS account_id, CASE WHEN st.n = 1 THEN st.v END AS site_id,
  list_filter([CASE WHEN coalesce(acc.n, 0) = 0 THEN 'account: none' WHEN acc.n > 1 THEN 'account: several' END,
               CASE WHEN coalesce(st.n, 0) = 0 THEN 'site: none' WHEN st.n > 1 THEN 'site: several' END],
              lambda x: x IS NOT NULL) AS errors
FROM advance_sheet a
LEFT JOIN acc ON acc.party_id = a.customer_id AND acc.org_id = a.org_id
LEFT JOIN st ON st.party_id = a.customer_id AND st.org_id = a.org_id
"""
