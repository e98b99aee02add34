"""Supplier migration: site terms, tax codes, payment methods, site copies, bank accounts, load set.

The functions take the supplier, site and bank DataFrames as arguments.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpflow.functions.scalars import upper_trim
from erpflow.operators import rules

# Business-unit rules for supplier sites: invoice routing, match level, and holds.
BU_RULES = {
    201: {"routing": "CENTRAL_AP", "match": "3-WAY", "hold_all": False, "hold_unmatched": True},
    202: {"routing": "LOCAL_AP", "match": "2-WAY", "hold_all": False, "hold_unmatched": False},
    203: {"routing": "LOCAL_AP", "match": "3-WAY", "hold_all": True, "hold_unmatched": False},
    204: {"routing": "CENTRAL_AP", "match": "4-WAY", "hold_all": False, "hold_unmatched": False},
}
# Legacy currencies replaced in the target.
CURRENCY_REPLACEMENTS = {"HRK": "EUR", "CSD": "RSD"}


def _bu_map(key: str, bu_rules: Mapping[int, Mapping]) -> F.Column:
    items = []
    for bu, r in bu_rules.items():
        items += [F.lit(bu), F.lit(r[key])]
    return F.try_element_at(F.create_map(*items), F.col("org_id").cast("int"))


def site_terms(sites: DataFrame, bu_rules: Mapping[int, Mapping] = BU_RULES) -> DataFrame:
    """Site code (15 characters of the name), target currency, routing and match level by
    business unit, flag defaults, and the hold reason: all invoices, then unmatched,
    then unvalidated, else the supplier's own."""
    code = F.substring(F.trim("site_name"), 1, 15)
    cur = rules.remap(upper_trim("currency"), CURRENCY_REPLACEMENTS)
    hold = (F.when(F.coalesce(_bu_map("hold_all", bu_rules), F.lit(False)), F.lit("ALL"))
            .when(F.coalesce(_bu_map("hold_unmatched", bu_rules), F.lit(False)), F.lit("UNMATCHED"))
            .when(~F.coalesce(F.col("validated"), F.lit(False)), F.lit("UNVALIDATED"))
            .otherwise(F.col("hold_reason")))
    return sites.select("vendor_site_id", "vendor_id", "org_id", code.alias("site_code"), cur.alias("currency"),
                        _bu_map("routing", bu_rules).alias("routing"), _bu_map("match", bu_rules).alias("match_level"),
                        F.coalesce("pay_on_receipt", F.lit(False)).alias("pay_on_receipt"),
                        F.coalesce("purchasing_site", F.lit(True)).alias("purchasing_site"),
                        F.coalesce("pay_site", F.lit(True)).alias("pay_site"), hold.alias("hold_reason"),
                        F.when(_bu_map("routing", bu_rules).isNull(), F.lit("unmapped business unit")).alias("error"))


def tax_codes(sites: DataFrame, suppliers: DataFrame, tax_map: DataFrame) -> DataFrame:
    """A site's mapped tax code, else its supplier's; at least one must map.  The
    supplier's own mapped code goes to the party tax profile.  The map is reduced to
    one code per legacy code (the greatest), so a repeated entry never duplicates a
    site; Spark broadcasts it only when its measured size allows."""
    m = (tax_map.where(F.col("tax_code").isNotNull()).groupBy(F.col("legacy_code").alias("_lc"))
         .agg(F.max("tax_code").alias("_tc")))
    s = sites.join(m, F.col("tax_code_legacy") == F.col("_lc"), "left").withColumnRenamed("_tc", "site_code").drop("_lc")
    sup = suppliers.select("vendor_id", F.col("tax_code_legacy").alias("_sup_legacy")) \
        .join(m, F.col("_sup_legacy") == F.col("_lc"), "left").select("vendor_id", F.col("_tc").alias("supplier_code"))
    j = s.join(sup, "vendor_id", "left")
    code = F.coalesce("site_code", "supplier_code")
    return j.select("vendor_site_id", "vendor_id", code.alias("tax_code"), F.col("supplier_code").alias("party_tax_code"),
                    F.when(code.isNull(), F.lit("no tax code mapped")).alias("error"))


def payment_methods(sites: DataFrame, recorded: DataFrame, payees: DataFrame, test_pattern: str = "%TEST%") -> DataFrame:
    """The legacy payment method for sites without a ``recorded`` payee, leaving out test names.

    The payee id comes from ``payees``, which the target reports, and is recorded with the
    row; a site that has none there is an error.
    """
    found = payees.groupBy("vendor_site_id").agg(F.min("payee_id").alias("payee_id"))
    todo = (sites.where(~F.coalesce(upper_trim("site_name").like(test_pattern), F.lit(False)))
            .join(recorded.where("payee_id is not null"), "vendor_site_id", "left_anti").join(found, "vendor_site_id", "left"))
    missing = F.col("payee_id").isNull()
    return todo.select("vendor_site_id", "vendor_id", "payment_method", "payee_id",
                       F.when(missing, F.lit("ERROR")).otherwise(F.lit("PENDING")).alias("status"),
                       F.when(missing, F.lit("no payee in the target")).alias("error"))


def clone_sites(sites: DataFrame, listed: DataFrame, to_bu: int, accounts: Mapping[str, str],
                currency: str | None, terms: str | None, existing: DataFrame | None) -> DataFrame:
    """Copies of the listed suppliers' sites (``listed`` holds their ``vendor_id``) in
    another business unit with fixed accounts (and, when given, a new currency and
    terms); sites already copied are skipped."""
    src = sites.join(listed.select("vendor_id").distinct(), "vendor_id", "left_semi")
    src = src.where(F.col("org_id") != to_bu)
    copies = src.select("vendor_id", F.col("vendor_site_id").alias("source_site_id"), "site_name",
                        F.lit(to_bu).cast("long").alias("org_id"),
                        (F.lit(currency) if currency else F.col("currency")).alias("currency"),
                        (F.lit(terms) if terms else F.col("payment_terms")).alias("payment_terms"),
                        *[F.lit(v).alias(k) for k, v in accounts.items()])
    if existing is not None:
        copies = copies.join(existing.select("vendor_id", "site_name", "org_id"), ["vendor_id", "site_name", "org_id"],
                             "left_anti")
    return copies


def bank_accounts(sites: DataFrame, uses: DataFrame, branches: DataFrame, known: DataFrame | None,
                  as_of: dt.date) -> DataFrame:
    """Bank accounts valid at ``as_of`` (inclusive; an open end stays valid) linked to
    a site, or to the supplier when no site is given, within the business unit.
    Branches match by name; a known IBAN is reused (a missing IBAN never matches)."""
    valid = uses.where((F.col("start_date") <= F.lit(as_of))
                       & (F.col("end_date").isNull() | (F.col("end_date") >= F.lit(as_of))))
    site_level = valid.where(F.col("vendor_site_id").isNotNull()).join(
        sites.select("vendor_site_id", "vendor_id", "org_id"), ["vendor_site_id", "vendor_id", "org_id"])
    sup_level = valid.where(F.col("vendor_site_id").isNull()).drop("vendor_site_id").join(
        sites.select("vendor_site_id", "vendor_id", "org_id"), ["vendor_id", "org_id"])
    linked = site_level.unionByName(sup_level.select(*site_level.columns))
    # Branches and known accounts are reduced to one id per name or IBAN (the least)
    # before the joins, so a repeated name never duplicates an account.
    j = linked.join(branches.groupBy("branch_name").agg(F.min("branch_id").alias("branch_id")), "branch_name", "left")
    if known is not None:
        kn = known.groupBy(F.col("iban").alias("_kiban")).agg(F.min("account_id").alias("known_account_id"))
        j = j.join(kn, F.col("iban") == F.col("_kiban"), "left").drop("_kiban")
    else:
        j = j.withColumn("known_account_id", F.lit(None).cast("long"))
    return j.select("use_id", "vendor_id", "vendor_site_id", "org_id", "iban", "currency", "branch_name", "branch_id",
                    "known_account_id",
                    F.when(F.col("known_account_id").isNotNull(), F.lit("REUSE")).otherwise(F.lit("CREATE")).alias("action"),
                    F.when(F.col("branch_id").isNull(), F.lit("branch not found")).alias("error"))


def supplier_load(suppliers: DataFrame, sites: DataFrame, customer_sites: DataFrame, uses: DataFrame,
                  branches: DataFrame, tax_map: DataFrame, contacts: DataFrame, as_of: dt.date,
                  known_accounts: DataFrame | None = None) -> DataFrame:
    """The supplier outbox: tax ids, addresses linked to customer sites (by site
    number and organisation), sites with terms, business-unit assignments with
    liability accounts, contacts (first name defaulting to the last), bank accounts
    and payee links.  Accounts in ``known_accounts`` (``iban``, ``account_id``) are linked, not created."""
    tax = F.to_json(F.struct(F.col("taxpayer_code").alias("TaxpayerId"), F.col("name").alias("SupplierName")))
    out_tax = suppliers.select(F.lit("SUPPLIER_TAX").alias("entity"), F.col("vendor_id").cast("string").alias("key"),
                               tax.alias("payload"), F.lit(None).cast("string").alias("error"))
    # One customer site per (site number, organisation), the least id, so a repeated
    # number never duplicates a supplier address.
    cust = customer_sites.groupBy(F.col("site_number").alias("_sn"), F.col("org_id").alias("_org")) \
        .agg(F.min("site_id").alias("customer_site_id"))
    linked = sites.join(cust, (F.col("site_number") == F.col("_sn")) & (F.col("org_id") == F.col("_org")), "left") \
        .drop("_sn", "_org")
    addr = F.to_json(F.struct(F.col("site_number").alias("PartySiteNumber"), F.col("customer_site_id").alias("PartySiteId"),
                              rules.address_language(rules.corrected_country("country", F.lit(None))).alias("Language")))
    out_addr = linked.select(F.lit("SUPPLIER_ADDRESS").alias("entity"), F.col("vendor_site_id").cast("string").alias("key"),
                             addr.alias("payload"), F.lit(None).cast("string").alias("error"))
    terms = site_terms(sites)
    out_site = terms.select(F.lit("SUPPLIER_SITE").alias("entity"), F.col("vendor_site_id").cast("string").alias("key"),
                            F.to_json(F.struct("site_code", "currency", "routing", "match_level", "hold_reason")).alias("payload"),
                            "error")
    liability = rules.account_string([F.lit("1"), F.lit("220100"), F.lit("0"), F.lit("0"), F.lit("0"), F.lit("0"),
                                      F.lit("0")])
    out_bu = sites.select(F.lit("SUPPLIER_ASSIGNMENT").alias("entity"), F.col("vendor_site_id").cast("string").alias("key"),
                          F.to_json(F.struct(F.col("org_id").alias("ClientBU"), liability.alias("LiabilityDistribution")))
                          .alias("payload"), F.lit(None).cast("string").alias("error"))
    out_contact = contacts.select(F.lit("SUPPLIER_CONTACT").alias("entity"), F.col("contact_id").cast("string").alias("key"),
                                  F.to_json(F.struct(F.coalesce("first_name", "last_name").alias("FirstName"),
                                                     F.col("last_name").alias("LastName"))).alias("payload"),
                                  F.lit(None).cast("string").alias("error"))
    bank = bank_accounts(sites, uses, branches, known_accounts, as_of)
    # An account is created once, whatever number of sites and uses it has; each site links to it.
    bank = bank.withColumn("account", F.coalesce("iban", F.concat(F.lit("use "), F.col("use_id").cast("string"))))
    out_bank = bank.where("action = 'CREATE'").groupBy("account").agg(F.min(F.struct("use_id", "iban", "currency", "branch_id", "error")).alias("_b")).select(
        F.lit("BANK_ACCOUNT").alias("entity"), F.col("account").alias("key"),
        F.to_json(F.struct("_b.iban", "_b.currency", "_b.branch_id")).alias("payload"), "_b.error")
    out_payee = bank.select("vendor_id", "vendor_site_id", "account", "known_account_id").distinct().select(
        F.lit("PAYEE_LINK").alias("entity"), F.concat_ws(":", F.col("vendor_site_id").cast("string"), "account").alias("key"),
        F.to_json(F.struct("vendor_id", "vendor_site_id", "account", "known_account_id")).alias("payload"), F.lit(None).cast("string").alias("error"))
    codes = tax_codes(sites, suppliers, tax_map)
    out_code = codes.select(F.lit("SITE_TAX_CODE").alias("entity"), F.col("vendor_site_id").cast("string").alias("key"),
                            F.to_json(F.struct("tax_code")).alias("payload"), "error")
    parts = [out_tax, out_addr, out_site, out_bu, out_contact, out_bank, out_payee, out_code]
    res = parts[0]
    for p in parts[1:]:
        res = res.unionByName(p)
    return res.withColumn("status", F.when(F.col("error").isNull(), F.lit("PENDING")).otherwise(F.lit("ERROR")))
