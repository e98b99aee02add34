"""Customer migration: load waves, reply write-back, readiness, create/update plans and patches.

The load states tell which parties, sites and accounts the target holds; they drive
what each wave sends and what is patched afterwards.  Replies in the call log echo the
legacy party id (possibly with the rehearsal prefix) next to the id the target assigned.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.functions.scalars import concat_nullable, upper_trim
from erpflow.operators import merge, rules
from erpflow.operators.lookups import first_match, match_prefixed_ids
from erpflow.operators.ordering import ordinal
from erpflow.session import checkpoint_root
from erpflow.sources import documents as docs
from erpflow.sources import outbound as out
from erpflow.sources.tables import read_table

# Business units whose accounts migrate (legacy organisation id -> target unit name).
MAPPED_UNITS = {"201": "BU_HR", "202": "BU_RS", "203": "BU_BA", "204": "BU_SI"}
DEFAULT_ACTIVATION = dt.datetime(1998, 1, 1)


def _sites(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "party_sites")


def reply_outcomes(calls: DataFrame, parties: DataFrame) -> DataFrame:
    """What each reply says of a party: ``target_id``, ``status`` (DONE or ERROR) and ``message``.

    A failed reply counts for the party whose id it echoes; one without an id is left out.
    """
    replies = docs.classify_responses(calls.where(F.col("service") == "CUSTOMER_ACCOUNTS"))
    done = docs.shred_json_records(replies.where("success").select("call_id", "text"), "text").where("kind = 'account'")
    failed = replies.where("not success").select(
        "call_id", F.lit(0).alias("pos"), docs.response_field(F.col("text"), "OrigSystemReference").alias("orig_ref"),
        F.lit(None).cast("bigint").alias("target_id"))
    echoed = done.select("call_id", "pos", "orig_ref", F.col("id").alias("target_id")).unionByName(failed)
    known = match_prefixed_ids(echoed.where("orig_ref is not null"), "orig_ref", parties.select("party_id"), "party_id")
    return known.join(replies.select("call_id", "called_at", "success", "message"), "call_id").select(
        "party_id", "called_at", "call_id", "pos", "target_id",
        F.when(F.col("success"), F.lit("DONE")).otherwise(F.lit("ERROR")).alias("status"), "message")


def apply_load_replies(spark: SparkSession, root: str) -> DataFrame:
    """Party outbox rows with the target id, status and message written back from the
    latest reply that echoes each party's id."""
    parties = _sites(spark, root).select("party_id", "party_name").distinct()
    outbox = parties.withColumn("target_id", F.lit(None).cast("bigint")).withColumn("status", F.lit("SENT")) \
        .withColumn("message", F.lit(None).cast("string"))
    return merge.apply_responses(outbox, reply_outcomes(read_table(spark, root, "call_log"), parties), ["party_id"],
                                 ["called_at", "call_id", "pos"], ["target_id", "status", "message"])


def load_states(state: DataFrame, entity: str, key: str) -> DataFrame:
    """``key``, ``target_id`` and ``load_status`` (loaded S, failed E, left out X), one row per record;
    a record that loaded once counts as loaded."""
    rank = F.when(F.col("status") == "S", 2).when(F.col("status") == "X", 1).otherwise(0)
    latest = state.where((F.col("entity") == entity) & F.col(key).isNotNull()).groupBy(key).agg(
        F.max(F.struct(rank.alias("rank"), "target_id", "status")).alias("_s"))
    return latest.select(key, F.col("_s.target_id").alias("target_id"), F.col("_s.status").alias("load_status"))


def loaded(state: DataFrame, entity: str, key: str) -> DataFrame:
    """``key`` and ``target_id`` of the records that the target holds."""
    return load_states(state, entity, key).where("load_status = 'S'").drop("load_status")


def customer_scope(sites: DataFrame, units=MAPPED_UNITS) -> DataFrame:
    """Sites of parties that have an active account in a mapped business unit."""
    in_unit = sites.where(rules.is_active("status") & F.col("org_id").cast("string").isin(*units.keys()))
    parties = in_unit.select("party_id").distinct()
    return sites.join(parties, "party_id", "left_semi")


def named_sites(sites: DataFrame) -> DataFrame:
    """Sites with unique names within their party (countdown suffix where names repeat)."""
    dup = sites.groupBy("party_id", "site_name").count().where("count > 1").select("party_id").distinct()
    n = ordinal(sites.join(dup, "party_id", "left_semi"), ["party_id"], ["site_id"], "_k", total_name="_n")
    renamed = n.withColumn("target_site_name", F.concat("site_name", F.lit(" "), (F.col("_n") - F.col("_k")).cast("string"))).drop("_k", "_n")
    return renamed.unionByName(sites.join(dup, "party_id", "left_anti").withColumn("target_site_name", F.col("site_name")))


def customer_waves(sites: DataFrame, uses: DataFrame, state: DataFrame, units=MAPPED_UNITS) -> DataFrame:
    """Outbox rows of the customer migration, one wave per dependency level.

    Wave 1: a party with its addresses, for parties not loaded yet.  Wave 2: party
    sites with their uses, for loaded parties.  Wave 3: accounts with account
    sites and uses in their business unit, once all their party sites have loaded.
    Records that loaded or were left out on purpose are not sent again; failed ones are.
    """
    s = named_sites(customer_scope(sites, units))
    s = s.withColumn("country", rules.corrected_country("country", "state")) \
        .withColumn("language", rules.address_language("country")) \
        .withColumn("activated_at", F.coalesce("activated_at", F.lit(DEFAULT_ACTIVATION)))
    # Every wave reads the named sites, so they are worked out once.
    checkpoint_root(s.sparkSession)
    s = s.checkpoint()
    addr = F.struct(F.col("site_number").alias("SiteNumber"), F.col("address1").alias("Address1"),
                    F.col("city").alias("City"), F.col("country").alias("Country"), F.col("language").alias("Language"))
    parties = out.attach_json(s.select("party_id", "party_name").distinct(), s, ["party_id"], ["site_id"], out.json_document(addr), "addresses")
    settled = load_states(state, "PARTY", "party_id").where("load_status in ('S', 'X')")
    wave1 = parties.join(settled, "party_id", "left_anti").select(
        F.lit("PARTY").alias("entity"), F.col("party_id").cast("string").alias("key"), F.lit(1).alias("wave"),
        F.lit("CREATE").alias("action"),
        out.json_document(F.struct(F.col("party_id").cast("string").alias("OrigSystemReference"),
                                   F.col("party_name").alias("OrganizationName")),
                          {"addresses": F.col("addresses")}).alias("payload"))
    use_doc = F.struct(F.col("use_code").alias("SiteUseType"), F.col("is_primary").alias("PrimaryFlag"))
    s = out.attach_json(s, uses.where(rules.is_active("status")), ["site_id"], ["use_id"], out.json_document(use_doc), "uses")
    site_states = load_states(state, "PARTY_SITE", "site_id").drop("target_id")
    ls = s.join(loaded(state, "PARTY", "party_id"), "party_id").join(site_states, "site_id", "left")
    waiting = ls.where("load_status is null or load_status not in ('S', 'X')")
    wave2 = waiting.select(
        F.lit("PARTY_SITE").alias("entity"), F.col("site_id").cast("string").alias("key"), F.lit(2).alias("wave"),
        F.lit("CREATE").alias("action"),
        out.json_document(F.struct(F.col("target_id").alias("PartyId"), F.col("site_number").alias("PartySiteNumber"),
                                   F.col("target_site_name").alias("PartySiteName"),
                                   F.date_format("activated_at", "yyyy-MM-dd").alias("StartDateActive")),
                          {"partySiteUses": F.col("uses")}).alias("payload"))
    acct_site = F.struct(F.col("site_number").alias("PartySiteNumber"),
                         rules.map_code(F.col("org_id").cast("string"), units).alias("SetName"))
    ready = ls.where("load_status = 'S'").join(waiting.select("account_id").distinct(), "account_id", "left_anti").join(
        load_states(state, "ACCOUNT", "account_id").where("load_status in ('S', 'X')"), "account_id", "left_anti")
    accts = out.attach_json(ready.select("account_id", "party_id", "target_id").distinct(), ready, ["account_id"], ["site_id"],
                            out.json_document(acct_site, {"siteUses": F.col("uses")}), "sites")
    wave3 = accts.select(
        F.lit("ACCOUNT").alias("entity"), F.col("account_id").cast("string").alias("key"), F.lit(3).alias("wave"),
        F.lit("CREATE").alias("action"),
        out.json_document(F.struct(F.col("target_id").alias("PartyId"),
                                   F.col("account_id").cast("string").alias("OrigSystemReference"),
                                   F.lit("R").alias("CustomerType")),
                          {"sites": F.col("sites")}).alias("payload"))
    return wave1.unionByName(wave2).unionByName(wave3).withColumn("status", F.lit("PENDING"))


def customer_load_set(spark: SparkSession, root: str) -> DataFrame:
    """Customer migration outbox: parties with addresses, party sites with uses, and
    accounts with sites and uses, each wave released by the one before."""
    return customer_waves(_sites(spark, root), read_table(spark, root, "site_uses"), read_table(spark, root, "load_state"))


def tax_profiles(sites: DataFrame, state: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Party tax profiles with registration number, and site profiles with tax zone, for loaded
    records.  Profiles in ``existing`` (``entity``, ``key``) are left out."""
    first = first_match(sites.where(rules.is_active("status")), ["party_id"], ["site_id"], ["country", "tax_id"])
    party = first.join(loaded(state, "PARTY", "party_id"), "party_id").select(
        F.lit("PARTY_TAX_PROFILE").alias("entity"), F.col("party_id").alias("key"), "target_id",
        concat_nullable("country", "tax_id").alias("registration"), F.lit(None).cast("string").alias("zone"))
    s = sites.join(loaded(state, "PARTY_SITE", "site_id"), "site_id").withColumn("_c", rules.corrected_country("country", "state"))
    site = s.select(F.lit("SITE_TAX_PROFILE").alias("entity"), F.col("site_id").alias("key"), "target_id",
                    concat_nullable("country", "tax_id").alias("registration"), rules.tax_zone("_c").alias("zone"))
    both = party.unionByName(site)
    return both if existing is None else both.join(existing, ["entity", "key"], "left_anti")


def customer_tax_profiles(spark: SparkSession, root: str, existing: DataFrame | None = None) -> DataFrame:
    """Tax profiles of the loaded parties and sites, but for those in ``existing`` (``entity``, ``key``)."""
    return tax_profiles(_sites(spark, root), read_table(spark, root, "load_state"), existing)


def next_children(sites: DataFrame, uses: DataFrame, state: DataFrame) -> DataFrame:
    """Active site uses whose party site is loaded and whose account site is not, and the
    accounts not loaded yet that have such a use."""
    parents = sites.select("site_id", "account_id").join(loaded(state, "PARTY_SITE", "site_id"), "site_id", "left_semi")
    ready = (uses.where(rules.is_active("status")).join(parents, "site_id")
             .join(loaded(state, "ACCOUNT_SITE", "site_id"), "site_id", "left_anti"))
    children = ready.select(F.lit("SITE_USE").alias("kind"), F.col("use_id").alias("id"), "site_id", "account_id")
    accounts = (ready.select("account_id").distinct().join(loaded(state, "ACCOUNT", "account_id"), "account_id", "left_anti")
                .select(F.lit("ACCOUNT").alias("kind"), F.col("account_id").alias("id"),
                        F.lit(None).cast("bigint").alias("site_id"), "account_id"))
    return children.unionByName(accounts)


def ready_children(spark: SparkSession, root: str) -> DataFrame:
    """Site uses and accounts that the loaded party sites release for the next wave."""
    return next_children(_sites(spark, root), read_table(spark, root, "site_uses"), read_table(spark, root, "load_state"))


def plan_actions(source: DataFrame, existing: DataFrame, keys: Sequence[str], compare: Sequence[str]) -> DataFrame:
    """create (no target row), update (a compared value differs, NULL-safely) or
    reuse, per source record."""
    e = existing.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in compare], F.lit(True).alias("_exists"))
    j = source.join(e, list(keys), "left")
    differs = F.lit(False)
    for c in compare:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_t_{c}"))
    action = F.when(F.col("_exists").isNull(), F.lit("create")).when(differs, F.lit("update")).otherwise(F.lit("reuse"))
    return j.withColumn("action", action).drop("_exists", *[f"_t_{c}" for c in compare])


def plan_create_or_update(spark: SparkSession, root: str) -> DataFrame:
    """create, update or reuse per party, comparing its cities with those of the addresses
    that the target's latest reply lists for it."""
    sites = _sites(spark, root)
    parties = sites.groupBy("party_id").agg(F.array_sort(F.collect_set("city")).alias("cities"))
    calls = read_table(spark, root, "call_log")
    held = (reply_outcomes(calls, parties).where("target_id is not null").groupBy("party_id")
            .agg(F.max(F.struct("called_at", "call_id", "pos", "target_id")).alias("_r"))
            .select("party_id", "_r.call_id", "_r.target_id"))
    ok = calls.where((F.col("service") == "CUSTOMER_ACCOUNTS") & F.col("status_code").isin(200, 201))
    addresses = docs.shred_json_records(ok.select("call_id", "body")).where("kind = 'address'").select(
        "call_id", F.col("parent_id").alias("target_id"), "city")
    target = (held.join(addresses, ["call_id", "target_id"], "left").groupBy("party_id", "target_id")
              .agg(F.array_sort(F.collect_set("city")).alias("cities")))
    planned = plan_actions(parties, target.drop("target_id"), ["party_id"], ["cities"])
    return planned.join(target.select("party_id", "target_id"), "party_id", "left").select(
        "party_id", "cities", "target_id", "action")


def bulk_patch_set(spark: SparkSession, root: str, test_pattern: str = "%TEST%") -> DataFrame:
    """One change per loaded entity: a default profile for each loaded party,
    deactivation of inactive sites, receipt routing for primary bill-to sites, and
    renaming of rehearsal loads whose name matches ``test_pattern``."""
    sites = _sites(spark, root)
    state = read_table(spark, root, "load_state")
    s = sites.join(loaded(state, "PARTY", "party_id"), "party_id")
    s_sites = sites.join(loaded(state, "PARTY_SITE", "site_id"), "site_id")
    uses = read_table(spark, root, "site_uses")
    primary_bill = uses.where((F.col("use_code") == "BILL_TO") & F.col("is_primary")).select("site_id").distinct()
    profile = s.select("party_id", "target_id").distinct().select(
        F.lit("PARTY").alias("entity"), F.col("party_id").alias("key"), "target_id", F.lit("DEFAULT_PROFILE").alias("change"),
        out.json_document(F.struct(F.lit("DEFAULT").alias("ProfileClassName"))).alias("payload"))
    deact = s_sites.where(~rules.is_active("status")).select(
        F.lit("PARTY_SITE").alias("entity"), F.col("site_id").alias("key"), "target_id", F.lit("DEACTIVATE").alias("change"),
        out.json_document(F.struct(F.lit("I").alias("Status"))).alias("payload"))
    routing = s_sites.join(primary_bill, "site_id", "left_semi").select(
        F.lit("PARTY_SITE").alias("entity"), F.col("site_id").alias("key"), "target_id", F.lit("RECEIPT_ROUTING").alias("change"),
        out.json_document(F.struct(F.lit("Y").alias("ReceiptMethodDefault"))).alias("payload"))
    rename = s.where(upper_trim("party_name").like(test_pattern)).select("party_id", "target_id", "party_name").distinct() \
        .select(F.lit("PARTY").alias("entity"), F.col("party_id").alias("key"), "target_id", F.lit("RENAME").alias("change"),
                out.json_document(F.struct(F.concat(F.lit("ZZ_"), F.col("party_name")).alias("OrganizationName")))
                .alias("payload"))
    return profile.unionByName(deact).unionByName(routing).unionByName(rename)


def account_relations(sites: DataFrame, uses: DataFrame) -> DataFrame:
    """``account_id`` and the ``related_account_id`` that pays for it: the account of another
    site's bill-to use that one of its active ship-to uses names."""
    placed = uses.where(rules.is_active("status")).join(sites.select("site_id", "account_id"), "site_id")
    payers = placed.where("use_code = 'BILL_TO'").select(F.col("use_id").alias("bill_to_use_id"),
                                                         F.col("account_id").alias("related_account_id"))
    return (placed.where("use_code = 'SHIP_TO'").select("account_id", "bill_to_use_id").join(payers, "bill_to_use_id")
            .where("account_id != related_account_id").select("account_id", "related_account_id").distinct())


def redirected_orders(orders: DataFrame, sites: DataFrame, uses: DataFrame, relations: DataFrame) -> DataFrame:
    """Send each order's bill to the account related to the buyer's, at its first active bill-to use.

    The buyer's account is its first active one in the order's business unit; of several
    related accounts the first active one counts.  Without a relation the order stays as it is.
    """
    active = sites.where(rules.is_active("status"))
    account = first_match(active, ["party_id", "org_id"], ["account_id"], ["account_id"]) \
        .withColumnRenamed("party_id", "customer_id")
    bill_to = uses.where((F.col("use_code") == "BILL_TO") & rules.is_active("status"))
    payer_uses = first_match(active.select("site_id", "account_id").join(bill_to.select("site_id", "use_id"), "site_id"),
                             ["account_id"], ["use_id"], ["use_id"]).withColumnRenamed("account_id", "related_account_id")
    payers = first_match(relations.join(payer_uses, "related_account_id"), ["account_id"], ["related_account_id"],
                         ["related_account_id", "use_id"])
    j = orders.join(account, ["customer_id", "org_id"], "left").join(payers, "account_id", "left")
    new = F.coalesce("use_id", "bill_to_use_id")
    return j.select("header_id", "customer_id", "account_id", "related_account_id",
                    F.col("bill_to_use_id").alias("old_bill_to_use_id"), new.alias("bill_to_use_id"),
                    (~new.eqNullSafe(F.col("bill_to_use_id"))).alias("redirected"))


def redirect_bill_to(spark: SparkSession, root: str) -> DataFrame:
    """Orders with their bill-to, redirected where another account pays for the buyer's."""
    sites, uses = _sites(spark, root), read_table(spark, root, "site_uses")
    orders = read_table(spark, root, "order_heads").select("header_id", "customer_id", "org_id", "bill_to_use_id")
    return redirected_orders(orders, sites, uses, account_relations(sites, uses))
