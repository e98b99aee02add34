"""Customer migration on small rows.  Parties, sites, accounts and replies are made up for the test."""

import datetime as dt

from erpflow.plans import customers

AT = dt.datetime(2024, 1, 1)


def _sites(spark, rows):
    """Rows (site_id, party_id, account_id, status)."""
    return spark.createDataFrame(
        [(s, p, a, 201, f"party {p}", "1", f"N{s}", "site", "street", "Zagreb", "HR", None, status, AT) for s, p, a, status in rows],
        "site_id long, party_id long, account_id long, org_id long, party_name string, tax_id string, site_number string, "
        "site_name string, address1 string, city string, country string, state string, status string, activated_at timestamp_ntz")


def _uses(spark, rows):
    """Rows (use_id, site_id, use_code, bill_to_use_id, status)."""
    return spark.createDataFrame([(*r[:4], True, r[4]) for r in rows],
                                 "use_id long, site_id long, use_code string, bill_to_use_id long, is_primary boolean, status string")


def _state(spark, rows):
    """Rows (entity, party_id, site_id, account_id, status)."""
    return spark.createDataFrame([(*r, 900 + i if r[4] == "S" else None) for i, r in enumerate(rows)],
                                 "entity string, party_id long, site_id long, account_id long, status string, target_id long")


def test_each_wave_waits_for_the_one_before(spark):
    sites = _sites(spark, [(1, 1, 10, "A"), (2, 2, 20, "A"), (3, 3, 30, "A"), (4, 3, 30, "A"), (5, 4, 40, "A"), (6, 5, 50, "A"),
                           (7, 6, 60, "A"), (8, 7, 70, "A")])
    state = _state(spark, [
        ("PARTY", 2, None, None, "S"),                                        # site 2 failed: sent again, its account waits
        ("PARTY_SITE", None, 2, None, "E"),
        ("PARTY", 3, None, None, "S"), ("PARTY_SITE", None, 3, None, "S"),    # one of two sites loaded
        ("PARTY", 4, None, None, "S"), ("PARTY_SITE", None, 5, None, "S"),    # account 40 is next
        ("PARTY", 5, None, None, "S"), ("PARTY_SITE", None, 6, None, "S"), ("ACCOUNT", None, None, 50, "S"),  # all loaded
        ("PARTY", 6, None, None, "X"), ("PARTY", 7, None, None, "E"), ("PARTY", 7, None, None, "S")])
    got = customers.customer_waves(sites, _uses(spark, []), state).collect()
    assert sorted((r.wave, r.entity, r.key) for r in got) == [
        (1, "PARTY", "1"), (2, "PARTY_SITE", "2"), (2, "PARTY_SITE", "4"), (2, "PARTY_SITE", "8"), (3, "ACCOUNT", "40")]


def test_children_are_ready_once_their_site_is_loaded_and_only_until_they_are(spark):
    sites = _sites(spark, [(1, 1, 10, "A"), (2, 1, 10, "A"), (3, 1, 30, "A")])
    uses = _uses(spark, [(11, 1, "BILL_TO", None, "A"), (12, 1, "SHIP_TO", None, "I"), (21, 2, "BILL_TO", None, "A"), (31, 3, "BILL_TO", None, "A")])
    state = _state(spark, [("PARTY_SITE", None, 1, None, "S"), ("PARTY_SITE", None, 3, None, "S"), ("ACCOUNT_SITE", None, 3, None, "S")])
    assert sorted((r.kind, r.id) for r in customers.next_children(sites, uses, state).collect()) == [("ACCOUNT", 10), ("SITE_USE", 11)]


def test_existing_tax_profiles_are_left_out(spark):
    state = _state(spark, [("PARTY", 1, None, None, "S"), ("PARTY_SITE", None, 1, None, "S"), ("PARTY_SITE", None, 2, None, "S")])
    existing = spark.createDataFrame([("SITE_TAX_PROFILE", 2)], "entity string, key long")
    got = customers.tax_profiles(_sites(spark, [(1, 1, 10, "A"), (2, 1, 10, "A"), (3, 2, 20, "A")]), state, existing).collect()
    assert sorted((r.entity, r.key) for r in got) == [("PARTY_TAX_PROFILE", 1), ("SITE_TAX_PROFILE", 1)]


def test_failed_replies_are_written_back_with_their_message(spark):
    rows = [(1, AT, 201, '{"PartyId": 500, "OrigSystemReference": "1"}'),
            (2, AT + dt.timedelta(hours=1), 201, '{"OrigSystemReference": "2", "ErrorCode": "E7", "ErrorExplanation": "no name"}'),
            (3, AT, 500, "unreadable")]
    calls = spark.createDataFrame([(i, at, "REST", "CUSTOMER_ACCOUNTS", status, None, None, None, body, None) for i, at, status, body in rows],
                                  "call_id long, called_at timestamp_ntz, protocol string, service string, status_code int, reason string, "
                                  "content_type string, encoding string, body string, raw_body binary")
    got = customers.reply_outcomes(calls, _sites(spark, [(1, 1, 10, "A"), (2, 2, 20, "A")])).collect()
    assert sorted((r.party_id, r.target_id, r.status, r.message) for r in got) == [(1, 500, "DONE", None), (2, None, "ERROR", "E7 no name")]


def test_bill_to_moves_only_to_a_related_account(spark):
    sites = _sites(spark, [(1, 1, 10, "A"), (2, 2, 20, "A"), (3, 3, 30, "A")])
    uses = _uses(spark, [(11, 1, "SHIP_TO", 21, "A"), (12, 1, "BILL_TO", None, "A"), (21, 2, "BILL_TO", None, "A"),
                         (31, 3, "BILL_TO", None, "A"), (32, 3, "SHIP_TO", 31, "A")])
    orders = spark.createDataFrame([(100, 1, 201, 12), (101, 3, 201, 31), (102, 9, 201, 12)],
                                   "header_id long, customer_id long, org_id long, bill_to_use_id long")
    got = customers.redirected_orders(orders, sites, uses, customers.account_relations(sites, uses)).collect()
    assert sorted((r.header_id, r.bill_to_use_id, r.redirected) for r in got) == [(100, 21, True), (101, 31, False), (102, 12, False)]
