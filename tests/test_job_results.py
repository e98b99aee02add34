"""Jobs on small feeds built here, each with its fixed result.  All rows are made up for the test."""

import base64
import datetime as dt
import json
from decimal import Decimal as D

from erpflow.plans import calls, customers, documents, items, migration
from erpflow.session import scratch_path
from test_customers import _sites, _state, _uses
from test_items_rules import ITEM_SCHEMA, MOVE_SCHEMA, _item
from test_items_rules import _state as item_state

AT = dt.datetime(2024, 1, 1)
CALL_SCHEMA = ("call_id long, called_at timestamp_ntz, protocol string, service string, status_code int, reason string, "
               "content_type string, encoding string, body string, raw_body binary, consumed boolean")


def _feeds(spark, **tables):
    """A folder that holds the given tables."""
    root = scratch_path(spark, "feeds")
    for name, df in tables.items():
        df.write.parquet(f"{root}/{name}.parquet")
    return root


def _calls(spark, *rows):
    """Rows (call_id, protocol, service, status_code, body), a minute apart."""
    return spark.createDataFrame([(i, AT + dt.timedelta(minutes=i), protocol, service, code, None, None, None, body, None, False)
                                  for i, protocol, service, code, body in rows], CALL_SCHEMA)


def _report(*records):
    rows = "".join(f"<G_1>{''.join(f'<{k}>{v}</{k}>' for k, v in r.items())}</G_1>" for r in records)
    return f"<e><reportBytes>{base64.b64encode(f'<DATA_DS>{rows}</DATA_DS>'.encode()).decode()}</reportBytes></e>"


def test_json_records_and_their_addresses(spark):
    single = {"PartyId": 5, "OrigSystemReference": "77", "Address": [{"AddressId": 9, "City": "Split"}, {"City": "no id"}]}
    listed = {"items": [{"PartyId": None}, {"PartyId": 6, "AccountNumber": "A6"}, {"PartyId": 7, "Address": [{"AddressId": 8, "City": None}]}]}
    root = _feeds(spark, call_log=_calls(
        spark, (1, "REST", "CUSTOMER_ACCOUNTS", 200, json.dumps(single)), (2, "REST", "CUSTOMER_ACCOUNTS", 201, json.dumps(listed)),
        (3, "REST", "CUSTOMER_ACCOUNTS", 500, json.dumps(single)), (4, "REST", "CUSTOMER_ACCOUNTS", 200, '{"PartyId": 1'), (5, "REST", "OTHER", 200, "{}")))
    got = {tuple(r) for r in calls.shred_json_records(spark, root).collect() if r.call_id < 4}
    assert got == {(1, "account", 0, 5, None, "77", None, None), (1, "address", 0, 9, 5, None, None, "Split"),
                   (2, "account", 0, 6, None, None, "A6", None), (2, "account", 1, 7, None, None, None, None), (2, "address", 0, 8, 7, None, None, None)}


def test_run_report_counts_outcomes(spark):
    root = _feeds(spark, call_log=_calls(
        spark, (1, "REST", "A", 201, "{}"), (2, "REST", "A", 201, '{"ErrorCode": "E"}'), (3, "SOAP", "A", 500, None),
        (4, "SOAP", "B", 200, "<e/>"), (5, "REST", "C", None, None)))
    assert {tuple(r) for r in calls.run_report(spark, root).collect()} == {("A", 3, 1, 2, True), ("B", 1, 1, 0, False), ("C", 1, 0, 1, True)}


def test_supply_requests_take_the_last_arrival_and_keep_their_mirrors(spark):
    line = {"HEADER_ID": 1, "ORDER_NUMBER": "N1", "LINE_ID": 10, "QTY": "1.5", "STATUS": "OPEN"}
    log = _calls(spark, (1, "SOAP", "SUPPLY_REQUESTS", 200, _report(line, line | {"LINE_ID": 11})),
                 (2, "SOAP", "SUPPLY_REQUESTS", 200, _report(line | {"QTY": "x", "STATUS": "DONE"}, line | {"LINE_ID": ""})),
                 (3, "SOAP", "SUPPLY_REQUESTS", 200, "<e><reportBytes>%%</reportBytes></e>"))
    root = _feeds(spark, call_log=log)
    expected = {(10, 1, "N1", None, "DONE", 2), (11, 1, "N1", D("1.5"), "OPEN", 1)}
    assert {tuple(r) for r in calls.sync_supply_requests(spark, root).collect()} == expected
    for _ in range(2):  # a second run leaves the mirrors as they are
        paths = calls.run_sync_supply_requests(spark, root, f"{root}/lines", f"{root}/heads", f"{root}/rejects")
        assert {tuple(r) for r in spark.read.parquet(paths["lines"]).collect()} == expected
        assert [(r.header_id, r.order_number) for r in spark.read.parquet(paths["headers"]).collect()] == [(1, "N1")]
        assert [r.call_id for r in spark.read.parquet(paths["rejects"]).collect()] == [3]


def test_codes_are_kept_defaulted_or_rejected(spark):
    moves = spark.createDataFrame(
        [(1, 7, "KA9", " stores", None), (1, 7, "KA9", " stores", None), (2, 7, "ZD6", "other", "L1"), (3, 8, "XX9", "", None)],
        "transaction_id long, item_id long, org_code string, subinventory string, locator string")
    rows = [_item(7, "KA9", "iu7", "GOODS"), _item(7, "ZD6", "20-1", "GOODS"), _item(7, "ZD6", "20-1", "GOODS")]
    got = migration.remap_movements(moves, spark.createDataFrame(rows, ITEM_SCHEMA), rows_per_task=1)
    assert {tuple(r)[0:1] + tuple(r)[3:] for r in got.collect()} == {
        (1, "ZG1", "01", "SKLADISTE", "DEFAULT.0.0", "GOODS", "USL", "PENDING", None),
        (2, "ZD6", "03", "OTHER", "L1", "GOODS_RETAIL", "SIT", "PENDING", None),
        (3, "XX9", None, None, "DEFAULT.0.0", None, None, "ERROR", "unmapped organisation")}
    assert got.count() == 3


def test_opening_transactions(spark):
    row = lambda i, item, org, qty, cost, currency, at: (i, item, org, "main ", None, None, None, D(qty), D(cost), currency, at)
    moves = spark.createDataFrame(
        [row(1, 1, "ZG1", 4, 10, "EUR", AT - dt.timedelta(days=2)), row(2, 1, "ZG1", -2, 10, "EUR", AT - dt.timedelta(days=1)),
         row(3, 1, "ZG1", 9, 1, "EUR", AT), row(4, 2, "ZG1", 1, "7.5345", "HRK", AT - dt.timedelta(days=1)), row(5, 1, "XX9", 1, 1, "EUR", AT - dt.timedelta(days=1))],
        "transaction_id long, item_id long, org_code string, subinventory string, locator string, project string, task string, "
        "quantity decimal(18,6), unit_cost decimal(18,6), currency string, transaction_date timestamp_ntz")
    root = _feeds(spark, stock_moves=moves, item_orgs=spark.createDataFrame([_item(1, "M00", "10-1"), _item(2, "ZG1", "10-2")], ITEM_SCHEMA))
    got = {r.reference: r for r in migration.opening_stock_transactions(spark, root, AT).collect()}
    good, bad = got["ZG1|1|MAIN|||"], got["ZG1|2|MAIN|||"]
    assert len(got) == 2 and (good.item_number, good.quantity, good.cost, good.locator, good.status) == ("10-1", 2, 10, "DEFAULT.0.0", "PENDING")
    assert good.account.startswith("01.120000.") and good.transaction_date == AT
    assert (bad.cost, bad.status, bad.error) == (1, "ERROR", "item: none")


def test_no_item_is_sent_without_a_document(spark):
    rows = [_item(1, "M00", "U1", "SERVICE"), _item(2, "M00", "U2", "SERVICE"), _item(3, "M00", "U3", "SERVICE"), _item(4, "M00", "U4", "SERVICE")]
    rows[1] = (*rows[1][:13], "300.03", *rows[1][14:])  # an ambiguous purchasing category
    state = item_state(spark, [("SERVICE", None, None, f"U{i}", None, None) for i in (1, 2, 3)] + [("ITEM", 3, "M00", None, "S", None)])
    orders = spark.createDataFrame([], "item_id long, ordered_at timestamp_ntz")
    got = {r.item_id: r for r in migration.item_load_rows(spark.createDataFrame(rows, ITEM_SCHEMA), spark.createDataFrame([], MOVE_SCHEMA), orders, state).collect()}
    assert {i: (r.status, r.payload is not None) for i, r in got.items()} == {1: ("SENT", True), 2: ("ERROR", False), 3: ("DONE", False), 4: ("SKIPPED", False)}
    assert got[2].error == "ambiguous purchasing category" and "<ItemNumber>U1</ItemNumber>" in got[1].payload


def test_item_categories(spark):
    category = lambda r, purchasing, cost: (*r[:12], cost, purchasing, *r[14:])
    rows = [category(_item(1, "M00", "A"), " 100.01", "SIT.1"), category(_item(1, "ZG1", "A"), "100.01", "zzz"),
            category(_item(2, "M00", "B"), "300.03", None), category(_item(3, "M00", "C"), "999.99", "AMB")]
    root = _feeds(spark, item_orgs=spark.createDataFrame(rows, ITEM_SCHEMA))
    got = {(r.item_id, r.org_code): (r.purchasing_target, r.accounting_target) for r in items.item_categories(spark, root).collect()}
    assert got[1, "M00"] == ("MAT.SIROVINE", "SITNI_INVENTAR") and got[1, "ZG1"] == (None, "UNDEFINED") and got[3, "M00"] == ("999.99", "AMBALAZA")
    assert items.item_categories(spark, root, {"C": "OWN"}).where("item_id = 3").first().purchasing_target == "OWN"


SHEET = ("receipt_id long, receipt_number string, org_id long, customer_id long, currency string, amount_foreign string, balance_eur string, "
         "receipt_date date, seg1 string, seg2 string, seg3 string, seg4 string, seg5 string, seg6 string, seg7 string, invoice_status string, "
         "receipt_status string, message string")


def _receipt(i, number, customer, currency, foreign, balance, invoice_status=None):
    return (i, number, 201, customer, currency, foreign, balance, dt.date(2024, 1, i), *["0"] * 7, invoice_status, None, None)


def test_parties_are_created_updated_or_reused(spark):
    reply = lambda party, target, *cities: json.dumps({"PartyId": target, "OrigSystemReference": party, "Address": [
        {"AddressId": i, "City": c} for i, c in enumerate(cities, 1)]})
    root = _feeds(spark, party_sites=_sites(spark, [(1, 1, 10, "A"), (2, 2, 20, "A"), (3, 3, 30, "A")]), call_log=_calls(
        spark, (1, "REST", "CUSTOMER_ACCOUNTS", 201, reply("1", 91, "Zagreb")), (2, "REST", "CUSTOMER_ACCOUNTS", 201, reply("2", 92, "Zagreb")),
        (3, "REST", "CUSTOMER_ACCOUNTS", 201, reply("2", 92, "Zagreb", "Split"))))
    got = {r.party_id: (r.action, r.target_id) for r in customers.plan_create_or_update(spark, root).collect()}
    assert got == {1: ("reuse", 91), 2: ("update", 92), 3: ("create", None)}


def test_one_patch_per_loaded_entity_and_change(spark):
    sites = _sites(spark, [(1, 1, 10, "A"), (2, 1, 10, "I"), (3, 2, 20, "I")]).replace("party 1", "my test party", "party_name")
    state = _state(spark, [("PARTY", 1, None, None, "S"), ("PARTY_SITE", None, 1, None, "S"), ("PARTY_SITE", None, 2, None, "S"), ("PARTY", 2, None, None, "E")])
    root = _feeds(spark, party_sites=sites, load_state=state, site_uses=_uses(spark, [(11, 1, "BILL_TO", None, "A"), (12, 2, "SHIP_TO", None, "A")]))
    got = customers.bulk_patch_set(spark, root).collect()
    assert sorted((r.entity, r.key, r.target_id, r.change) for r in got) == [
        ("PARTY", 1, 900, "DEFAULT_PROFILE"), ("PARTY", 1, 900, "RENAME"), ("PARTY_SITE", 1, 901, "RECEIPT_ROUTING"), ("PARTY_SITE", 2, 902, "DEACTIVATE")]


def test_cross_references_come_from_relation_replies(spark):
    relation = {"ITEM_RELATIONSHIP_ID": 1, "ITEM_RELATIONSHIP_TYPE": "ITEM_XREF", "INVENTORY_ITEM_ID": 1, "SUB_TYPE": "KATALOG", "CROSS_REFERENCE": " C1 "}
    log = _calls(spark, (1, "SOAP", "INV_ITEM_RELATIONS", 200, _report(
        relation, relation | {"ITEM_RELATIONSHIP_ID": 2, "SUB_TYPE": "TARIFA", "CROSS_REFERENCE": "T1"},
        relation | {"ITEM_RELATIONSHIP_ID": 3, "ITEM_RELATIONSHIP_TYPE": "ITEM_RELATED"}, relation | {"ITEM_RELATIONSHIP_ID": 4, "INVENTORY_ITEM_ID": 2})))
    root = _feeds(spark, reply_log=log, item_orgs=spark.createDataFrame([_item(1, "M00", "10-1 "), _item(2, "M00", "10-2")], ITEM_SCHEMA),
                  load_state=item_state(spark, [("ITEM", 1, "M00", None, "S", None)]))
    got = {json.loads(r.payload)["CrossReferenceType"]: json.loads(r.payload) for r in migration.item_cross_references(spark, root).collect()}
    assert {k: v["CrossReference"] for k, v in got.items()} == {"CATALOGUE": "C1", "TARIFF": "T1"} and got["TARIFF"]["ItemNumber"] == "10-1"


def test_mapping_lines_name_their_application(spark):
    orders = spark.createDataFrame([(1, "tvrtka a", "N1", "S1", "C1", "S")],
                                   "work_order_id long, company string, number string, sales_order string, cost_center string, status string")
    definition = {"mapping": "M", "short_name": "S", "source_column": 1, "segment": "SEGMENT1", "enabled": True}
    rows = documents.mapping_rows(orders, [definition | {"application": "Payables"}, definition | {"mapping": "N"}]).collect()
    assert {r.mapping: r.f02 for r in rows} == {"M": "Payables", "N": documents.APPLICATION}
