"""Item rules on small rows built here (made-up items and movements for the test)."""

import datetime as dt
from decimal import Decimal as D

from erpflow.plans import items, migration

ITEM_SCHEMA = ("item_id long, org_code string, item_number string, item_type string, description string, "
               "description_en string, list_price decimal(18,6), unit_weight decimal(18,6), weight_uom string, "
               "purchasable boolean, purchasing_enabled boolean, source_org_code string, cost_category string, "
               "purchasing_category string, status string, created_at timestamp_ntz, updated_at timestamp_ntz")
MOVE_SCHEMA = ("transaction_id long, item_id long, org_code string, type_name string, transaction_date timestamp_ntz, "
               "quantity decimal(18,6)")


def _item(item_id, org, number="10-00001", itype="GOODS", cost="SIT", source=None, purch_enabled=False):
    t = dt.datetime(2020, 1, 1)
    return (item_id, org, number, itype, "opis", None, D(1), D(1), "kg", True, purch_enabled, source, cost, "100.01",
            "Active", t, t)


def _state(spark, rows):
    """Rows (entity, item_id, org_code, item_number, status, received_at), made up for the test."""
    return spark.createDataFrame(rows, "entity string, item_id long, org_code string, item_number string, status string, "
                                       "received_at timestamp_ntz")


def test_eligibility_rule_order(spark):
    rows = [
        _item(1, "M00"), _item(1, "ZG1"),                 # moved in ZG1 on the boundary date: rule 7
        _item(2, "XX9"),                                  # organisation unknown to the target: rule 1
        _item(3, "ZG1", cost=None),                       # no costing category: rule 2
        _item(4, "M00"), _item(4, "VK7", source=None),    # no evidence anywhere: rule 10
        _item(5, "M00", "U1234", "SERVICE"),              # service ordered on the boundary date: rule 6
        _item(6, "M00", "U1235", "SERVICE"),              # service ordered before: rule 10
        _item(7, "KA9"), _item(8, "KA9"),                 # clones follow whether the origin loaded: rule 3
        _item(9, "M00", "L1"), _item(9, "VK7", "L1"),     # listed for the master only: rule 4
        _item(10, "VK7", "l2 "),                          # listed for all organisations: rule 5
        _item(11, "VK7", "L3"), _item(11, "SK8", "L3"), _item(11, "M00", "L3"),  # listed for VK7: rule 5
        _item(12, "M00", "U9", "SERVICE"),                # on the service list: rule 6
        _item(13, "VK7"), _item(13, "SK8", source="VK7"), _item(13, "M00"),  # received in SK8; VK7 is its source: rule 8
        _item(14, "ST2", "L4", purch_enabled=True), _item(14, "M00", "L4"),  # purchasable where the master goes: rule 9
        _item(15, "ST2", purch_enabled=True), _item(15, "M00"),
    ]
    it = spark.createDataFrame(rows, ITEM_SCHEMA)
    moves = spark.createDataFrame([(10, 1, "ZG1", "Miscellaneous issue", dt.datetime(2019, 1, 1), D(-1))], MOVE_SCHEMA)
    orders = spark.createDataFrame([(5, dt.datetime(2021, 8, 1)), (6, dt.datetime(2021, 7, 31))],
                                   "item_id long, ordered_at timestamp_ntz")
    state = _state(spark, [
        ("ITEM", 7, "ZG1", None, "S", None), ("ITEM", 8, "ZG1", None, "E", None), ("MASTER", None, None, "L1", None, None),
        ("ALL_ORGS", None, None, "L2", None, None), ("PER_ORG", None, "VK7", "L3", None, None),
        ("SERVICE", None, None, "U9", None, None), ("MASTER", None, None, "L4", None, None),
        ("RECEIPT", 13, "SK8", None, None, dt.datetime(2020, 1, 1)), ("RECEIPT", 4, "VK7", None, None, dt.datetime(2019, 1, 1))])
    got = {(r.item_id, r.org_code): (r.migrate, r.rule) for r in items.eligibility(it, moves, orders, state).collect()}
    assert got == {
        (1, "ZG1"): (True, 7), (1, "M00"): (True, 7), (2, "XX9"): (False, 1), (3, "ZG1"): (False, 2),
        (4, "M00"): (False, 10), (4, "VK7"): (False, 10), (5, "M00"): (True, 6), (6, "M00"): (False, 10),
        (7, "KA9"): (True, 3), (8, "KA9"): (False, 3), (9, "M00"): (True, 4), (9, "VK7"): (False, 10),
        (10, "VK7"): (True, 5), (11, "VK7"): (True, 5), (11, "SK8"): (False, 10), (11, "M00"): (True, 5),
        (12, "M00"): (True, 6), (13, "VK7"): (True, 8), (13, "SK8"): (True, 7), (13, "M00"): (True, 7),
        (14, "ST2"): (True, 9), (14, "M00"): (True, 4), (15, "ST2"): (False, 9), (15, "M00"): (False, 10)}


def test_cross_references_of_loaded_master_items(spark):
    codes = spark.createDataFrame([(1, "A", " C1 ", None), (2, "B", "C2", "T2"), (3, "C", "C3", "T3")],
                                  "item_id long, item_number string, catalogue_number string, tariff_number string")
    state = _state(spark, [("ITEM", 1, "M00", None, "S", None), ("ITEM", 2, "M00", None, "E", None),
                           ("ITEM", 3, "ZG1", None, "S", None)])
    assert [(r.item_id, r.xref_type, r.value) for r in migration.cross_references(codes, state).collect()] == \
        [(1, "CATALOGUE", "C1")]


def test_templates_and_flags(spark):
    it = spark.createDataFrame([_item(1, "M00", "iu55 ", "SERVICE"), _item(2, "M00", "20-1", "FOOD"),
                                _item(3, "M00", "20-2", None)], ITEM_SCHEMA)
    f = {r.item_id: r for r in items.item_flags(items.item_templates(it)).collect()}
    assert f[1].template == "SERVICE_BOTH" and f[1].inventory_item is False
    assert f[2].template == "FOOD" and f[2].shippable is False and f[2].purchasing is True
    assert f[3].template is None and f[3].error == "no template"
