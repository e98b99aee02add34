"""Fallback lookups, reply field extraction and nested XML shredding, on small rows
built here.  All ids, names and reply documents are made up for the test."""

import json
import xml.etree.ElementTree as ET

from pyspark.sql import functions as F

from erpflow.operators.lookups import Fallback, lookup_with_fallback
from erpflow.sources.documents import extract_response_fields, read_report_files, shred_nested_xml


def test_lookup_with_fallback_order_and_uniqueness(spark):
    items = spark.createDataFrame(
        [(1, "A1", "100.01"), (2, "A2", "100.02"), (3, "A3", "300.09"), (4, None, None), (5, "A5", "100.02")],
        "id int, num string, code string")
    overrides = spark.createDataFrame([("A1", " OVR.X "), ("A1", "OVR.Y"), ("A5", "  ")], "num string, target string")
    cats = spark.createDataFrame([("100.01", "CAT.A"), ("100.02", "CAT.B"), ("100.02", "CAT.C"), ("300.09", "CAT.D")],
                                 "code string, target string")
    got = lookup_with_fallback(items, [Fallback(overrides, ["num"], ["num"], "target"),
                                       Fallback(cats, ["code"], ["code"], "target", unique=True)],
                               "cat", default=F.col("code"))
    res = {r.id: r.cat for r in got.collect()}
    assert got.count() == 5
    # Greatest trimmed override wins; an ambiguous map falls through to the legacy code;
    # a blank override does not count.
    assert res == {1: "OVR.Y", 2: "100.02", 3: "CAT.D", 4: None, 5: "100.02"}


REPLIES = [
    (1, '{"TransactionInterfaceId": 77, "Result": {"Id": "9001"}}'),
    (2, '<env:Envelope xmlns:env="urn:e"><env:Body><ns1:resp xmlns:ns1="urn:r"><ns1:RequestId>551</ns1:RequestId>'
        '<ns1:Note>a &amp; b &lt;c&gt;</ns1:Note><ns1:Empty></ns1:Empty></ns1:resp></env:Body></env:Envelope>'),
    (3, '<env:Envelope xmlns:env="urn:e"><env:Body><RequestId>12'),
    (4, '{"TransactionInterfaceId": "x"}'),
    (5, None),
]


def test_extract_response_fields_json_and_xml(spark):
    df = spark.createDataFrame(REPLIES, "call_id int, text string")
    out = extract_response_fields(df, {"iface": "TransactionInterfaceId", "new_id": "$.Result.Id",
                                       "request": "RequestId", "note": "Note", "empty": "Empty"},
                                  {"iface": "bigint", "new_id": "bigint", "request": "bigint"})
    got = {r.call_id: r for r in out.collect()}
    assert (got[1].iface, got[1].new_id, got[1].request) == (77, 9001, None)
    root = ET.fromstring(REPLIES[1][1])
    by_local = {e.tag.split("}")[-1]: e.text for e in root.iter()}
    assert got[2].request == int(by_local["RequestId"])
    assert got[2].note == by_local["Note"] == "a & b <c>"
    assert got[2].empty is None
    # A cut-off reply and an unreadable number give NULL, not an error.
    assert got[3].request is None
    assert got[4].iface is None
    assert got[5].iface is None and got[5].note is None
    assert json.loads(REPLIES[0][1])["TransactionInterfaceId"] == got[1].iface


ACCOUNT_REPLY = (
    '<env:Envelope xmlns:env="urn:e"><env:Body><ns0:createResponse xmlns:ns0="urn:c"><ns0:result>'
    '<ns0:Value><ns0:AccountId>10</ns0:AccountId><ns0:Number>A-10</ns0:Number>'
    '<ns0:Site><ns0:SiteId>100</ns0:SiteId><ns0:Use><ns0:UseId>1000</ns0:UseId><ns0:Code>BILL_TO</ns0:Code></ns0:Use>'
    '<ns0:Use><ns0:UseId>1001</ns0:UseId><ns0:Code>SHIP_TO</ns0:Code></ns0:Use></ns0:Site>'
    '<ns0:Site><ns0:SiteId>101</ns0:SiteId></ns0:Site></ns0:Value>'
    '<ns0:Value><ns0:AccountId>11</ns0:AccountId><ns0:Number>A-11</ns0:Number>'
    '<ns0:Site><ns0:SiteId>110</ns0:SiteId><ns0:Use><ns0:UseId>1100</ns0:UseId><ns0:Code>DUN</ns0:Code></ns0:Use>'
    '</ns0:Site></ns0:Value>'
    '</ns0:result></ns0:createResponse></env:Body></env:Envelope>')

SCHEMA = ("Body STRUCT<createResponse: STRUCT<result: STRUCT<Value: ARRAY<STRUCT<AccountId: BIGINT, Number: STRING, "
          "Site: ARRAY<STRUCT<SiteId: BIGINT, Use: ARRAY<STRUCT<UseId: BIGINT, Code: STRING>>>>>>>>>")


def _brute_force(doc):
    def local(e):
        return e.tag.split("}")[-1]

    def kids(e, name):
        return [c for c in e if local(c) == name]

    def text(e, name):
        return next(c.text for c in e if local(c) == name)

    root = ET.fromstring(doc)
    result = next(e for e in root.iter() if local(e) == "result")
    acc, site, use = [], [], []
    for i, a in enumerate(kids(result, "Value")):
        acc.append((i, None, int(text(a, "AccountId")), text(a, "Number")))
        for j, s in enumerate(kids(a, "Site")):
            site.append((j, text(a, "AccountId"), int(text(s, "SiteId"))))
            for k, u in enumerate(kids(s, "Use")):
                use.append((k, text(s, "SiteId"), int(text(u, "UseId")), text(u, "Code")))
    return acc, site, use


def test_shred_nested_xml_matches_element_tree(spark):
    replies = spark.createDataFrame([(1, ACCOUNT_REPLY), (2, ACCOUNT_REPLY[:150]), (3, None)],
                                    "call_id int, text string")
    levels = [("account", ["Body", "createResponse", "result", "Value"], "AccountId"),
              ("site", ["Body", "createResponse", "result", "Value", "Site"], "SiteId"),
              ("use", ["Body", "createResponse", "result", "Value", "Site", "Use"], "UseId")]
    out = shred_nested_xml(replies, SCHEMA, levels)
    acc, site, use = _brute_force(ACCOUNT_REPLY)
    got_acc = sorted((r.pos, r.parent_id, r.AccountId, r.Number) for r in out["account"].collect())
    got_site = sorted((r.pos, r.parent_id, r.SiteId) for r in out["site"].collect())
    got_use = sorted((r.pos, r.parent_id, r.UseId, r.Code) for r in out["use"].collect())
    assert got_acc == sorted(acc)
    assert got_site == sorted(site)
    assert got_use == sorted(use)
    assert {r.call_id for r in out["use"].collect()} == {1}


def test_a_large_report_file_is_shared_by_tasks(spark, tmp_path):
    """Report files made up for the test: one large, one cut off, one without records."""
    rows = [f"<G_1><ID>{i}</ID><NAME>ime &amp; č\n{i}</NAME><NOTE/></G_1>" for i in range(60_000)]
    rows[77] = "<G_1><ID>77</ID><NAME>x</NOTE></G_1>"
    (tmp_path / "large.xml").write_text('<?xml version="1.0" encoding="UTF-8"?>\n<DATA_DS>' + "".join(rows) + "</DATA_DS>\n", encoding="utf-8")
    (tmp_path / "half.xml").write_text("<DATA_DS>" + rows[0] + "<G_1><ID>5</ID>")
    (tmp_path / "none.xml").write_text("<DATA_DS></DATA_DS>")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500000")
    try:
        records, rejects = read_report_files(spark, str(tmp_path), ["ID", "NAME", "NOTE"])
        got = records.withColumn("task", F.spark_partition_id()).collect()
        bad = {(r.file.rsplit("/", 1)[1], r.error, r.text) for r in rejects.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(int(r.ID) for r in got) == [i for i in range(60_000) if i != 77]
    assert all(r.NAME == f"ime & č\n{r.ID}" and r.NOTE is None for r in got) and len({r.task for r in got}) > 4
    assert bad == {("large.xml", "malformed", rows[77]), ("half.xml", "cut off", None)}
