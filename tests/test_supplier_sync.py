"""Supplier mirrors from report replies, on replies built here (suppliers, sites and
addresses are made up for the test)."""

import base64
import datetime as dt
import json

from erpflow.plans.reports import refresh_suppliers
from erpflow.session import scratch_path


def _reply(rows):
    doc = "<DATA_DS>" + "".join(
        "<G_1>" + "".join(f"<{k}>{v}</{k}>" for k, v in r.items()) + "</G_1>" for r in rows) + "</DATA_DS>"
    payload = base64.b64encode(doc.encode()).decode()
    wrapped = "\r\n".join(payload[i:i + 76] for i in range(0, len(payload), 76))
    return ('<env:Envelope xmlns:env="urn:e"><env:Body><ns2:runReportResponse xmlns:ns2="urn:r"><ns2:runReportReturn>'
            f'<ns2:reportBytes>{wrapped}</ns2:reportBytes></ns2:runReportReturn></ns2:runReportResponse>'
            '</env:Body></env:Envelope>')


def test_supplier_feeds_latest_per_key(spark):
    t = dt.datetime(2024, 3, 1)
    calls = [
        (1, t, "SOAP", "SUPPLIERS", 200, _reply([{"VENDOR_ID": "10", "VENDOR_NAME": "Alfa", "SUPPLIER_NUMBER": "S10"},
                                                  {"VENDOR_ID": "11", "VENDOR_NAME": "Beta", "SUPPLIER_NUMBER": "S11"}])),
        (2, t + dt.timedelta(hours=1), "SOAP", "SUPPLIERS", 200,
         _reply([{"VENDOR_ID": "10", "VENDOR_NAME": "Alfa d.d.", "SUPPLIER_NUMBER": "S10"},
                 {"VENDOR_ID": "10", "VENDOR_NAME": "Alfa last", "SUPPLIER_NUMBER": "S10"}])),
        (3, t, "SOAP", "SUPPLIER_ADDRESSES", 200,
         _reply([{"LOCATION_ID": "500", "VENDOR_ID": "10", "CITY": "Zagreb", "COUNTRY": "HR",
                  "VENDOR_SITE_ID": "77"}])),
        (4, t, "SOAP", "SUPPLIER_SITES", 200, _reply([{"VENDOR_SITE_ID": "77", "VENDOR_SITE_CODE": "ZG", "BU_NAME": "BU"},
                                                       {"VENDOR_SITE_CODE": "NOKEY"}])),
        (5, t + dt.timedelta(hours=2), "SOAP", "SUPPLIERS", 500, _reply([{"VENDOR_ID": "11", "VENDOR_NAME": "Lost"}])),
        (6, t + dt.timedelta(hours=3), "SOAP", "SUPPLIER_CONTACTS", 200, _reply([{"VENDOR_CONTACT_ID": "9"}])[:120]),
    ]
    df = spark.createDataFrame(
        [(i, c, p, s, st, None, "text/xml", None, b, None) for i, c, p, s, st, b in calls],
        "call_id long, called_at timestamp_ntz, protocol string, service string, status_code int, reason string, "
        "content_type string, encoding string, body string, raw_body binary")
    folder = scratch_path(spark, "supplier-test")
    first = refresh_suppliers(spark, df, folder).collect()
    got = {(r.feed, r.key): r for r in first}
    assert len(got) == len(first)
    assert sorted(got) == [("addresses", "500"), ("sites", "77:BU"), ("suppliers", "10"), ("suppliers", "11")]
    assert json.loads(got[("suppliers", "10")].record)["VENDOR_NAME"] == "Alfa last"
    assert got[("suppliers", "10")].call_id == 2
    assert json.loads(got[("suppliers", "11")].record)["VENDOR_NAME"] == "Beta"  # the failed call does not count
    assert "VENDOR_SITE_ID" not in json.loads(got[("addresses", "500")].record)
    assert got[("sites", "77:BU")].imported is True and got[("suppliers", "10")].imported is False
    assert sorted(refresh_suppliers(spark, df, folder).collect()) == sorted(first)  # again: nothing changes
    later = df.where("call_id = 1").selectExpr("7L as call_id", "called_at + interval 1 day as called_at", "* except (call_id, called_at)")
    names = {r.key: json.loads(r.record)["VENDOR_NAME"] for r in refresh_suppliers(spark, later, folder).where("feed = 'suppliers'").collect()}
    assert names == {"10": "Alfa", "11": "Beta"}
