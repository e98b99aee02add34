"""Call-log jobs checked against brute-force Python versions built on the stdlib."""

import base64
import gzip
import re
import xml.etree.ElementTree as ET
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from erpflow.plans import calls


def _local(tag):
    return tag.rsplit("}", 1)[-1]


def _text(row):
    body, raw, enc = row["body"], row["raw_body"], row["encoding"]
    if body is None and raw is not None:
        try:
            body = gzip.decompress(raw).decode("utf-8") if (enc or "").lower() == "gzip" else raw.decode("utf-8")
        except Exception:
            return None
    if body is None:
        return None
    ct = row["content_type"] or ""
    m = re.search(r'boundary="?([^";]+)"?', ct, re.I)
    if ct.lower().startswith("multipart") and m and ("--" + m.group(1)) in body:
        mark = "--" + m.group(1)
        part = body.split(mark)[1]
        part = re.sub(r"^(?s:.*?)\r?\n\r?\n", "", part, count=1)
        body = part.strip("\r\n")
    body = re.sub(r"^\s*<\?xml[^>]*\?>", "", body)
    return body.strip()


def _unwrap(text):
    try:
        env = ET.fromstring(text)
    except Exception:
        return None, "malformed"
    rb = next((e for e in env.iter() if _local(e.tag) == "reportBytes"), None)
    if rb is None:
        return None, "missing payload"
    try:
        doc = base64.b64decode(re.sub(r"[\r\n]", "", rb.text or ""), validate=True).decode("utf-8")
        ET.fromstring(doc)
    except Exception:
        return None, "malformed"
    return doc, None


@pytest.fixture(scope="module")
def call_rows(sf):
    return pq.read_table(f"{sf}/call_log.parquet").to_pylist()


def test_unwrap_report_matches_stdlib(spark, sf, call_rows):
    expected = {}
    for r in call_rows:
        picked = (r["protocol"] == "SOAP" and r["body"] is not None and "runReportResponse" in r["body"]) \
            or (r["encoding"] or "").lower() == "gzip"
        if not picked:
            continue
        t = _text(r)
        doc, err = _unwrap(t) if t is not None else (None, "malformed")
        expected[r["call_id"]] = (doc, err is None, err)
    got = {x.call_id: (x.document, x.ok, x.error) for x in calls.unwrap_report(spark, sf).collect()}
    assert got == expected
    assert {e for _, _, e in expected.values()} >= {None}


def _candidates(call_rows, service):
    out = []
    for r in call_rows:
        if r["service"] != service or r["status_code"] != 200:
            continue
        t = _text(r)
        if t is None:
            continue
        doc, err = _unwrap(t)
        if err:
            continue
        for pos, g in enumerate(e for e in ET.fromstring(doc) if _local(e.tag) == "G_1"):
            vals = {_local(c.tag): (c.text or None) for c in g}
            out.append((r["called_at"], r["call_id"], pos, vals))
    return out


def _utc(s):
    if s is None:
        return None
    t = datetime.fromisoformat(s)
    return t.astimezone(timezone.utc).replace(tzinfo=None)


def _dec(s):
    try:
        return Decimal(s).quantize(Decimal("0.000001")) if s is not None else None
    except Exception:
        return None


def test_mirror_item_costs_latest_arrival_wins(spark, sf, call_rows):
    best = {}
    for called_at, call_id, pos, v in _candidates(call_rows, "INV_ITEM_COSTS"):
        if not v.get("INVENTORY_ITEM_ID") or not v.get("VAL_UNIT_CODE"):
            continue
        k = (int(v["INVENTORY_ITEM_ID"]), v["VAL_UNIT_CODE"])
        rank = (called_at, call_id, pos)
        if k not in best or rank > best[k][0]:
            best[k] = (rank, (k[0], k[1], int(v["INV_ORGANIZATION_ID"]) if v.get("INV_ORGANIZATION_ID") else None,
                              v.get("COST_ORG_CODE"), v.get("INV_ORG_CODE"), _dec(v.get("UNIT_COST_AVERAGE")),
                              _dec(v.get("QUANTITY_ONHAND")), v.get("UOM_CODE"), _utc(v.get("LAST_UPDATE_DATE")),
                              call_id))
    expected = sorted(x[1] for x in best.values())
    got = sorted(tuple(r) for r in calls.mirror_item_costs(spark, sf).collect())
    assert got == expected


def test_mirror_movements_first_arrival_wins(spark, sf, call_rows):
    best = {}
    for called_at, call_id, pos, v in _candidates(call_rows, "INV_MATERIAL_TXNS"):
        if not v.get("TRANSACTION_ID"):
            continue
        k = int(v["TRANSACTION_ID"])
        rank = (called_at, call_id, pos)
        if k not in best or rank < best[k][0]:
            best[k] = (rank, (k, int(v["INVENTORY_ITEM_ID"]), int(v["ORGANIZATION_ID"]), v.get("SUBINVENTORY_CODE"),
                              _dec(v.get("TRANSACTION_QUANTITY")), _utc(v.get("TRANSACTION_DATE")), call_id))
    expected = sorted(x[1] for x in best.values())
    got = sorted(tuple(r) for r in calls.mirror_movements(spark, sf).collect())
    assert got == expected


def test_sync_projects_decodes_entities_and_drops_offset(spark, sf, call_rows):
    best = {}
    for called_at, call_id, pos, v in _candidates(call_rows, "PROJECTS"):
        if not v.get("PROJECT_ID"):
            continue
        k = int(v["PROJECT_ID"])
        rank = (called_at, call_id, pos)
        if k not in best or rank > best[k][0]:
            sd = v.get("START_DATE")
            best[k] = (rank, (k, v.get("PROJECT_NUMBER"), v.get("NAME"),
                              datetime.strptime(sd[:10], "%Y-%m-%d").date() if sd else None,
                              _utc(v.get("LAST_UPDATE_DATE")), call_id))
    expected = sorted(x[1] for x in best.values())
    got = sorted(tuple(r) for r in calls.sync_projects(spark, sf).collect())
    assert got == expected
    assert any("&" in (r[2] or "") for r in got)


def test_classify_and_faults(spark, sf, call_rows):
    got = {r.call_id: r for r in calls.classify_responses(spark, sf).collect()}
    for r in call_rows:
        g = got[r["call_id"]]
        if r["protocol"] == "SOAP":
            assert g.success == (r["status_code"] == 200)
        if not g.success:
            assert g.message is not None and len(g.message) <= 1000
    faults = calls.explode_fault_details(spark, sf).collect()
    for f in faults:
        if f.level == "header":
            assert f.pos == 0
            assert "&lt;" not in (f.message or "")


def test_decode_strips_multipart_and_prolog(spark, sf, call_rows):
    got = {r.call_id: (r.text, r.ok) for r in calls.decode_response_bodies(spark, sf).collect()}
    for r in call_rows:
        if r["body"] is None and r["raw_body"] is None:
            assert r["call_id"] not in got
            continue
        t = _text(r)
        assert got[r["call_id"]] == (t, t is not None)
