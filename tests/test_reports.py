"""Report mirrors against a plain reading of the same replies with the standard library."""

import base64
import re
from xml.etree import ElementTree

import pytest

from erpflow.plans import calls, reports, workorders
from erpflow.session import scratch_path
from erpflow.sources.buckets import bucket_paths, merge_buckets, read_buckets
from erpflow.sources.mirror import versions
from erpflow.sources.tables import read_table
from helpers import assert_same


def plain(replies, feed):
    """Records per key in call order, read without Spark."""
    out = {}
    for r in sorted(replies, key=lambda r: (r.called_at, r.call_id)):
        if r.service != feed.service or r.status_code != 200 or not r.body:
            continue
        payload = re.search(r"reportBytes>([^<]*)</", r.body)
        try:
            ElementTree.fromstring(r.body)
            document = ElementTree.fromstring(base64.b64decode(payload[1]))
        except (ElementTree.ParseError, TypeError):
            continue
        for e in document.iter(feed.row_tag):
            row = {n: e.findtext(n) or None for n in feed.keys + feed.fields}
            key = tuple(row[k] for k in feed.keys)
            if None not in key and not (feed.keep_first and key in out):
                out[key] = row
    return out


@pytest.fixture(scope="module")
def replies(spark, sf):
    return read_table(spark, sf, "reply_log").collect()


# Movements and costs come in the other log, as multipart replies; they have a test of their own.
FEEDS = [v for v in vars(reports).values() if isinstance(v, reports.Feed) and v not in (reports.MOVES, reports.COSTS)]


@pytest.mark.parametrize("feed", FEEDS, ids=lambda f: f"{f.service}-{f.row_tag}")
def test_latest_records(spark, sf, replies, feed):
    got = reports.latest(reports.records(read_table(spark, sf, "reply_log"), feed), feed).collect()
    expected = plain(replies, feed)
    assert expected and {tuple(r[k] for k in feed.keys): {n: r[n] for n in feed.keys + feed.fields} for r in got} == expected


def test_directories_join_their_mirrors(spark, sf, replies):
    sites, suppliers, contacts = (plain(replies, f) for f in (reports.SITES, reports.SUPPLIERS, reports.CONTACTS))
    rows = {(str(r.site_id), r.unit): r for r in reports.supplier_directory(spark, sf).collect()}
    assert set(rows) == set(sites)
    for key, site in sites.items():
        assert rows[key].vendor_name == suppliers.get((site["VENDOR_ID"],), {}).get("VENDOR_NAME")
        assert rows[key].contacts == sum(c["PARTY_SITE_ID"] == site["PARTY_SITE_ID"] is not None for c in contacts.values())
    projects, tasks = plain(replies, reports.PROJECTS), plain(replies, reports.TASKS)
    for r in reports.sync_project_tasks(spark, sf).collect():
        task = tasks[str(r.task_id), str(r.project_id)]
        assert r.project_name == projects.get((task["PROJ_ID"],), {}).get("NAME")
        assert (str(r.start_date) if r.start_date else None) == (task["START_DATE"] and task["START_DATE"][:10])


def test_movement_check_counts_every_move_once(spark, sf, duck, replies):
    rows = reports.migrated_movement_check(spark, sf).collect()
    moves = dict(duck.sql("select distinct transaction_id, (item_id, org_id, type_id, quantity) from stock_moves").fetchall())
    copies = plain(replies, reports.CHECKED_MOVES)
    assert sum(r.ledger_moves for r in rows) == len(moves) and sum(r.copied_moves for r in rows) == len(copies)
    same = 0
    for (i,), c in copies.items():
        m = moves.get(int(i))
        if m and None not in c.values():
            same += [float(x) for x in m] == [float(c[n]) for n in (
                "INVENTORY_ITEM_ID", "ORGANIZATION_ID", "TRANSACTION_TYPE_ID", "PRIMARY_QUANTITY")]
    assert sum(r.equal_moves for r in rows) == same


def test_refresh_is_repeatable_and_writes_rejects(spark, sf):
    calls, base = read_table(spark, sf, "reply_log"), scratch_path(spark, "mirror-test")
    feed, broken = reports.DISTRIBUTIONS, calls.where("service = 'INV_COST_DISTS'").limit(1).selectExpr(
        "-1L as call_id", "called_at", "protocol", "service", "status_code", "'<a><reportBytes>%%</reportBytes></a>' as body")
    calls = calls.unionByName(broken)  # one reply made unreadable for the test
    first = sorted(reports.refresh(spark, calls, feed, f"{base}/m", f"{base}/r").collect())
    again = sorted(reports.refresh(spark, calls, feed, f"{base}/m", f"{base}/r").collect())
    assert first and [r.DISTRIBUTION_LINE_ID for r in first] == [r.DISTRIBUTION_LINE_ID for r in again] and first == again
    assert -1 in [r.call_id for r in reports.read_buckets(spark, f"{base}/r").collect()]
    assert len(versions(spark, f"{base}/m")) == len(versions(spark, f"{base}/r")) == 1  # the second run wrote nothing
    left = {r.call_id: r.body for r in reports.blank_applied(calls, [feed]).where("service = 'INV_COST_DISTS'").collect()}
    assert left[-1] and any(b is None for b in left.values())


def test_employee_values(spark, sf, duck):
    assert_same(workorders.employee_segment_values(spark, sf), duck.sql(workorders.EMPLOYEE_SEGMENT_VALUES_SQL).fetchall())


def test_the_inventory_refresh_holds_the_movements_and_costs_of_their_own_jobs(spark, sf):
    found = {}
    for r in reports.sync_inventory(spark, sf).collect():
        found.setdefault(r.feed, []).append(r.key)
    assert set(found) == set(reports.INVENTORY_MIRRORS)
    assert all(len(keys) == len(set(keys)) for keys in found.values())
    assert sorted(found["movements"]) == sorted(str(r.transaction_id) for r in calls.mirror_movements(spark, sf).collect())
    assert sorted(found["costs"]) == sorted(f"{r.item_id}:{r.val_unit_code}" for r in calls.mirror_item_costs(spark, sf).collect())


@pytest.mark.parametrize("first", [False, True])
def test_a_merge_rewrites_only_buckets_that_change(spark, first):
    """Made-up changes: key, time and value."""
    root = scratch_path(spark, "bucket-test")
    expected = {}
    for rows in ([(i, 1, f"a{i}") for i in range(40)] + [(3, 2, "later")], [(5, 0, "old"), (6, 1, "a6")], [(7, 9, None), (99, 1, "new")], []):
        before = bucket_paths(spark, root)
        touched = merge_buckets(spark, root, spark.createDataFrame(rows, "k long, at long, value string"), ["k"], ["at"], first, buckets=8)
        changed = set()
        for k, at, value in rows:
            if k not in expected or (at < expected[k][0] if first else at > expected[k][0]):
                expected[k] = (at, value)
                changed.add(k)
        stored = read_buckets(spark, root).collect()
        assert {r.k: (r["at"], r.value) for r in stored} == expected and len(stored) == len(expected)
        after = bucket_paths(spark, root)
        assert set(touched) == {r.bucket for r in stored if r.k in changed} == {b for b in after if after[b] != before.get(b)}
