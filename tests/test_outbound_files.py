"""Mapping archives, order and item documents, and times outside UTC."""

import base64
import datetime as dt
import io
import json
import os
import subprocess
import sys
import zipfile

from pyspark.sql import functions as F

from erpflow.plans import documents, outbox, payroll
from erpflow.session import scratch_path
from erpflow.sources import outbound
from erpflow.sources.outbound import zip_batches
from erpflow.streaming import ledger


def test_an_archive_holds_every_line_of_its_batch_in_order(spark):
    lines = spark.range(25_000).select((F.col("id") % 2).alias("batch"), (25_000 - F.col("id")).alias("n"),
                                       F.concat(F.lit("line "), F.col("id")).alias("line"))
    rows = zip_batches(lines, ["batch"], "n", "line").collect()
    assert sorted((r.batch, r.rows) for r in rows) == [(0, 12_500), (1, 12_500)]
    for r in rows:
        with zipfile.ZipFile(io.BytesIO(base64.b64decode(r.archive))) as z:
            assert z.read("data.csv").decode().splitlines() == [f"line {i}" for i in range(24_998 + r.batch, -1, -2)]


def test_unmapped_companies_are_errors(spark):
    orders = spark.createDataFrame([(1, "tvrtka a ", "N1", "S1", "C1", "S"), (2, "unknown", "N2", "S2", None, "S"), (3, None, "N3", None, "C3", "S")],
                                   "work_order_id long, company string, number string, sales_order string, cost_center string, status string")
    rows = documents.mapping_rows(orders).collect()
    assert sorted((r.work_order_id, r.status, r.csv_line is None) for r in rows) == [
        (1, "PENDING", False), (1, "PENDING", False), (2, "ERROR", True), (3, "ERROR", True)]


def test_documents_leave_out_absent_blocks_and_rejected_categories(spark, sf):
    for r in documents.build_json_documents(spark, sf).collect():
        doc = json.loads(r.payload)
        assert {"PaymentTerms", "TransactionType"} < set(doc)  # null when absent, unlike a block
        assert all(isinstance(doc.get(block, []), list) for block in ("billToCustomer", "shipToCustomer", "lines"))
    items = documents.build_xml_documents(spark, sf).where("entity = 'ITEM'")
    assert items.where("payload like '%>Multiple<%'").isEmpty()


def test_payments_cover_requests_without_a_status(spark):
    requests = spark.createDataFrame([(1, 10.0, None, "S", None, "7"), (2, 10.0, None, "S", "PAID", "7")],
                                     "invoice_id long, invoice_amount double, amount_paid double, payroll_status string, status string, person_number string")
    assert [r.invoice_id for r in payroll.payments(requests).collect()] == [1]


def test_a_repeated_file_is_sent_once(spark, sf):
    base = scratch_path(spark, "outbox-test")
    work = spark.read.parquet(os.path.join(sf, "stock_work.parquet"))
    run = lambda: ledger.run_stream_stock_outbox(spark, base, f"{base}/outbox", f"{base}/rejects", f"{base}/sent", f"{base}/checkpoint")
    for _ in range(2):  # the same file arrives again after a restart
        work.write.mode("append").parquet(f"{base}/stock_work.parquet")
        run()
    sent = spark.read.parquet(f"{base}/outbox").select("interface_id").union(spark.read.parquet(f"{base}/rejects").select("interface_id"))
    assert sent.count() == sent.distinct().count() == work.where("status = 'NEW'").select("work_id").distinct().count() > 0


def test_a_late_repeat_is_sent_once_and_other_ranges_of_ids_stay_unread(spark, sf):
    """Work rows with made-up ids, in batches of their own."""
    base = scratch_path(spark, "outbox-test")
    work = spark.read.parquet(os.path.join(sf, "stock_work.parquet")).where("status = 'NEW'").limit(1)

    def drain(batch_id, *ids):
        rows = spark.createDataFrame([(i,) for i in ids], "work_id long").join(work.drop("work_id"))
        ledger.drain_outbox_batch(rows, batch_id, f"{base}/outbox", f"{base}/rejects", f"{base}/sent", ids_per_range=10)

    def sent(batch_id):
        return sorted(r[0] for kind in ("outbox", "rejects")
                      for r in spark.read.parquet(f"{base}/{kind}/batch_id={batch_id}").select("interface_id").collect())

    drain(0, 1, 2, 11)
    drain(1, 12, 11, 12)
    drain(2, 21, 2)
    assert (sent(0), sent(1), sent(2)) == ([1, 2, 11], [12], [21])
    drain(1, 12, 11, 12)  # replayed after a failure
    assert sent(1) == [12]
    with open(f"{base}/sent/id_range=0/batch_id=0/part-broken.parquet", "w") as f:
        f.write("not readable")
    drain(3, 21, 22, 11)
    assert sent(3) == [22]


def test_pending_work_becomes_documents_and_takes_the_latest_reply(spark):
    """Work rows and replies are made up for the test."""
    at = dt.datetime(2024, 1, 1, 8)
    work = spark.createDataFrame(
        [(i, "ZG1", f"I-{i} ", "Issue", -1.5, "kg", at, "fg", locator, None, None, "A", flag, cost, None, status)
         for i, locator, flag, cost, status in [(1, "L", "N", 2.0, "NEW"), (2, "L", "Y", None, "NEW"), (3, None, "Y", None, "NEW"),
                                                (4, "L", "Y", None, "PROCESSED"), (5, "L", "Y", None, "NEW")]],
        "work_id long, org_code string, item_number string, type_name string, quantity double, uom string, transaction_date timestamp_ntz, "
        "subinventory string, locator string, project string, task string, account string, use_current_cost string, unit_cost double, "
        "reference string, status string").withColumn("quantity", F.col("quantity").cast("decimal(18,6)")).withColumn(
            "unit_cost", F.col("unit_cost").cast("decimal(18,6)"))
    sent, rejects = outbox.transaction_documents(outbox.stock_work_rows(work))
    assert [r.interface_id for r in rejects.collect()] == [3]
    replies = spark.createDataFrame(
        [(1, at, "REST", "INV_TRANSACTIONS", 201, '{"TransactionInterfaceId": 1, "ErrorCode": "E1"}'),
         (2, at + dt.timedelta(hours=1), "REST", "INV_TRANSACTIONS", 201, '{"TransactionInterfaceId": 1}'),
         (3, at, "REST", "INV_TRANSACTIONS", 201, '{"TransactionInterfaceId": 2, "ErrorCode": "E1"}')],
        "call_id long, called_at timestamp_ntz, protocol string, service string, status_code int, body string")
    rows = {r.interface_id: r for r in outbox.apply_replies(sent, outbox.plain_replies(replies)).collect()}
    assert {k: r.status for k, r in rows.items()} == {1: "DONE", 2: "ERROR", 5: "SENT"}
    first, second = (json.loads(rows[k].payload) for k in (1, 2))
    assert first["ItemNumber"] == "I-1" and len(first["costs"]) == 1 and "costs" not in second


def test_results_do_not_depend_on_the_time_zone_of_the_process(sf):
    code = ("import sys; from erpflow.session import build_session; from erpflow.plans import inventory, mirrors\n"
            "from pyspark.sql import functions as F\n"
            "s = build_session('local[2]'); s.sparkContext.setLogLevel('OFF')\n"
            "for f in (inventory.stock_card, inventory.incremental_slice, mirrors.upsert_replace):\n"
            "    d = f(s, sys.argv[1]); print('SUM', d.select(F.sum(F.xxhash64(*[F.col(c).cast('string') for c in d.columns]).cast('decimal(38,0)'))).first()[0])")
    found = [subprocess.run([sys.executable, "-c", code, sf], env={**os.environ, "TZ": zone}, capture_output=True, text=True, check=True).stdout
             for zone in ("UTC", "Europe/Zagreb")]
    assert found[0].count("SUM") == 3 and found[0] == found[1]


def test_a_parent_with_very_many_children_is_one_ordered_document(spark):
    """Made-up sites, one account with 100,000 of them."""
    sites = spark.range(100_002).select(F.when(F.col("id") < 100_000, 1).otherwise(F.col("id")).alias("account"), F.col("id").alias("site"))
    text = outbound.gather_text(sites, ["account"], ["site"], F.concat(F.lit("s"), F.col("site")), "text", ",")
    assert dict(text.collect()) == {1: ",".join(f"s{i}" for i in range(100_000)), 100_000: "s100000", 100_001: "s100001"}
    parents = spark.createDataFrame([(1, None), (2, "x")], "account long, name string")
    docs = outbound.attach_json(parents, sites.limit(0), ["account"], ["site"], outbound.json_document(F.struct("site")), "sites")
    fields, absent = F.struct("account", "name"), F.when(F.col("account") == 2, F.lit("[1]"))
    got = docs.select(outbound.json_document(fields, {"block": absent, "sites": F.col("sites")})).collect()
    assert sorted(r[0] for r in got) == ['{"account":1,"name":null,"sites":[]}', '{"account":2,"name":"x","block":[1],"sites":[]}']
