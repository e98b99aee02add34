"""Supplier and payroll rules on small rows built here.  Suppliers, sites, IBANs,
people and amounts are made up for the test."""

import datetime as dt
from decimal import Decimal as D

from erpflow.plans import payroll, suppliers

SITES = ("vendor_site_id long, vendor_id long, org_id long, site_name string, site_number string, country string, "
         "currency string, payment_method string, payment_terms string, validated boolean, hold_reason string, "
         "pay_on_receipt boolean, purchasing_site boolean, pay_site boolean, tax_code_legacy string")


def _sites(spark):
    return spark.createDataFrame([
        (1, 10, 201, "  Skladište Zagreb Istok d.o.o. ", "S1", "HR", "hrk", "EFT", "NET30", True, None, None, None,
         None, "HR25"),
        (2, 10, 203, "Beograd", "S2", "RS", "CSD", "CHECK", "NET60", True, "OWN", True, False, None, None),
        (3, 11, 202, "Test site", "S3", "SI", "EUR", "WIRE", "NET60", False, "OWN", None, None, None, "XX"),
        (4, 12, 999, "TEST dobavljač", "S4", "HR", "EUR", "EFT", "NET30", True, None, None, None, None, None),
    ], SITES)


def test_site_terms_rules(spark):
    got = {r.vendor_site_id: r for r in suppliers.site_terms(_sites(spark)).collect()}
    assert got[1].site_code == "Skladište Zagre" and len(got[1].site_code) == 15
    assert got[1].currency == "EUR" and got[2].currency == "RSD" and got[3].currency == "EUR"
    assert (got[1].routing, got[1].match_level, got[1].hold_reason) == ("CENTRAL_AP", "3-WAY", "UNMATCHED")
    assert got[2].hold_reason == "ALL"
    assert got[3].hold_reason == "UNVALIDATED"
    assert got[1].pay_on_receipt is False and got[2].pay_on_receipt is True
    assert got[1].purchasing_site is True and got[2].purchasing_site is False
    assert got[4].routing is None and got[4].error == "unmapped business unit"
    assert got[1].error is None


def test_tax_codes_site_then_supplier_and_repeated_map_entries(spark):
    sups = spark.createDataFrame([(10, "HR25"), (11, None), (12, None)], "vendor_id long, tax_code_legacy string")
    tax_map = spark.createDataFrame([("HR25", "VAT25"), ("HR25", "VAT25"), ("XX", None)],
                                    "legacy_code string, tax_code string")
    got = suppliers.tax_codes(_sites(spark), sups, tax_map).collect()
    assert len(got) == 4
    by = {r.vendor_site_id: r for r in got}
    assert (by[1].tax_code, by[1].party_tax_code) == ("VAT25", "VAT25")
    assert by[2].tax_code == "VAT25"  # no site code: the supplier's
    assert by[3].tax_code is None and by[3].error == "no tax code mapped"
    assert by[4].error == "no tax code mapped"


def test_payment_methods_skip_payees_and_test_names(spark):
    recorded = spark.createDataFrame([(2, 500)], "vendor_site_id long, payee_id long")
    payees = spark.createDataFrame([(1, 700), (1, 701), (2, 500)], "vendor_site_id long, payee_id long")
    got = suppliers.payment_methods(_sites(spark), recorded, payees).collect()
    assert [(r.vendor_site_id, r.payee_id, r.status) for r in got] == [(1, 700, "PENDING")]
    got = suppliers.payment_methods(_sites(spark), recorded, payees.where("vendor_site_id = 2")).collect()
    assert [(r.vendor_site_id, r.payee_id, r.status) for r in got] == [(1, None, "ERROR")]


def test_a_bank_account_is_created_once_and_linked_to_each_site(spark):
    sites = spark.createDataFrame([(1, 10, 201), (2, 10, 201)], "vendor_site_id long, vendor_id long, org_id long")
    sites = sites.join(_sites(spark).where("vendor_site_id = 1").drop("vendor_site_id", "org_id"), "vendor_id")
    uses = spark.createDataFrame([(1, 10, None, 201, "HR01", "Zagreb", "EUR", dt.date(2020, 1, 1), None),
                                  (2, 10, 1, 201, "HR01", "Zagreb", "EUR", dt.date(2020, 1, 1), None)],
                                 "use_id long, vendor_id long, vendor_site_id long, org_id long, iban string, branch_name string, "
                                 "currency string, start_date date, end_date date")
    sups = spark.createDataFrame([(10, "name", "1", None)], "vendor_id long, name string, taxpayer_code string, tax_code_legacy string")
    got = suppliers.supplier_load(
        sups, sites, spark.createDataFrame([], "site_number string, org_id long, site_id long"), uses,
        spark.createDataFrame([("Zagreb", 7)], "branch_name string, branch_id long"),
        spark.createDataFrame([], "legacy_code string, tax_code string"),
        spark.createDataFrame([], "contact_id long, first_name string, last_name string"), dt.date(2024, 1, 1)).collect()
    keys = [(r.entity, r.key) for r in got]
    assert len(keys) == len(set(keys))
    assert sorted(k for e, k in keys if e in ("BANK_ACCOUNT", "PAYEE_LINK")) == ["1:HR01", "2:HR01", "HR01"]


def test_clone_sites_skips_existing_copies(spark):
    listed = spark.createDataFrame([(10,), (10,)], "vendor_id long")
    existing = spark.createDataFrame([(10, "Beograd", 204)], "vendor_id long, site_name string, org_id long")
    got = suppliers.clone_sites(_sites(spark), listed, 204, {"liability": "1.220100"}, "EUR", "NET45", existing).collect()
    assert [(r.source_site_id, r.org_id, r.currency, r.payment_terms, r.liability) for r in got] == \
        [(1, 204, "EUR", "NET45", "1.220100")]


def test_bank_accounts_validity_links_and_repeated_branch_names(spark):
    uses = spark.createDataFrame([
        (1, 10, 1, 201, "HR01", "Zagreb", "EUR", dt.date(2020, 1, 1), None),
        (2, 10, None, 203, "HR02", "Beograd", "RSD", dt.date(2020, 1, 1), dt.date(2024, 1, 1)),
        (3, 10, None, 203, "HR03", "Beograd", "RSD", dt.date(2020, 1, 1), dt.date(2023, 12, 31)),
        (4, 11, 3, 202, None, "Nowhere", "EUR", dt.date(2024, 2, 1), None),
    ], "use_id long, vendor_id long, vendor_site_id long, org_id long, iban string, branch_name string, "
       "currency string, start_date date, end_date date")
    branches = spark.createDataFrame([("Zagreb", 7), ("Zagreb", 8), ("Beograd", 9)], "branch_name string, branch_id long")
    known = spark.createDataFrame([("HR02", 900), (None, 901)], "iban string, account_id long")
    got = suppliers.bank_accounts(_sites(spark), uses, branches, known, dt.date(2024, 1, 1)).collect()
    by = {r.use_id: r for r in got}
    assert sorted(by) == [1, 2]  # 3 ended, 4 not yet started
    assert len(got) == 2
    assert (by[1].vendor_site_id, by[1].branch_id, by[1].action) == (1, 7, "CREATE")
    assert (by[2].vendor_site_id, by[2].branch_id, by[2].action, by[2].known_account_id) == (2, 9, "REUSE", 900)


def test_payroll_tax_rows_and_expense_lines(spark):
    pays = spark.createDataFrame([
        (1, 100, "2024-01", "P1", D("10.00"), None), (2, 101, "2024-01", "P2", D("5.00"), "E"),
        (3, 100, "2024-01", "P9", D("1.00"), "S")],
        "invoice_id long, entity_id long, period string, person_number string, amount decimal(18,2), status string")
    ents = spark.createDataFrame([(100, "E-100", "ZG")], "entity_id long, employer_id string, work_region string")
    emps = spark.createDataFrame([("P1", "ST"), ("P2", "RI")], "person_number string, home_region string")
    got = {r.invoice_id: r for r in payroll.payroll_tax_rows(pays, ents, emps).collect()}
    assert sorted(got) == [1, 2]
    assert (got[1].employer_id, got[1].work_region, got[1].home_region, got[1].line_status) == ("E-100", "ZG", "ST",
                                                                                               "PENDING")
    assert got[2].errors == ["entity: none", "work region: none"] and got[2].line_status == "ERROR"
    assert got[1].income_code == "0001"

    reqs = spark.createDataFrame([
        (7, 100, "PERSONNUMB-ĆĆĆĆĆ", D("100.00"), D("40.00"), dt.date(2024, 3, 1), "S", "OPEN"),
        (5, 100, "P1", D("10.00"), None, dt.date(2024, 2, 1), "S", "PAID"),
        (6, 100, "P1", D("10.00"), D("10.00"), dt.date(2024, 2, 1), "S", "OPEN"),
        (8, 100, "P2", D("3.00"), None, dt.date(2024, 1, 1), None, "OPEN")],
        "invoice_id long, entity_id long, person_number string, invoice_amount decimal(18,2), "
        "amount_paid decimal(18,2), period date, payroll_status string, status string")
    lines = {r.invoice_id: r for r in payroll.unpaid_lines(reqs, ents, None, existing_max=1000).collect()}
    assert sorted(lines) == [5, 7, 8]
    assert [lines[k].line_id for k in (5, 7, 8)] == [1001, 1002, 1003]
    assert lines[7].amount_due == D("60.00") and (lines[7].period_year, lines[7].period_month) == (2024, 3)
    assert len(lines[7].reference.encode("utf-8")) <= 20
    # 11 ASCII bytes and five 2-byte letters: the fifth would end at byte 21, so it is dropped whole.
    assert lines[7].reference == "PERSONNUMB-ĆĆĆĆ"
    pays_out = {r.invoice_id: r for r in payroll.payments(reqs, existing_max=50).collect()}
    assert sorted(pays_out) == [7]
    assert pays_out[7].payment_number == 51 and pays_out[7].amount_due == D("60.00")
