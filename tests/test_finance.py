"""Installments, account segments and rate checks on small rows made up for the test."""

import datetime as dt
from decimal import Decimal as D

from erpflow.plans import rates


def test_a_rate_is_done_only_if_the_target_has_it(spark):
    day = dt.date(2024, 6, 28)
    daily = spark.createDataFrame([(day, "USD", "DAILY", 1, D("1.07")), (day, "CHF", "DAILY", 1, D("0.96")), (day, "USD", "BANK", 1, D("1.07"))],
                                  "rate_date date, currency string, rate_type string, unit int, middle decimal(18,6)")
    target = spark.createDataFrame([("USD", day, "DAILY")], "currency string, rate_date date, rate_type string")
    got = rates.fx_rate_import(daily, target, day).collect()
    assert sorted((r.currency, r.rate_type, r.status, r.file_line is not None) for r in got) == [
        ("CHF", "DAILY", "SENT", True), ("USD", "BANK", "PENDING", False), ("USD", "DAILY", "DONE", True)]
