"""Hand-worked cases for the operators, on small rows built here (values made up for the test)."""

import datetime as dt
from collections import Counter
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from erpflow.functions import scalars
from erpflow.operators import merge, rules
from erpflow.operators.aggregates import weighted_average_cost
from erpflow.operators.lookups import Lookup, lookup_exactly_one, lookup_split, match_prefixed_ids
from erpflow.operators.ordering import ordinal, pick_per_key, running_total


def test_weighted_average_cost_cases(spark):
    df = spark.createDataFrame(
        [(1, D(10), D(2)), (1, D(20), D(6)), (2, D(10), D(5)), (2, D(20), D(-5)), (3, D(10), D(2)), (3, None, D(2)),
         (4, None, D(1))],
        "k int, unit_cost decimal(18,6), quantity decimal(18,6)")
    got = {r.k: (r.unit_cost, r.quantity) for r in weighted_average_cost(df, ["k"]).collect()}
    assert got[1] == (D("17.5"), D(8))
    assert got[2] == (D(15), D(0))
    assert got[3] == (D(5), D(4))
    assert got[4] == (None, D(1))


def test_merge_modes(spark):
    schema = "k int, v string, amount int, status string, t int"
    target = spark.createDataFrame([(1, "a", 5, "DONE", 0)], schema)
    changes = spark.createDataFrame([(1, "b", None, None, 1), (1, "c", None, None, 2), (2, "x", 7, None, 1)], schema)
    rep = {r.k: r for r in merge.upsert_replace(target, changes, ["k"], ["t"]).collect()}
    assert rep[1].v == "c" and rep[2].v == "x"
    ins = {r.k: r for r in merge.insert_if_absent(target, changes, ["k"], ["t"]).collect()}
    assert ins[1].v == "a" and ins[2].v == "x"
    cols = {r.k: r for r in merge.upsert_columns(target, changes, ["k"], ["amount", "v"], ["t"]).collect()}
    assert cols[1].amount is None and cols[1].status == "DONE" and cols[1].v == "c"
    again = merge.upsert_replace(merge.upsert_replace(target, changes, ["k"], ["t"]), changes, ["k"], ["t"])
    assert sorted(again.collect()) == sorted(merge.upsert_replace(target, changes, ["k"], ["t"]).collect())
    touch = {r.k: r for r in merge.upsert_touch(target, changes, ["k"], ["t"], dt.datetime(2024, 7, 1)).collect()}
    assert touch[1].v == "a" and touch[1].touched_at == dt.datetime(2024, 7, 1)


def test_purge_keeps_null_status(spark):
    as_of = dt.datetime(2024, 7, 1)
    t = as_of - dt.timedelta(hours=3)
    df = spark.createDataFrame([(1, t, 200), (2, t, 500), (3, t, None)], "call_id int, called_at timestamp_ntz, status_code int")
    assert sorted(r.call_id for r in merge.purge_expired(df, as_of).collect()) == [2, 3]


def test_list_price_rules(spark):
    df = spark.createDataFrame([(None,), (D(0),), (D("0.03"),), (D(100),), (D(-10),)], "p decimal(18,6)")
    got = [r[0] for r in df.select(rules.list_price_eur("p")).collect()]
    assert got == [None, D("0.00"), D("0.01"), D("13.27"), D("0.01")]


def test_addresses_and_zone(spark):
    df = spark.createDataFrame([("HR", "DE"), ("HR", None), ("CS", None), (None, None)], "country string, state string")
    out = df.select(rules.corrected_country("country", "state").alias("c")) \
        .select("c", rules.address_language("c").alias("l"), rules.tax_zone("c").alias("z")).collect()
    assert [(r.c, r.l, r.z) for r in out] == [("DE", "D", "EU"), ("HR", "HR", "DOMESTIC"), ("XK", "US", "THIRD"),
                                              (None, "US", None)]


def test_account_string(spark):
    df = spark.createDataFrame([("1", "120000", "0", "0", "0", "0", "123456"), ("01", None, "0", "0", "0", "0", "0")],
                               ", ".join(f"s{i} string" for i in range(1, 8)))
    got = [r[0] for r in df.select(rules.account_string([F.col(f"s{i}") for i in range(1, 8)])).collect()]
    assert got[0] == "01.120000.000000.000000.000000.0000000.123456.00.000000.000000"
    assert got[1] == "01..000000.000000.000000.0000000.000000.00.000000.000000"


def test_scalars(spark):
    df = spark.createDataFrame([(D(5), "ačb", " 1.234,56 ", "x\"y"), (D("0.25"), None, "n/a", None),
                                (D("-1234.5"), "ab", "12.50", " z ")],
                               "p decimal(18,6), s string, n string, q string")
    out = df.select(scalars.format_decimal("p"), scalars.truncate_bytes("s", 2), scalars.parse_locale_number("n"),
                    scalars.concat_nullable("q", "s")).collect()
    assert [r[0] for r in out] == ["5.0", "0.25", "-1234.5"]
    assert [r[1] for r in out] == ["a", None, "ab"]
    assert [r[2] for r in out] == [D("1234.56"), None, D("12.5")]
    assert [r[3] for r in out] == ['x"yačb', None, " z ab"]


def test_utc_instant(spark):
    df = spark.createDataFrame([("2022-05-26T08:07:00.000+01:00",), ("2024-01-01T00:30:00.000-02:00",)], "s string")
    got = [r[0] for r in df.select(scalars.instant_text_to_utc("s")).collect()]
    assert got == [dt.datetime(2022, 5, 26, 7, 7), dt.datetime(2024, 1, 1, 2, 30)]


def test_lookup_exactly_one_reports_all(spark):
    left = spark.createDataFrame([(1,), (2,), (3,)], "k int")
    dim = spark.createDataFrame([(2, 20), (3, 30), (3, 31)], "k int, v int")
    out = {r.k: (r.v, r.errors) for r in lookup_exactly_one(left, [Lookup("x", dim, ["k"], ["k"], "v", "v")]).collect()}
    assert out == {1: (None, ["x: none"]), 2: (20, []), 3: (None, ["x: several"])}


def test_prefixed_ids(spark):
    local = spark.createDataFrame([(123,)], "party_id long")
    remote = spark.createDataFrame([("123",), ("99999999123",), ("9123",)], "r string")
    got = sorted(r.r for r in match_prefixed_ids(remote, "r", local, "party_id").collect())
    assert got == ["123", "99999999123"]


def test_ordinal_and_running_total_split_hot_groups(spark):
    # One hot group spread over many range slices, and small groups beside it.
    rows = [(0, i, 1) for i in range(500)] + [(g, i, 2) for g in range(1, 6) for i in range(3)]
    df = spark.createDataFrame(rows, "g int, i int, v int")
    n = ordinal(df, ["g"], ["i"], "r", total_name="n", num_partitions=7)
    assert all(r.r == r.i + 1 for r in n.collect())
    assert {r.n for r in n.where("g = 0").collect()} == {500}
    t = running_total(df, ["g"], ["i"], "v", "run", num_partitions=7).where("g = 0").collect()
    assert all(r.run == r.i + 1 for r in t)
    glob = ordinal(df, [], ["g", "i"], "r", num_partitions=5).collect()
    assert sorted(r.r for r in glob) == list(range(1, len(rows) + 1))


def test_pick_per_key_null_lowest(spark):
    df = spark.createDataFrame([(1, None, "a"), (1, 5, "b"), (1, 3, "c")], "k int, o int, v string")
    assert pick_per_key(df, ["k"], ["o"]).collect()[0].v == "b"
    assert pick_per_key(df, ["k"], ["o"], latest=False).collect()[0].v == "a"


def test_lookup_deals_a_heavy_key_to_many_tasks(spark):
    """One made-up key holds a third of the rows."""
    rows = spark.range(30_000).select("id", F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") + 1_000_000).alias("k"))
    dim = spark.createDataFrame([(7, "hot"), (1_000_001, "one"), (5, "unused")], "k long, v string")
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        got = lookup_split(rows, dim, ["k"], "id", rows_per_task=500).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(got) == 30_000 and {r.v for r in got if r.k == 7} == {"hot"}
    assert sum(r.v is not None for r in got) == 10_001
    tasks = Counter(r.task for r in got if r.k == 7)
    assert len(tasks) == 8 and max(tasks.values()) < 10_000 / 2


@pytest.mark.parametrize("slices", [1, 5, 64])
def test_numbering_does_not_run_a_job_before_the_result_is_asked_for(spark, slices):
    rows = [(None if i % 9 == 0 else "hot" if i % 3 else f"g{i % 5}", i * 37 % 1009, i) for i in range(900)]
    df = spark.createDataFrame(rows, "g string, at long, i long")
    spark.sparkContext.setJobGroup(f"numbering-{slices}", "")
    numbered = ordinal(df, ["g"], ["at", "i"], "n", total_name="all", num_partitions=slices)
    total = running_total(df, [], ["at", "i"], "i", "sum", num_partitions=slices)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(f"numbering-{slices}")
    groups = {}
    for g, at, i in sorted(rows, key=lambda r: r[1:]):
        groups.setdefault(g, []).append(i)
    assert {(r.i, r.n, r["all"]) for r in numbered.collect()} == {(i, n, len(m)) for m in groups.values() for n, i in enumerate(m, 1)}
    running, expected = 0, {}
    for _, _, i in sorted(rows, key=lambda r: r[1:]):
        running += i
        expected[i] = running
    assert {r.i: r["sum"] for r in total.collect()} == expected
