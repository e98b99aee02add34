"""Streaming jobs over several micro-batches and a restart: the keyed mirror (with a
compaction) against a brute-force pandas result, and the append-once table with
late repeats.  The ledger rows are made up for the test."""

import datetime as dt
import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from erpflow.sources.buckets import bucket_paths
from erpflow.streaming.ledger import compact_stream_mirror, read_stream_mirror, stream_mirror

SCHEMA = pa.schema([("transaction_id", pa.int64()), ("quantity", pa.int64()), ("note", pa.string()),
                    ("updated_at", pa.timestamp("us"))])
T0 = dt.datetime(2024, 1, 1)


def _write(folder, i, rows):
    path = os.path.join(folder, f"part-{i:03d}.parquet")
    pq.write_table(pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, r)) for r in rows], schema=SCHEMA), path)
    # Strictly increasing file times fix the arrival order of the files.
    stamp = 1_700_000_000 + 10 * i
    os.utime(path, (stamp, stamp))
    return [(i, n, r) for n, r in enumerate(rows)]


def _brute_force(arrived):
    df = pd.DataFrame([(f, n, *r) for f, n, r in arrived],
                      columns=["_f", "_n", "transaction_id", "quantity", "note", "updated_at"])
    df = df.sort_values(["updated_at", "_f", "_n"])
    last = df.groupby("transaction_id").tail(1)
    return sorted(map(tuple, last[["transaction_id", "quantity", "note", "updated_at"]].values.tolist()))


def _mirror(spark, root):
    got = read_stream_mirror(spark, root, ["transaction_id"]).select("transaction_id", "quantity", "note", "updated_at")
    return sorted((r.transaction_id, r.quantity, r.note, pd.Timestamp(r.updated_at)) for r in got.collect())


def _stream(spark, folder):
    return spark.readStream.schema("transaction_id long, quantity long, note string, updated_at timestamp_ntz") \
        .option("maxFilesPerTrigger", 1).parquet(folder)


def test_stream_mirror_batches_restart_and_compaction(spark):
    base = tempfile.mkdtemp(prefix="mirror-test-")
    src, root, ck = (os.path.join(base, x) for x in ("src", "mirror", "ck"))
    os.makedirs(src)
    arrived = []
    arrived += _write(src, 1, [(1, 10, "a", T0), (2, 20, "b", T0), (2, 20, "b", T0), (3, None, None, T0)])
    # A copy from an overlapping poll, a later update, and an equal time that later arrival wins.
    arrived += _write(src, 2, [(1, 10, "a", T0), (2, 25, "b2", T0 + dt.timedelta(hours=1)), (3, 30, "tie", T0)])
    # An older version arriving late loses to the stored newer one.
    arrived += _write(src, 3, [(2, 1, "old", T0 - dt.timedelta(days=3)), (4, 40, "d", T0)])
    stream_mirror(_stream(spark, src), ["transaction_id"], ["updated_at"], root, ck)
    assert _mirror(spark, root) == _brute_force(arrived)
    batches = [n for n in os.listdir(os.path.join(root, "changes")) if n.startswith("batch_id=")]
    assert len(batches) == 3

    # Restart from the checkpoint with one new file: only it is processed.
    arrived += _write(src, 4, [(4, 41, "d2", T0 + dt.timedelta(minutes=5)), (5, 50, "e", T0)])
    stream_mirror(_stream(spark, src), ["transaction_id"], ["updated_at"], root, ck)
    assert _mirror(spark, root) == _brute_force(arrived)
    batches = [n for n in os.listdir(os.path.join(root, "changes")) if n.startswith("batch_id=")]
    assert len(batches) == 4
    newest = spark.read.parquet(os.path.join(root, "changes", "batch_id=3")).collect()
    assert sorted(r.transaction_id for r in newest) == [4, 5]  # only the keys that changed

    # The stream itself keeps no rows between batches.
    assert not os.path.exists(os.path.join(ck, "state"))

    # A compacted base gives the same mirror, and later batches still apply on top of it.
    assert compact_stream_mirror(spark, root, ["transaction_id"]) is not None
    assert _mirror(spark, root) == _brute_force(arrived)
    arrived += _write(src, 5, [(1, 11, "a2", T0 + dt.timedelta(days=1))])
    stream_mirror(_stream(spark, src), ["transaction_id"], ["updated_at"], root, ck)
    assert _mirror(spark, root) == _brute_force(arrived)

    # The next compaction reads and rewrites the one bucket that changed.
    before = bucket_paths(spark, f"{root}/base")
    assert compact_stream_mirror(spark, root, ["transaction_id"]) is not None
    after = bucket_paths(spark, f"{root}/base")
    assert _mirror(spark, root) == _brute_force(arrived)
    assert len(after) == len(before) and sum(after[b] != before[b] for b in after) == 1
    assert compact_stream_mirror(spark, root, ["transaction_id"]) is None


MOVES = pa.schema([("transaction_id", pa.int64()), ("item_id", pa.int64()), ("org_id", pa.int64()),
                   ("quantity", pa.decimal128(18, 6)), ("unit_cost", pa.decimal128(18, 6)),
                   ("transaction_date", pa.timestamp("us")), ("created_at", pa.timestamp("us")),
                   ("updated_at", pa.timestamp("us"))])


def _moves_file(folder, i, ids_and_created):
    rows = [{"transaction_id": t, "item_id": 7, "org_id": 1, "quantity": None, "unit_cost": None,
             "transaction_date": c, "created_at": c, "updated_at": c} for t, c in ids_and_created]
    path = os.path.join(folder, f"part-{i:03d}.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema=MOVES), path)
    stamp = 1_700_000_000 + 10 * i
    os.utime(path, (stamp, stamp))


def test_append_once_across_batches_late_repeats_and_restart(spark):
    from erpflow.streaming.ledger import run_stream_append_dedup

    base = tempfile.mkdtemp(prefix="append-test-")
    ledger = os.path.join(base, "stock_moves.parquet")
    os.makedirs(ledger)
    sink, ck = os.path.join(base, "sink"), os.path.join(base, "ck")
    jan, feb = dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 9)
    _moves_file(ledger, 1, [(1, jan), (2, jan), (2, jan), (3, feb)])
    _moves_file(ledger, 2, [(2, jan), (4, feb)])                      # repeat from an overlapping poll
    _moves_file(ledger, 3, [(1, jan), (5, jan + dt.timedelta(days=1))])  # repeat weeks after its creation
    run_stream_append_dedup(spark, base, sink, ck, max_files_per_trigger=1)
    got = [r.transaction_id for r in spark.read.parquet(sink).collect()]
    assert sorted(got) == [1, 2, 3, 4, 5]
    assert len([n for n in os.listdir(sink) if n.startswith("batch_id=")]) == 3

    _moves_file(ledger, 4, [(3, feb), (6, feb)])
    run_stream_append_dedup(spark, base, sink, ck, max_files_per_trigger=1)
    got = [r.transaction_id for r in spark.read.parquet(sink).collect()]
    assert sorted(got) == [1, 2, 3, 4, 5, 6]
