"""Streaming jobs over the movement ledger.

Each job reads the ledger with ``readStream`` and handles every micro-batch in
``foreachBatch``.  Writes are keyed by batch id (a folder per batch,
overwritten on replay), so a restart from the checkpoint or a replayed batch
gives the same result as an uninterrupted run.  Checkpoints and outputs live
below the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.plans.inventory import MOVE_COLS
from erpflow.plans.outbox import stock_work_rows, transaction_documents
from erpflow.session import scratch_path
from erpflow.sources.buckets import BUCKETS, bucket_of, pick, read_buckets, write_buckets
from erpflow.sources.mirror import committed, is_dir, list_children, versions


def ledger_stream(spark: SparkSession, root: str, name: str = "stock_moves",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The ledger table read as a file stream (a folder of Parquet files, or one file)."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_dir(spark, path):
        return reader.parquet(path)
    # A single file is streamed through a one-file glob below its folder.
    return reader.option("basePath", root).parquet(f"{root.rstrip('/')}/{name}.parq[u]et")


def _run(stream: DataFrame, handler, checkpoint: str, trigger: dict | None, output_mode: str = "append") -> None:
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    q = writer.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# --------------------------------------------------------------------------- keyed mirror

# Arrival order of a streamed row: file time, file, row within the file.  File
# sources read new files in modification-time order, so this is the later arrival.
ARRIVAL = ("_arrival_time", "_arrival_file", "_arrival_row")


def with_arrival(stream: DataFrame) -> DataFrame:
    """Add the arrival-order columns of a file stream from its ``_metadata``."""
    return stream.select("*", F.col("_metadata.file_modification_time").alias(ARRIVAL[0]),
                         F.col("_metadata.file_path").alias(ARRIVAL[1]),
                         F.col("_metadata.row_index").alias(ARRIVAL[2]))


def write_mirror_batch(batch: DataFrame, batch_id: int, mirror_root: str, keys: Sequence[str], order: Sequence[str],
                       buckets: int = BUCKETS) -> None:
    """Write the last row per key of one batch to the change log, as the folder of its batch id."""
    payload = batch.drop(*ARRIVAL).columns
    rows = batch.withColumn("_order", F.struct(*order, *ARRIVAL)).withColumn("bucket", bucket_of(keys, buckets))
    changes = pick(rows.select("bucket", "_order", *payload), keys)
    changes.write.mode("overwrite").partitionBy("bucket").parquet(f"{mirror_root.rstrip('/')}/changes/batch_id={batch_id}")


def stream_mirror(stream: DataFrame, keys: Sequence[str], order: Sequence[str], mirror_root: str, checkpoint: str,
                  trigger: dict | None = None, buckets: int = BUCKETS) -> None:
    """Keep a keyed mirror current from a file stream: the greatest row by ``order``
    per key wins, ties going to the later arrival.

    The stream keeps no rows in its state.  Each micro-batch adds its last row per key to a
    change log, in buckets of the key; readers and compaction settle which change wins.  A
    replayed batch rewrites its own folder with the same rows.
    """
    _run(with_arrival(stream), lambda df, bid: write_mirror_batch(df, bid, mirror_root, keys, order, buckets), checkpoint, trigger)


def _changes(spark: SparkSession, root: str) -> tuple[list[str], int]:
    """Committed batch folders of the change log after the last compaction, and the last batch id."""
    folded = versions(spark, f"{root}/base")
    after = int(folded[-1].split("=", 1)[1]) if folded else -1
    ids = [int(n.split("=", 1)[1]) for n in list_children(spark, f"{root}/changes") if n.startswith("batch_id=")]
    paths = {i: f"{root}/changes/batch_id={i}" for i in sorted(ids) if i > after}
    paths = {i: p for i, p in paths.items() if committed(spark, p)}
    return list(paths.values()), max(paths, default=after)


def _with_changes(spark: SparkSession, root: str, paths: Sequence[str], keys: Sequence[str], only: Sequence[int] | None = None) -> DataFrame | None:
    """The last row per key of the compacted base, or of its buckets ``only``, and the change log folders ``paths``."""
    base = read_buckets(spark, f"{root}/base", only)
    if not paths:
        return base
    log = spark.read.option("basePath", f"{root}/changes").parquet(*paths).drop("batch_id")
    return pick(log if base is None else base.unionByName(log), keys)


def read_stream_mirror(spark: SparkSession, mirror_root: str, keys: Sequence[str]) -> DataFrame | None:
    """The mirror as of the last committed batch: the compacted base with later changes on top."""
    root = mirror_root.rstrip("/")
    mirror = _with_changes(spark, root, _changes(spark, root)[0], keys)
    return None if mirror is None else mirror.drop("bucket", "_order")


def compact_stream_mirror(spark: SparkSession, mirror_root: str, keys: Sequence[str]) -> str | None:
    """Fold the change log into the base, so later reads start from it.

    Only buckets with changes are read and rewritten.  The new version is named by the last batch
    id; batch folders are left for the caller to expire.
    """
    root = mirror_root.rstrip("/")
    paths, last = _changes(spark, root)
    changed = sorted({int(n.split("=", 1)[1]) for p in paths for n in list_children(spark, p) if n.startswith("bucket=")})
    if not changed:
        return None
    return write_buckets(_with_changes(spark, root, paths, keys, changed), f"{root}/base", tag=f"{last:012d}")


def run_stream_movement_mirror(spark: SparkSession, root: str, mirror_root: str, checkpoint: str,
                               trigger: dict | None = None) -> None:
    """Keep the keyed movement mirror current from the ledger stream: per transaction
    id the greatest ``updated_at`` wins, ties going to the later arrival."""
    cols = spark.read.parquet(f"{root.rstrip('/')}/stock_moves.parquet").columns
    stream_mirror(ledger_stream(spark, root).select(*cols), ["transaction_id"], ["updated_at"], mirror_root,
                  checkpoint, trigger)


def stream_movement_mirror(spark: SparkSession, root: str) -> DataFrame:
    """The movement mirror after the ledger stream has been processed to its end."""
    base = scratch_path(spark, "movement-mirror")
    mirror_root = os.path.join(base, "mirror")
    run_stream_movement_mirror(spark, root, mirror_root, os.path.join(base, "checkpoint"))
    cols = spark.read.parquet(f"{root.rstrip('/')}/stock_moves.parquet").columns
    return read_stream_mirror(spark, mirror_root, ["transaction_id"]).select(*cols)


# --------------------------------------------------------------------------- append once

def append_new_movements(spark: SparkSession, batch: DataFrame, batch_id: int, sink: str) -> None:
    """Append the batch's movements whose transaction id is not yet in the sink.

    Repeats within the batch collapse; repeats of rows written by earlier batches
    (however late) are removed by an anti-join.  Copies share ``created_at``, so the
    anti-join only reads the sink partitions of the batch's creation months.  The
    batch is written to its own folder, overwritten on replay.
    """
    # Kept for the two passes below (months, then the write); recomputed from the
    # batch's files if an executor holding it is lost.
    b = (batch.select(*MOVE_COLS).dropDuplicates(["transaction_id"])
         .withColumn("created_month", F.date_format("created_at", "yyyy-MM"))).persist()
    if any(d.startswith("batch_id=") for d in list_children(spark, sink)):
        # The batch's creation months: one value per calendar month it spans, a
        # bounded list, used as a partition filter so only those sink folders are read.
        months = [r[0] for r in b.select("created_month").distinct().collect()]
        prior = (spark.read.parquet(sink)
                 .where((F.col("batch_id") < batch_id) & F.col("created_month").isin(*months))
                 .select("transaction_id", "created_month"))
        b = b.join(prior, ["transaction_id", "created_month"], "left_anti")
    b.write.mode("overwrite").partitionBy("created_month").parquet(os.path.join(sink, f"batch_id={batch_id}"))
    b.unpersist()


def run_stream_append_dedup(spark: SparkSession, root: str, sink: str, checkpoint: str,
                            trigger: dict | None = None, max_files_per_trigger: int | None = None) -> None:
    """Append ledger movements once each from the stream into ``sink``."""
    _run(ledger_stream(spark, root, max_files_per_trigger=max_files_per_trigger),
         lambda df, bid: append_new_movements(spark, df, bid, sink), checkpoint, trigger)


def stream_append_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The appended movement table after the ledger stream has been processed."""
    base = scratch_path(spark, "movement-append")
    sink = os.path.join(base, "sink")
    run_stream_append_dedup(spark, root, sink, os.path.join(base, "checkpoint"))
    return spark.read.parquet(sink).select(*MOVE_COLS)


# --------------------------------------------------------------------------- outbox drain

#: Interface ids that share a folder of the ids already sent.  Ids grow with time, so a batch reads the latest folders only.
IDS_PER_RANGE = 1_000_000


def drain_outbox_batch(batch: DataFrame, batch_id: int, outbox_root: str, rejects_root: str, sent_root: str,
                       ids_per_range: int = IDS_PER_RANGE) -> None:
    """Render one micro-batch of work rows into the outbox and the rejects table.

    Row failures are data (rejects), never exceptions, so one bad row never stops the others.
    Transactions that an earlier batch sent or rejected are left out, however late they repeat:
    their ids are kept below ``sent_root`` in ranges, and a batch reads only the ranges of its own
    ids.  The ids are written last; a replayed batch looks at earlier batches only.
    """
    spark = batch.sparkSession
    work = stock_work_rows(batch).withColumn("id_range", F.floor(F.col("interface_id") / ids_per_range)).persist()
    # One value per range of ids that the batch touches.
    ranges = {f"id_range={r.id_range}" for r in work.select("id_range").distinct().collect()}
    known = [f"{sent_root}/{name}" for name in list_children(spark, sent_root) if name in ranges]
    if known:
        sent = (spark.read.schema("interface_id long, id_range long, batch_id long").option("basePath", sent_root).parquet(*known)
                .where(F.col("batch_id") < batch_id))
        work = work.join(sent, ["id_range", "interface_id"], "left_anti")
    outbox, rejects = transaction_documents(work)
    outbox.write.mode("overwrite").parquet(os.path.join(outbox_root, f"batch_id={batch_id}"))
    rejects.write.mode("overwrite").parquet(os.path.join(rejects_root, f"batch_id={batch_id}"))
    written = spark.read.schema("interface_id long, id_range long").parquet(
        *[os.path.join(root, f"batch_id={batch_id}") for root in (outbox_root, rejects_root)])
    (written.withColumn("batch_id", F.lit(batch_id)).hint("rebalance", "id_range").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("id_range", "batch_id").parquet(sent_root))
    work.unpersist()


def run_stream_stock_outbox(spark: SparkSession, root: str, outbox_root: str, rejects_root: str, sent_root: str, checkpoint: str,
                            trigger: dict | None = None, max_files_per_trigger: int | None = None) -> None:
    """Drain new stock work rows into the outbox; in production ``trigger`` is
    ``{"processingTime": "1 minute"}``."""
    _run(ledger_stream(spark, root, "stock_work", max_files_per_trigger),
         lambda df, bid: drain_outbox_batch(df, bid, outbox_root, rejects_root, sent_root), checkpoint, trigger)


def stream_stock_outbox(spark: SparkSession, root: str) -> DataFrame:
    """Outbox and reject rows after the stream has drained the stock work."""
    base = scratch_path(spark, "stock-outbox")
    out, rej = os.path.join(base, "outbox"), os.path.join(base, "rejects")
    run_stream_stock_outbox(spark, root, out, rej, os.path.join(base, "sent"), os.path.join(base, "checkpoint"))
    cols = ["interface_id", "org_name", "item_number", "transaction_date", "status", "error"]
    outbox = spark.read.parquet(out).select(*cols, "payload")
    rejects = spark.read.parquet(rej).select(*cols).withColumn("payload", F.lit(None).cast("string"))
    return outbox.unionByName(rejects)


STREAM_MOVEMENT_MIRROR_SQL = "SELECT DISTINCT * FROM stock_moves"

STREAM_APPEND_DEDUP_SQL = f"SELECT DISTINCT {', '.join(MOVE_COLS)} FROM stock_moves"
