"""Benchmark decontamination: find test passages in training documents and cut them out.

A benchmark item is indexed by its windows of ten consecutive words, an item of fewer words
by its whole sequence.  The window hashes are sent to all tasks, in blocks of a fixed size, so
any number of items can be searched; a document carries its hits from block to block.  Each
task looks up the windows of its documents and verifies a hit word by word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.llm.tables import stored
from erpflow.llm.words import NOT_ALPHANUMERIC, Pieces, runs, slices, split
from erpflow.sources.tables import read_table

WINDOW = 10
#: Benchmark windows sent to the tasks at a time (about 100 bytes each).
BLOCK = 500_000

_SPANS = "array<struct<start:int,end:int>>"
_SPAN_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _windows(words: Pieces, row: int, length: int) -> Iterator[tuple[int, int, bytes]]:
    """Hash, number of words and text of each window of a row."""
    low, high = int(words.first[row]), int(words.first[row + 1])
    n = min(length, high - low)
    if n:
        for i, h in enumerate(runs(words.hashes[low:high], n).tolist(), low):
            yield h, n, _text(words, i, i + n)


def _text(words: Pieces, i: int, j: int) -> bytes:
    return b" ".join(words.data[a:b].tobytes() for a, b in zip(words.starts[i:j], words.ends[i:j])).lower()


def index(items: DataFrame, id_col: str = "item_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """The distinct windows of the items: ``hash``, ``words``, ``window`` and the ``items`` that hold it."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split(part["text"], NOT_ALPHANUMERIC)
                rows = [(part["item"][r].as_py(), *w) for r in range(part.num_rows) for w in _windows(words, r, window)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.uint64()).view(pa.int64()),
                     pa.array([r[2] for r in rows], pa.int32()), pa.array([r[3] for r in rows], pa.binary())],
                    ["item", "hash", "words", "window"])

    return (items.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).cast("string").alias("text"))
            .where("item is not null").mapInArrow(cut, "item string, hash long, words int, window binary")
            .groupBy("hash", "words", "window").agg(F.collect_set("item").alias("items")))


def find(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
         item_text_col: str = "text", window: int = WINDOW, block: int = BLOCK) -> DataFrame:
    """Add ``n_words``, ``hit_items`` and ``hit_spans`` to the documents.

    A word is a run of digits, ASCII letters and non-ASCII characters; A-Z count as a-z.
    ``hit_items`` are the ids of the items with a window in the document, ``hit_spans`` the word
    positions (end exclusive) that such windows cover.  Null and empty texts hold nothing, items
    without an id or without words are never found, repeated items count once.  All rows and
    columns stay; existing columns of those three names are replaced.
    """
    windows = stored(index(items, item_id_col, item_text_col, window), "windows")
    blocks = max(1, -(-windows.count() // block))
    out = (docs.withColumn("n_words", F.lit(0).cast("long")).withColumn("hit_items", F.array().cast("array<string>"))
           .withColumn("hit_spans", F.array().cast(_SPANS)))
    for b in range(blocks):
        found = _lookup(windows.where(F.expr(f"pmod(hash, {blocks}) = {b}")).toArrow())(F.col(text_col).cast("string"))
        out = (out.withColumn("__found", found).withColumn("n_words", F.col("__found.n_words"))
               .withColumn("hit_items", F.array_union("hit_items", "__found.items"))
               .withColumn("hit_spans", F.concat("hit_spans", "__found.spans")).drop("__found"))
        if b + 1 < blocks:  # so that no task or plan holds more than one block
            out = stored(out, "searched")
    return out


def _lookup(known: pa.Table) -> Callable:
    """Function of a text column: the number of words, and items and places of known windows."""
    hashes = known["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes, kind="stable")
    hashes, lengths = hashes[order], known["words"].to_numpy()[order]
    texts, owners = (known[c].take(order).to_pylist() for c in ("window", "items"))

    @F.arrow_udf(f"struct<n_words:long,items:array<string>,spans:{_SPANS}>")
    def look_up(column: pa.Array) -> pa.Array:
        n_words, items, spans = [], [], []
        for part in slices(pa.RecordBatch.from_arrays([column], ["text"]), "text"):
            words = split(part["text"], NOT_ALPHANUMERIC)
            own: list[set[str]] = [set() for _ in range(part.num_rows)]
            places: list[set[tuple[int, int]]] = [set() for _ in range(part.num_rows)]
            for n in np.unique(lengths).tolist():
                here = runs(words.hashes, n)
                first = np.searchsorted(hashes, here)
                hits = np.flatnonzero(hashes[first.clip(max=len(hashes) - 1)] == here)
                rows = np.searchsorted(words.first, hits, "right") - 1
                inside = hits + n <= words.first[rows + 1]
                for i, row in zip(hits[inside].tolist(), rows[inside].tolist()):
                    k = int(first[i])
                    while k < len(hashes) and hashes[k] == here[i]:
                        if lengths[k] == n and texts[k] == _text(words, i, i + n):
                            own[row].update(owners[k])
                            places[row].add((i - int(words.first[row]), i + n - int(words.first[row])))
                        k += 1
            n_words.append(np.diff(words.first))
            items += [sorted(x) for x in own]
            spans += [[{"start": a, "end": b} for a, b in _merged(x)] for x in places]
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([*n_words, np.zeros(0)]), pa.int64()), pa.array(items, pa.list_(pa.string())),
             pa.array(spans, _SPAN_TYPE)], ["n_words", "items", "spans"])
    return look_up


def _merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in order, those that touch or overlap as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def cut_out(found: DataFrame, text_col: str = "text") -> DataFrame:
    """Remove the hit spans from the texts of a result of ``find``; other texts stay as they are."""
    @F.arrow_udf("string")
    def without(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts.to_pylist(), spans.to_pylist()):
            if own:
                words, at, kept = split(pa.array([text]), NOT_ALPHANUMERIC), 0, []
                for start, end in _merged((s["start"], s["end"]) for s in own):
                    kept.append(words.data[at:words.starts[start]].tobytes())
                    at = words.ends[end - 1]
                text = b"".join([*kept, words.data[at:].tobytes()]).decode("utf-8")
            out.append(text)
        return pa.array(out, pa.string())
    return found.withColumn(text_col, without(F.col(text_col).cast("string"), "hit_spans"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document the words and items of the benchmark that it holds."""
    found = find(read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "benchmark"))
    covered = F.size(F.array_distinct(F.flatten(F.transform("hit_spans", lambda s: F.sequence(s["start"], s["end"] - 1)))))
    items = F.array_sort("hit_items")
    return found.select("doc_id", "n_words", covered.cast("long").alias("n_hit"),
                        F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("hit_spans") > 0).alias("contaminated"), "hit_items", "hit_spans")
