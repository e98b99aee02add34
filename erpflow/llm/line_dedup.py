"""Line dedup by pairwise alignment: delete from later documents what an earlier one holds.

A passage counts as repeated from ``min_words`` words on.  For every line of a document the
shortest run of lines from there with so many words is hashed; such runs are rare, so two
documents that share one overlap.  Each run is traced to the first document that holds it,
which keeps the pairs linear in the lines, however many documents repeat a passage.  Every
pair is aligned by patience diff, and aligned common blocks are deleted from the later one.
What an earlier document loses still stands in one before it, so no line is lost everywhere.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.llm.tables import stored
from erpflow.llm.words import NEWLINES, SPACES, mix, slices, split
from erpflow.sources.tables import read_table

MIN_WORDS = 25

_STEP = np.uint64(0xD1342543DE82EF95)


def run_hashes(lines: np.ndarray, words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and end of the shortest run from each line on with ``min_words`` words.

    The last lines, from which no run has so many words, have none.
    """
    total = np.concatenate([[0], np.cumsum(words)])
    ends = np.searchsorted(total, total[:-1] + min_words)
    ends = ends[ends <= len(lines)]
    hashes, left = np.zeros(len(ends), np.uint64), np.arange(len(ends))
    at = 0
    while len(left):
        hashes[left] = hashes[left] * _STEP + lines[left + at]
        at += 1
        left = left[left + at < ends[left]]
    return mix(hashes ^ mix((ends - np.arange(len(ends))).astype(np.uint64))), ends


def common_lines(earlier: tuple[np.ndarray, np.ndarray], later: tuple[np.ndarray, np.ndarray],
                 min_words: int) -> np.ndarray:
    """Positions of the lines of ``later`` that repeat ``earlier``, if they share a block of ``min_words`` words.

    Both are given as line hashes and words per line.  Runs that occur once in each document
    are the anchors of a patience diff; the longest chain in the same order is extended line by
    line.  Runs outside the chain, moved or repeated ones, are deleted as they are.
    """
    (a, a_words), (b, b_words) = earlier, later
    (runs_a, _), (runs_b, ends_b) = run_hashes(a, a_words, min_words), run_hashes(b, b_words, min_words)
    gone = np.zeros(len(b), bool)
    values, first, counts = np.unique(runs_a, return_index=True, return_counts=True)
    if not len(values):
        return np.flatnonzero(gone)
    at = np.searchsorted(values, runs_b).clip(max=len(values) - 1)
    shared = values[at] == runs_b
    once = np.isin(runs_b, (lambda v, n: v[n == 1])(*np.unique(runs_b, return_counts=True)))
    anchors = np.flatnonzero(shared & once & (counts[at] == 1))
    for i in anchors[_longest_rising(first[at[anchors]].tolist())].tolist():
        if gone[i]:
            continue
        j = int(first[at[i]])
        low = next((k for k in range(min(i, j)) if a[j - k - 1] != b[i - k - 1]), min(i, j))
        n = min(len(b) - i, len(a) - j)
        high = next((k for k in range(n) if a[j + k] != b[i + k]), n)
        gone[i - low:i + high] = True
    for i in np.flatnonzero(shared).tolist():
        gone[i:ends_b[i]] = True
    if gone.any():
        # The two documents overlap, so shorter blocks that stand in the same order go too.
        at_a, at_b = _unique_lines(a, b)
        known = np.flatnonzero(gone[at_b])
        known = known[_longest_rising(at_a[known].tolist())]
        # A line fits if it stands between the same known lines in both documents.
        bounds = np.concatenate([[-1], at_a[known], [len(a)]])
        gap = np.searchsorted(at_b[known], at_b)
        fits = np.flatnonzero((at_a > bounds[gap]) & (at_a < bounds[gap + 1]) & ~gone[at_b])
        gone[at_b[fits[_longest_rising(at_a[fits].tolist())]]] = True
    return np.flatnonzero(gone)


def _unique_lines(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the lines that occur once in each document, in the order of the second."""
    (values_a, first_a, count_a), (values_b, first_b, count_b) = (np.unique(x, return_index=True, return_counts=True) for x in (a, b))
    _, i, j = np.intersect1d(values_a[count_a == 1], values_b[count_b == 1], assume_unique=True, return_indices=True)
    at_a, at_b = first_a[count_a == 1][i], first_b[count_b == 1][j]
    order = np.argsort(at_b)
    return at_a[order], at_b[order]


def _longest_rising(values: list[int]) -> list[int]:
    """Positions of a longest strictly rising subsequence."""
    tops: list[int] = []
    last: list[int] = []
    before: list[int] = []
    for i, v in enumerate(values):
        k = bisect_left(tops, v)
        before.append(last[k - 1] if k else -1)
        tops[k:k + 1], last[k:k + 1] = [v], [i]
    chain, i = [], last[-1] if last else -1
    while i >= 0:
        chain.append(i)
        i = before[i]
    return chain[::-1]


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Line hashes and words per line (packed) and run hashes of each text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                lines, words = split(part["text"], NEWLINES, fold_case=False), split(part["text"], SPACES)
                counts = np.searchsorted(words.starts, lines.ends) - np.searchsorted(words.starts, lines.starts)
                packed, sizes, runs = [], [], []
                for low, high in zip(lines.first.tolist(), lines.first[1:].tolist()):
                    packed.append(lines.hashes[low:high].tobytes())
                    sizes.append(counts[low:high].astype(np.int32).tobytes())
                    runs.append(np.unique(run_hashes(lines.hashes[low:high], counts[low:high], min_words)[0]).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["text_key"], pa.array(packed, pa.binary()), pa.array(sizes, pa.binary()),
                     pa.array(runs, pa.list_(pa.int64()))], ["id", "text_key", "lines", "words", "runs"])

    return docs.mapInArrow(cut, "id long, text_key long, lines binary, words binary, runs array<long>")


def repeated_lines(docs: DataFrame, id_col: str, text_col: str, min_words: int = MIN_WORDS) -> DataFrame:
    """``id``, ``text_key`` and ``repeated``, the positions of the lines to delete from a document."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = lambda lines, words: (np.frombuffer(lines.as_buffer(), np.uint64), np.frombuffer(words.as_buffer(), np.int32))
        for batch in batches:
            rows = zip(*(batch[c] for c in ("a_lines", "a_words", "b_lines", "b_words")))
            found = [common_lines(unpack(*r[:2]), unpack(*r[2:]), min_words) for r in rows]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["text_key"], pa.array(found, pa.list_(pa.int32()))],
                                             ["id", "text_key", "repeated"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    lined = stored(_lines(texts.where("id is not null").withColumn("text_key", F.xxhash64("text")), min_words), "lines")
    runs = lined.select("id", "text_key", F.explode("runs").alias("run"))
    first = stored(runs.groupBy("run").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                   .where("first < last").drop("last"), "shared-runs")
    pairs = stored(runs.join(first, "run").where("id != first").select("id", "text_key", "first").distinct(), "overlaps")
    later = lined.select("id", "text_key", F.col("lines").alias("b_lines"), F.col("words").alias("b_words"))
    earlier = lined.select(F.col("id").alias("first"), F.col("lines").alias("a_lines"), F.col("words").alias("a_words"))
    return (pairs.join(later, ["id", "text_key"]).join(earlier, "first").drop("first")
            .mapInArrow(align, "id long, text_key long, repeated array<int>").where("size(repeated) > 0")
            .groupBy("id", "text_key").agg(F.array_distinct(F.flatten(F.collect_list("repeated"))).alias("repeated")))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_words: int = MIN_WORDS) -> DataFrame:
    """Delete the passages that a document repeats from one with a smaller id.

    A passage is a block of lines, equal byte for byte, with ``min_words`` words or more; empty
    lines do not count.  Two documents that share one also share shorter blocks: lines that stand
    once in both, in the same order, go as well.  All rows and columns stay; ``lines_removed`` is
    added (replacing such a column), and empty lines stay where they are.  A document that
    only repeats is left with an empty text.  Null and empty texts, and rows without an id, stay
    as they are.  Rows with equal ids never lose lines to each other.
    """
    @F.arrow_udf("string")
    def without(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        out = []
        for text, gone in zip(texts.to_pylist(), repeated.to_pylist()):
            if gone:
                gone, number, left = set(gone), -1, []
                for line in text.split("\n"):
                    number += line != ""
                    if not line or number not in gone:
                        left.append(line)
                text = "\n".join(left) if any(left) else ""
            out.append(text)
        return pa.array(out, pa.string())

    found = stored(repeated_lines(docs, id_col, text_col, min_words), "repeated-lines").toDF("__id", "__key", "__repeated")
    docs = docs.drop("lines_removed")
    # The documents to change grow with the corpus, so they are never broadcast.
    joined = docs.join(found.hint("merge"), (F.col(id_col).cast("long") == F.col("__id"))
                       & (F.xxhash64(F.col(text_col).cast("string")) == F.col("__key")), "left")
    return (joined.withColumn(text_col, without(F.col(text_col).cast("string"), "__repeated"))
            .withColumn("lines_removed", F.coalesce(F.size("__repeated"), F.lit(0)).cast("long"))
            .select(*docs.columns, "lines_removed"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """The documents without the passages that an earlier document holds."""
    return drop_repeated_lines(read_table(spark, root, "documents"))
