"""Audits how the word use of each source departs from its language and from the other sources.

Every source of a language, and the language as a whole, gives each kept term a smoothed share.
The terms that a source uses more than its language are ranked through count cells: terms with the
same count in the source and in the language have the same difference, so the difference is worked
out once per cell, cells are ranked with their number of terms, and only the terms of the cells that
reach the top are looked at one by one.  All shares are whole billionths, worked out exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erpflow.llm.tables import stored
from erpflow.llm.words import slices
from erpflow.sources.tables import read_table

#: Terms are runs of ASCII letters and of everything beyond ASCII; other bytes become spaces, A-Z lower case.
TERM_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))
#: Terms that a task gathers before it hands on their counts.
GATHERED = 500_000
#: Sources compared at once, and cells of the table of terms by sources in one task.
SOURCES, CELLS = 256, 50_000


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, added up within the task."""
    gathered: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def handed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in gathered.items():
            columns = [pa.array([lang] * len(n), pa.string()), pa.array([source] * len(n), pa.string()), pa.array(list(n), pa.binary()).cast(pa.string()),
                       pa.array(list(n.values()), pa.int64()), pa.array([docs[t] for t in n], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])
        gathered.clear()

    for batch in batches:
        for part in slices(batch, "text"):
            for lang, source, text in zip(*(part[c].to_pylist() for c in ("lang", "source", "text"))):
                terms = text.translate(TERM_BYTES).split()
                n, docs = gathered.setdefault((lang, source), (Counter(), Counter()))
                n.update(terms)
                docs.update(set(terms))
            if sum(len(n) for n, _ in gathered.values()) > GATHERED:
                yield from handed_on()
    yield from handed_on()


def term_counts(docs: DataFrame, min_docs: int = 30) -> tuple[DataFrame, DataFrame]:
    """Counts of the terms that at least ``min_docs`` documents of their language hold, and all sources.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls count as empty text and each row as a document.
    The first result has ``lang``, ``source``, ``term``, ``n`` and ``lang_n``, the count in the whole
    language; the second has ``lang``, ``source``, the sum ``total`` of ``n``, and ``lang_total`` and
    ``terms`` of the language, also for sources without terms.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    found = docs.withColumn("text", F.col("text").cast("binary")).mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    counts = stored(found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "terms")
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs)
    counts = stored(counts.drop("docs").join(kept.drop("docs"), ["lang", "term"]), "kept-terms")
    groups = docs.select("lang", "source").distinct().join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")),
                                                           ["lang", "source"], "left")
    by_lang = counts.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang").agg(
        F.sum("n").alias("lang_total"), F.count("*").alias("terms"))
    groups = groups.join(by_lang, "lang", "left").fillna(0, ["total", "lang_total", "terms"])
    return counts, stored(groups, "sources")


def share(n: Column, total: Column, terms: Column) -> Column:
    """One more than the whole billionths in ``(n + 5) / (total + 5 * terms)``; null without terms."""
    part = (n + 5).cast("decimal(20,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    return F.call_function("div", part, F.nullif(total + 5 * terms, F.lit(0)).cast("decimal(20,0)")) + 1


def overused_terms(counts: DataFrame, groups: DataFrame, top: int = 50) -> DataFrame:
    """``lang``, ``source``, ``item``, ``value`` and ``rank`` of the ``top`` terms by which a source exceeds its language."""
    group = ["lang", "source"]
    cells = counts.groupBy(*group, "n", "lang_n").agg(F.count("*").alias("size")).join(groups, group)
    value = (share(F.col("n"), F.col("total"), F.col("terms")) - share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))).alias("value")
    cells = stored(cells.select(*group, "n", "lang_n", "size", value).where("value > 0"), "cells")
    # A value holds at least one term, so the top terms lie within the top values.
    down = Window.partitionBy(*group).orderBy(F.desc("value"))
    values = (cells.groupBy(*group, "value").agg(F.sum("size").alias("size"))
              .withColumn("nth", F.row_number().over(down)).where(F.col("nth") <= top)
              .withColumn("above", F.sum("size").over(down) - F.col("size")).where(F.col("above") < top))
    reached = cells.drop("size").join(values.select(*group, "value"), [*group, "value"])
    order = Window.partitionBy(*group).orderBy(F.desc("value"), "term")
    return (counts.join(reached, [*group, "n", "lang_n"]).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select(*group, F.col("term").alias("item"), "value", "rank"))


def _distances(key: tuple, terms: pa.Table, sources: pa.Table) -> pa.Table:
    """Summed differences of each source of one block to each of another, over the terms of one slice."""
    lang, low, high, _ = (k.as_py() for k in key)
    sources = sources.sort_by("id")
    ids, block = sources["id"].to_numpy(), sources["block"].to_numpy()
    number, rows = np.unique(terms["term"].to_numpy(), return_inverse=True)
    shares = np.tile(sources["unseen"].to_numpy(), (len(number), 1))
    shares[rows, np.searchsorted(ids, terms["id"].to_numpy())] = terms["p"].to_numpy()
    out = [(np.zeros(0, np.int64),) * 3]
    for i in np.flatnonzero(block == low):
        others = np.flatnonzero((block == high) & (ids > ids[i]))
        out.append((np.full(len(others), ids[i]), ids[others], np.abs(shares[:, others] - shares[:, [i]]).sum(axis=0)))
    a, b, value = map(np.concatenate, zip(*out))
    return pa.table({"lang": pa.array([lang] * len(a), pa.string()), "a": a, "b": b, "value": value,
                     "seen": np.full(len(a), len(number), np.int64)})


def source_distances(counts: DataFrame, groups: DataFrame, at_once: int = SOURCES) -> DataFrame:
    """``lang``, ``source``, ``item``, ``value`` and ``rank``: how far each other source ``item`` of the language lies.

    Terms are dealt to tasks in slices.  A task fills a small table of terms by sources and returns
    one sum per pair of sources, so no pair is formed per term.  More than ``at_once`` sources of a
    language are compared block by block.
    """
    numbered = groups.withColumn("id", F.row_number().over(Window.partitionBy("lang").orderBy("source")).cast("long") - 1)
    numbered = numbered.join(groups.groupBy("lang").agg(F.count("*").alias("sources")), "lang")
    numbered = stored(numbered.withColumn("unseen", share(F.lit(0), F.col("total"), F.col("terms"))), "numbered-sources")
    keys = ["lang", "low", "high", "slice"]
    placed = (numbered.where("terms > 0").withColumn("block", F.expr(f"id div {at_once}"))
              .withColumn("other", F.explode(F.expr(f"sequence(0L, (sources - 1) div {at_once})")))
              .withColumn("low", F.least("other", "block")).withColumn("high", F.greatest("other", "block"))
              .withColumn("slices", F.expr(f"terms * least(sources, {2 * at_once}) div {CELLS} + 1")))
    rows = (counts.join(placed, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("terms")))
            .withColumn("term", F.xxhash64("term")).withColumn("slice", F.expr("pmod(term, slices)")).select(*keys, "term", "id", "p"))
    sources = stored(placed.withColumn("slice", F.explode(F.expr("sequence(0L, slices - 1)"))).select(*keys, "id", "block", "unseen"),
                     "compared-sources")
    sums = (rows.groupBy(*keys).cogroup(sources.groupBy(*keys))
            .applyInArrow(_distances, "lang string, a long, b long, value long, seen long")
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen")))
    mine = numbered.select("lang", "source", "id", "unseen", "terms")
    other = numbered.select("lang", F.col("source").alias("item"), F.col("id").alias("item_id"), F.col("unseen").alias("item_unseen"))
    pairs = (mine.join(other, "lang").where("id != item_id").withColumn("a", F.least("id", "item_id"))
             .withColumn("b", F.greatest("id", "item_id")).join(sums, ["lang", "a", "b"], "left"))
    # Terms that neither source has were not looked at; each adds the same difference.
    value = F.col("value") + (F.col("terms") - F.col("seen")) * F.abs(F.col("unseen") - F.col("item_unseen"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (pairs.select("lang", "source", "item", F.coalesce(value, F.lit(0)).alias("value"))
            .withColumn("rank", F.row_number().over(order)))


def divergence(docs: DataFrame, min_docs: int = 30, top: int = 50, at_once: int = SOURCES) -> DataFrame:
    """The distance of each source to the others of its language (``part`` is ``pair``) and its ``top`` overused terms (``term``).

    Null texts, languages and sources count as empty.  A language without kept terms has distances
    of 0 and no terms.  Equal values are ranked in UTF-8 order of ``item``.
    """
    counts, groups = term_counts(docs, min_docs)
    parts = {"pair": source_distances(counts, groups, at_once), "term": overused_terms(counts, groups, top)}
    pair, term = (df.select("lang", "source", F.lit(name).alias("part"), "item", "value", "rank") for name, df in parts.items())
    return pair.union(term)


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Audit the sources of all documents."""
    return divergence(read_table(spark, root, "documents"))
