"""Near-duplicate vectors through an inverted multi-index.

Two codebooks, one for each half of the vectors, span a grid of cells, and every vector lives in
the cell of its nearest codes.  A search visits cells in the order of their distance, the sum
over both halves (multi-sequence traversal), so many that the target recall is reached for
neighbours exactly at the threshold, and compares with the vectors living there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.llm.tables import block_pairs, connected_components, stored
from erpflow.sources.tables import read_table

#: Vectors that codebooks are fitted on, at most, and vectors per cell aimed at.
SAMPLE, PER_CELL = 20_000, 200
#: Vectors in a block that is compared with another block.
BLOCK = 1024


class Index(NamedTuple):
    """Codebooks of both halves and the number of cells to visit."""

    codes: tuple[np.ndarray, np.ndarray]
    visits: int

    def traverse(self, vectors: np.ndarray, visits: int) -> np.ndarray:
        """The ``visits`` nearest cells of each unit vector, nearest first.

        The cell of the i-th and j-th nearest codes is among the first T only if i * j <= T.
        """
        half = vectors.shape[1] // 2
        near, order = [], []
        for part, codes in ((vectors[:, :half], self.codes[0]), (vectors[:, half:], self.codes[1])):
            d = (part ** 2).sum(1)[:, None] - 2 * part @ codes.T + (codes ** 2).sum(1)
            order.append(np.argsort(d, axis=1, kind="stable"))
            near.append(np.take_along_axis(d, order[-1], 1))
        k = [len(c) for c in self.codes]
        i, j = (a.ravel() for a in np.mgrid[:k[0], :k[1]])
        reach = (i + 1) * (j + 1) <= visits
        i, j = i[reach], j[reach]
        first = np.argsort(near[0][:, i] + near[1][:, j], axis=1, kind="stable")[:, :visits]
        rows = np.arange(len(vectors))[:, None]
        return order[0][rows, i[first]] * k[1] + order[1][rows, j[first]]


def _codebook(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """Centres of ``k`` clusters (k-means)."""
    codes = points[rng.choice(len(points), k, replace=False)]
    for _ in range(rounds):
        nearest = ((codes ** 2).sum(1) - 2 * points @ codes.T).argmin(1)
        counts = np.bincount(nearest, minlength=k)
        sums = np.stack([np.bincount(nearest, column, k) for column in points.T], axis=1)
        codes = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], codes)
    return codes


def build_index(sample: np.ndarray, n_vectors: int, cosine: float, recall: float) -> Index:
    """Fit the codebooks on unit vectors and find how many cells reach the recall.

    Each sampled vector gets a made neighbour exactly at the threshold, in a random direction;
    ``recall`` of these must live in a visited cell.
    """
    rng = np.random.default_rng(5)
    half, k = sample.shape[1] // 2, int(np.clip(np.sqrt(n_vectors / PER_CELL), 1, 256))
    k = min(k, len(sample))
    index = Index((_codebook(sample[:, :half], k, rng), _codebook(sample[:, half:], k, rng)), k * k)
    probes = sample[:1000]
    other = rng.normal(size=probes.shape)
    other -= (other * probes).sum(1)[:, None] * probes
    other /= np.maximum(np.linalg.norm(other, axis=1), 1e-12)[:, None]
    home = index.traverse(cosine * probes + np.sqrt(1 - cosine ** 2) * other, 1)
    rank = (index.traverse(probes, k * k) == home).argmax(1)
    return index._replace(visits=int(np.quantile(rank, recall)) + 1)


def _unit(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length one, in double precision."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    rows = values.reshape(len(column), -1)
    if rows.shape[1] == 1:  # both halves need a component
        rows = np.column_stack([rows, np.zeros(len(rows))])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _visitor(index: Index) -> Callable:
    @F.arrow_udf("array<int>")
    def cells(column: pa.Array) -> pa.Array:
        parts = [index.traverse(_unit(column.slice(i, 4096)), index.visits) for i in range(0, len(column), 4096)]
        return pa.array([row for part in parts for row in part], pa.list_(pa.int32()))
    return cells


def _compare(cosine: float) -> Callable:
    """Count the links between two blocks; also name the smallest id linked with each vector there."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"]):
                x, y = left.values, right.values
                a, b = (v.field("id").to_numpy() for v in (x, y))
                i, j = np.nonzero((_unit(x.field("vector")) @ _unit(y.field("vector")).T >= cosine) & (a[:, None] != b))
                if not len(i):
                    continue
                # A pair whose vectors visit each other meets twice; then each time only the visitor counts it.
                visits = y.field("cells").flatten().to_numpy().reshape(len(b), -1)
                mutual = (visits[j] == x.field("home").to_numpy()[i][:, None]).any(1)
                copies = [v.field("copies").to_numpy() for v in (x, y)]
                ids, at = np.unique(np.concatenate([a[i], b[j]]), return_inverse=True)
                p, q = at[:len(i)], at[len(i):]
                n = np.bincount(p, copies[1][j], len(ids)) + np.bincount(q, np.where(mutual, 0, copies[0][i]), len(ids))
                low = np.arange(len(ids))
                while True:  # spread the smallest id over everything that is linked in the two blocks
                    new = low.copy()
                    np.minimum.at(new, p, low[q])
                    np.minimum.at(new, q, low[p])
                    if (new == low).all():
                        break
                    low = new
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(n.astype(np.int64)), pa.array(ids[low])],
                                                 ["id", "n", "other"])
    return compare


def _linked(classes: DataFrame, cosine: float, recall: float) -> DataFrame:
    """``vector``, ``n_links`` and ``component_id`` of different vectors of one length."""
    sample = _unit(classes.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks())
    index = build_index(sample, classes.count(), cosine, recall)
    placed = stored(classes.withColumn("cells", _visitor(index)("vector")).withColumn("home", F.col("cells")[0]), "cells")
    visitors = placed.select(F.explode("cells").alias("cell"), F.struct("id", "copies", "home", "vector").alias("item"),
                             F.lit(1).alias("cost"))
    residents = placed.select(F.col("home").alias("cell"), F.struct("id", "copies", "cells", "vector").alias("item"),
                              F.lit(1).alias("cost"))
    links = stored(block_pairs(visitors, residents, "cell", BLOCK)
                   .mapInArrow(_compare(cosine), "id long, n long, other long"), "vector-links")
    groups = connected_components(links, "id", "other").toDF("id", "component_id")
    counts = links.groupBy("id").agg(F.sum("n").alias("n"))
    return stored(classes.join(counts, "id", "left").join(groups, "id", "left")
                  .select("vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                          F.coalesce("component_id", "id").alias("component_id")), "vector-groups")


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           cosine: float = 0.9, recall: float = 0.98) -> DataFrame:
    """Link vectors with a cosine of at least ``cosine`` and group them.

    Returns one row per input row: ``id_col``, ``n_links`` (other ids linked directly),
    ``component_id`` (the smallest id reachable) and ``kept``, true for that one.  Null and zero
    vectors and those with null or non-finite components link with nothing, as do rows without an
    id.  Vectors are compared with those of their own length, each length through an index of its
    own.  Equal vectors are compared once; rows of one id share their links.  No pair below the
    threshold is ever linked.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    usable = rows.where("id is not null and exists(vector, x -> x != 0) and "
                        "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))")
    # One length per model that made vectors: a short list.
    lengths = sorted(r.n for r in usable.select(F.size("vector").alias("n")).distinct().collect())
    if not lengths:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.col("id").isNotNull().alias("kept"))
    known = None
    for n in lengths:
        classes = stored(usable.where(F.size("vector") == n).distinct()
                         .groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vector-classes")
        found = _linked(classes, cosine, recall)
        known = found if known is None else known.union(found)
    return (rows.join(known, "vector", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(False))))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return near_duplicate_vectors(read_table(spark, root, "embeddings"))
