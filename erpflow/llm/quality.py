"""Quality by attention-based multiple-instance learning.

A document is a bag of passages of ``PASSAGE`` words.  Each passage is described by its
characters, words and repetitions and encoded by a small hidden layer.  Gated attention weighs
the encoded passages against each other, and a logistic layer scores their weighted mean.  All
weights are learned from labels of whole documents, so a few bad passages can decide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.llm.tables import stored
from erpflow.llm.training import fold, labelled_sample, with_labels
from erpflow.llm.words import SPACES, byte_set, slices, split
from erpflow.sources.tables import read_table

PASSAGE = 64
HIDDEN = 12
#: Labelled documents to learn from, at most; all their passages count.
MAX_LABELLED = 6_000

_CLASSES = [byte_set((65, 90)), byte_set((97, 122)), byte_set((48, 57)), byte_set((128, 255)), byte_set((44, 44), (46, 46)),
            byte_set((33, 33), (63, 63)), byte_set((35, 38), (42, 43), (60, 62), (64, 64), (94, 94), (124, 124), (126, 126)),
            byte_set((39, 41), (45, 45), (47, 47), (58, 59), (91, 93), (95, 96), (123, 123), (125, 125)), byte_set((10, 10))]
N_FEATURES = len(_CLASSES) + 6


class Bags(NamedTuple):
    """Passage features; those of row ``r`` are ``features[first[r]:first[r + 1]]``."""

    features: np.ndarray
    first: np.ndarray


def passages(texts: pa.Array) -> Bags:
    """Describe the passages of each text; a text without words is one passage of zeros."""
    words = split(texts, SPACES)
    counts = np.diff(words.first)
    per_row = np.maximum(1, -(-counts // PASSAGE))
    first = np.concatenate([[0], np.cumsum(per_row)])
    rows = np.repeat(np.arange(len(counts)), per_row)
    low = words.first[rows] + (np.arange(first[-1]) - first[rows]) * PASSAGE
    high = np.minimum(low + PASSAGE, words.first[rows + 1])
    out = np.zeros((first[-1], N_FEATURES), np.float32)
    full = high > low
    if full.any():
        low, high, n = low[full], high[full], (high - low)[full]
        begin, end = words.starts[low], words.ends[high - 1]
        for i, kind in enumerate(_CLASSES):
            total = np.concatenate([[0], np.cumsum(kind[words.data], dtype=np.int64)])
            out[full, i] = (total[end] - total[begin]) / (end - begin)
        passage = np.repeat(np.arange(len(low)), n)
        row = np.repeat(np.arange(len(counts)), counts)

        def distinct(group: np.ndarray, size: int) -> np.ndarray:
            """Number of different words in each group."""
            keys = np.sort((words.hashes << np.uint64(24)) | group.astype(np.uint64))
            fresh = np.concatenate([[True], keys[1:] != keys[:-1]])
            return np.bincount((keys[fresh] & np.uint64(0xFFFFFF)).astype(np.int64), minlength=size)

        lengths = words.ends - words.starts
        k = len(_CLASSES)
        out[full, k] = distinct(passage, len(low)) / n
        out[full, k + 1] = (distinct(row, len(counts)) / np.maximum(counts, 1))[rows[full]]
        out[full, k + 2] = np.bincount(passage, lengths) / n / 10
        out[full, k + 3] = np.bincount(passage, lengths == 1) / n
        same = np.concatenate([[False], words.hashes[1:] == words.hashes[:-1]])
        out[full, k + 4] = np.bincount(passage, same) / n
        out[full, k + 5] = np.log1p(counts[rows[full]]) / 10
    return Bags(out, first)


class Model(NamedTuple):
    """Scaling of the features, hidden layer, gated attention and output layer."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    tanh: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray

    def encoded(self, features: np.ndarray) -> np.ndarray:
        x = (features - self.mean) / self.scale
        return np.tanh(np.column_stack([x, np.ones(len(x))]) @ self.hidden)

    def probability(self, bags: Bags) -> np.ndarray:
        h = self.encoded(bags.features)
        raw = (np.tanh(h @ self.tanh) * _sigmoid(h @ self.gate)) @ self.attention
        weights = np.exp(raw - np.repeat(np.maximum.reduceat(raw, bags.first[:-1]), np.diff(bags.first)))
        share = weights / np.repeat(np.add.reduceat(weights, bags.first[:-1]), np.diff(bags.first))
        document = np.add.reduceat(h * share[:, None], bags.first[:-1])
        return _sigmoid(document @ self.output[:-1] + self.output[-1])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(bags: Bags, labels: np.ndarray, epochs: int = 60, batch: int = 128, rate: float = 0.01, seed: int = 7) -> Model:
    """Learn a model by gradient descent (Adam) on the log loss of whole documents."""
    rng = np.random.default_rng(seed)
    mean, scale = bags.features.mean(axis=0), bags.features.std(axis=0) + 1e-3
    x = np.column_stack([(bags.features - mean) / scale, np.ones(len(bags.features))]).astype(float)
    shapes = [(N_FEATURES + 1, HIDDEN), (HIDDEN, HIDDEN), (HIDDEN, HIDDEN), (HIDDEN,), (HIDDEN + 1,)]
    w = [rng.normal(0, 1 / np.sqrt(s[0]), s) for s in shapes]
    m, v, t = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes], 0
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for i in range(0, len(order), batch):
            rows = order[i:i + batch]
            sizes = np.diff(bags.first)[rows]
            starts = np.cumsum(sizes) - sizes
            own = np.repeat(bags.first[rows] - starts, sizes) + np.arange(sizes.sum())
            spread = lambda a: np.repeat(a, sizes, axis=0)
            h = np.tanh(x[own] @ w[0])
            a, g = np.tanh(h @ w[1]), _sigmoid(h @ w[2])
            raw = (a * g) @ w[3]
            e = np.exp(raw - spread(np.maximum.reduceat(raw, starts)))
            share = e / spread(np.add.reduceat(e, starts))
            z = np.add.reduceat(h * share[:, None], starts)
            wrong = (_sigmoid(z @ w[4][:-1] + w[4][-1]) - labels[rows]) / len(rows)
            dz = spread(wrong[:, None] * w[4][:-1])
            dshare = (dz * h).sum(axis=1)
            draw = share * (dshare - spread(np.add.reduceat(dshare * share, starts)))
            da, dg = draw[:, None] * w[3] * g * (1 - a * a), draw[:, None] * w[3] * a * g * (1 - g)
            dh = (dz * share[:, None] + da @ w[1].T + dg @ w[2].T) * (1 - h * h)
            slopes = [x[own].T @ dh, h.T @ da, h.T @ dg, (a * g).T @ draw, np.append(z.T @ wrong, wrong.sum())]
            t += 1
            for k, slope in enumerate(slopes):
                slope = slope + 1e-4 * w[k]
                m[k], v[k] = 0.9 * m[k] + 0.1 * slope, 0.99 * v[k] + 0.01 * slope * slope
                w[k] -= rate * (m[k] / (1 - 0.9 ** t)) / (np.sqrt(v[k] / (1 - 0.99 ** t)) + 1e-8)
    return Model(mean, scale, *w)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", max_labelled: int = MAX_LABELLED) -> Model:
    """Fit the model on all passages of at most ``max_labelled`` labelled documents; without any, every score is 0.5."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                bags = passages(part["text"])
                features = [bags.features[low:high].tobytes() for low, high in zip(bags.first, bags.first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["label"], pa.array(features, pa.binary())],
                    ["id", "label", "features"])

    sample = stored(labelled_sample(labels, id_col, label_col, max_labelled), "labels")
    texts = with_labels(docs, sample, id_col, text_col, "inner").select("id", "label", "text")
    rows = texts.mapInArrow(describe, "id long, label int, features binary").toPandas().sort_values(["id", "features"])
    if rows.empty:
        untrained = fit(Bags(np.zeros((1, N_FEATURES), np.float32), np.array([0, 1])), np.array([0.5]), epochs=0)
        return untrained._replace(output=np.zeros(HIDDEN + 1))
    features = [np.frombuffer(f, np.float32).reshape(-1, N_FEATURES) for f in rows["features"]]
    first = np.concatenate([[0], np.cumsum([len(f) for f in features])])
    return fit(Bags(np.concatenate(features), first), rows["label"].to_numpy(float))


def _scorer(model: Model) -> Callable:
    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        parts = slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text")
        return pa.array(np.concatenate([np.zeros(0), *(model.probability(passages(p["text"])) for p in parts)]), pa.float64())
    return score_texts


def score(docs: DataFrame, model: Model, text_col: str = "text", out_col: str = "score") -> DataFrame:
    """Add the probability that a text is good, over all its passages.

    Null, empty and blank texts count as one passage without content.  All rows and other
    columns stay; an existing ``out_col`` is replaced.
    """
    return docs.withColumn(out_col, _scorer(model)(F.col(text_col).cast("string")))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; one label fold in three is never learned from."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = fold("doc_id", 3) == 1
    model = train(docs, labels.where(~held_out))
    return (score(docs.select("doc_id", "text"), model)
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))
