"""Language of a text by hierarchical linear support vector machines.

A text is described by the shares of its letter pairs and triples, hashed to a fixed number of
features.  Languages whose descriptions lie closest together form a family, so families come from
the labelled texts and not from a list.  A text is first given to a family; within it, one machine
for each pair of languages decides between the two, and the language with most wins is the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erpflow.llm.tables import stored
from erpflow.llm.training import fold
from erpflow.llm.words import NOT_ALPHANUMERIC, byte_set, slices
from erpflow.sources.tables import read_table

FEATURES = 1 << 12
#: Documents to learn from, at most, shared equally among the languages.
MAX_LABELLED = 4_000
UNKNOWN = "und"

_CODES = np.arange(256, dtype=np.uint32)
_CODES[ord("A"):ord("Z") + 1] += 32
_CODES[NOT_ALPHANUMERIC | byte_set((0x30, 0x39))] = 0


class Grams(NamedTuple):
    """Hashed letter pairs and triples of a run of texts: the text and the feature of each."""

    row: np.ndarray
    feature: np.ndarray
    rows: int

    def means(self, weights: np.ndarray) -> np.ndarray:
        """Mean weight over the grams of each text, per column of ``weights``."""
        count = np.maximum(np.bincount(self.row, minlength=self.rows), 1)
        return np.column_stack([np.bincount(self.row, w[self.feature], self.rows) / count for w in weights.T])


def grams(texts: pa.Array) -> Grams:
    """Letters with the one before and the ones around them; whatever is no letter counts as a space."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))
    code = _CODES[data]
    near = np.concatenate([[0], code, [0]]).astype(np.uint32)
    edge = np.flatnonzero(np.diff(row)) + 1
    before, after = near[:-2].copy(), near[2:].copy()
    before[edge], after[edge - 1] = 0, 0
    letter = np.flatnonzero(code)
    pair = (before[letter] << np.uint32(8)) | code[letter]
    both = np.concatenate([pair | np.uint32(1 << 24), (pair << np.uint32(8)) | after[letter] | np.uint32(1 << 25)])
    # Multiplying by an odd number and keeping the top bits spreads the grams over the features.
    feature = (both * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURES.bit_length() + 1)
    return Grams(np.tile(row[letter], 2), feature, len(texts))


class Model(NamedTuple):
    """Languages, the family of each, and one weight column per family and per pair of languages."""

    languages: list[str]
    family: np.ndarray
    pairs: list[tuple[int, int]]
    weights: np.ndarray
    constants: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index of the language of each text, and how sure the closest decision was, from 0 to 1."""
        margin = grams(texts).means(self.weights) + self.constants
        n = int(self.family.max(initial=0)) + 1
        rows, own = np.arange(len(texts)), margin[:, :n]
        family = own.argmax(axis=1)
        gap = np.full(len(texts), np.inf)
        if n > 1:
            gap = (own[rows, family] - np.partition(own, -2, axis=1)[:, -2]) / 2
        wins = np.where(self.family[None, :] == family[:, None], 0.0, -np.inf)
        for k, (a, b) in enumerate(self.pairs):
            # Whole wins count first; the margin settles a tie.
            m = margin[:, n + k]
            wins[:, a] += (m > 0) + 1e-3 * np.tanh(m)
            wins[:, b] += (m <= 0) - 1e-3 * np.tanh(m)
        best = wins.argmax(axis=1)
        for k, (a, b) in enumerate(self.pairs):
            m = margin[:, n + k]
            gap = np.where(best == a, np.minimum(gap, m), np.where(best == b, np.minimum(gap, -m), gap))
        return best, 1 / (1 + np.exp(-2 * np.clip(gap, -15, 15)))


def fit_svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2, steps: int = 100) -> tuple[np.ndarray, float]:
    """Weights and constant of a linear machine for labels -1 and 1, by accelerated descent on the squared hinge loss.

    Both classes weigh the same, whatever their sizes.
    """
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y <= 0).sum(), 1))
    share, y = share.astype(x.dtype), y.astype(x.dtype)
    v = np.ones(x.shape[1], x.dtype)
    for _ in range(20):
        v = x.T @ (share * (x @ v))
        v /= np.linalg.norm(v) + 1e-12
    rate = 1 / (penalty + 2 * (share * (x @ v) ** 2).sum() + 2)
    w = ahead = np.zeros(x.shape[1] + 1, x.dtype)
    for t in range(steps):
        slack = share * y * np.maximum(1 - y * (x @ ahead[:-1] + ahead[-1]), 0)
        slope = np.append(penalty * ahead[:-1] - 2 * (x.T @ slack), -2 * slack.sum())
        new = ahead - x.dtype.type(rate) * slope
        ahead = new + x.dtype.type(t / (t + 3)) * (new - w)
        w = new
    return w[:-1], float(w[-1])


def families(centres: np.ndarray) -> np.ndarray:
    """Family number of each language: it joins the language closest to it."""
    unit = centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    close = unit @ unit.T - 2 * np.eye(len(centres))
    family = np.arange(len(centres))
    for a, b in enumerate(close.argmax(axis=1)):
        family[family == family[a]] = family[b]
    return np.unique(family, return_inverse=True)[1]


def fit(x: np.ndarray, language: np.ndarray, languages: list[str]) -> Model:
    """Learn the families and all machines from shares of grams ``x`` and language numbers."""
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-4
    x = ((x - mean) / scale / np.sqrt(x.shape[1])).astype(np.float32)
    family = families(np.stack([x[language == i].mean(axis=0) for i in range(len(languages))]))
    machines = [fit_svm(x, np.where(family[language] == f, 1.0, -1.0)) for f in range(family.max() + 1)]
    pairs = [(a, b) for a, b in combinations(range(len(languages)), 2) if family[a] == family[b]]
    for a, b in pairs:
        rows = (language == a) | (language == b)
        machines.append(fit_svm(x[rows], np.where(language[rows] == a, 1.0, -1.0)))
    weights = np.column_stack([w for w, _ in machines]) / scale[:, None] / np.sqrt(x.shape[1])
    return Model(languages, family, pairs, weights, np.array([c for _, c in machines]) - mean @ weights)


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_labelled: int = MAX_LABELLED) -> Model | None:
    """Learn from at most ``max_labelled`` texts with a letter and a language; None if there are none.

    Every language gets an equal part of that bound; its texts are chosen by their hash and read whole.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = grams(part["text"])
                order = np.argsort(found.row, kind="stable")
                texts = np.split(found.feature[order], np.searchsorted(found.row[order], np.arange(1, found.rows)))
                shares = [(np.bincount(t, minlength=FEATURES) / len(t)).astype(np.float32).tobytes() for t in texts]
                yield pa.RecordBatch.from_arrays([part["lang"], pa.array(shares, pa.binary())], ["lang", "shares"])

    texts = (docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"))
             .where("lang is not null").where(F.col("text").rlike(r"\p{L}")))
    texts = texts.withColumn("key", F.xxhash64("text"))
    sizes = dict(texts.groupBy("lang").agg(F.approx_count_distinct("key")).orderBy("lang").collect())
    if not sizes:
        return None
    languages, each = list(sizes), max(max_labelled // len(sizes), 1)
    # About twice the texts needed pass by their hash, so that few rows meet to be ranked.
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, 2 * each / max(n, 1))])[F.col("lang")]
    keys = texts.where(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) <= share * (1 << 30)).select("lang", "key").distinct()
    chosen = Window.partitionBy("lang").orderBy("key")
    keys = stored(keys.withColumn("nth", F.row_number().over(chosen)).where(F.col("nth") <= each), "language-sample")
    sample = texts.join(F.broadcast(keys.drop("nth")), ["lang", "key"]).dropDuplicates(["lang", "key"])
    rows = sample.select("lang", "text").mapInArrow(describe, "lang string, shares binary").toArrow().sort_by([("lang", "ascending"), ("shares", "ascending")])
    x = np.frombuffer(b"".join(rows["shares"].to_pylist()), np.float32).reshape(-1, FEATURES)
    number = {lang: i for i, lang in enumerate(languages)}
    return fit(x, np.array([number[lang] for lang in rows["lang"].to_pylist()]), languages)


def predict(docs: DataFrame, model: Model | None, text_col: str = "text", lang_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """Add the language of each text and a score from 0 to 1 of how clear the closest decision was.

    A null text or one without a letter is ``und`` with score 0, as is every text without a model.
    All rows and other columns stay; existing result columns are replaced.
    """
    def languages(texts: pa.Array) -> pa.Array:
        parts = [model.predict(p["text"]) for p in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text")]
        best, score = map(np.concatenate, zip((np.zeros(0, int), np.zeros(0)), *parts))
        return pa.StructArray.from_arrays([pa.array(model.languages, pa.string()).take(pa.array(best)), pa.array(score, pa.float64())],
                                          ["lang", "score"])

    text = F.col(text_col).cast("string")
    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    found = nothing if model is None else F.when(text.rlike(r"\p{L}"), F.arrow_udf(languages, "lang string, score double")(text)).otherwise(nothing)
    return docs.withColumn("__found", found).withColumns({lang_col: F.col("__found.lang"), score_col: F.col("__found.score")}).drop("__found")


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; one fold in four is never learned from."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    return predict(docs.select("doc_id", "text"), train(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
