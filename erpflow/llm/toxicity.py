"""Toxicity by class-conditional Kneser-Ney models of word pairs, words and word stems.

Two models, one of toxic and one of ordinary documents, give each word a probability after the
word before it.  As in Kneser-Ney smoothing an expression counts by the number of contexts it
occurs in, here documents, so one document that repeats it cannot shape a model, and each class
discounts its counts and gives the discounted share to the next shorter expression: from the pair
to the word, from the word to its stem (its first bytes), and from there to the shared counts of
all documents.  The discount is what the shared counts explain, chance included, so expressions
that are rare or alike in both classes have nearly the same probability under both models.  The
score of a document is the difference of both log-likelihoods divided by the number of words,
mapped to a probability on labelled documents that the models have not seen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.llm.tables import stored
from erpflow.llm.training import fit_logistic, fold, labelled_sample, with_labels
from erpflow.llm.words import NOT_ALPHANUMERIC, Pieces, runs, slices, split
from erpflow.sources.tables import read_table

STEM_BYTES = 5
#: Discount of a count: what the shared counts let expect, so many standard deviations, and a constant.
DEVIATIONS, DISCOUNT = 4.0, 1.0
#: Labelled documents that the models and their calibration learn from, at most.
MAX_LABELLED = 50_000
#: Distinct expressions that a task gathers before it hands on their counts.
GATHERED = 2_000_000
CLASSES = ("toxic", "ordinary")


class Ratios(NamedTuple):
    """Log-likelihood ratios of some expressions, by sorted hash, and that of all others."""

    keys: np.ndarray
    values: np.ndarray
    other: float = 0.0

    @classmethod
    def of(cls, frame: pd.DataFrame, key: str, value: str, other: float = 0.0) -> Ratios:
        keys = frame[key].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(keys)
        return cls(keys[order], frame[value].to_numpy(float)[order], other)

    def get(self, own: np.ndarray, default: np.ndarray | None = None) -> np.ndarray:
        default = np.full(len(own), self.other) if default is None else default
        if not len(self.keys):
            return default
        at = np.searchsorted(self.keys, own).clip(max=len(self.keys) - 1)
        return np.where(self.keys[at] == own, self.values[at], default)


class Model(NamedTuple):
    """Log-likelihood ratios, toxic to ordinary, and the logistic mapping.

    A pair without a ratio of its own has that of its second word plus that of its first as a
    context; a word without one has that of its stem.
    """

    pairs: Ratios
    contexts: Ratios
    words: Ratios
    stems: Ratios
    weights: np.ndarray

    def difference(self, words: Pieces) -> np.ndarray:
        """Per row the difference of the log-likelihoods, divided by the number of words.

        It is relative to a text of words that both models know from the shared counts only.
        """
        ratio = self.words.get(words.hashes, self.stems.get(stems(words)) + self.words.other)
        pair, inside = word_pairs(words)
        after = self.pairs.get(pair, ratio[1:] + self.contexts.get(words.hashes[:-1]))
        ratio[1:] = np.where(inside, after, ratio[1:])
        total = np.concatenate([[0], np.cumsum(ratio - self.words.other - self.stems.other)])
        return (total[words.first[1:]] - total[words.first[:-1]]) / np.maximum(np.diff(words.first), 1)

    def probability(self, difference: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(_features(difference) @ self.weights[:-1] + self.weights[-1])))


def _features(difference: np.ndarray) -> np.ndarray:
    return np.arcsinh(difference * 100)[:, None]


def word_pairs(words: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word with the next one, and whether both are in one row."""
    row = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    return runs(words.hashes, 2), row[1:] == row[:-1]


def stems(words: Pieces) -> np.ndarray:
    """The first bytes of each word, A-Z as a-z, packed into one number."""
    out = np.zeros(len(words.starts), np.uint64)
    for i in range(STEM_BYTES):
        at = words.starts + i
        byte = np.where(at < words.ends, words.data[np.minimum(at, len(words.data) - 1)], 0).astype(np.uint64)
        out = (out << np.uint64(8)) | np.where((byte > 64) & (byte < 91), byte + np.uint64(32), byte)
    return out


def document_counts(texts: DataFrame, keys: Callable[[Pieces], tuple[np.ndarray, ...]], names: tuple[str, ...]) -> DataFrame:
    """The number of documents that hold an expression: all, ``toxic`` and ``ordinary`` ones.

    ``keys`` gives the positions of the expressions of a batch and their columns ``names``, of
    which the first tells them apart.
    """
    n_keys = len(names)

    def combined(parts: list[np.ndarray]) -> np.ndarray:
        rows = np.concatenate(parts, axis=1)
        rows = rows[:, np.argsort(rows[0], kind="stable")]
        first = np.flatnonzero(np.concatenate([[True], rows[0, 1:] != rows[0, :-1]]))
        return np.concatenate([rows[:n_keys, first], np.add.reduceat(rows[n_keys:], first, axis=1)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((n_keys + 3, 0), np.uint64)
        waiting: list[np.ndarray] = []
        for batch in batches:
            for part in slices(batch, "text"):
                words = split(part["text"], NOT_ALPHANUMERIC)
                at, *own = keys(words)
                if not len(at):
                    continue
                rows = np.searchsorted(words.first, at, "right") - 1
                order = np.lexsort((rows, own[0]))
                key, rows = own[0][order], rows[order]
                fresh = np.concatenate([[True], (key[1:] != key[:-1]) | (rows[1:] != rows[:-1])])
                label = part["label"].fill_null(-1).to_numpy(zero_copy_only=False)[rows[fresh]]
                waiting.append(combined([np.stack([*(k[order][fresh] for k in own), np.ones(fresh.sum(), np.uint64),
                                                   (label == 1).astype(np.uint64), (label == 0).astype(np.uint64)])]))
                if sum(w.shape[1] for w in waiting) > GATHERED:
                    table, waiting = combined([table, *waiting]), []
                    if table.shape[1] > GATHERED:
                        yield batch_of(table)
                        table = table[:, :0]
        if waiting or table.shape[1]:
            yield batch_of(combined([table, *waiting]))

    def batch_of(table: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in table], columns)

    columns = [*names, "documents", *CLASSES]
    counts = texts.mapInArrow(count, ", ".join(f"{c} long" for c in columns))
    return counts.groupBy(*names).agg(*[F.sum(c).alias(c) for c in columns[n_keys:]])


def _single(words: Pieces) -> tuple[np.ndarray, ...]:
    return np.arange(len(words.hashes)), words.hashes, stems(words)


def _paired(words: Pieces) -> tuple[np.ndarray, ...]:
    pair, inside = word_pairs(words)
    return np.flatnonzero(inside), pair[inside], words.hashes[:-1][inside], words.hashes[1:][inside]


def _kept(count: Column, expected: Column) -> Column:
    """What the discount leaves of a count."""
    return F.greatest(count - expected - DEVIATIONS * F.sqrt(expected) - DISCOUNT, F.lit(0.0))


def log_ratios(counts: DataFrame, pairs: DataFrame) -> tuple[Ratios, Ratios, Ratios, Ratios]:
    """Ratios of the pairs, contexts, words and stems of which a class keeps a count of its own.

    ``counts`` are those of the words in all documents, ``pairs`` those in labelled ones.
    """
    by_stem = stored(counts.groupBy("stem").agg(*[F.sum(c).alias(c) for c in ("documents", *CLASSES)]), "stems")
    total = counts.agg(*[F.sum(c).alias(c) for c in ("documents", *CLASSES)]).first()
    n = {c: max(total[c] or 0, 1) for c in ("documents", *CLASSES)}

    def with_kept(df: DataFrame) -> tuple[DataFrame, dict[str, float]]:
        """Add the share that each class keeps of its counts, and tell what share it passes on."""
        df = df.select("*", *[(_kept(F.col(c), F.col("documents") * (n[c] / n["documents"])) / n[c]).alias(f"kept_{c}")
                              for c in CLASSES])
        row = df.agg(*[F.sum(f"kept_{c}").alias(c) for c in CLASSES]).first()
        return df, {c: 1 - (row[c] or 0) for c in CLASSES}

    own, ratio = F.expr("kept_toxic + kept_ordinary > 0"), F.log(F.col("p_toxic") / F.col("p_ordinary")).alias("ratio")
    by_stem, passed = with_kept(by_stem)
    by_stem = by_stem.select("stem", own.alias("own"), F.col("documents").alias("stem_documents"),
                             *[(F.col(f"kept_{c}") + passed[c] * F.col("documents") / n["documents"]).alias(f"p_{c}") for c in CLASSES])
    of_stems = Ratios.of(by_stem.where("own").select("stem", ratio).toPandas(), "stem", "ratio",
                         float(np.log(passed["toxic"] / passed["ordinary"])))
    words, passed = with_kept(counts)

    def likely(some: DataFrame) -> DataFrame:
        """The probability of some words in each class; only these are joined with their stems."""
        return some.join(by_stem.drop("own"), "stem").select("word", *[
            (F.col(f"kept_{c}") + passed[c] * F.col(f"p_{c}") * F.col("documents") / F.col("stem_documents")).alias(f"p_{c}")
            for c in CLASSES])

    of_words = Ratios.of(likely(words.where(own)).select("word", ratio).toPandas(), "word", "ratio",
                         float(np.log(passed["toxic"] / passed["ordinary"])))

    heads = pairs.groupBy("head").agg(*[F.sum(c).alias(f"head_{c}") for c in ("documents", *CLASSES)])
    kept = stored(pairs.join(heads, "head").select("pair", "head", "word", *[F.coalesce(
        _kept(F.col(c), F.col(f"head_{c}") * F.col("documents") / F.col("head_documents")) / F.nullif(F.col(f"head_{c}"), F.lit(0)),
        F.lit(0.0)).alias(f"kept_{c}") for c in CLASSES]).where(own), "kept-pairs")
    left = kept.groupBy("head").agg(*[(1 - F.sum(f"kept_{c}")).alias(f"p_{c}") for c in CLASSES])
    of_contexts = Ratios.of(left.select("head", ratio).toPandas(), "head", "ratio")
    followed = (kept.join(left.toDF("head", *[f"left_{c}" for c in CLASSES]), "head")
                .join(likely(words.join(kept.select("word").distinct(), "word", "left_semi")), "word")
                .select("pair", *[(F.col(f"kept_{c}") + F.col(f"left_{c}") * F.col(f"p_{c}")).alias(f"p_{c}") for c in CLASSES]))
    return Ratios.of(followed.select("pair", ratio).toPandas(), "pair", "ratio"), of_contexts, of_words, of_stems


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", max_labelled: int = MAX_LABELLED) -> Model:
    """Fit both models and the mapping to a probability.

    The shared counts cover all documents.  The classes learn from at most ``max_labelled``
    labelled ones, which also bounds the expressions with a ratio of their own, the only ones
    collected; a fifth of them is held back for the mapping.  Without any labels every score is 0.5.
    """
    sample = stored(labelled_sample(labels, id_col, label_col, max_labelled), "labels")
    held_back = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(5)) == 0
    learned = sample.where(~held_back)
    words = document_counts(with_labels(docs, learned, id_col, text_col, "left"), _single, ("word", "stem"))
    pairs = document_counts(with_labels(docs, learned, id_col, text_col, "inner"), _paired, ("pair", "head", "word"))
    model = Model(*log_ratios(stored(words, "word-counts"), stored(pairs, "pair-counts")), np.zeros(2))
    rest = (with_labels(docs, sample.where(held_back), id_col, text_col, "inner")
            .select(_per_text(model.difference)("text").alias("difference"), "label").toPandas())
    return model._replace(weights=fit_logistic(_features(rest["difference"].to_numpy(float)), rest["label"].to_numpy(float)))


def _per_text(f: Callable[[Pieces], np.ndarray]) -> Callable:
    @F.arrow_udf("double")
    def apply(texts: pa.Array) -> pa.Array:
        parts = slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text")
        return pa.array(np.concatenate([np.zeros(0), *(f(split(p["text"], NOT_ALPHANUMERIC)) for p in parts)]), pa.float64())
    return apply


def score(docs: DataFrame, model: Model, text_col: str = "text", out_col: str = "score") -> DataFrame:
    """Add the probability that a text is toxic; a null or empty text speaks for neither class."""
    return docs.withColumn(out_col, _per_text(lambda words: model.probability(model.difference(words)))(F.col(text_col).cast("string")))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; one label fold in four is never learned from."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = fold("doc_id", 4) == 2
    model = train(docs, labels.where(~held_out))
    return (score(docs.select("doc_id", "text"), model)
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= 0.3).cast("int").alias("predicted")))
