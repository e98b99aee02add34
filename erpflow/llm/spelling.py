"""Groups spelling variants: rare words one edit away from a much more frequent word.

Every word generates its edits with one code point replaced or deleted.  The edits are probed
against Bloom filters of the vocabulary, one shard of blocks per word length, which every task
holds in memory.  Only positives leave the tasks; an exact join with the vocabulary removes the
false ones.  An insertion is the deletion seen from the other word, and a replacement is generated
from the word with the smaller code point only, so each pair of near words is found once.

The filters take at most ``FILTER_BYTES`` at a time.  A larger vocabulary is probed in several
passes, each over its own range of blocks, so nothing that is broadcast grows without bound.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erpflow.llm.tables import stored
from erpflow.llm.words import mix

#: Letters of a word: ASCII and Latin-1.
WORD = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FILTER_BYTES = 64 << 20
#: A block has four lanes of 64 bits; a word sets one bit in each.
LANES = 4
WORDS_PER_BLOCK = 10
#: Words of this length or longer share one shard.
LONGEST_SHARD = 64
_BASE = 0x9E3779B97F4A7C15
_PROBES = 1 << 20


class Shards(NamedTuple):
    """Where the filter of each word length lies in the row of all blocks."""

    first: np.ndarray
    blocks: np.ndarray

    @property
    def total(self) -> int:
        return int(self.first[-1] + self.blocks[-1])


def vocabulary(docs: DataFrame, text_col: str = "text", min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and its number of occurrences ``n`` over all texts, only A-Z lower-cased.

    Words shorter than ``min_length`` code points or rarer than ``min_count`` are left out.
    A null text has no words; repeated rows count each time.
    """
    found = docs.select(F.explode(F.regexp_extract_all(F.col(text_col), F.lit(WORD), F.lit(0))).alias("word"))
    counts = found.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    return (counts.groupBy(F.translate("word", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


def _code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words in one array, and the length of each word."""
    return (np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32),
            pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64))


class _Sums(NamedTuple):
    """Polynomial hashes of words before mixing, from which the hash of an edit follows."""

    codes: np.ndarray
    word: np.ndarray
    place: np.ndarray
    power: np.ndarray
    before: np.ndarray
    whole: np.ndarray
    lengths: np.ndarray


def _value(codes: np.ndarray) -> np.ndarray:
    return mix(codes.astype(np.uint64) + np.uint64(1))


def _sums(words: pa.Array) -> _Sums:
    codes, lengths = _code_points(words)
    first = np.concatenate([[0], np.cumsum(lengths)])
    word = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(codes)) - first[word]
    powers = np.full(int(lengths.max(initial=0)) + 1, _BASE, np.uint64)
    powers[0] = 1
    power = np.cumprod(powers, dtype=np.uint64)[place]
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_value(codes) * power, dtype=np.uint64)])
    return _Sums(codes, word, place, power, total[:-1] - total[first[word]], total[first[1:]] - total[first[:-1]], lengths)


def _hashed(words: DataFrame) -> DataFrame:
    """Add the ``hash`` of each word and the ``shard`` of its length."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(mix(_sums(batch["word"]).whole).view(np.int64))],
                                             ["word", "n", "hash"])

    return (words.select("word", "n").mapInArrow(add, "word string, n long, hash long")
            .withColumn("shard", F.least(F.length("word"), F.lit(LONGEST_SHARD))))


def _shards(hashed: DataFrame) -> Shards:
    blocks = np.zeros(LONGEST_SHARD + 1, np.int64)
    for row in hashed.groupBy("shard").count().collect():
        blocks[row["shard"]] = -(-row["count"] // WORDS_PER_BLOCK)
    return Shards(np.cumsum(blocks) - blocks, blocks)


def _filter(hashed: DataFrame, shards: Shards, low: int, high: int) -> np.ndarray:
    """The blocks from ``low`` to ``high``, filled by Spark and gathered as one array of fixed size."""
    def per_shard(values: np.ndarray) -> Column:
        return F.element_at(F.array(*[F.lit(int(v)) for v in values]), F.col("shard") + 1)

    block = per_shard(shards.first) + F.shiftrightunsigned(F.shiftrightunsigned("hash", 32) * per_shard(shards.blocks), 32)
    bits = [F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {6 * i}) & 63 as int))")).alias(f"lane{i}")
            for i in range(LANES)]
    filled = (hashed.withColumn("block", block).where((F.col("block") >= low) & (F.col("block") < high))
              .groupBy("block").agg(*bits).toArrow())
    table = np.zeros((high - low, LANES), np.uint64)
    table[filled["block"].to_numpy() - low] = np.column_stack([filled[f"lane{i}"].to_numpy() for i in range(LANES)]).view(np.uint64)
    return table


def _edits(words: pa.Array, alphabet: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Hash, new length, place in the batch and new code point (0: deleted) of each edit, in runs of bounded size."""
    s = _sums(words)
    values = _value(s.codes)
    inverse = np.uint64(pow(_BASE, -1, 1 << 64))
    # Deleting any one of a run of equal code points gives the same word: only the first counts.
    fresh = np.flatnonzero((s.place == 0) | (s.codes != np.roll(s.codes, 1)))
    for at in np.array_split(fresh, len(fresh) // _PROBES + 1):
        after = s.whole[s.word[at]] - s.before[at] - values[at] * s.power[at]
        yield mix(s.before[at] + after * inverse), s.lengths[s.word[at]] - 1, at, np.zeros(len(at), np.uint32)
    order = np.argsort(s.codes, kind="stable")
    cuts = np.searchsorted(s.codes[order], alphabet), np.searchsorted(s.codes[order], alphabet, "right")
    for i, (low, high) in enumerate(zip(*cuts)):
        larger = alphabet[i + 1:]
        if high == low or not len(larger):
            continue
        for at in np.array_split(order[low:high], (high - low) * len(larger) // _PROBES + 1):
            change = (_value(larger) - values[order[low]])[None, :] * s.power[at][:, None]
            yield (mix(s.whole[s.word[at]][:, None] + change).ravel(), np.repeat(s.lengths[s.word[at]], len(larger)),
                   np.repeat(at, len(larger)), np.tile(larger, len(at)))


def _candidates(hashed: DataFrame, alphabet: np.ndarray, shards: Shards, low: int, high: int) -> DataFrame:
    """``word``, ``n`` and each edit ``other`` that the filter blocks ``low`` to ``high`` may hold."""
    spark = hashed.sparkSession
    shared = spark.sparkContext.broadcast(_filter(hashed, shards, low, high))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            words = batch["word"].to_pylist()
            starts = np.concatenate([[0], np.cumsum([len(w) for w in words])])
            for hashes, lengths, at, code in _edits(batch["word"], alphabet):
                shard = np.minimum(lengths, LONGEST_SHARD)
                block = (((hashes >> np.uint64(32)) * shards.blocks[shard].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
                block += shards.first[shard] - low
                hit = np.flatnonzero((shards.blocks[shard] > 0) & (block >= 0) & (block < len(table)))
                for lane in range(LANES):
                    bit = (hashes[hit] >> np.uint64(6 * lane)) & np.uint64(63)
                    hit = hit[(table[block[hit], lane] >> bit) & np.uint64(1) == 1]
                if len(hit):
                    rows = np.searchsorted(starts, at[hit], "right") - 1
                    places = (at[hit] - starts[rows]).tolist()
                    others = [words[r][:p] + (chr(c) if c else "") + words[r][p + 1:]
                              for r, p, c in zip(rows.tolist(), places, code[hit].tolist())]
                    yield pa.RecordBatch.from_arrays([batch["word"].take(pa.array(rows)), batch["n"].take(pa.array(rows)),
                                                      pa.array(others, pa.string())], ["word", "n", "other"])

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = stored(hashed.select("word", "n").repartition(parts, "word").mapInArrow(probe, "word string, n long, other string"),
                   "near-words")
    shared.destroy()
    return found


def near_words(words: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Every pair of words that differ by one inserted, deleted or replaced code point, in both orders.

    ``words`` has distinct, non-null ``word`` and a count ``n``.  Returns ``word``, ``n``, ``other``, ``other_n``.
    """
    hashed = stored(_hashed(words), "vocabulary")
    letters = hashed.select(F.explode(F.split("word", "")).alias("c")).where("c != ''").distinct().toArrow()["c"].to_pylist()
    alphabet = np.array(sorted(map(ord, letters)), np.uint32)
    shards = _shards(hashed)
    size = max(1, filter_bytes // (8 * LANES))
    found = [_candidates(hashed, alphabet, shards, low, min(low + size, shards.total)) for low in range(0, max(shards.total, 1), size)]
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    known = hashed.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    both = F.array(F.struct("word", "n", "other", "other_n"),
                   F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    return pairs.join(known, "other").select(F.inline(both))


def spelling_forms(words: DataFrame, ratio: int = 10, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """The usual spelling of each word.

    ``form`` is the most frequent near word (ties: the smallest in code-point order) if it occurs at
    least ``ratio`` (2 or more) times as often as the word, else null; ``root`` follows the forms to the last one and is
    the word itself if it has none.  ``n_near`` counts the near words, ``form_n`` is the count of the form.
    Counts of repeated words are added up; null words are left out.  Other columns are not kept.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, so that forms cannot lead in a circle")
    words = stored(words.where("word is not null").groupBy("word").agg(F.sum("n").cast("long").alias("n")), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("word")))
    near = near_words(words, filter_bytes).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = F.col("n") * ratio <= -F.col("best.less")
    near = stored(near.select("word", "n_near", F.when(usual, F.col("best.word")).alias("form"),
                              F.when(usual, -F.col("best.less")).alias("form_n")), "forms")
    roots = near.where("form is not null").select("word", F.col("form").alias("root"))
    # A step to a form multiplies the count, which bounds the steps; each join doubles those taken.
    most, least = words.agg(F.max("n"), F.min("n")).first()
    steps = math.log(max(most or 1, 1) / max(least or 1, 1), ratio) + 1e-9
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return (words.join(near, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
