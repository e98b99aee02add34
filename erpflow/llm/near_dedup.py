"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

Each text becomes a set of word shingles, each set a signature of 40 MinHash values of 16
bits.  Two signatures are near if they differ in few values.  The signature is cut into 10
chunks of 4 values; by the pigeonhole principle two signatures that differ in at most 19
values have a chunk with at most one difference.  So each chunk is indexed under the four
keys that leave one of its values out, and all near signatures, up to 18 differences, meet
under a shared key.  A pair of texts at a similarity of 0.8 is missed only if its signatures
differ in more values, once in 30,000 times; every found pair is confirmed on the full
shingle sets.

Groups of any size are handled without forming all their pairs.  Texts with equal sets are
one class.  Under a key, every class is first compared with the smallest one only, its hub;
what that links is one component.  Only classes that stay apart from their hub are compared
with the hub's other classes, in blocks spread over the cluster: first by their signatures,
then those with a near signature in another component by their full sets.

Joins between tables that grow with the documents ask for a merge join.  Spark takes an index
of 40 keys a class for no larger than the classes, and would send it whole to every machine.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.llm.tables import block_pairs, connected_components, stored
from erpflow.llm.words import SPACES, mix, shingle_sets, slices, split
from erpflow.sources.tables import read_table

CHUNKS, WIDTH, ERRORS = 10, 4, 1
VALUES = CHUNKS * WIDTH
#: Equal values that a pair must have to be confirmed; at a similarity of 0.8 a pair has 32
#: on average, and fewer than 22 once in 30,000 times.
LEAST_EQUAL = 22
#: Shingles, or signatures, in a block of documents that are compared with another block.
BLOCK, SIGNATURES = 100_000, 2_000
#: 64-bit words of the bitmap that tells which documents are read again; it is sent to every machine.
BITMAP = 1 << 18

_SEEDS = mix(np.arange(1, VALUES + 1, dtype=np.uint64))[:, None]
_FACTORS = mix(np.arange(101, VALUES + 101, dtype=np.uint64))[:, None] | np.uint64(1)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The signature of a set of 64-bit shingle hashes: 16 bits of each of its minima."""
    least = np.full(VALUES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 4096):
        np.minimum(least, ((shingles[i:i + 4096] ^ _SEEDS) * _FACTORS).min(axis=1), out=least)
    return mix(least).astype(np.uint16).view(np.int16)


def signatures(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """Per document ``id``, ``n_shingles``, ``set_key`` (equal for equal sets) and ``signature``.

    Key and signature are null for a text without words.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = list(shingle_sets(split(part["text"], SPACES), shingle_words))
                yield pa.RecordBatch.from_arrays([
                    part["id"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array([minhash(s) if len(s) else None for s in sets], pa.list_(pa.int16())),
                ], ["id", "n_shingles", "set_key", "signature"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(sign, "id long, n_shingles long, set_key binary, signature array<smallint>"))


def _index_keys(signature: Column) -> Column:
    """The keys of a signature: each chunk with each choice of ``ERRORS`` values left out."""
    keys = []
    for chunk in range(CHUNKS):
        for kept in combinations(range(chunk * WIDTH, (chunk + 1) * WIDTH), WIDTH - ERRORS):
            keys.append(F.xxhash64(F.lit(len(keys)), *[signature[i] for i in kept]))
    return F.array(*keys)


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes and signatures of two classes allow a similarity of ``percent``."""
    equal = sum((F.col(f"{a}.signature")[i] == F.col(f"{b}.signature")[i]).cast("int") for i in range(VALUES))
    small, large = F.least(f"{a}.n_shingles", f"{b}.n_shingles"), F.greatest(f"{a}.n_shingles", f"{b}.n_shingles")
    return (small * 100 >= large * percent) & (equal >= LEAST_EQUAL)


def _among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``id`` is in ``ids``, which are distinct.

    A bitmap of fixed size leaves out most other rows where they are read, so their texts are
    not shuffled; the join decides.  It is no semi-join, as Spark would do that one first.
    """
    place = {"word": F.expr(f"pmod(xxhash64(id), {BITMAP})"), "bit": F.expr("cast(pmod(xxhash64(id, 1), 64) as int)")}
    bitmap = ids.withColumns(place).groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    return (docs.withColumns(place).join(F.broadcast(bitmap), "word").where("getbit(bits, bit) = 1")
            .select(docs.columns).join(ids.hint("merge"), "id"))


def _sets(docs: DataFrame, ids: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``id`` and ``shingles``, the packed sorted shingle hashes, of the documents in ``ids``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = [s.tobytes() for s in shingle_sets(split(part["text"], SPACES), shingle_words)]
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(sets, pa.binary())], ["id", "shingles"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return stored(_among(texts, ids).mapInArrow(pack, "id long, shingles binary"), "shingles")


def _linked_to_hub(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the ``pairs`` (``a``, ``b``) whose full shingle sets are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return (pairs.join(sets.toDF("a", "x").hint("merge"), "a").join(sets.toDF("b", "y").hint("merge"), "b")
            .select("a", "b", "x", "y").mapInArrow(compare, "a long, b long"))


def _near_in_blocks(blocks: DataFrame, percent: int) -> DataFrame:
    """``hub`` and ``id`` of the documents that may link with one of another group in the other block."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"]):
                (ids, groups, sizes, signs), (others, other_groups, other_sizes, other_signs) = (
                    [*(side.values.field(n).to_numpy() for n in ("id", "group", "n_shingles")),
                     side.values.field("signature").flatten().to_numpy().reshape(-1, VALUES)] for side in (left, right))
                own, met = np.zeros(len(ids), bool), np.zeros(len(others), bool)
                for i in range(len(ids)):
                    near = ((groups[i] != other_groups)
                            & (np.minimum(sizes[i], other_sizes) * 100 >= np.maximum(sizes[i], other_sizes) * percent)
                            & ((signs[i] == other_signs).sum(axis=1) >= LEAST_EQUAL))
                    own[i] = near.any()
                    met |= near
                found = np.unique(np.concatenate([ids[own], others[met]]))
                hub = left.values.field("hub")[0].as_py()
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), hub)), pa.array(found)], ["hub", "id"])

    return blocks.mapInArrow(compare, "hub long, id long")


def _linked_in_blocks(blocks: DataFrame, percent: int) -> DataFrame:
    """Links between a document ``a`` of a left block and a group ``b`` that a right one shows."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"]):
                ids, groups, sets = (right.values.field(n) for n in ("id", "group", "shingles"))
                groups = groups.to_numpy()
                sets = [np.frombuffer(v.as_buffer(), np.uint64) for v in sets]
                flat, sizes = np.concatenate(sets), np.array([len(s) for s in sets])
                starts = np.cumsum(sizes) - sizes
                a, b = [], []
                for item in left.values:
                    own = np.frombuffer(item["shingles"].as_buffer(), np.uint64)
                    at = np.minimum(np.searchsorted(own, flat), len(own) - 1)
                    both = np.add.reduceat((own[at] == flat).astype(np.int64), starts)
                    near = np.unique(groups[100 * both >= percent * (len(own) + sizes - both)])
                    near = near[near != item["group"].as_py()]
                    a += [item["id"].as_py()] * len(near)
                    b += near.tolist()
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return blocks.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles are similar, directly or through others.

    Words are runs without ASCII white space, with A-Z lower-cased.  Two documents are linked
    if ``100 * common >= percent * united`` shingles (``percent`` 80 or more).  Returns one row
    per input row: ``id_col``, ``n_shingles``, ``component_id`` (the smallest id of the group)
    and ``kept``, true for that one.  A null, empty or blank text has no shingles and is a
    group of its own, as is a row without an id, whose group is null.  A text shorter than a
    shingle is one shingle.  Repeated rows get equal results, and other columns are not read.
    """
    signed = stored(signatures(docs, id_col, text_col, shingle_words), "signatures")
    classes = stored(signed.where("set_key is not null and id is not null").groupBy("set_key")
                     .agg(F.min(F.struct("id", "n_shingles", "signature")).alias("first"))
                     .select("set_key", "first.*"), "classes")
    keys = classes.select("id", F.explode(_index_keys(F.col("signature"))).alias("key"))
    hubs = stored(keys.groupBy("key").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1"), "hubs")
    met = stored(keys.join(hubs.hint("merge"), "key").where("id != hub"), "shared-keys")

    signs = classes.select("id", "n_shingles", "signature").hint("merge")
    to_hub = stored(met.select("id", "hub").distinct()
                    .join(signs.alias("x"), "id").select("hub", F.struct("x.*").alias("x"))
                    .join(signs.select(F.col("id").alias("hub"), F.struct("*").alias("y")), "hub")
                    .where(_may_link("x", "y", percent)).select(F.col("x.id").alias("a"), F.col("hub").alias("b")),
                    "pairs")
    compared = to_hub.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = _sets(docs, compared, id_col, text_col, shingle_words)
    groups = stored(connected_components(_linked_to_hub(to_hub, sets, percent), "a", "b"), "groups")

    def with_group(df: DataFrame, node: str, name: str) -> DataFrame:
        return df.join(groups.toDF(node, name).hint("merge"), node, "left").withColumn(name, F.coalesce(name, node))

    members = stored(with_group(with_group(met.where("n > 2"), "id", "group"), "hub", "hub_group"), "members")
    unsettled = members.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    members = stored(members.join(unsettled.hint("merge"), "key", "left_semi")
                     .select("hub", "id", "group", (F.col("group") != F.col("hub_group")).alias("apart")).distinct(),
                     "unsettled")
    items = stored(members.join(signs, "id")
                   .select("hub", "apart", F.struct("hub", "id", "group", "n_shingles", "signature").alias("item"),
                           F.lit(1).alias("cost")), "member-signatures")
    near = _near_in_blocks(block_pairs(items.where("apart"), items, "hub", SIGNATURES), percent)
    members = stored(members.join(near.distinct().hint("merge"), ["hub", "id"], "left_semi"), "near-members")
    if not members.isEmpty():
        sets = _sets(docs, members.select("id").distinct(), id_col, text_col, shingle_words)
        items = stored(members.join(sets.hint("merge"), "id")
                       .select("hub", "apart", F.struct("id", "group", "shingles").alias("item"),
                               (F.octet_length("shingles") / 8).alias("cost")), "member-shingles")
        more = stored(_linked_in_blocks(block_pairs(items.where("apart"), items, "hub", BLOCK), percent), "more-links")
        if not more.isEmpty():
            groups = stored(connected_components(more.union(groups), "a", "b"), "groups")
    of_class = stored(with_group(classes.select("set_key", "id"), "id", "component_id")
                      .select("set_key", "component_id"), "class-groups")
    return (signed.join(of_class.hint("merge"), "set_key", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the documents, on shingles of two words."""
    return near_duplicates(read_table(spark, root, "documents"), shingle_words=2)
