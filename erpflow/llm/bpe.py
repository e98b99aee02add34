"""Byte-level BPE: encode whole texts to token ids and decode them again.

Most texts are encoded as they are.  A long text is cut into pieces, which are encoded in
parallel and concatenated.  Cuts fall before single spaces, where the tokenizer always
starts a new word, so these pieces simply follow each other.  A stretch without such a space
is cut between the tokenizer's words, and a word that is itself long is halved until its
parts are short.  Those parts join as a tree: around each join a growing window is encoded
anew until its first and last token agree with both sides.  In BPE a sequence of tokens is
the encoding of its text if every two neighbours are, so the joined sequence is exact.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.sources.tables import read_table

#: How byte-level BPE tokenizers cut a text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters above which a text is encoded in pieces, and the length of a piece.
LONG_TEXT, PIECE = 65536, 16384

_SAFE_CUT = regex.compile(r"(?<=\S) (?=\S)")
_SPLIT_SPACES = regex.compile(r"\s\s\S")


class Vocabulary:
    """Vocabulary file of a byte-level BPE tokenizer (JSON); tasks receive its contents."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            self.text = file.read()
        self.name = os.path.splitext(os.path.basename(path))[0]

    def encoding(self) -> tiktoken.Encoding:
        return _encoding(self.text)


@lru_cache(maxsize=2)
def _encoding(text: str) -> tiktoken.Encoding:
    spec = json.loads(text)
    # The files write printable bytes as themselves and the others as characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, token)): i
             for token, i in spec["model"]["vocab"].items() if token not in special}
    pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
    if any(spec["model"]["vocab"][a + b] != i for i, (a, b) in enumerate(pairs, 256)):
        raise ValueError("token ids do not follow the order of merges")
    return tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def pieces(text: str, special: list[str], size: int = PIECE) -> list[tuple[str, int]]:
    """Cut a text into pieces of about ``size`` characters.

    The number beside a piece is 0 if it follows the one before as it is, and 1 if both are
    parts of one word of the tokenizer.
    """
    out, start = [], 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        end = cut.start() if cut else len(text)
        out += [(text[start:end], 0)] if end - start <= 2 * size else _unspaced(text[start:end], special, size)
        start = end
    return [*out, (text[start:], 0)] if start < len(text) or not out else out


def _unspaced(text: str, special: list[str], size: int) -> list[tuple[str, int]]:
    out, run = [], ""
    for part in regex.split(f"({'|'.join(map(regex.escape, special))})", text) if special else [text]:
        for word in [part] if part in special else regex.findall(WORDS, part):
            if len(run) + len(word) > size and run:
                # The last white space before a word is a word of its own, at the end of a piece it would not be.
                end = len(run) - bool(_SPLIT_SPACES.fullmatch(run[-2:] + word[0]))
                out += [(p, 0) for p in (run[:end], run[end:]) if p]
                run = ""
            if len(word) > size:
                out += [(word[i:i + size], int(i > 0)) for i in range(0, len(word), size)]
            else:
                run += word
        if run:  # a special token ends the context of what stands before it
            out.append((run, 0))
            run = ""
    return out


def join(left: list[int], right: list[int], encoding: tiktoken.Encoding) -> list[int]:
    """Tokens of one word from the tokens of its two parts."""
    k = 8
    while True:
        a, b = left[-k:], right[:k]
        try:
            window = encoding.encode_ordinary(encoding.decode_bytes(a + b).decode("utf-8"))
        except UnicodeDecodeError:  # the window begins or ends inside a character
            window = None
        if window and (k >= len(left) or window[0] == a[0]) and (k >= len(right) or window[-1] == b[-1]):
            return left[:-k] + window + right[k:]
        k = k * 2 if window else k + 1


def concatenate(parts: list[list[int]], encoding: tiktoken.Encoding) -> list[int]:
    """Join the parts of one word pairwise, as a tree."""
    while len(parts) > 1:
        pairs = [join(parts[i], parts[i + 1], encoding) for i in range(0, len(parts) - 1, 2)]
        parts = pairs + parts[len(pairs) * 2:]
    return parts[0]


def _encoder(vocabulary: Vocabulary) -> Callable:
    @F.arrow_udf("binary")
    def encode_texts(texts: pa.Array) -> pa.Array:
        encoding = vocabulary.encoding()
        return pa.array([encoding.encode_to_numpy(t.as_py() or "", allowed_special="all").astype("<u4").tobytes()
                         for t in texts], pa.binary())
    return encode_texts


def encode(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text", ids_col: str = "ids",
           long_text: int = LONG_TEXT, piece: int = PIECE) -> DataFrame:
    """Add ``ids_col``, the token ids of each text as packed little-endian 32-bit integers.

    Special tokens written in a text are encoded as such, none are added.  A null or empty text
    has no tokens (an empty value).  All rows and columns stay as they are; an existing column
    ``ids_col`` is replaced.
    """
    special = [t["content"] for t in json.loads(vocabulary.text)["added_tokens"]]
    docs = docs.drop(ids_col)

    @F.arrow_udf("array<struct<piece:string,inside:int>>")
    def cut(texts: pa.Array) -> pa.Array:
        return pa.array([[{"piece": p, "inside": i} for p, i in pieces(t.as_py(), special, piece)] for t in texts],
                        pa.list_(pa.struct([("piece", pa.string()), ("inside", pa.int32())])))

    @F.arrow_udf("binary")
    def put_together(rows: pa.Array) -> pa.Array:
        encoding, out = vocabulary.encoding(), []
        for row in rows:
            words: list[list[list[int]]] = []
            for part in row.as_py():
                ids = np.frombuffer(part["ids"], "<u4").tolist()
                if part["inside"]:
                    words[-1].append(ids)
                else:
                    words.append([ids])
            out.append(b"".join(np.array(concatenate(w, encoding), "<u4").tobytes() for w in words))
        return pa.array(out, pa.binary())

    is_long = F.coalesce(F.length(text_col) > long_text, F.lit(False))
    short = docs.where(~is_long).withColumn(ids_col, _encoder(vocabulary)(F.col(text_col).cast("string")))
    # Equal long texts are encoded once, under a digest of the text.
    long = docs.where(is_long).withColumn("__text_key", F.sha2(F.col(text_col), 256))
    parts = (long.select("__text_key", F.col(text_col).alias("__text")).dropDuplicates(["__text_key"])
             .select("__text_key", F.posexplode(cut("__text")).alias("at", "part"))
             .repartition("__text_key", "at")
             .select("__text_key", F.struct("at", "part.inside", _encoder(vocabulary)("part.piece").alias("ids")).alias("p")))
    whole = (parts.groupBy("__text_key").agg(F.sort_array(F.collect_list("p")).alias("parts"))
             .select("__text_key", put_together("parts").alias(ids_col)))
    return short.unionByName(long.join(whole, "__text_key").drop("__text_key"))


def decode(encoded: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids", out_col: str = "decoded") -> DataFrame:
    """Add ``out_col``, the text of the packed token ids; null or empty ids give an empty text."""
    @F.arrow_udf("string")
    def decode_ids(rows: pa.Array) -> pa.Array:
        encoding = vocabulary.encoding()
        return pa.array([encoding.decode_bytes(np.frombuffer(r.as_py() or b"", "<u4").tolist()).decode("utf-8", "replace")
                         for r in rows], pa.string())
    return encoded.withColumn(out_col, decode_ids(ids_col))


def default_vocabulary() -> Vocabulary:
    """The 50,000-token vocabulary in the folder named by the environment variable TOKENIZER_DIR."""
    return Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the text they decode to."""
    vocabulary = default_vocabulary()
    encoded = encode(read_table(spark, root, "documents").select("doc_id", "text"), vocabulary)
    return decode(encoded.drop("text"), vocabulary).select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
