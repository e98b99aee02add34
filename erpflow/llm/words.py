"""Words, lines and their hashes, for whole Arrow batches of texts at once.

The operators compare texts by 64-bit hashes of words, lines or runs of words.  The hash
of a piece is a polynomial in its bytes, taken from prefix sums, so numpy computes it for
every piece of a batch without a loop over pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD1342543DE82EF95)
_BLOCK = 1 << 15


class Pieces(NamedTuple):
    """Pieces of the texts of a batch, in order.

    ``first[r]`` to ``first[r + 1]`` are the pieces of row ``r``; ``starts`` and ``ends``
    are byte positions in ``data``, the UTF-8 bytes of all rows.
    """

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def row(self, r: int) -> np.ndarray:
        return self.hashes[self.first[r]:self.first[r + 1]]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Mask over the 256 byte values, true in the given inclusive ranges."""
    mask = np.zeros(256, bool)
    for low, high in ranges:
        mask[low:high + 1] = True
    return mask


#: Separators of words: white space only, or everything but digits, letters and non-ASCII.
SPACES = byte_set((0x20, 0x20), (0x09, 0x0D))
NOT_ALPHANUMERIC = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
NEWLINES = byte_set((0x0A, 0x0A))


@lru_cache(maxsize=4)
def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def slices(batch: pa.RecordBatch, column: str, size: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text, a longer text alone."""
    lengths = np.asarray(pc.binary_length(batch[column]).fill_null(0), dtype=np.int64)
    part = np.cumsum(lengths) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for low, high in zip(cuts, cuts[1:]):
        if high > low:
            yield batch.slice(low, high - low)


def split(texts: pa.Array, separators: np.ndarray, fold_case: bool = True) -> Pieces:
    """The maximal runs of bytes outside ``separators`` of each text; a null text has none.

    ``fold_case`` hashes A-Z as a-z.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[offsets[0]:offsets[-1]] if buffer else np.zeros(0, np.uint8)
    bounds = offsets - offsets[0]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    gap = np.ones(len(data) + 2, bool)
    gap[1:-1] = separators[data]
    starts = np.flatnonzero(~gap[1:-1] & (gap[:-2] | edge[:-1]))
    ends = np.flatnonzero(~gap[1:-1] & (gap[2:] | edge[1:])) + 1
    values, hashes, i = _byte_values(fold_case), np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + _BLOCK, "right")))
        n = int(ends[j - 1] - base)
        table = max(n, _BLOCK) + 1
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values[data[base:base + n]] * _powers(_BASE, table)[:n], out=sums[1:])
        begin = starts[i:j] - base
        hashes[i:j] = (sums[ends[i:j] - base] - sums[begin]) * _powers(pow(_BASE, -1, 1 << 64), table)[begin]
        i = j
    return Pieces(mix(hashes), np.searchsorted(starts, bounds), starts, ends, data)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive pieces; the runs may cross rows."""
    n = max(0, len(hashes) - length + 1)
    out = np.zeros(n, np.uint64)
    for j in range(length):
        out = out * _STEP + hashes[j:j + n]
    return mix(out)


def shingle_sets(pieces: Pieces, length: int) -> Iterator[np.ndarray]:
    """Per row the sorted distinct hashes of its runs of ``length`` words.

    A row with fewer words has its whole sequence as one run; a row without words none.
    """
    whole = runs(pieces.hashes, length)
    for low, high in zip(pieces.first.tolist(), pieces.first[1:].tolist()):
        if high - low >= length:
            ordered = np.sort(whole[low:high - length + 1])
            fresh = np.ones(len(ordered), bool)
            np.not_equal(ordered[1:], ordered[:-1], out=fresh[1:])
            yield ordered[fresh]
        else:
            yield runs(pieces.hashes[low:high], high - low) if high > low else np.zeros(0, np.uint64)
