"""Vectorised word splitting over the UTF-8 bytes of an Arrow text column.

All functions work on whole chunks of texts at once; a word is a run of bytes other than space
and the ASCII controls tab to carriage return, which no multi-byte character contains.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BYTE_VALUES = np.random.default_rng(11).integers(1, 2 ** 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2 ** 64)


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    out = np.full(max(n, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)[:n]


_POWERS = {b: powers(b, 1 << 16) for b in (_BASE, _BASE_INVERSE)}


def _powers(base: int, n: int) -> np.ndarray:
    if len(_POWERS[base]) < n:
        _POWERS[base] = powers(base, max(n, 2 * len(_POWERS[base])))
    return _POWERS[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can pick a bucket."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def substring_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of data[start:end], equal for equal bytes wherever they stand."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(data) + 1)[starts])


@dataclass
class Texts:
    """``data`` holds the texts one after another; text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> Texts:
        return Texts(_LOWER[self.data], self.offsets)


@dataclass
class Words:
    """Words of several texts in order; word k is data[starts[k]:ends[k]] of text ``doc[k]``.

    The words of text i are numbers first[i] to first[i + 1] - 1.
    """

    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray
    first: np.ndarray


def texts_of(column: pa.Array) -> Texts:
    """The bytes of a string column; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(raw[at[0]:at[-1]], at - at[0])


def words_of(texts: Texts) -> Words:
    data, offsets = texts.data, texts.offsets
    # A mark between texts keeps the last word of one and the first of the next apart.
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    word = ~_IS_SPACE[data]
    before = np.concatenate(([False], word[:-1])) if len(data) else word
    starts = np.flatnonzero(word & (~before | edge[:-1]))
    after = np.concatenate((word[1:], [False])) if len(data) else word
    ends = np.flatnonzero(word & (~after | edge[1:])) + 1
    first = np.searchsorted(starts, offsets)
    return Words(starts, ends, np.repeat(np.arange(len(texts)), np.diff(first)), first)


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Split record batches so that each part has about ``limit`` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = texts_of(batch.column(column))
        group = texts.offsets[:-1] // limit
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(texts)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            at = texts.offsets[a:b + 1]
            yield batch.slice(a, b - a), Texts(texts.data[at[0]:at[-1]], at - at[0])
