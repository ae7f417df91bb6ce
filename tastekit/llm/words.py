"""Vectorised words and shingles of many texts at once, as 64-bit hashes.

A word is a run of bytes other than space and the control characters 9 to 13;
A to Z are lower-cased. All work is on the UTF-8 bytes of an Arrow string
column, so one call handles thousands of texts without a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

SLICE_BYTES = 2 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_KEYS = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**64 - 1, 256, dtype=np.uint64)[_LOWER]
_BYTE_KEYS[_SPACE] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_POWERS: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Words of a run of texts: hash, byte range and text number of each word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_of: np.ndarray
    per_text: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    have = _POWERS.get(int(base))
    if have is None or len(have) < n:
        factors = np.full(max(n, SLICE_BYTES) + 1, base, dtype=np.uint64)
        factors[0] = 1
        have = np.cumprod(factors)
        if n <= 2 * SLICE_BYTES:
            _POWERS[int(base)] = have
    return have[:n]


@contextmanager
def small_batches(spark: SparkSession, rows: int = 500):
    """Send Python workers few rows at a time in the jobs run inside; whole texts make the usual batches large."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array, back to back, and where each text starts and ends in them.

    A null text counts as an empty one.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    large = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    kind = np.int64 if large else np.int32
    bounds = np.frombuffer(offsets, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows with at most ``size`` bytes of text, or one longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = text_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to
        pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> Words:
    """All words of all texts, in order."""
    data, bounds = text_bytes(texts)
    n = len(texts)
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(none.astype(np.uint64), none, none, none, np.zeros(n, dtype=np.int64))
    solid = ~_SPACE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    last = solid.copy()
    last[:-1] &= ~solid[1:]
    inner = bounds[1:-1]
    heads = inner[inner < len(data)]
    first[heads] = solid[heads]
    tails = inner[inner > 0] - 1
    last[tails] = solid[tails]
    starts = np.flatnonzero(first)
    ends = np.flatnonzero(last) + 1
    if not len(starts):
        none = np.zeros(0, dtype=np.int64)
        return Words(none.astype(np.uint64), none, none, none, np.zeros(n, dtype=np.int64))
    keyed = _BYTE_KEYS[data] * _powers(_BASE, len(data))
    hashes = mix(np.add.reduceat(keyed, starts) * _powers(_BASE_INVERSE, len(data))[starts])
    text_of = np.searchsorted(bounds, starts, side="right") - 1
    return Words(hashes, starts, ends, text_of, np.bincount(text_of, minlength=n))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the text number of each.

    A text with fewer words, but at least one, gives its whole word sequence as one shingle.
    """
    h, text_of, per_text = words.hashes, words.text_of, words.per_text
    n = len(h)
    if not n:
        return h, text_of
    rolled = np.zeros(n, dtype=np.uint64)
    factors = _powers(_BASE, size)
    left = np.cumsum(per_text)[text_of] - np.arange(n)  # words from here to the end of the text
    short = per_text[text_of] < size
    for i in range(size):
        part = np.zeros(n, dtype=np.uint64)
        part[: n - i] = h[i:] if i else h
        if i:
            part[left <= i] = 0
        rolled += part * factors[i]
    first = np.zeros(n, dtype=bool)
    first[np.cumsum(per_text)[per_text > 0] - per_text[per_text > 0]] = True
    keep = (left >= size) | (short & first)
    return mix(rolled[keep]), text_of[keep]
