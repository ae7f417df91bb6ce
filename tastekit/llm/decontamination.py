"""Passages of benchmark items in documents, also where they were lightly edited.

By the q-gram lemma, a passage within k edits of an item of m characters
shares at least ``m + 1 - q - k * q`` character q-grams with it, and those lie
on neighbouring diagonals. Shared q-grams are counted in overlapping bands of
diagonals; a band that reaches the count is checked by an alignment inside it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastekit.llm.words import slices, text_bytes
from tastekit.runtime import read_table

GRAM = 8  # bytes, so that a gram fits a 64-bit number
EDIT_SHARE = 0.08
PART_BYTES = 100
STEP_BYTES = 50
BLOCK_BYTES = 4_000_000
SLICE_BYTES = 1 << 20
FILTER_BITS = 21
MEETINGS = 1 << 20  # shared q-grams that are counted at a time

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[_SPACE] = 32

SCHEMA = "doc_id long, item_id long, start long, end long, edits int"


class Index(NamedTuple):
    """Parts of the items, padded to one width, and where each q-gram occurs in them."""

    item_ids: list[int | None]
    parts: np.ndarray
    lengths: np.ndarray
    budgets: np.ndarray
    grams: np.ndarray
    firsts: np.ndarray
    part_of: np.ndarray
    place: np.ndarray
    likely: np.ndarray


def _folded(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes in lower case with runs of white space as one space, their old places, and the new text bounds."""
    space = _SPACE[data]
    keep = np.ones(len(data), dtype=bool)
    keep[1:] = ~(space[1:] & space[:-1])
    keep[bounds[:-1][bounds[:-1] < len(data)]] = True
    old = np.flatnonzero(keep)
    folded = _FOLD[data]
    accented = np.flatnonzero(data[:-1] == 0xC3) + 1  # capital letters of Western Europe: two bytes, the second 32 lower
    capital = (data[accented] >= 0x80) & (data[accented] <= 0x9E) & (data[accented] != 0x97)
    folded[accented[capital]] += 32
    return folded[old], old, np.searchsorted(old, bounds)


def _grams(text: np.ndarray) -> np.ndarray:
    """The ``GRAM`` bytes from each place on as one number."""
    codes = text.astype(np.uint64)
    for step in (1, 2, 4):
        codes = (codes[:-step] << np.uint64(8 * step)) | codes[step:]
    return codes


def _slot(codes: np.ndarray) -> np.ndarray:
    return (codes * _MULTIPLIER) >> np.uint64(64 - FILTER_BITS)


def build_index(item_ids: list[int | None], texts: list[str]) -> Index | None:
    """Index of all items with at least ``GRAM`` bytes.

    Items longer than ``PART_BYTES`` are cut into parts of that length, one
    every ``STEP_BYTES`` or less, so any excerpt as long as both together holds
    a whole part. Parts that mostly repeat themselves, such as a long line of
    dashes, are left out unless the item has no others: many texts hold them.
    """
    ids, parts = [], []
    for item_id, text in zip(item_ids, texts):
        data = np.frombuffer(text.strip().encode(), dtype=np.uint8)
        folded = _folded(data, np.array([0, len(data)]))[0]
        if len(folded) >= GRAM:
            last = max(0, len(folded) - PART_BYTES)
            starts = np.linspace(0, last, -(-last // STEP_BYTES) + 1).astype(int)
            cut = [folded[since : since + PART_BYTES] for since in starts]
            telling = [part for part in cut if 2 * len(np.unique(_grams(part))) >= len(part)] or cut
            parts += telling
            ids += [item_id] * len(telling)
    if not parts:
        return None
    lengths = np.array([len(p) for p in parts])
    padded = np.zeros((len(parts), lengths.max()), dtype=np.uint8)
    for row, part in zip(padded, parts):
        row[: len(part)] = part
    codes = [_grams(p) for p in parts]
    part_of = np.repeat(np.arange(len(parts)), [len(c) for c in codes])
    place = np.concatenate([np.arange(len(c)) for c in codes])
    codes = np.concatenate(codes)
    order = np.argsort(codes, kind="stable")
    grams, firsts = np.unique(codes[order], return_index=True)
    likely = np.zeros(1 << FILTER_BITS, dtype=bool)
    likely[_slot(grams)] = True
    budgets = (lengths * EDIT_SHARE).astype(np.int64)
    return Index(ids, padded, lengths, budgets, grams, np.append(firsts, len(codes)), part_of[order], place[order], likely)


def _bands(text: np.ndarray, bounds: np.ndarray, index: Index) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, part and lowest diagonal of each band with enough shared q-grams."""
    none = np.zeros(0, dtype=np.int64)
    if len(text) < GRAM:
        return none, none, none
    codes = _grams(text)
    at = np.flatnonzero(index.likely[_slot(codes)])
    doc = np.searchsorted(bounds, at, side="right") - 1
    found = np.minimum(np.searchsorted(index.grams, codes[at]), len(index.grams) - 1)
    real = (index.grams[found] == codes[at]) & (at + GRAM <= bounds[doc + 1])
    at, doc, found = at[real], doc[real], found[real]
    times = index.firsts[found + 1] - index.firsts[found]
    shift = index.parts.shape[1] + PART_BYTES  # keeps diagonals before the text's start positive
    counted = [(none, none)]
    # a run of equal characters meets every such run in an item at every place, so the meetings are counted bit by bit
    for some in np.split(np.arange(len(at)), np.flatnonzero(np.diff(np.cumsum(times) // MEETINGS)) + 1):
        n = times[some]
        entry = np.repeat(index.firsts[found[some]] - np.cumsum(n) + n, n) + np.arange(n.sum())
        part = index.part_of[entry]
        band = (np.repeat(at[some], n) - index.place[entry] + shift) // (index.budgets[part] + 1)
        key = (np.repeat(doc[some], n) * len(index.lengths) + part) * (len(text) + 2 * shift)
        counted.append(np.unique(np.concatenate([key + band, key + band - 1]), return_counts=True))
    keys, place = np.unique(np.concatenate([k for k, _ in counted]), return_inverse=True)
    counts = np.bincount(place, np.concatenate([c for _, c in counted]), len(keys))
    pair, band = np.divmod(keys, len(text) + 2 * shift)
    doc, part = np.divmod(pair, len(index.lengths))
    needed = index.lengths[part] + 1 - GRAM - index.budgets[part] * GRAM
    enough = counts >= np.maximum(needed, 1)
    doc, part, band = doc[enough], part[enough], band[enough]
    return doc, part, band * (index.budgets[part] + 1) - shift


def _align(text: np.ndarray, bounds: np.ndarray, index: Index, doc, part, low) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fewest edits between each part and a passage inside its band, with the passage's start and end.

    All candidates advance together, one character of their parts at a time.
    A cell holds the edits and, below them, the diagonal on which the passage began.
    """
    widths = 2 * (index.budgets[part] + 1)
    diagonal = np.arange(widths.max())
    unit = 1 << 16
    cells = np.where(diagonal < widths[:, None], diagonal, unit << 12)
    best = np.zeros(len(doc), dtype=np.int64)
    end = np.zeros(len(doc), dtype=np.int64)
    start, stop = bounds[doc][:, None], bounds[doc + 1][:, None]
    for i in range(int(index.lengths[part].max())):
        where = low[:, None] + diagonal + i
        inside = (where >= start) & (where < stop)
        same = inside & (text[np.clip(where, 0, len(text) - 1)] == index.parts[part, i][:, None])
        moved = cells + np.where(same, 0, unit)
        moved[:, :-1] = np.minimum(moved[:, :-1], cells[:, 1:] + unit)
        moved = np.minimum.accumulate(moved - diagonal * unit, axis=1) + diagonal * unit
        cells = np.where(diagonal < widths[:, None], moved, unit << 12)
        done = np.flatnonzero(index.lengths[part] == i + 1)
        if len(done):
            last = cells[done].argmin(axis=1)
            best[done] = cells[done, last]
            end[done] = low[done] + last + i + 1
    return best // unit, low + best % unit, end


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per passage of ``docs`` that matches a benchmark item within the edit budget.

    ``start`` and ``end`` are character places in the text. Case and the
    amount of white space do not count. Of an item over ``PART_BYTES``, an
    excerpt of ``PART_BYTES + STEP_BYTES`` or more is found too. Null and empty
    texts, and items shorter than ``GRAM`` bytes, match nothing. Rows without
    an id are searched, and searched for, like others. The benchmark is searched in
    blocks of about ``BLOCK_BYTES``, each in one pass over the documents.
    """
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    found = docs.sparkSession.createDataFrame([], SCHEMA)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = build_index([r["item_id"] for r in rows], [r["text"] for r in rows])
        if index is not None:
            found = found.union(texts.mapInArrow(_searcher(docs.sparkSession.sparkContext.broadcast(index)), SCHEMA))
    return found


def _searcher(shared):
    def search(batches):
        index = shared.value
        for batch in slices(batches, size=SLICE_BYTES):
            data, bounds = text_bytes(batch.column("text"))
            text, old, folded = _folded(data, bounds)
            doc, part, low = _bands(text, folded, index)
            if not len(doc):
                continue
            edits, start, end = _align(text, folded, index, doc, part, low)
            good = edits <= index.budgets[part]
            # parts of an item that overlap in the text are one passage; its edits are those of its worst part
            rows: dict[tuple, list] = {}
            for d, p, since, to, k in sorted(zip(doc[good], part[good], start[good], end[good], edits[good]), key=lambda r: r[2]):
                since, to = max(since, folded[d]), min(to, folded[d + 1])
                spans = rows.setdefault((d, index.item_ids[p]), [])
                if spans and since < spans[-1][1]:
                    spans[-1] = (spans[-1][0], max(to, spans[-1][1]), max(k, spans[-1][2]))
                else:
                    spans.append((since, to, k))
            doc_ids = batch.column("doc_id").to_pylist()
            out = []
            for (d, i), spans in rows.items():
                own = data[bounds[d] : bounds[d + 1]]
                character = np.cumsum((own & 0xC0) != 0x80)
                for s, e, k in spans:
                    first, last = old[s] - bounds[d], old[e - 1] - bounds[d]
                    out.append((doc_ids[d], i, int(character[first]) - 1, int(character[last]), int(k)))
            if out:
                kinds = [pa.int64()] * 4 + [pa.int32()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names=["doc_id", "item_id", "start", "end", "edits"])

    return search


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All passages of benchmark items in all documents."""
    return find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
