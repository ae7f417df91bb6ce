"""Interpolated modified Kneser-Ney bigram model of a corpus, and the probability of whole texts under it.

Words and word pairs are counted by Spark. The counts are stored as sorted
arrays in shared files; a word's number is its position among the sorted word
hashes, and a pair's key is made of both numbers. Scoring tasks map the files
into memory, so workers on one machine share the pages that they touch.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastekit.llm.files import map_array, write_array
from tastekit.llm.words import mix, slices, split_words
from tastekit.runtime import materialize, read_table, scratch_path

END = np.uint64(0x5DEECE66D1234567)  # stands for both ends of a text
SHARD_BYTES = 24_000_000
COUNTED_TOGETHER = 4_000_000
SLICE_BYTES = 8 << 20
RANGE_WORDS = 1 << 20
STATS = 4  # followers seen once, twice and more often, and different words before

BLOCKS = "shard int, keys binary, counts binary"


class LanguageModel(NamedTuple):
    """Files of the sorted arrays, and the figures that all probabilities share."""

    word_files: list[tuple[str, str]]
    pair_files: list[tuple[str, str]]
    stat_files: list[str]
    tokens: int
    vocabulary: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    pair_types: int
    leftover: float


def _shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Shards cut the range of 64-bit hashes into equal parts, in order."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


def _blocks(keys: np.ndarray, shards: int, spread) -> Iterator[pa.RecordBatch]:
    """Counts of equal keys, as one row of packed arrays per shard."""
    keys, counts = np.unique(keys, return_counts=True)
    shard = _shard_of(spread(keys), shards)
    order = np.argsort(shard, kind="stable")
    cuts = np.searchsorted(shard[order], np.arange(shards + 1))
    rows = [(s, order[a:b]) for s, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
    yield pa.record_batch(
        [
            pa.array([s for s, _ in rows], pa.int32()),
            pa.array([keys[at].tobytes() for _, at in rows], pa.binary()),
            pa.array([zlib.compress(counts[at].astype(np.uint32).tobytes(), 1) for _, at in rows], pa.binary()),
        ],
        names=["shard", "keys", "counts"],
    )


def _merge(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys of all blocks of a shard and their summed counts."""
    keys = np.concatenate([np.frombuffer(k, dtype=np.uint64) for k in group["keys"]])
    counts = np.concatenate([np.frombuffer(zlib.decompress(c), dtype=np.uint32) for c in group["counts"]])
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts[order].astype(np.int64), first).astype(np.uint32)


def _sequences(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes of all texts, each with an end before and after, where each starts, and its length."""
    words = split_words(batch.column("text"))
    lengths = words.per_text + 2
    starts = np.cumsum(lengths) - lengths
    tokens = np.full(int(lengths.sum()), END, dtype=np.uint64)
    if len(words.hashes):
        tokens[np.arange(len(words.hashes)) + 2 * words.text_of + 1] = words.hashes
    return tokens, starts, lengths


def _gathered(batches, keys_of, shards: int, spread) -> Iterator[pa.RecordBatch]:
    held, n = [], 0
    for batch in slices(batches, size=SLICE_BYTES):
        held.append(keys_of(batch))
        n += len(held[-1])
        if n >= COUNTED_TOGETHER:
            yield from _blocks(np.concatenate(held), shards, spread)
            held, n = [], 0
    if held:
        yield from _blocks(np.concatenate(held), shards, spread)


class _Words:
    """Number and count of each word, from the mapped word files."""

    def __init__(self, files: list[tuple[str, str]]):
        self.hashes = [map_array(h, np.uint64) for h, _ in files]
        self.counts = [map_array(c, np.uint32) for _, c in files]
        self.offsets = np.cumsum([0, *map(len, self.hashes)])

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number (-1 if unknown) and count of each of the sorted hashes ``wanted``."""
        number = np.full(len(wanted), -1, dtype=np.int64)
        count = np.zeros(len(wanted), dtype=np.int64)
        cuts = np.searchsorted(_shard_of(wanted, len(self.hashes)), np.arange(len(self.hashes) + 1))
        for hashes, counts, offset, a, b in zip(self.hashes, self.counts, self.offsets, cuts[:-1], cuts[1:]):
            if b > a and len(hashes):
                at = np.minimum(np.searchsorted(hashes, wanted[a:b]), len(hashes) - 1)
                known = hashes[at] == wanted[a:b]
                number[a:b] = np.where(known, at + offset, -1)
                count[a:b] = np.where(known, counts[at], 0)
        return number, count


def _pair_keys(numbers: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Keys of all neighbouring tokens; none across two texts."""
    inside = np.ones(len(numbers), dtype=bool)
    inside[starts] = False
    later = np.flatnonzero(inside)
    return (numbers[later - 1].astype(np.uint64) << np.uint64(32)) | numbers[later].astype(np.uint64)


def _discounts(having: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts 0, 1, 2 and from 3, given how many types have counts 1 to 4."""
    n = np.maximum(having.astype(np.float64), 1)
    y = n[0] / (n[0] + 2 * n[1])
    found = [0.0, *(k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3))]
    return np.clip(found, 0, [0, 0.99, 1.99, 2.99])


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Count all words and word pairs of ``docs`` and store them as sorted arrays in the checkpoint folder.

    Null texts count as empty ones. The vocabulary may have up to four billion words.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "language-model")
    texts = docs.select("text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = int(size // SHARD_BYTES) + 1

    def count_words(batches):
        def tokens(batch):
            found, starts, _ = _sequences(batch)
            return np.delete(found, starts)

        return _gathered(batches, tokens, shards, lambda keys: keys)

    def store_words(group: pd.DataFrame) -> pd.DataFrame:
        keys, counts = _merge(group)
        files = write_array(folder, "words", keys), write_array(folder, "word-counts", counts)
        return pd.DataFrame([[int(group["shard"].iloc[0]), *files, len(keys), int(counts.sum(dtype=np.int64))]])

    stored = (
        texts.mapInArrow(count_words, BLOCKS)
        .groupBy("shard")
        .applyInPandas(store_words, "shard int, keys string, counts string, types long, tokens long")
    )
    words = {r["shard"]: r for r in materialize(stored, "word-files").collect()}  # a row per shard
    empty = write_array(folder, "empty", np.zeros(0))
    word_files = [(words[s]["keys"], words[s]["counts"]) if s in words else (empty, empty) for s in range(shards)]
    vocabulary = sum(r["types"] for r in words.values())

    def count_pairs(batches):
        known = _Words(word_files)

        def pairs(batch):
            tokens, starts, _ = _sequences(batch)
            distinct, place = np.unique(tokens, return_inverse=True)
            return _pair_keys(known.find(distinct)[0][place], starts)

        return _gathered(batches, pairs, shards, mix)

    def store_pairs(group: pd.DataFrame) -> pd.DataFrame:
        keys, counts = _merge(group)
        files = write_array(folder, "pairs", keys), write_array(folder, "pair-counts", counts)
        before, after = keys >> np.uint64(32), keys & np.uint64(0xFFFFFFFF)
        level = np.minimum(counts, 3).astype(np.int64) - 1
        cells, n = np.unique(np.concatenate([before.astype(np.int64) * STATS + level, after.astype(np.int64) * STATS + 3]), return_counts=True)
        part = cells // (RANGE_WORDS * STATS)
        rows = [[-1, *files, None, None, np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()]]
        for p in np.unique(part):
            own = part == p
            cell = (cells[own] - p * RANGE_WORDS * STATS).astype(np.uint32)
            packed = zlib.compress(np.diff(cell, prepend=np.uint32(0)).tobytes(), 1), zlib.compress(n[own].astype(np.uint32).tobytes(), 1)
            rows.append([int(p), None, None, *packed, None])
        return pd.DataFrame(rows, columns=["part", "keys", "counts", "cells", "sums", "having"])

    pairs = materialize(
        texts.mapInArrow(count_pairs, BLOCKS)
        .groupBy("shard")
        .applyInPandas(
            lambda key, group: store_pairs(group).assign(shard=key[0]),
            "part int, keys string, counts string, cells binary, sums binary, having array<long>, shard int",
        ),
        "pair-files",
    )
    files = {r["shard"]: r for r in pairs.where("part = -1").select("shard", "keys", "counts", "having").collect()}
    pair_files = [(files[s]["keys"], files[s]["counts"]) if s in files else (empty, empty) for s in range(shards)]

    def store_stats(group: pd.DataFrame) -> pd.DataFrame:
        sums = np.zeros(RANGE_WORDS * STATS, dtype=np.uint32)
        for cells, n in zip(group["cells"], group["sums"]):
            at = np.cumsum(np.frombuffer(zlib.decompress(cells), dtype=np.uint32), dtype=np.int64)
            sums[at] += np.frombuffer(zlib.decompress(n), dtype=np.uint32)
        before = sums.reshape(-1, STATS)[:, 3]
        having = np.bincount(np.minimum(before, 5), minlength=6)[1:].tolist()
        return pd.DataFrame([[int(group["part"].iloc[0]), write_array(folder, "word-stats", sums), having, int(before.sum(dtype=np.int64))]])

    stats = materialize(
        pairs.where("part >= 0").select("part", "cells", "sums").groupBy("part").applyInPandas(
            store_stats, "part int, file string, having array<long>, types long"
        ),
        "word-stats",
    ).orderBy("part").collect()
    having = np.sum([r["having"] for r in stats], axis=0) if stats else np.zeros(5, dtype=np.int64)
    word_discounts = _discounts(having[:4])
    pair_types = sum(r["types"] for r in stats)
    taken = word_discounts[1:] @ np.array([having[0], having[1], having[2:].sum()])
    return LanguageModel(
        word_files, pair_files, [r["file"] for r in stats], sum(r["tokens"] for r in words.values()), vocabulary,
        _discounts(np.sum([r["having"] for r in files.values()], axis=0) if files else np.zeros(4)),
        word_discounts, pair_types, float(taken / pair_types) if pair_types else 1.0,
    )


class _Scorer:
    """The mapped arrays of a model in one worker."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.words = _Words(model.word_files)
        self.pairs = [(map_array(k, np.uint64), map_array(c, np.uint32)) for k, c in model.pair_files]
        self.stats = [map_array(f, np.uint32).reshape(-1, STATS) for f in model.stat_files]

    def _stats_of(self, numbers: np.ndarray) -> np.ndarray:
        rows = np.zeros((len(numbers), STATS), dtype=np.int64)
        for part, stats in enumerate(self.stats):
            own = (numbers >= part * RANGE_WORDS) & (numbers < (part + 1) * RANGE_WORDS)
            rows[own] = stats[numbers[own] - part * RANGE_WORDS]
        return rows

    def _pair_counts(self, keys: np.ndarray) -> np.ndarray:
        distinct, place = np.unique(keys, return_inverse=True)
        shard = _shard_of(mix(distinct), len(self.pairs)).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        cuts = np.searchsorted(shard[order], np.arange(len(self.pairs) + 1))
        found = np.zeros(len(distinct), dtype=np.int64)
        for (stored, counts), a, b in zip(self.pairs, cuts[:-1], cuts[1:]):
            if b > a and len(stored):
                wanted = distinct[order[a:b]]
                at = np.minimum(np.searchsorted(stored, wanted), len(stored) - 1)
                found[order[a:b]] = np.where(stored[at] == wanted, counts[at], 0)
        return found[place]

    def score(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        """Per text: tokens, known tokens, log10 probability with smoothed word counts alone, and by the model."""
        m = self.model
        tokens, starts, lengths = _sequences(batch)
        distinct, place = np.unique(tokens, return_inverse=True)
        number, count = self.words.find(distinct)
        stats = self._stats_of(number)
        before = stats[:, 3]
        alone = np.full(len(distinct), m.leftover / (m.vocabulary + 1))
        if m.pair_types:
            alone += (before - m.word_discounts[np.minimum(before, 3)]) / m.pair_types
        spared = stats[:, :3] @ m.pair_discounts[1:]
        later = np.delete(np.arange(len(tokens)), starts)
        w, context = place[later], place[later - 1]
        both = (number[w] >= 0) & (number[context] >= 0)
        seen = np.zeros(len(later), dtype=np.int64)
        pair = (number[context[both]].astype(np.uint64) << np.uint64(32)) | number[w[both]].astype(np.uint64)
        seen[both] = self._pair_counts(pair)
        total = count[context]
        known = total > 0
        p = alone[w].copy()
        kept = seen[known] - m.pair_discounts[np.minimum(seen[known], 3)]
        p[known] = (kept + spared[context[known]] * p[known]) / total[known]
        first = starts - np.arange(len(starts))
        base = np.log10((count[w] + 1) / (m.tokens + m.vocabulary + 1))
        return [lengths - 1, *(np.add.reduceat(x, first) for x in ((count[w] > 0).astype(np.int64), base, np.log10(p)))]


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, token counts and log10 probabilities of the whole text.

    A null or empty text consists of its end alone. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["n_tokens", "n_known", "base_score", "score"]

    def score(batches):
        scorer = _Scorer(shared.value)
        for batch in slices(batches, size=SLICE_BYTES):
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, scorer.score(batch))], names=["doc_id", *names])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model of those outside a held-out seventh."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = fit_language_model(docs.where(F.coalesce(~held_out, F.lit(True))))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
