"""Licence notices in texts: which family each paragraph names, confirmed against known notices.

A multinomial logistic regression on hashed word one- and two-grams gives each
paragraph a licence family or none. Its threshold is calibrated on ordinary
paragraphs, and a prediction only counts if the paragraph also holds most
words of a notice of that family. Each line is judged as a paragraph, and so
are the words around each line break, as notices are often wrapped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tastekit.llm.words import Words, mix, slices, small_batches, split_words, text_bytes
from tastekit.runtime import materialize, read_table

# usual notices of each licence
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "This file is licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License",
    ],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ],
    "All-rights-reserved": ["All rights reserved", "Copyright. All rights reserved. No part may be reproduced without permission"],
}

PART_BYTES = 1 << 19
BUCKETS = 1 << 14
VARIANTS = 60
ORDINARY_WEIGHT = 30
UNKNOWN_SHARE = 1e-3
HELD_WORDS = 0.75
RELATED_WORDS = 0.3

_SHIFT = np.uint64(64 - 14)  # leaves the number of a hash's bucket
_PLAIN = bytes(32 if chr(b) in ".,;:!?()[]{}\"'*%&$#<>" else b for b in range(256))


class LicenseModel(NamedTuple):
    """Weights per hashed n-gram and class, intercepts, and the least probability of a known family."""

    families: list[str]
    weights: np.ndarray
    intercepts: np.ndarray
    threshold: float


def _ngrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and neighbouring word pairs, and the paragraph number of each."""
    h, of = words.hashes, words.text_of
    inside = np.flatnonzero(of[1:] == of[:-1]) if len(h) else np.zeros(0, dtype=np.int64)
    pairs = mix(h[inside] * np.uint64(3) + h[inside + 1]) if len(inside) else h[:0]
    return np.concatenate([h, pairs]), np.concatenate([of, of[inside]])


def _held_ngrams(hashes: np.ndarray, of: np.ndarray, telling: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The paragraph and the place in ``telling`` of each n-gram found there, in order and each pair once."""
    place_of = np.full(BUCKETS, -1)
    place_of[telling] = np.arange(len(telling))
    places = place_of[hashes >> _SHIFT]
    known = places >= 0
    return np.divmod(np.unique(of[known] * BUCKETS + places[known]), BUCKETS)


def paragraphs_of(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    """The lines of all texts of a batch with punctuation as spaces, and the row number of each."""
    data, bounds = text_bytes(batch.column("text"))
    plain = data.tobytes().translate(_PLAIN)
    lines = [plain[a:b].split(b"\n") for a, b in zip(bounds[:-1], bounds[1:])]
    return pa.array([x for own in lines for x in own], pa.binary()), np.repeat(np.arange(len(lines)), [len(x) for x in lines])


def in_parts(paragraphs: Iterable[bytes], size: int = PART_BYTES) -> Iterator[list[bytes]]:
    """Runs of paragraphs with at most ``size`` bytes, or one longer paragraph.

    The words around all line breaks can be many times as long as the text
    itself, and looking at them takes many times their own memory.
    """
    part, held = [], 0
    for paragraph in paragraphs:
        if part and held + len(paragraph) > size:
            yield part
            part, held = [], 0
        part.append(paragraph)
        held += len(paragraph)
    if part:
        yield part


def _notice_words(notices: dict[str, list[str]]) -> dict[str, list[set[bytes]]]:
    return {f: [set(t.encode().translate(_PLAIN).lower().split()) for t in own] for f, own in notices.items()}


def _reach(notices: dict[str, list[str]]) -> int:
    """Words of the longest notice: as far as one can go on after a line break."""
    return max(len(t.split()) for own in notices.values() for t in own)


def around_breaks(lines: list[bytes], reach: int) -> Iterator[tuple[int, int, bytes, bytes]]:
    """For each break between two lines with words, up to ``reach`` words before and after it.

    Gives the number of the line before the break and of the last line taken
    from. The words before are of one line; those after go on over further
    breaks up to an empty line.
    """
    words = [x.split() for x in lines]
    for i, (before, following) in enumerate(pairwise(words)):
        if before and following:
            after, last = following[:reach], i + 1
            while len(after) < reach and last + 1 < len(words) and words[last + 1]:
                last += 1
                after += words[last][: reach - len(after)]
            yield i, last, b" ".join(before[-reach:]), b" ".join(after)


def probabilities(paragraphs: list[bytes], model: LicenseModel) -> np.ndarray:
    """The probability of each class, 'unknown' first, for each paragraph."""
    telling = np.flatnonzero(model.weights.any(axis=1))
    found = [np.zeros((0, len(model.intercepts)))]
    for part in in_parts(paragraphs):
        of, places = _held_ngrams(*_ngrams(split_words(pa.array(part, pa.binary()))), telling)
        z = np.tile(model.intercepts, (len(part), 1))
        np.add.at(z, of, model.weights[telling[places]])
        z = np.exp(z - z.max(axis=1, keepdims=True))
        found.append(z / z.sum(axis=1, keepdims=True))
    return np.concatenate(found)


def _variants(notices: dict[str, list[str]]) -> tuple[list[int], list[bytes]]:
    """Each notice whole and ``VARIANTS - 1`` times without some of its words, and the numbers of their families from 1."""
    rng = np.random.default_rng(7)
    labels, texts = [], []
    for label, family in enumerate(sorted(notices), 1):
        for notice in notices[family]:
            words = notice.encode().translate(_PLAIN).split()
            for i in range(VARIANTS):
                texts.append(b" ".join(w for w in words if i == 0 or rng.random() > 0.06))
                labels.append(label)
    return labels, texts


def _near_notices(words: Words, known: list[np.ndarray]) -> np.ndarray:
    """Whether each paragraph holds half the words of any notice; ``known`` has the word hashes of each."""
    every = np.unique(np.concatenate(known))
    at = np.minimum(np.searchsorted(every, words.hashes), len(every) - 1)
    hit = every[at] == words.hashes
    of, at = np.divmod(np.unique(words.text_of[hit] * len(every) + at[hit]), len(every))
    near = np.zeros(len(words.per_text), dtype=bool)
    for own in known:
        near |= 2 * np.bincount(of[np.isin(every, own)[at]], minlength=len(near)) >= len(own)
    return near


def ordinary_paragraphs(docs: DataFrame, telling: np.ndarray, notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """What the ordinary paragraphs of ``docs`` share with notices: ``features binary, n long``.

    Ordinary are all lines, and the words around all line breaks, that hold less
    than half the words of any notice. ``features`` has the places in ``telling``
    of the n-grams that a paragraph holds, as 16-bit numbers; ``n`` counts the
    different paragraphs with just these.
    """
    reach = _reach(notices)
    known = [np.unique(split_words(pa.array([t.encode().translate(_PLAIN)], pa.binary())).hashes) for own in notices.values() for t in own]

    def paragraphs(batch: pa.RecordBatch) -> Iterator[bytes]:
        found, row_of = paragraphs_of(batch)
        lines = found.to_pylist()
        yield from lines
        for a, b in pairwise(np.flatnonzero(np.diff(row_of, prepend=-1, append=-1)).tolist()):
            for _, _, before, after in around_breaks(lines[a:b], reach):
                yield before + b" " + after

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for part in in_parts(paragraphs(batch)):
                words = split_words(pa.array(part, pa.binary()))
                hashes, of = _ngrams(words)
                keys = np.zeros(len(part), dtype=np.uint64)
                np.add.at(keys, of, hashes)
                ordinary = np.flatnonzero((words.per_text > 0) & ~_near_notices(words, known))
                ordinary = ordinary[np.unique(keys[ordinary], return_index=True)[1]]
                of, places = _held_ngrams(hashes, of, telling)
                packed, cuts = places.astype("<u2").tobytes(), 2 * np.searchsorted(of, np.arange(len(part) + 1))
                features = [packed[cuts[i] : cuts[i + 1]] for i in ordinary.tolist()]
                yield pa.record_batch([pa.array(keys[ordinary].view(np.int64)), pa.array(features, pa.binary())], names=["key", "features"])

    found = docs.where("text is not null").select("text").mapInArrow(held, "key long, features binary")
    return found.distinct().groupBy("features").agg(F.count("*").alias("n"))


def _vectors(features: pa.Array, size: int, added: list[np.ndarray] | None = None) -> pa.StructArray:
    """A sparse vector of ``size`` ones and zeros from the places that each row has in ``features``, and in ``added`` if given."""
    data, bounds = text_bytes(features.cast(pa.binary()))
    places, of = data.view("<u2").astype(np.int64), np.repeat(np.arange(len(features)), np.diff(bounds) // 2)
    if added:
        places = np.concatenate([places, *added])
        of = np.concatenate([of, np.repeat(np.arange(len(added)), [len(x) for x in added])])
        of, places = np.divmod(np.unique(of * size + places), size)
    cuts = pa.array(np.searchsorted(of, np.arange(len(features) + 1)), pa.int32())
    fields = {
        "type": np.zeros(len(features), dtype=np.int8),
        "size": np.full(len(features), size, dtype=np.int32),
        "indices": pa.ListArray.from_arrays(cuts, pa.array(places, pa.int32())),
        "values": pa.ListArray.from_arrays(cuts, np.ones(len(places))),
    }
    return pa.StructArray.from_arrays([pa.array(x) if isinstance(x, np.ndarray) else x for x in fields.values()], names=list(fields))


def fit_licenses(docs: DataFrame, notices: dict[str, list[str]] = NOTICES) -> LicenseModel:
    """Train on variants of the notices and on all ordinary paragraphs of ``docs``.

    A variant lacks some words of its notice. Ordinary paragraphs are the class
    'unknown', and each group of them that holds the same n-grams of notices is
    also joined with a variant, as notices stand among other words. However many
    there are, they weigh ``ORDINARY_WEIGHT`` times as much as the variants. The
    threshold leaves at most ``UNKNOWN_SHARE`` of them above it.
    """
    spark = docs.sparkSession
    families = sorted(notices)
    labels, texts = _variants(notices)
    hashes, of = _ngrams(split_words(pa.array(texts, pa.binary())))
    telling = np.unique(hashes >> _SHIFT)  # n-grams of notices; all others keep weight 0
    of, places = _held_ngrams(hashes, of, telling)
    held = [places[of == i] for i in range(len(labels))]
    with small_batches(spark):
        ordinary = materialize(ordinary_paragraphs(docs, telling, notices), "ordinary-paragraphs")
    total = ordinary.agg(F.sum("n")).first()[0] or 0
    share = len(labels) / max(1, total)

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, variant = (batch.column(name).to_numpy() for name in ("n", "variant"))
            alone = _vectors(batch.column("features"), len(telling))
            among = _vectors(batch.column("features"), len(telling), [held[i] for i in variant.tolist()])
            for label, weight, vectors in ((np.zeros(len(n)), ORDINARY_WEIGHT * share * n, alone), (np.array(labels, dtype=float)[variant], share * n, among)):
                yield pa.record_batch([pa.array(label), pa.array(weight), vectors], names=["label", "weight", "features"])

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column("n"), _vectors(batch.column("features"), len(telling))], names=["n", "features"])

    vector = T.StructField("features", VectorUDT())
    kinds = T.StructType([T.StructField("label", T.DoubleType()), T.StructField("weight", T.DoubleType()), vector])
    variants = spark.createDataFrame(
        [(float(label), 1.0, Vectors.sparse(len(telling), own.tolist(), [1.0] * len(own))) for label, own in zip(labels, held)], kinds
    )
    variant = F.pmod(F.xxhash64("features"), F.lit(len(labels))).alias("variant")
    fitted = LogisticRegression(
        family="multinomial", weightCol="weight", regParam=1e-4, elasticNetParam=0.0, standardization=False, maxIter=60
    ).fit(ordinary.select("features", "n", variant).mapInArrow(examples, kinds).union(variants.coalesce(1)))
    weights = np.zeros((BUCKETS, len(families) + 1))
    found = fitted.coefficientMatrix.toArray().T
    weights[telling, : found.shape[1]] = found
    intercepts = np.full(len(families) + 1, -30.0)
    intercepts[: found.shape[1]] = fitted.interceptVector.toArray()
    model = LicenseModel(families, weights, intercepts, 0.5)
    if not total:
        return model
    chance = 1 - vector_to_array("probability")[0]
    counted = ordinary.select("features", "n").mapInArrow(vectors, T.StructType([T.StructField("n", T.LongType()), vector]))
    above = fitted.transform(counted).select("n", F.greatest(chance, F.lit(0.5)).alias("chance"))
    return model._replace(threshold=above.agg(F.percentile("chance", 1 - UNKNOWN_SHARE, F.col("n"))).first()[0])


def _wrapped_notices(lines: list[bytes], row_of: np.ndarray, model: LicenseModel, known: dict[str, list[set[bytes]]], reach: int) -> list[tuple]:
    """Notices that only the words on both sides of a line break make whole.

    Gives the first and last line of each, the last line looked at, its family, probability and share held.
    """
    cuts = np.flatnonzero(np.diff(row_of, prepend=-1, append=-1)).tolist()
    places, texts = [], []
    for a, b in pairwise(cuts):
        for i, last, before, after in around_breaks(lines[a:b], reach):
            places.append((a + i, a + last, len(before)))
            texts.append(before + b" " + after)
    if not texts:
        return []
    chances = probabilities(texts, model)
    found = []
    for n in np.flatnonzero(1 - chances[:, 0] >= model.threshold).tolist():
        first, last, cut = places[n]
        before, after = set(texts[n][:cut].lower().split()), set(texts[n][cut:].lower().split())
        family = model.families[int(chances[n, 1:].argmax())]
        for k in known[family]:
            held = len((before | after) & k)
            if held >= HELD_WORDS * len(k) > max(len(before & k), len(after & k)):
                words, end = set(lines[first].lower().split()), first
                while end < last and len(words & k) < held:
                    end += 1
                    words |= set(lines[end].lower().split())
                found.append((first, end, last, family, float(1 - chances[n, 0]), held / len(k)))
    whole = []
    for one in sorted(found, key=lambda x: (-x[5], x[0], x[1])):
        if all(one[3] != other[3] or one[1] < other[0] or one[0] > other[1] for other in whole):
            whole.append(one)
    return whole


def find_licenses(docs: DataFrame, model: LicenseModel, notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """One row per paragraph of ``docs`` that names a licence family.

    ``paragraph`` counts from 0; ``held`` is the share of the words of the
    closest notice of the family that the paragraph holds. With less than
    ``HELD_WORDS`` the family is 'unknown': a licence notice of another kind.
    A paragraph that holds less than ``RELATED_WORDS`` is no notice.
    A notice wrapped over several lines has one row, with its first line's number;
    the next lines of its paragraph only have rows if they hold a whole notice.
    Null and empty texts have no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    known, reach = _notice_words(notices), _reach(notices)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in slices(batches):
            paragraphs, row_of = paragraphs_of(batch)
            lines = paragraphs.to_pylist()
            chances = probabilities(lines, fitted)
            hits = np.flatnonzero(1 - chances[:, 0] >= fitted.threshold)
            wrapped = _wrapped_notices(lines, row_of, fitted, known, reach)
            # the lines of a wrapped notice, and those on which its paragraph goes on, are no notices of another kind
            parts = {i for start, _, last, *_ in wrapped for i in range(start, last + 1)}
            first = np.searchsorted(row_of, np.arange(batch.num_rows))
            found = [(start, *rest) for start, _, _, *rest in wrapped]
            for i in hits.tolist():
                best = int(chances[i, 1:].argmax())
                words = set(lines[i].lower().split())
                held = max(len(words & k) / len(k) for k in known[fitted.families[best]])
                if held < RELATED_WORDS:
                    continue
                if held >= HELD_WORDS or i not in parts:
                    found.append((i, fitted.families[best] if held >= HELD_WORDS else "unknown", float(1 - chances[i, 0]), held))
            if not found:
                continue
            rows = [(batch.column("doc_id")[int(row_of[i])].as_py(), i - int(first[row_of[i]]), *rest) for i, *rest in sorted(found)]
            kinds = [pa.int64(), pa.int32(), pa.string(), pa.float64(), pa.float64()]
            names = ["doc_id", "paragraph", "family", "probability", "held"]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, paragraph int, family string, probability double, held double"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all paragraphs of all documents."""
    docs = read_table(spark, data_dir, "documents")
    return find_licenses(docs, fit_licenses(docs))
