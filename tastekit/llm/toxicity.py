"""Toxicity scores from compression distance.

One zstandard dictionary is trained on ordinary text. The other holds what
sets toxic text apart: words, or the common beginnings of words with many
endings, that hardly occur in ordinary text. Each window of a text is compressed with the
ordinary dictionary alone and again with the toxic one added: toxic wording
saves bytes, other text hardly any. A calibration on labelled documents turns
the savings of all windows into a probability.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastekit.runtime import read_table

WINDOW_WORDS = 8
LEARNED_DOCUMENTS = 3000
LEARNED_CHARACTERS = 20_000
TOXIC_BYTES = 2048
ORDINARY_BYTES = 8192
TIMES_MORE_OFTEN = 16
CONTEXT_SHARE = 0.02
BEGINNING = range(4, 13)
NOTABLE_SAVING = 4


class ToxicityModel(NamedTuple):
    """The two dictionaries' contents, and weights for the savings of a text."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray


def _windows(text: str, size: int) -> list[bytes]:
    words = text.lower().split()
    return [f" {' '.join(words[i : i + size])} ".encode() for i in range(0, len(words), size)]


def _plain_words(text: str) -> list[str]:
    return [w.strip(".,;:!?\"'()") for w in text.lower().split()]


def _beginnings(word: str) -> list[str]:
    return [word[:k] for k in BEGINNING if k <= len(word)]


def _contexts(texts: list[str]) -> Counter:
    """For each beginning of a word how many different words it has had before it; copies of a text add nothing."""
    pairs: set[tuple[str, str]] = set()
    for text in texts:
        words = _plain_words(text)
        pairs.update(zip(["", *words], words))
    return Counter(start for _, word in pairs for start in _beginnings(word))


def telling_words(toxic: list[str], ordinary: list[str]) -> list[str]:
    """Word beginnings that set toxic texts apart, the one in most texts last.

    A word with many endings, or with signs stuck to it, is rare in each single
    form, so beginnings are counted. Of those of one word, the longest counts
    that is nearly as frequent as the shortest.
    """
    seen, usual = _contexts(toxic), _contexts(ordinary)
    least = max(5, CONTEXT_SHARE * len(toxic))
    scale = TIMES_MORE_OFTEN * len(toxic) / len(ordinary)
    telling = {w for w, n in seen.items() if n >= least and n >= scale * (usual[w] + 1)}
    texts_with: Counter = Counter()
    for text in toxic:
        own = [[b for b in _beginnings(word) if b in telling] for word in set(_plain_words(text))]
        texts_with.update({max((b for b in starts if seen[b] >= 0.8 * seen[starts[0]]), key=len) for starts in own if starts})
    return sorted(texts_with, key=lambda w: (texts_with[w], w))


def _dictionary(samples: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples to choose from
        return b"".join(dict.fromkeys(samples))[:size]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        window_log=15, hash_log=15, chain_log=15, search_log=7, min_match=4, target_length=64,
        strategy=zstandard.STRATEGY_LAZY, write_checksum=0, write_content_size=0, write_dict_id=0,
    )
    data = zstandard.ZstdCompressionDict(content.rjust(16, b" "), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(compression_params=parameters, dict_data=data)


def window_savings(texts: pd.Series, ordinary: bytes, toxic: bytes) -> np.ndarray:
    """Per text: mean and largest bytes saved in a window, and the share of windows with a notable saving."""
    plain, both = _compressor(ordinary).compress, _compressor(toxic + ordinary).compress
    rows = np.zeros((len(texts), 3))
    for i, text in enumerate(texts):
        windows = _windows(text or "", WINDOW_WORDS)
        if windows:
            saved = np.array([len(plain(w)) - len(both(w)) for w in windows])
            rows[i] = saved.mean(), min(saved.max(), 20), (saved >= NOTABLE_SAVING).mean()
    return rows


def _fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Weighted logistic regression by Newton's method; the last weight is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (weight * p * (1 - p) + 1e-9)[:, None]).T @ x + penalty * np.eye(len(w))
        w += np.linalg.solve(curve, x.T @ (weight * (y - p)) - penalty * w)
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Learn from labelled documents ``(doc_id, toxic)``; None when a class has none.

    Takes up to ``LEARNED_DOCUMENTS`` of each class, chosen by a hash of their
    id, among those of at most ``LEARNED_CHARACTERS`` characters. Two thirds
    train the dictionaries and one third calibrates.
    """
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    chosen = None
    for kind in (0, 1):
        part = labels.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LEARNED_DOCUMENTS)
        chosen = part if chosen is None else chosen.union(part)
    sample = (
        docs.select("doc_id", "text")
        .where(F.length("text") <= LEARNED_CHARACTERS)
        .join(F.broadcast(chosen), "doc_id")  # at most LEARNED_DOCUMENTS ids of each class
        .toPandas()
        .sort_values(["doc_id", "text"])
    )
    trains = np.arange(len(sample)) % 3 > 0
    toxic = sample["toxic"].to_numpy() == 1
    texts = {kind: sample["text"][trains & (toxic == kind)].tolist() for kind in (True, False)}
    if not texts[True] or not texts[False]:
        return None
    windows = [w for text in texts[False] for w in _windows(text, 8)]
    ordinary = _dictionary(windows[:: len(windows) // 60_000 + 1], ORDINARY_BYTES)
    distinct = "".join(f" {w}" for w in telling_words(texts[True], texts[False])).encode()[-TOXIC_BYTES:]

    rest = sample[~trains] if len(sample) >= 300 else sample
    y = (rest["toxic"].to_numpy() == 1).astype(float)
    share = np.where(y == 1, sizes.get(1, 0) / max(1, y.sum()), sizes.get(0, 0) / max(1, (1 - y).sum()))
    savings = window_savings(rest["text"], ordinary, distinct)
    return ToxicityModel(ordinary, distinct, _fit_logistic(savings, y, share / share.mean()))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic, from 0 to 1.

    Null and empty texts get the score of a text without any saving. Without a
    model every score is 0. All columns of ``docs`` are kept; an own column
    ``score`` is replaced.
    """
    if model is None:
        return docs.withColumn("score", F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        ordinary, toxic, weights = shared.value
        z = window_savings(texts, ordinary, toxic) @ weights[:-1] + weights[-1]
        return pd.Series(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    return docs.withColumn("score", probability("text"))


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` parts, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents, learning only from labels outside a held-out fifth."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~in_fold(5, 0))
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select("doc_id", in_fold(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
