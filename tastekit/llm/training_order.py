"""Token sequences of a corpus in a random but repeatable training order, as binary shards.

A keyed Feistel network permutes the numbers of all possible sequences.
Sequences are dealt into shards by ranges of their permuted number and sorted
by it, so the order needs no random draw, no list of sequences in memory and
no second look at the texts. Every record of a shard has the same length: the
sequence at a global slot is read with one seek.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastekit.llm import tokens
from tastekit.llm.files import create, file_system
from tastekit.runtime import materialize, read_table, scratch_path

SEQUENCE_TOKENS = 2048
END_ID = 50256
SHARD_BYTES = 24_000_000
PARTITION_BITS = 32
NUMBERS = 1 << 52  # up to a million tasks with four billion sequences each
ROUNDS = 4


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 to ``size - 1``.

    The Feistel network permutes the next larger power of four; a number that
    leaves the range is sent through again until it falls back in.
    """
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = np.random.Generator(np.random.PCG64(key)).integers(1, 2**63, ROUNDS, dtype=np.uint64)
    out = numbers.astype(np.uint64)
    open_ = np.arange(len(out))
    while len(open_):
        left, right = out[open_] >> half, out[open_] & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        out[open_] = (left << half) | right
        open_ = open_[out[open_] >= size]
    return out.astype(np.int64)


def write_training_order(
    docs: DataFrame, folder: str, tokenizer: str, key: int = 1, length: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """Write all texts as shards of sequences in training order and return where each sequence is.

    Texts are joined, each followed by ``end_id``, and cut every ``length``
    tokens; the last sequence of a task is filled up with ``end_id``. Ids are
    16-bit, little-endian. Returns ``slot`` (0 to n - 1, the global training
    order), ``shard``, ``record`` (its place there), ``file``, ``first_doc_id``,
    ``n_tokens`` without filling and ``crc32`` of the record. A null or empty
    text adds its end alone.
    """
    size = docs.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    shards = int((size[0] or 0) // SHARD_BYTES) + 1
    stride = 2 * length

    def cut(batches):
        encode = tokens.encoder(tokenizer).encode
        number = TaskContext.get().partitionId() << PARTITION_BITS
        end, buffer, first = np.array([end_id], dtype="<u2").tobytes(), b"", None

        def rows(records, firsts, used, since):
            numbers = permute(np.arange(since, since + len(records)), NUMBERS, key)
            shard = numbers // -(-NUMBERS // shards)
            columns = [pa.array(shard, pa.int32()), pa.array(numbers), pa.array(firsts, pa.int64()), pa.array(used, pa.int32()), pa.array(records, pa.binary())]
            return pa.record_batch(columns, names=["shard", "priority", "first_doc_id", "n_tokens", "ids"])

        for batch in batches:
            records, firsts = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                if not buffer:
                    first = doc_id
                buffer += np.frombuffer(encode(text.as_py()), dtype="<u4").astype("<u2").tobytes() + end
                whole = len(buffer) // stride
                for i in range(whole):
                    records.append(buffer[i * stride : (i + 1) * stride])
                    firsts.append(first)
                    first = doc_id
                buffer = buffer[whole * stride :]
            if records:
                yield rows(records, firsts, [length] * len(records), number)
                number += len(records)
        if buffer:
            used = len(buffer) // 2
            yield rows([buffer + end * (length - used)], [first], [used], number)

    def store(batches):
        path, out, record = None, None, 0
        last = None
        for batch in batches:
            kept = []
            for shard, ids in zip(batch.column("shard").to_pylist(), batch.column("ids")):
                if shard != last:
                    if out is not None:
                        out.close()
                    path, out = create(folder, f"shard-{shard:06d}")
                    last, record = shard, 0
                out.write(ids.as_py())
                kept.append((path, record, zlib.crc32(ids.as_py())))
                record += 1
            if kept:
                files, records, sums = zip(*kept)
                own = [batch.column(c) for c in ("shard", "first_doc_id", "n_tokens")]
                yield pa.record_batch(
                    [*own, pa.array(files), pa.array(records, pa.int64()), pa.array(sums, pa.int64())],
                    names=["shard", "first_doc_id", "n_tokens", "file", "record", "crc32"],
                )
        if out is not None:
            out.close()

    sequences = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "shard int, priority long, first_doc_id long, n_tokens int, ids binary"
    )
    placed = materialize(
        sequences.repartitionById(shards, "shard").sortWithinPartitions("shard", "priority").mapInArrow(
            store, "shard int, first_doc_id long, n_tokens int, file string, record long, crc32 long"
        ),
        "training-order",
    )
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard").agg(F.count("*").alias("n")).select(  # a row per shard
        "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("since")
    )
    return placed.join(starts, "shard").select(
        (F.col("since") + F.col("record")).alias("slot"), "shard", "record", "file", "first_doc_id", "n_tokens", "crc32"
    )


def read_records(file: str, since: int, count: int, length: int = SEQUENCE_TOKENS) -> np.ndarray:
    """``count`` sequences of one shard file from record ``since`` on, one row each; resumes anywhere with one seek."""
    system, path = file_system(file)
    with system.open_input_file(path) as f:
        data = f.read_at(2 * length * count, 2 * length * since)
    return np.frombuffer(data, dtype="<u2").reshape(-1, length)


def document_training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token sequences of all documents in training order and list them."""
    docs = read_table(spark, data_dir, "documents")
    return write_training_order(docs, scratch_path(spark, "shards"), tokens.default_tokenizer())
