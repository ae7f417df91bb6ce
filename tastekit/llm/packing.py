"""Best-fit packing of tokenised documents into sequences of a fixed length.

Every group of documents is packed by best-fit decreasing. A lower bound from
dual feasible functions says how many sequences the group needs at least. What
a group that misses its bound put into sequences with gaps, and the emptiest
sequence of every other group, is exchanged: those documents are dealt into
new groups and packed again, until the bound over all documents is reached or
an exchange saves nothing.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastekit.llm import tokens
from tastekit.runtime import materialize, read_table

SEQUENCE_TOKENS = 2048
GROUP_ROWS = 20_000
EXCHANGES = 5
BINS_PER_GROUP = 1 << 24

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED_SCHEMA = f"{PIECE_SCHEMA}, sequence_id long, offset long, settled boolean"


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """Tokenise each document, end it with ``end_id`` and cut what is longer than ``capacity``.

    All pieces of a cut document but the first are full. A null or empty text
    gives one piece that holds the end id alone; repeated rows are kept.
    Other columns of ``docs`` are not read.
    """
    tail = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches):
        encode = tokens.encoder(tokenizer).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encode(text.as_py()) + tail
                total = len(ids) // 4
                start, end = 0, (total - 1) % capacity + 1
                piece = 0
                while start < total:
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[4 * start : 4 * end])))
                    start, end, piece = end, end + capacity, piece + 1
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


def fewest_bins(counts: np.ndarray, capacity: int) -> int:
    """Lower bound on the bins for ``counts[w]`` items of each size w, from dual feasible functions.

    For a threshold e, sizes over ``capacity - e`` count as a whole bin, sizes
    under e as nothing, and the rest as they are. Each e gives a valid bound.
    """
    sizes = np.arange(capacity + 1)
    number = np.concatenate([[0], np.cumsum(counts)])
    volume = np.concatenate([[0], np.cumsum(counts * sizes)])
    e = np.arange(capacity // 2 + 1)
    whole = number[-1] - number[capacity - e + 1]
    rest = volume[capacity - e + 1] - volume[e]
    return int(np.max(whole + -(-rest // capacity)))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit packing in the given order: bin and offset of each item, and the free space of each bin.

    The set bits of ``rooms`` are the amounts of free space that some bin has,
    so the tightest bin that still fits is the lowest bit from the item's size up.
    """
    bin_of = np.empty(len(lengths), dtype=np.int64)
    offset = np.empty(len(lengths), dtype=np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    free: list[int] = []
    rooms = 0
    for i, size in enumerate(lengths.tolist()):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
        else:
            b, room = len(free), capacity
            free.append(capacity)
        bin_of[i], offset[i] = b, capacity - room
        free[b] = room - size
        if free[b]:
            with_room[free[b]].append(b)
            rooms |= 1 << free[b]
    return bin_of, offset, np.array(free, dtype=np.int64)


def _pack_groups(pieces: DataFrame, groups: int, first_group: int, capacity: int) -> DataFrame:
    """Pack each of ``groups`` random groups; ``settled`` marks sequences that need no exchange."""

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        number = int(group["packing_group"].iloc[0])
        group = group.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        lengths = group["length"].to_numpy()
        bin_of, offset, free = best_fit(lengths, capacity)
        settled = free == 0
        if len(free) == fewest_bins(np.bincount(lengths, minlength=capacity + 1), capacity):
            settled[:] = True
            settled[np.argmax(free)] = free.max() == 0
        return group.drop(columns="packing_group").assign(
            sequence_id=(first_group + number) * BINS_PER_GROUP + bin_of, offset=offset, settled=settled[bin_of]
        )

    dealt = F.pmod(F.xxhash64("doc_id", "piece", F.lit(first_group)), F.lit(groups)).cast("long")
    return (
        pieces.select("doc_id", "piece", "start", "length", "ids_crc32", dealt.alias("packing_group"))
        .groupBy("packing_group")
        .applyInPandas(pack, PACKED_SCHEMA)
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_rows: int = GROUP_ROWS, exchanges: int = EXCHANGES
) -> DataFrame:
    """Place every piece in a sequence of at most ``capacity`` tokens, in as few sequences as it can.

    Adds ``sequence_id`` and ``offset``; offsets in a sequence have no gaps.
    Each group has about ``group_rows`` pieces, chosen by hash, so neither a
    large source nor copies make a group larger. An empty table stays empty.
    """
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    rows = pieces.count()
    groups = max(1, -(-rows // group_rows))
    packed = materialize(_pack_groups(pieces, groups, 0, capacity), "packed")
    done = packed.where("settled")
    open_ = packed.where("not settled")
    used = groups
    for _ in range(exchanges):
        sizes = open_.groupBy("length").agg(F.count("*").alias("n")).collect()  # at most one row per length
        if not sizes:
            break
        counts = np.zeros(capacity + 1, dtype=np.int64)
        for r in sizes:
            counts[r["length"]] = r["n"]
        before = open_.select("sequence_id").distinct().count()
        if before <= fewest_bins(counts, capacity):
            break
        groups = max(1, -(-int(counts.sum()) // group_rows))
        again = materialize(_pack_groups(open_, groups, used, capacity), "repacked")
        used += groups
        if again.select("sequence_id").distinct().count() >= before:
            break
        done = done.unionByName(again.where("settled"))
        open_ = again.where("not settled")
    return done.unionByName(open_).select(*columns)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens: one row per piece with its place."""
    docs = read_table(spark, data_dir, "documents")
    return pack_pieces(materialize(cut_pieces(docs, tokens.default_tokenizer()), "pieces"))
