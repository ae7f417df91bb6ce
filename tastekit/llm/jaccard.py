"""Join of documents whose word shingles have a high Jaccard similarity, and the groups that the links form.

Shingles are ordered from rare to common. Two similar sets must share some of
their first shingles, so only those are joined. How many are joined is chosen
per document: each extra shingle in the prefix raises by one the number that a
pair has to share before it is compared in full. A document whose prefix holds
common shingles, and so would meet many candidates, gets a longer prefix.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastekit.llm.components import smallest_reachable
from tastekit.llm.words import shingles, slices, small_batches, split_words
from tastekit.runtime import materialize, read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
COUNTED_TOGETHER = 2_000_000
COMMON_SHARE = 10_000
COMMON_SHINGLES = 1_000_000
COMPARE_COST = 8
LONGEST_EXTENSION = 12
ID_BITS = 1 << 26
PLACE = ("doc", "n", "share", "near", "place")

_CLASS_BITS = np.uint64(58)


def _sets(batch: pa.RecordBatch, size: int):
    """Row number and sorted distinct shingle hashes of each text of a batch that has words."""
    hashes, text_of = shingles(split_words(batch.column("text")), size)
    ends = np.cumsum(np.bincount(text_of, minlength=batch.num_rows))
    for row, (start, end) in enumerate(zip(np.concatenate([[0], ends[:-1]]), ends)):
        if end > start:
            yield row, hashes[start:end]


def describe_sets(docs: DataFrame, size: int) -> DataFrame:
    """One row per document with the size and a 128-bit digest of its shingle set.

    Further rows, with ``shingle`` set, count the shingles that several of
    some millions of neighbouring ones share; their sums show which are common.
    """

    def describe(batches):
        held, held_rows = [], 0

        def common():
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts > 1
            n = int(often.sum())
            empty = [pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.binary())]
            return pa.record_batch(
                [*empty, pa.array(values[often].view(np.int64)), pa.array(counts[often].astype(np.int64))],
                names=["doc_id", "n_shingles", "set_key", "shingle", "seen"],
            )

        for batch in slices(batches):
            sizes = np.zeros(batch.num_rows, dtype=np.int64)
            keys: list[bytes | None] = [None] * batch.num_rows
            for row, found in _sets(batch, size):
                distinct = np.unique(found)
                sizes[row] = len(distinct)
                keys[row] = hashlib.blake2b(distinct.tobytes(), digest_size=16).digest()
                held.append(distinct)
                held_rows += len(distinct)
            none = pa.nulls(batch.num_rows, pa.int64())
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(sizes), pa.array(keys, pa.binary()), none, none],
                names=["doc_id", "n_shingles", "set_key", "shingle", "seen"],
            )
            if held_rows >= COUNTED_TOGETHER:
                yield common()
                held, held_rows = [], 0
        if held:
            yield common()

    schema = "doc_id long, n_shingles long, set_key binary, shingle long, seen long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, schema)


def prefix_length(costs: np.ndarray, required: int) -> int:
    """How many shingles of its prefix a document should share with a partner before they are compared.

    ``costs`` has the estimated number of partners that each shingle brings,
    in global order; ``required`` is the smallest overlap with a partner of at
    least the same size. A prefix of ``n - required + k`` goes with k shared ones.
    """
    k = np.arange(1, min(required, LONGEST_EXTENSION) + 1)
    met = np.cumsum(costs)[len(costs) - required + k - 1]
    return int(k[np.argmin(met + COMPARE_COST * met / k)])


def shingle_prefixes(docs: DataFrame, common: dict[str, np.ndarray], size: int, percent: int) -> DataFrame:
    """Per document with words: the first shingles in global order and how many a partner must share.

    Partners that are not smaller overlap more, so for them only the first
    ``near`` shingles of the prefix count.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def cut(batches):
        values, counts = shared.value["shingles"], shared.value["counts"]
        for batch in slices(batches):
            doc_ids = batch.column("doc_id").to_pylist()
            rows = []
            for row, found in _sets(batch, size):
                level = np.zeros(len(found), dtype=np.uint64)
                if len(values):
                    at = np.minimum(np.searchsorted(values, found), len(values) - 1)
                    level = np.where(values[at] == found, counts[at], 0).astype(np.uint64)
                ordered = np.unique((level << _CLASS_BITS) | (found >> (np.uint64(64) - _CLASS_BITS)))
                n = len(ordered)
                cost = np.exp2((ordered >> _CLASS_BITS).astype(np.float64))
                with_larger = -(-2 * percent * n // (100 + percent))
                share = prefix_length(cost, with_larger)
                prefix = ordered[: n + (-percent * n // 100) + share]
                rows.append((doc_ids[row], n, share, n - with_larger + share, prefix.view(np.int64)))
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int64())]
                columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)]
                yield pa.record_batch(columns, names=["doc", "n", "share", "near", "prefix"])

    schema = "doc long, n long, share int, near int, prefix array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def compare_pairs(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Keep the candidate pairs ``(a, b)`` whose full shingle sets are similar enough.

    The texts stay where they are: a bitmap of fixed size over hashed ids tells
    the scan which documents occur in pairs, and only their sets are written.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BITS))
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).select((slot + 1).alias("slot"))
    parts = ids.groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
    )
    bitmap = np.zeros(ID_BITS // 8, dtype=np.uint8)
    for part in parts.collect():  # at most ID_BITS / 8 bytes in all
        bits = np.frombuffer(part["bits"], dtype=np.uint8)
        bitmap[(part["part"] - 1) * len(bits) :][: len(bits)] = bits
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def full_sets(batches):
        def paired():
            for batch in batches:
                slots = batch.column("slot").to_numpy()
                yield batch.filter(pa.array((shared.value[slots >> 3] >> (slots & 7)) & 1 == 1))

        for batch in slices(paired()):
            found = [(batch.column("doc_id")[row].as_py(), np.unique(h).tobytes()) for row, h in _sets(batch, size)]
            if found:
                ids, sets = zip(*found)
                yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(sets, pa.binary())], names=["doc", "members"])

    def compare(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("members_a"), batch.column("members_b")):
                x, y = np.frombuffer(x.as_py(), dtype=np.uint64), np.frombuffer(y.as_py(), dtype=np.uint64)
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").withColumn("slot", slot)
    sets = materialize(texts.mapInArrow(full_sets, "doc long, members binary"), "sets")
    return (
        pairs.select("a", "b")
        .join(sets.toDF("a", "members_a"), "a")
        .join(sets.toDF("b", "members_b"), "b")
        .mapInArrow(compare, "a long, b long")
    )


def _candidates(shared: DataFrame, percent: int) -> DataFrame:
    """Pairs to compare, from rows ``doc_a, doc_b`` with the places of one shared shingle in both prefixes.

    Behind the last shared place, the sets can share no more than what is left
    of the smaller rest.
    """
    possible = f"""
        100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)
        and (n_a > n_b or place_a < near_a) and (n_b > n_a or place_b < near_b)
    """
    most = "count(*) + min(least(n_a - place_a, n_b - place_b)) - 1"
    return (
        shared.where(possible)
        .groupBy(F.least("doc_a", "doc_b").alias("a"), F.greatest("doc_a", "doc_b").alias("b"))
        .agg(
            F.expr("count(*) >= least(first(share_a), first(share_b))").alias("enough"),
            F.expr(f"{100 + percent} * ({most}) >= {percent} * first(n_a + n_b)").alias("reachable"),
        )
        .where("enough and reachable")
    )


def shared_across_groups(placed: DataFrame) -> DataFrame:
    """Pairs of documents of different groups for each shingle that both prefixes hold.

    ``own`` is the document's group and ``main`` that of the shingle's leader.
    A shared shingle only counts if the smaller document holds it among its
    first ``near`` ones, so rows behind that place only meet rows before it.
    Pages of one template hold its common shingles behind that place unless
    they are similar enough to link; they are not paired.
    """
    short = F.expr("place < near")
    outside = placed.where("own <> main").select(
        "token", F.explode(F.when(short, F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))).alias("short"),
        *[F.col(c).alias(f"{c}_a") for c in (*PLACE, "own")],
    )
    others = placed.select("token", short.alias("short"), "main", *[F.col(c).alias(f"{c}_b") for c in (*PLACE, "own")])
    return outside.join(others, ["token", "short"]).where("own_a <> own_b and (own_b = main or doc_a < doc_b)")


def similar_groups(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Per document, the size of its shingle set and the smallest document that links lead to.

    Two documents link when their sets of ``size``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100. Equal sets are joined as
    one. The members of a group are first compared with one leader each; only
    documents that this left in different groups are then paired, so a large
    group of near copies costs one comparison per member and loses no link.

    A text that is null, empty or white space has no shingles and links with
    nothing. Rows that share a ``doc_id`` count as one document in the links;
    each row is returned. Other columns of ``docs`` are not read.
    """
    with small_batches(docs.sparkSession):
        return _similar_groups(docs, size, percent)


def _similar_groups(docs: DataFrame, size: int, percent: int) -> DataFrame:
    described = materialize(describe_sets(docs, size), "shingle-sets")
    own = described.where("shingle is null").select("doc_id", "n_shingles", "set_key")
    classes = materialize(
        own.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(F.min("doc_id").alias("doc")), "set-classes"
    )
    often = max(16, own.count() // COMMON_SHARE)
    hot = (
        described.where("shingle is not null")
        .groupBy("shingle")
        .agg(F.sum("seen").alias("seen"))
        .where(F.col("seen") >= often)
        .orderBy(F.desc("seen"), "shingle")
        .limit(COMMON_SHINGLES)
        .toPandas()
    )
    values = hot["shingle"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(values)
    levels = np.log2(np.maximum(hot["seen"].to_numpy(dtype=np.float64), 2)).astype(np.int64)[order]
    common = {"shingles": values[order], "counts": np.minimum(levels, 63)}

    prefixes = shingle_prefixes(docs, common, size, percent).join(classes.select("doc").distinct(), "doc", "left_semi")
    postings = prefixes.select("doc", "n", "share", "near", F.posexplode("prefix").alias("place", "token"))
    leaders = (
        postings.groupBy("token")
        .agg(F.min(F.struct(*PLACE)).alias("leader"), F.max("doc").alias("last"))
        .where("last > leader.doc")
        .select("token", "leader")
    )
    met = materialize(postings.join(leaders, "token"), "shared-shingles")

    to_leader = met.where("doc > leader.doc").select(
        *[F.col("leader")[c].alias(f"{c}_a") for c in PLACE], *[F.col(c).alias(f"{c}_b") for c in PLACE]
    )
    first_links = materialize(compare_pairs(materialize(_candidates(to_leader, percent), "leader-pairs"), docs, size, percent), "leader-links")
    groups = smallest_reachable(first_links)

    of_doc, of_leader = groups.toDF("doc", "own"), groups.toDF("lead", "main")
    placed = materialize(
        met.withColumn("lead", F.col("leader.doc"))
        .join(of_doc, "doc", "left")
        .join(of_leader, "lead", "left")
        .select("token", *PLACE, F.coalesce("own", "doc").alias("own"), F.coalesce("main", "lead").alias("main")),
        "placed-shingles",
    )
    more_links = compare_pairs(materialize(_candidates(shared_across_groups(placed), percent), "other-pairs"), docs, size, percent)
    groups = smallest_reachable(first_links.union(more_links))

    named = materialize(
        classes.join(groups.toDF("doc", "component"), "doc", "left").select("set_key", F.coalesce("component", "doc").alias("component_id")),
        "class-components",
    )
    return own.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of all documents that 4-word shingles link at a similarity of 0.85 or more."""
    return similar_groups(read_table(spark, data_dir, "documents"), size=4, percent=85)
