"""The trie of all conversation prefixes: what conversations share, and what caching it would save.

Each conversation becomes rows of ``width`` positional columns, one turn id in
each. One ROLLUP over the columns aggregates the prefixes of every length
together. Conversations that still share all columns of a block go on in the
next block, keyed by the node they have reached. A conversation that has left
all others only has a chain of nodes of its own, which needs no aggregate.

A node is named by its depth and the smallest ``conv_id`` that runs through it.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastekit.runtime import materialize

WIDTH = 8
ID_BYTES = 16
CHUNK_IDS = 4096
WORD = r"[^\x20\x09-\x0D]+"
NODE = "conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def _turn_blocks(turns: DataFrame, conversations: DataFrame | None, width: int) -> DataFrame:
    """Per conversation and block: up to ``width`` turns, their ids as ``path``, and whether more follow.

    Only ids and word counts are shuffled, not texts. A block gathers at most
    ``width`` rows, however long its conversation is.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    light = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), "turn",
        F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text))).alias("id"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "id")
    placed = light.select(
        "conv_id", (F.row_number().over(order) - 1).alias("place"), "id", "words", F.lead("words").over(order).isNotNull().alias("more")
    )
    entry = F.struct((F.col("place") % width).alias("slot"), "id", "words", "more")
    entries = placed.select("conv_id", F.floor(F.col("place") / width).cast("int").alias("block"), entry.alias("entry"))
    if conversations is not None:
        bare = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long"), F.lit(0).alias("block"))
        entries = entries.unionByName(bare.distinct(), allowMissingColumns=True)
    blocks = entries.groupBy("conv_id", "block").agg(F.array_sort(F.collect_list("entry")).alias("turns"))
    return blocks.select(
        "*", _joined([F.get("turns", F.lit(i))["id"] for i in range(width)]).alias("path"),
        F.coalesce(F.get("turns", F.size("turns") - 1)["more"], F.lit(False)).alias("more"),
    )


def _joined(ids: list[Column]) -> Column:
    """Turn ids one after another; missing ones count as nothing."""
    return F.concat(*[F.coalesce(i, F.lit(b"")) for i in ids])


def _level(width: int) -> Column:
    """How many positional columns a ROLLUP row over ``prior`` and ``width`` columns still has."""
    return width - F.bit_count(F.grouping_id())


def _nodes_of_block(rows: DataFrame, block: int, width: int) -> DataFrame:
    """All prefixes that end in this block, with the conversations that run through each."""
    slots = [f"t{i}" for i in range(width)]
    wide = rows.select(
        "prior", "conv_id", (F.size("turns") + F.col("more").cast("int")).alias("reach"),
        *[F.get("turns", F.lit(i)).alias(f"e{i}") for i in range(width)],
    ).select("prior", "conv_id", "reach", *[F.when(F.col(f"e{i}").isNotNull(), F.struct(f"e{i}.id", f"e{i}.words")).alias(f"t{i}") for i in range(width)])
    rolled = wide.rollup("prior", *slots).agg(
        _level(width).alias("level"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("reach").alias("reach")
    )
    last = F.get(F.array(*slots), F.greatest(F.col("level") - 1, F.lit(0)))
    first_level = 0 if block == 0 else 1  # deeper blocks begin at nodes that are known already
    kept = rolled.where(F.col("level") >= first_level).where((F.col("level") == 0) | last.isNotNull())
    return kept.select(
        "prior", _joined([F.col(s)["id"] for s in slots]).alias("path"), "level", (F.col("level") + block * width).cast("int").alias("depth"),
        "conv_id", "n_convs", (F.col("reach") > F.col("level")).alias("goes_on"),
        F.when(F.col("level") > 0, last["words"]).otherwise(0).alias("words"),
    )


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Nodes with the name of their parent; a parent that nobody else shares has the node's own name."""
    parents = nodes.where("n_convs > 1 AND level > 0").select("prior", F.col("path").alias("above"), F.col("conv_id").alias("shared"))
    above = F.when(F.col("level") > 1, F.substr("path", F.lit(1), (F.col("level") - 1) * ID_BYTES))
    parent = F.when(F.col("level") > 1, F.coalesce("shared", "conv_id")).when(F.col("depth") > 0, F.col("prior"))
    return nodes.withColumn("above", above).join(parents, ["prior", "above"], "left").select(*nodes.columns, parent.alias("parent_conv_id"))


def _subtree_totals(shared: DataFrame, width: int) -> DataFrame:
    """Sums of ``leaves`` and ``saved`` over each node's subtree within the block, by ``prior`` and ``path``."""
    slots = [f"t{i}" for i in range(width)]
    cut = shared.select("prior", "leaves", "saved", *[F.substr("path", F.lit(i * ID_BYTES + 1), F.lit(ID_BYTES)).alias(s) for i, s in enumerate(slots)])
    rolled = cut.rollup("prior", *slots).agg(_level(width).alias("level"), F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    last = F.get(F.array(*slots), F.greatest(F.col("level") - 1, F.lit(0)))
    return rolled.where("level >= 0").where((F.col("level") == 0) | (F.length(last) > 0)).select(
        "prior", _joined([F.col(s) for s in slots]).alias("path"), "n_leaves", "saved_tokens"
    )


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids that end at each node ``(conv_id, depth)``.

    ``ends`` holds them as sorted chunks. The digest runs over the chunks one
    by one, so the list of a node is never held as a whole.
    """

    def digest(batches):
        node, running = None, None
        for pdf in batches:
            done = []
            for conv_id, depth, ids in zip(pdf["conv_id"], pdf["depth"], pdf["ids"]):
                if node == (conv_id, depth):
                    running.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, running.hexdigest()))
                node, running = (conv_id, depth), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["conv_id", "depth", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, running.hexdigest())], columns=["conv_id", "depth", "ends_sha256"])

    ordered = ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "chunk")
    return ordered.select("conv_id", "depth", "ids").mapInPandas(digest, "conv_id long, depth int, ends_sha256 string")


def _own_end(ends: Column) -> Column:
    """The digest of a node that one conversation has for itself."""
    return F.sha2(F.when(ends, F.col("conv_id").cast("string")).otherwise(""), 256)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, width: int = WIDTH) -> DataFrame:
    """One row per distinct prefix of the conversations in ``turns (conv_id, turn, role, text)``.

    Turns go by ``turn``, null first, and equal numbers by a hash of role and
    text. A null role or text counts as empty, rows without a ``conv_id`` are
    left out, and repeated rows are turns of their own. ``conversations`` may
    name further ``conv_id`` that have no turn; they end at the root. Without
    any conversation there is no row. Other columns are ignored.

    Returns ``conv_id`` (the smallest one with this prefix), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes without a child at or below this one),
    ``saved_tokens`` (words that need not be read again when each shared
    prefix is kept, at or below this node) and ``ends_sha256``, a digest of
    the ids that end here.

    The number of jobs grows with the longest prefix that two conversations
    share, by one set for every ``width`` turns.
    """
    spark = turns.sparkSession
    blocks = materialize(_turn_blocks(turns, conversations, width), "turn-blocks")
    smallest = blocks.agg(F.min("conv_id")).first()[0]
    if smallest is None:
        return spark.createDataFrame([], NODE)
    rows = blocks.where("block = 0").withColumn("prior", F.lit(smallest))
    levels, chains, ends = [], [], []
    while True:
        block = len(levels)
        nodes = materialize(_with_parents(materialize(_nodes_of_block(rows, block, width), "prefixes")), "prefix-nodes")
        levels.append(nodes)
        shared = nodes.where("n_convs > 1").select("prior", "path", "level", "depth", F.col("conv_id").alias("node"))
        ending = rows.where("NOT more").groupBy("prior", "path", F.floor(F.col("conv_id") / CHUNK_IDS).alias("chunk")).agg(
            F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")
        )
        ends.append(ending.join(shared, ["prior", "path"]).select(F.col("node").alias("conv_id"), "depth", "chunk", "ids"))
        reached = rows.where("more").join(shared.where(F.col("level") == width), ["prior", "path"]).select("conv_id", F.col("node").alias("prior"))
        reached = materialize(reached, "shared-so-far")
        later = blocks.where(F.col("block") == block + 1).join(reached, "conv_id", "left")
        if reached.isEmpty():
            chains.append(blocks.where(F.col("block") > block))
            break
        chains.append(later.where("prior IS NULL").select(*blocks.columns))
        rows = later.where("prior IS NOT NULL")

    nodes = reduce(DataFrame.unionByName, levels)
    children = materialize(
        nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
        .agg(F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("single")),
        "prefix-children",
    )
    below, totals = None, []
    for block in reversed(range(len(levels))):
        own = levels[block].where("n_convs > 1").join(children, ["conv_id", "depth"], "left").select(
            "conv_id", "depth", "prior", "path", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
            F.when(F.col("goes_on"), F.coalesce("single", F.lit(0))).otherwise(1).alias("leaves"),
            ((F.col("n_convs") - 1) * F.col("words")).alias("saved"), "parent_conv_id",
        )
        if below is not None:
            add = below.where(F.length("path") == 0).select(F.col("prior").alias("conv_id"), F.lit((block + 1) * width).alias("depth"), "n_leaves", "saved_tokens")
            own = own.join(add, ["conv_id", "depth"], "left").withColumns(
                {"leaves": F.col("leaves") + F.coalesce("n_leaves", F.lit(0)), "saved": F.col("saved") + F.coalesce("saved_tokens", F.lit(0))}
            ).drop("n_leaves", "saved_tokens")
        own = materialize(own, "shared-nodes")
        below = materialize(_subtree_totals(own, width), "subtree-totals")
        totals.append(own.join(below, ["prior", "path"]))
    digests = _digests(reduce(DataFrame.unionByName, ends))
    shared = reduce(DataFrame.unionByName, totals).join(digests, ["conv_id", "depth"], "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))
    )
    single = nodes.where("n_convs = 1").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.col("goes_on").cast("long").alias("n_children"),
        F.lit(1).alias("n_leaves"), F.lit(0).alias("saved_tokens"), _own_end(~F.col("goes_on")).alias("ends_sha256"),
    )
    chain = reduce(DataFrame.unionByName, chains).select("conv_id", "block", F.explode("turns").alias("t")).select(
        "conv_id", (F.col("block") * width + F.col("t.slot") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"), F.lit(1).alias("n_convs"),
        F.col("t.more").cast("long").alias("n_children"), F.lit(1).alias("n_leaves"), F.lit(0).alias("saved_tokens"),
        _own_end(~F.col("t.more")).alias("ends_sha256"),
    )
    columns = [F.col(name).cast(kind).alias(name) for name, kind in (c.split() for c in NODE.split(", "))]
    return reduce(DataFrame.unionByName, [df.select(*columns) for df in (shared, single, chain)])
