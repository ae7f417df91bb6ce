"""Exact search for the vectors with the largest inner product, over an index of distances to pivots.

One more component brings all stored vectors to the same length. The largest
inner product is then the smallest distance, for which the triangle inequality
holds: a vector at distance r from a pivot is at least ``|d - r|`` away from a
query at distance d. Vectors are keyed by their nearest pivot and the ring of
distances around it. A query first searches the rings closest to it, and then
only those that can still hold a better vector than it has.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastekit.runtime import materialize, read_table

ROWS_PER_PIVOT = 4000
MOST_PIVOTS = 256
RINGS = 6
CELL_ROWS = 4096
QUERY_BLOCK = 20_000
FIRST_ROWS = 256
MATRIX_ROWS = 512


def _matrix(column: pd.Series, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype="<i8").reshape(-1, size).astype(np.float64)


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``floor(scale * x)`` of each component, as packed 64-bit numbers, with the squared length.

    Vectors that are null or empty, hold null or non-finite components, or
    differ in size from the most frequent size are left out.
    """
    sizes = vectors.where("size(embedding) > 0").groupBy(F.size("embedding").alias("n")).count()
    common = sizes.orderBy(F.desc("count"), "n").first()
    size = common["n"] if common else 0

    def pack(batches):
        for pdf in batches:
            whole = [np.floor(scale * np.asarray(v, dtype=np.float64)).astype("<i8") for v in pdf["embedding"]]
            yield pd.DataFrame({"vec_id": pdf["vec_id"], "v": [w.tobytes() for w in whole], "squares": [int(w @ w) for w in whole]})

    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") == size)).where(F.coalesce(finite, F.lit(False)))
    return usable.select(F.col("vec_id").cast("long"), "embedding").mapInPandas(pack, "vec_id long, v binary, squares long")


def _search_cell(top: int, size: int):
    """Best ``top`` rows of one cell for each query that was sent to it."""

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(rows):
            rows = rows.sort_values("vec_id")
            ids, stored = rows["vec_id"].to_numpy(), _matrix(rows["v"], size).T
            for since in range(0, len(queries), MATRIX_ROWS):
                part = queries.iloc[since : since + MATRIX_ROWS]
                own = part["query_id"].to_numpy()
                scores = _matrix(part["q"], size) @ stored
                scores[own[:, None] == ids] = -np.inf
                least = np.partition(scores, -top, axis=1)[:, -top] if len(ids) > top else np.full(len(own), -np.inf)
                query, row = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
                order = np.lexsort((row, -scores[query, row], query))
                query, row = query[order], row[order]
                rank = np.arange(len(query)) - np.searchsorted(query, query)
                query, row = query[rank < top], row[rank < top]
                found.append(pd.DataFrame({"query_id": own[query], "vec_id": ids[row], "score": scores[query, row].astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({c: pd.Series(dtype="int64") for c in ("query_id", "vec_id", "score")})

    return search


def largest_products(vectors: DataFrame, is_query: Column, top: int = 5, scale: int = 256) -> DataFrame:
    """For each vector that ``is_query`` selects, the ``top`` others with the largest inner product.

    Returns ``query_id, rank, vec_id, score``; equal scores go by the smaller
    ``vec_id``. Components are rounded down to whole numbers of 1/``scale``, so
    scores are exact. Rings with many vectors are cut into cells, and many
    queries into blocks, so no task gets more than a cell and a block.
    """
    whole = materialize(whole_vectors(vectors, scale), "whole-vectors")
    figures = whole.agg(F.count("*").alias("n"), F.max("squares").alias("most"), F.max(F.octet_length("v")).alias("bytes")).first()
    schema = "query_id long, vec_id long, score long"
    if not figures["n"]:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    size, most = figures["bytes"] // 8, float(figures["most"])
    n_pivots = min(MOST_PIVOTS, -(-figures["n"] // ROWS_PER_PIVOT))
    chosen = whole.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n_pivots).toPandas()
    pivots, pivot_squares = _matrix(chosen["v"], size), chosen["squares"].to_numpy(dtype=np.float64)
    pivot_extra = np.sqrt(most - pivot_squares)

    def to_pivots(batches):
        for pdf in batches:
            squares = pdf["squares"].to_numpy(dtype=np.float64)
            extra = np.sqrt(most - squares)
            apart = 2 * most - 2 * (_matrix(pdf["v"], size) @ pivots.T + extra[:, None] * pivot_extra)
            nearest = apart.argmin(axis=1)
            distance = np.sqrt(np.maximum(apart[np.arange(len(pdf)), nearest], 0))
            yield pdf[["vec_id", "v"]].assign(pivot=nearest.astype(np.int32), distance=distance)

    keyed = materialize(whole.mapInPandas(to_pivots, "vec_id long, v binary, pivot int, distance double"), "pivot-distances")
    widest = keyed.agg(F.max("distance")).first()[0] or 1.0
    ring = F.least(F.floor(F.col("distance") * RINGS / widest), F.lit(RINGS - 1)).cast("int")
    rings = (
        keyed.groupBy("pivot", ring.alias("ring")).agg(F.count("*").alias("n"), F.min("distance").alias("low"), F.max("distance").alias("high"))
    ).toPandas().sort_values(["pivot", "ring"], ignore_index=True)  # at most MOST_PIVOTS * RINGS rows
    cells = np.maximum(1, -(-rings["n"].to_numpy() // CELL_ROWS))
    sizes = keyed.sparkSession.createDataFrame(
        pd.DataFrame({"pivot": rings["pivot"], "ring": rings["ring"], "place": np.arange(len(rings)), "cells": cells})
    )
    is_asked = whole.where(is_query)
    blocks = -(-is_asked.count() // QUERY_BLOCK) or 1
    block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    index = keyed.withColumn("ring", ring).join(F.broadcast(sizes), ["pivot", "ring"]).select(
        "vec_id", "v", F.col("place").cast("int").alias("place"), F.pmod(F.xxhash64("vec_id"), "cells").cast("int").alias("cell"), block.alias("block")
    )
    low, high, counts = (rings[c].to_numpy(dtype=np.float64) for c in ("low", "high", "n"))
    of_pivot = rings["pivot"].to_numpy()

    def send(first: bool):
        """Queries with the cells to search: the closest rings, or later all others that may hold something better."""

        def expand(batches):
            for pdf in batches:
                q = _matrix(pdf["v"], size)
                reach = (q**2).sum(axis=1)[:, None] + most
                distance = np.sqrt(np.maximum(reach - 2 * q @ pivots.T, 0))[:, of_pivot]
                least = np.maximum(0, np.maximum(distance - high, low - distance))
                order = np.argsort(least, axis=1, kind="stable")
                held = np.cumsum(counts[order], axis=1) - counts[order]
                wanted = np.zeros(least.shape, dtype=bool)
                np.put_along_axis(wanted, order, held < FIRST_ROWS, axis=1)
                if not first:
                    possible = (reach - least**2) / 2
                    wanted = ~wanted & (possible * (1 + 1e-9) + 1e-3 >= pdf["worst"].fillna(-np.inf).to_numpy()[:, None])
                query, place = np.nonzero(wanted)
                times = cells[place]
                cell = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                query, place = np.repeat(query, times), np.repeat(place, times)
                yield pd.DataFrame(
                    {"query_id": pdf["vec_id"].to_numpy()[query], "q": pdf["v"].to_numpy()[query], "place": place.astype(np.int32), "cell": cell.astype(np.int32)}
                )

        return expand

    def search(queries: DataFrame, first: bool) -> DataFrame:
        sent = queries.mapInPandas(send(first), "query_id long, q binary, place int, cell int")
        sent = sent.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
        keys = ["place", "cell", "block"]
        return sent.groupBy(*keys).cogroup(index.groupBy(*keys)).applyInPandas(_search_cell(top, size), schema)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    asked = is_asked.select("vec_id", "v").dropDuplicates(["vec_id"])
    close = materialize(search(asked, True).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top), "close-vectors")
    worst = close.where(F.col("rank") == top).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("worst"))
    others = search(asked.join(worst, "vec_id", "left"), False)
    return (
        close.drop("rank").unionByName(others).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five closest others of every fiftieth embedding, among all embeddings."""
    return largest_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
