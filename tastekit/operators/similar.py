"""Item-to-item similarity from the users who rated both items.

The sums over common users are the product of the rating matrix with itself.
It is worked out in cells: a cell holds the items of two blocks, and a user
sends a cell only the ratings in these two blocks. So pairs of items are added
up where they arise and never listed user by user, and the ratings of a very
active user are spread over all cells.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastekit.operators.ids import dense_ids
from tastekit.runtime import materialize

BLOCK_ITEMS = 1024


def _add_up(size: int, least: int):
    """Per cell and pair of items: the number of common users and the sum of the products of their ratings."""

    def found(cell, common, products):
        if cell[0] == cell[1]:
            common = np.triu(common, 1)
        first, second = np.nonzero(common >= least)
        return pd.DataFrame({
            "first": first + cell[0] * size, "second": second + cell[1] * size,
            "n_common": common[first, second], "product": products[first, second],
        })

    def add(batches):
        cell = None
        for pdf in batches:
            for a, b, share, slots_a, ratings_a, slots_b, ratings_b in zip(*(pdf[c] for c in pdf.columns)):
                if cell != (a, b, share):
                    if cell:
                        yield found(cell, common, products)
                    cell, common, products = (a, b, share), np.zeros((size, size), dtype=np.int64), np.zeros((size, size))
                place = np.ix_(slots_a, slots_b)
                common[place] += 1
                products[place] += np.outer(ratings_a, ratings_b)
        if cell:
            yield found(cell, common, products)

    return add


def similar_items(ratings: DataFrame, k: int = 10, least_common: int = 5, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """The ``k`` items most like each item: ``(item_id, rank, similar_id, similarity, n_common)``.

    ``ratings`` holds one ``rating`` per ``user_id`` and ``item_id``. Two items
    are compared when at least ``least_common`` users rated both. Their
    similarity is the cosine of their ratings over all users, rounded to 6
    decimals; equal ones go by the smaller ``similar_id``. Items whose ratings
    are all 0 are never compared. Rows with a null are left out.
    """
    spark = ratings.sparkSession
    ratings = ratings.select("user_id", "item_id", "rating").dropna()
    items = ratings.groupBy("item_id").agg(F.count("*").alias("n"), F.sum(F.col("rating") * F.col("rating")).alias("squares"))
    # an item with fewer ratings can't have enough users in common with any other
    items = materialize(items.where(F.col("n") >= least_common).where("squares > 0").select("item_id", "squares"), "compared-items")
    numbered = materialize(items.join(dense_ids(items, "item_id", "number"), "item_id"), "numbered-items")
    blocks = -(-numbered.count() // block_items)
    shares = -(-spark.sparkContext.defaultParallelism // max(1, blocks * (blocks + 1) // 2))
    profile = ratings.join(numbered, "item_id").groupBy("user_id", F.floor(F.col("number") / block_items).cast("int").alias("block")).agg(
        F.collect_list(F.struct((F.col("number") % block_items).alias("slot"), "rating")).alias("rated")
    )
    profile = materialize(profile, "rating-profiles")
    a, b = (profile.select("user_id", *[F.col(c).alias(f"{c}_{side}") for c in ("block", "rated")]) for side in "ab")
    cell = ["block_a", "block_b", "share"]
    sent = a.join(b, "user_id").where("block_a <= block_b").select(
        "block_a", "block_b", F.pmod(F.xxhash64("user_id"), F.lit(shares)).cast("int").alias("share"),
        "rated_a.slot", "rated_a.rating", F.col("rated_b.slot").alias("slot_b"), F.col("rated_b.rating").alias("rating_b"),
    )
    partial = sent.repartition(*cell).sortWithinPartitions(*cell).mapInPandas(
        _add_up(block_items, least_common if shares == 1 else 1), "first int, second int, n_common long, product double"
    )
    sums = partial.groupBy("first", "second").agg(F.sum("n_common").alias("n_common"), F.sum("product").alias("product"))
    pairs = materialize(sums.where(F.col("n_common") >= least_common), "item-pairs")
    one, other = numbered.toDF("item_id", "squares", "first"), numbered.toDF("similar_id", "similar_squares", "second")
    cosine = F.col("product") / F.sqrt(F.col("squares") * F.col("similar_squares"))
    compared = pairs.join(one, "first").join(other, "second").select("item_id", "similar_id", F.round(cosine, 6).alias("similarity"), "n_common")
    both = compared.unionByName(compared.toDF("similar_id", "item_id", "similarity", "n_common"))
    order = Window.partitionBy("item_id").orderBy(F.desc("similarity"), "similar_id")
    return both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", F.col("rank").cast("int").alias("rank"), "similar_id", "similarity", "n_common"
    )
