"""Picks items so that nearly every user knows one of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastekit.runtime import materialize

PICK_COLUMNS = "slot int, item string, n_readers long, n_new_readers long"


def covering_items(known: DataFrame, slots: int) -> DataFrame:
    """``slots`` items, one after the other, from rows ``(user_id, item)`` of who knows what.

    Each pick is the item known to the most users who know none of the earlier
    picks (``n_new_readers``). Ties go to the item known to more users in all
    (``n_readers``), then to the smaller item in code-point order. Repeated
    rows count once, rows with a null not at all. There are fewer picks where
    fewer items are known to anyone.

    After each pick, only the rows of users who know none of the picks are
    kept for the next one, so the table to count shrinks fast.
    """
    spark = known.sparkSession
    left = materialize(known.where("user_id is not null and item is not null").select("user_id", "item").distinct(), "known-items")
    totals = materialize(left.groupBy("item").agg(F.count("*").alias("n_readers")), "item-readers")
    picks: list[tuple[int, str, int, int]] = []
    for slot in range(1, slots + 1):
        new = left.groupBy("item").agg(F.count("*").alias("n_new"))
        best = (
            totals.where(~F.col("item").isin([p[1] for p in picks]))
            .join(new, "item", "left")
            .select("item", "n_readers", F.coalesce("n_new", F.lit(0)).alias("n_new"))
            .orderBy(F.desc("n_new"), F.desc("n_readers"), "item")
            .first()
        )
        if best is None:
            break
        picks.append((slot, best["item"], best["n_readers"], best["n_new"]))
        if best["n_new"] and slot < slots:
            reached = left.where(F.col("item") == best["item"]).select("user_id")
            left = materialize(left.join(reached, "user_id", "left_anti"), "unreached-users")
    return spark.createDataFrame(picks, PICK_COLUMNS)
