"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastekit.runtime import materialize


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For links ``(a, b)``: every linked ``node`` with the smallest node it can reach, ``component``.

    Each round replaces every node by its smallest neighbour, so the graph
    shrinks to one node per component in a few rounds, however the links lie.
    Every round is written to the checkpoint folder, which cuts the lineage.
    """
    edges = materialize(links.where("a <> b").select("a", "b").distinct(), "links")
    both = edges.union(edges.select("b", "a"))
    labels = both.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        smallest = materialize(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), "smallest")
        labels = materialize(
            labels.join(smallest, labels["component"] == smallest["a"], "left").select(
                "node", F.coalesce("to", "component").alias("component")
            ),
            "labels",
        )
        left, right = smallest.toDF("a", "to_a"), smallest.toDF("b", "to_b")
        moved = edges.join(left, "a").join(right, "b").where("to_a <> to_b")
        edges = materialize(
            moved.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links"
        )
    return labels
