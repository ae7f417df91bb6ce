"""Decision tree and random forest classifiers over labelled feature vectors.

Fitting is Spark's own (binned, distributed split finding). The forest's
majority vote applies each fitted tree as its own transform stage, so every
example gets all tree labels in one pass, with no join. The node table is
read back from the saved model, which Spark writes as Parquet.
"""

from __future__ import annotations

import os

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastekit.runtime import scratch_path


def _vectors(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector("features"))


def fit_tree(examples: DataFrame, max_depth: int = 5, max_bins: int = 32,
             seed: int = 42) -> DecisionTreeClassificationModel:
    """Fit a two-class Gini tree on labelled rows ``(label, features array<double>)``."""
    train = _vectors(examples.where(F.col("label").isNotNull()))
    return DecisionTreeClassifier(
        maxDepth=max_depth, maxBins=max_bins, impurity="gini", seed=seed,
        featuresCol="features", labelCol="label",
    ).fit(train)


def fit_forest(examples: DataFrame, num_trees: int = 3, max_depth: int = 4, max_bins: int = 32,
               seed: int = 42) -> RandomForestClassificationModel:
    """Fit a Gini random forest with automatic feature subsets and a fixed seed.

    The bootstrap samples depend on how rows are partitioned, so the training
    rows are first dealt by a hash of ``example_id`` into as many parts as the
    session has shuffle partitions, and sorted. The same input and setting
    then always give the same forest.
    """
    partitions = int(examples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    train = _vectors(
        examples.where(F.col("label").isNotNull()).repartition(partitions, "example_id")
        .sortWithinPartitions("example_id")
    )
    return RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, maxBins=max_bins, impurity="gini",
        featureSubsetStrategy="auto", seed=seed, featuresCol="features", labelCol="label",
    ).fit(train)


def predict(model, examples: DataFrame) -> DataFrame:
    """``(example_id, prediction)`` from the model's own rule (a forest averages probabilities)."""
    out = model.transform(_vectors(examples))
    return out.select("example_id", F.col("prediction").cast("double"),
                      vector_to_array("probability")[1].alias("p_1"))


def predict_vote(forest: RandomForestClassificationModel, examples: DataFrame) -> DataFrame:
    """Majority vote of the trees: ``(example_id, votes_1, prediction)``.

    ``prediction`` is 1.0 when more than half of the trees say 1, so an even
    split goes to the lower label.
    """
    out = _vectors(examples).select("example_id", "features")
    cols = []
    for i, tree in enumerate(forest.trees):
        name = f"_t{i}"
        tree.setPredictionCol(name).setRawPredictionCol(f"_raw{i}").setProbabilityCol(f"_prob{i}")
        out = tree.transform(out).drop(f"_raw{i}", f"_prob{i}")
        cols.append(F.col(name))
    votes = sum((F.when(c == 1.0, 1).otherwise(0) for c in cols), F.lit(0))
    n = len(cols)
    return out.select(
        "example_id", votes.cast("int").alias("votes_1"),
        F.when(votes * 2 > n, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )


def tree_nodes(spark: SparkSession, model, path: str | None = None) -> DataFrame:
    """The nodes of a fitted tree or forest as a table.

    Columns: ``tree_id``, ``node_id``, ``is_leaf``, ``prediction``,
    ``impurity``, ``feature`` and ``threshold`` (null on leaves),
    ``left_child`` and ``right_child`` (-1 on leaves). The model is saved to
    ``path`` (default: a new folder under the shared checkpoint folder) and its
    Parquet node data is read back.
    """
    path = path or scratch_path(spark, "tree-model")
    model.write().save(path)
    data = spark.read.parquet(os.path.join(path, "data"))
    if "treeID" in data.columns:
        nodes = data.select(F.col("treeID").alias("tree_id"), F.col("nodeData.*"))
    else:
        nodes = data.select(F.lit(0).alias("tree_id"), "*")
    is_leaf = F.col("leftChild") < 0
    return nodes.select(
        F.col("tree_id").cast("int"),
        F.col("id").cast("int").alias("node_id"),
        is_leaf.alias("is_leaf"),
        F.col("prediction").cast("double"),
        F.col("impurity").cast("double"),
        F.when(~is_leaf, F.col("split.featureIndex")).cast("int").alias("feature"),
        F.when(~is_leaf, F.get(F.col("split.leftCategoriesOrThreshold"), 0)).cast("double").alias("threshold"),
        F.col("leftChild").cast("int").alias("left_child"),
        F.col("rightChild").cast("int").alias("right_child"),
    )


def forest_size(nodes: DataFrame) -> DataFrame:
    """One row: ``num_trees`` and ``total_nodes`` of a node table."""
    return nodes.agg(
        F.count_distinct("tree_id").cast("int").alias("num_trees"),
        F.count(F.lit(1)).cast("int").alias("total_nodes"),
    )
