"""Example jobs: validate labelled vectors, fit the tree and forest, and predict."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastekit.operators import trees
from tastekit.operators.metrics import confusion
from tastekit.operators.ratings import holdout_split
from tastekit.runtime import materialize, output_dir, read_table, write_table
from tastekit.sources.examples import validate_examples


# Reference SQL (DuckDB dialect) over the raw tables, each a view named as its table.
# Tests run it beside the Spark jobs; it states what the jobs return, not how they run.

USABLE_EXAMPLES_SQL = """
SELECT example_id, label, features, CASE WHEN label IS NULL THEN 'score' ELSE 'train' END AS role
FROM examples
WHERE len(features) = 4 AND list_count(features) = 4
  AND NOT list_bool_or(list_transform(features, lambda x: isnan(x)))
  AND (label IS NULL OR label = 0.0 OR label = 1.0)
"""


def labeled_examples(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Usable examples with their role; unusable ones written to a quarantine with a reason."""
    parsed = validate_examples(read_table(spark, data_dir, "examples"))
    out = output_dir(spark, out_dir, "examples")
    return parsed.write(f"{out}/examples").valid


def usable(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_examples(read_table(spark, data_dir, "examples")).valid


def _to_score(examples: DataFrame) -> DataFrame:
    return examples.where("role = 'score'")


def fitted_tree(spark: SparkSession, data_dir: str):
    return trees.fit_tree(usable(spark, data_dir))


def fitted_forest(spark: SparkSession, data_dir: str):
    return trees.fit_forest(usable(spark, data_dir))


def fit_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted tree's nodes."""
    return trees.tree_nodes(spark, fitted_tree(spark, data_dir))


def predict_tree(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tree predictions for the usable examples that have no label; unusable ones go to a quarantine."""
    examples = labeled_examples(spark, data_dir, out_dir)
    model = trees.fit_tree(examples)
    return trees.predict(model, _to_score(examples)).select("example_id", "prediction")


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted forest's nodes."""
    return trees.tree_nodes(spark, fitted_forest(spark, data_dir))


def predict_forest_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority vote of the three trees for each unlabelled example."""
    examples = usable(spark, data_dir)
    return trees.predict_vote(trees.fit_forest(examples), _to_score(examples))


def predict_forest_soft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Averaged class-1 probability of the three trees for each unlabelled example."""
    examples = usable(spark, data_dir)
    return trees.predict(trees.fit_forest(examples), _to_score(examples)).select("example_id", "p_1", "prediction")


def tree_nodes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The node table of the fitted forest, written and returned."""
    nodes = trees.tree_nodes(spark, fitted_forest(spark, data_dir))
    return write_table(nodes, output_dir(spark, out_dir, "forest-nodes"), "nodes")


def forest_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of trees and total nodes of the fitted forest."""
    return trees.forest_size(trees.tree_nodes(spark, fitted_forest(spark, data_dir)))


def compare_example_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree and both voting rules of one forest, each judged on the same held-out examples."""
    labelled = usable(spark, data_dir).where("role = 'train'")
    split = materialize(holdout_split(labelled, keys=("example_id",)), "example-split")
    train, test = split.where("split = 'train'"), split.where("split = 'test'")
    n_train = train.count()
    forest = trees.fit_forest(train)
    scored = {
        "tree": trees.predict(trees.fit_tree(train), test),
        "forest_vote": trees.predict_vote(forest, test),
        "forest_soft": trees.predict(forest, test),
    }
    labels = test.select("example_id", "label")
    rows = [confusion(labels.join(found.select("example_id", "prediction"), "example_id")).withColumn("classifier", F.lit(name)) for name, found in scored.items()]
    n_test = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    return reduce(DataFrame.unionByName, rows).select(
        "classifier", F.lit(n_train).cast("long").alias("n_train"), n_test.alias("n_test"), "tp", "fp", "fn", "tn",
        F.try_divide(F.col("tp") + F.col("tn"), n_test).alias("accuracy"),
    )
