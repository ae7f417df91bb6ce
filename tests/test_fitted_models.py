"""Jobs that fit models, against values worked out from the fitted factors, centres and trees. All rows are made up."""

import time

import numpy as np
import pytest

from tastekit.operators import cluster, trees
from tastekit.plans import movies, survey
from tastekit.runtime import read_table


@pytest.fixture(scope="module")
def rated(spark):
    rng = np.random.default_rng(5)
    u, v = rng.normal(size=(24, 2)), rng.normal(size=(15, 2))
    rows = [(i, j, float(u[i] @ v[j]), "train" if rng.random() < 0.7 else "test") for i in range(24) for j in range(15)]
    return spark.createDataFrame([*rows, (500, 1, 1.0, "test")], "user_id long, item_id long, rating double, split string").cache()


def best(factors, key, side, k):
    scores = {i: float(f @ factors[key]) for (s, i), f in factors.items() if s == side}
    return sorted(scores, key=scores.get, reverse=True)[:k], scores


def test_text_output_is_left_alone_unless_overwritten(spark, data_root, tmp_path):
    (tmp_path / "mine").mkdir()
    (tmp_path / "mine" / "notes.txt").write_text("kept\n")
    lines = survey.write_personal_ratings(spark, f"{data_root}/sf0.001", str(tmp_path / "mine"))
    assert [r["value"] for r in spark.read.text(str(tmp_path / "mine")).collect()] == ["kept"]
    survey.write_personal_ratings(spark, f"{data_root}/sf0.001", str(tmp_path / "mine"), mode="overwrite")
    assert sorted(r["value"] for r in spark.read.text(str(tmp_path / "mine")).collect()) == sorted(r["line"] for r in lines.collect())


def test_kmeans_finds_two_groups_and_their_means(spark):
    rng = np.random.default_rng(6)
    groups = [rng.normal(size=(40, 3)), rng.normal(size=(60, 3)) + 20]
    points = spark.createDataFrame([(p.tolist(),) for g in groups for p in g], "features array<double>")
    _, centres = cluster.fit_kmeans(points)
    assert np.allclose(sorted(centres), [g.mean(axis=0) for g in groups])


def test_tree_learns_a_threshold_and_classifies_with_it(spark):
    rows = [(i, None if i % 5 == 0 else float(i % 20 > 12), [float(i % 20), float(i % 3)]) for i in range(200)]
    examples = spark.createDataFrame(rows, "example_id long, label double, features array<double>")
    model = trees.fit_tree(examples)
    assert {r["example_id"]: r["prediction"] for r in trees.predict(model, examples).collect()} == {i: float(i % 20 > 12) for i in range(200)}
    root = [r for r in trees.tree_nodes(spark, model).collect() if r["node_id"] == 0][0]
    assert (root["feature"], root["is_leaf"]) == (0, False) and 12 <= root["threshold"] < 13


def test_feed_rows_are_read_with_their_declared_types(spark, data_root):
    schema = movies.LINE_SCHEMA
    assert read_table(spark, f"{data_root}/sf0.001", "movie_rating_lines", schema).schema.simpleString() == schema.simpleString()
