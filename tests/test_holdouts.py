"""Similar items, top lists and held-out reports against plain versions. All rows are made up."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tastekit.operators import  similar
from tastekit.operators.ratings import holdout_split
from tastekit.plans import examples, messages, movies

from sqlcheck import assert_same


def made_up(n_users=25, n_items=14, share=0.5, seed=1):
    draw = random.Random(seed)
    return {(u, i * 3): float(draw.randrange(6)) for u in range(n_users) for i in range(n_items) if u == 0 or draw.random() < share}


def frame(spark, ratings):
    return spark.createDataFrame([(u, i, r) for (u, i), r in ratings.items()], "user_id long, item_id long, rating double")


@pytest.mark.parametrize("block_items", [1, 4, 1024])
def test_similar_items_in_blocks_of_any_size(spark, block_items):
    ratings = made_up() | {(u, 99): 0.0 for u in range(20)}
    items = sorted({i for _, i in ratings})
    want = set()
    for a in items:
        others = []
        for b in items:
            common = [u for u in range(25) if (u, a) in ratings and (u, b) in ratings]
            norm = math.prod(sum(r * r for (_, i), r in ratings.items() if i == x) for x in (a, b))
            if a != b and len(common) >= 5 and norm:
                others.append((-round(sum(ratings[u, a] * ratings[u, b] for u in common) / math.sqrt(norm), 6), b, len(common)))
        want |= {(a, rank, b, -s, n) for rank, (s, b, n) in enumerate(sorted(others)[:10], 1)}
    assert {tuple(r) for r in similar.similar_items(frame(spark, ratings), block_items=block_items).collect()} == want


def test_popular_row_of_the_ranking_report(spark, data_root):
    report = movies.movie_ranking_quality(spark, f"{data_root}/sf0.001").cache()
    assert_same(report.where("recommender = 'popular'"), f"{data_root}/sf0.001", movies.POPULAR_RANKING_SQL)
    assert all(0 <= r[c] <= 1 for r in report.collect() for c in ("precision", "recall", "ndcg"))


def test_equal_messages_never_cross_the_split(spark, data_root):
    split = holdout_split(messages.load_messages(spark, f"{data_root}/sf0.01"), keys=("text",))
    assert split.groupBy("text").agg(F.count_distinct("split").alias("n")).where("n > 1").isEmpty()
    row = messages.spam_holdout_report(spark, f"{data_root}/sf0.01").first()
    sizes = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert (row["n_train"], row["n_test"]) == (sizes["train"], sizes["test"])
    assert row["tp"] + row["fp"] + row["fn"] + row["tn"] == row["n_test"]
    assert row["tp"] + row["fn"] == row["n_test_spam"] == split.where("split = 'test' AND label = 1").count()
    assert row["accuracy"] > row["baseline_accuracy"]


def test_classifiers_are_compared_on_the_same_rows(spark, data_root):
    rows = examples.compare_example_classifiers(spark, f"{data_root}/sf0.01").collect()
    assert sorted(r["classifier"] for r in rows) == ["forest_soft", "forest_vote", "tree"]
    assert len({(r["n_train"], r["n_test"], r["tp"] + r["fn"], r["fp"] + r["tn"]) for r in rows}) == 1
    for r in rows:
        assert r["accuracy"] > max(r["tp"] + r["fn"], r["fp"] + r["tn"]) / r["n_test"]
