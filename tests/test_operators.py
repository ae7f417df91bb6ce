"""Operators on small hand-built rows, odd rows included.

Every row below is made up for the test.
"""

import hashlib
from datetime import datetime, timezone
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastekit.operators import cluster, purchases, ratings, trees
from tastekit.sources.books import parse_rating_lines
from tastekit.sources.movies import merge_latest_ratings, parse_movie_lines
from tastekit.sources.purchases import parse_purchase_lines
from tastekit.sources.sinks import rating_lines


def _lines(spark, lines):
    rows = [(i, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, line string")


# ------------------------------------------------------------------ purchases

def test_purchase_amounts_round_half_away_from_zero_once(spark):
    lines = [
        "c1,p1,1.005", "c1,p1,-1.005", "c2,p2, 2.5 ", "c3,p2,1.0049999999999999999999",
        "c3,p2,1.00500000000000000001", "c4,p3,5,extra", "customer,product,amount", "",
        "c5,Salt, pepper,3", "c6,p4,1e3", "c7,p5,99999999999999999999", "c8,p6,", "c9,p7,+0.125",
    ]
    parsed = parse_purchase_lines(_lines(spark, lines))
    got = {r.line_id: r.amount for r in parsed.valid.collect()}
    assert got == {
        0: Decimal("1.01"), 1: Decimal("-1.01"), 2: Decimal("2.50"), 3: Decimal("1.00"),
        4: Decimal("1.01"), 5: Decimal("5.00"), 12: Decimal("0.13"),
    }
    assert {r.line_id for r in parsed.rejected.collect()} == {6, 7, 8, 9, 10, 11}


def test_purchase_summary_ties_and_empty(spark):
    rows = [("a", "pB", Decimal("1.00")), ("A", "pA", Decimal("2.00")), ("a", "pA", Decimal("-0.50")),
            ("b", "pB", Decimal("3.00")), ("b", "pC", Decimal("0.00"))]
    df = spark.createDataFrame(rows, "customer string, product string, amount decimal(18,2)")
    r = purchases.purchase_summary(df).first()
    assert (r.n_orders, r.n_customers, r.revenue, r.top_product, r.top_count) == (
        5, 3, Decimal("5.50"), "pA", 2)
    approx = purchases.purchase_summary(df, approx_customers=True).first()
    assert approx.n_customers == 3 and approx.top_product == "pA"
    empty = purchases.purchase_summary(df.limit(0)).first()
    assert (empty.n_orders, empty.n_customers, empty.revenue, empty.top_product) == (0, 0, Decimal("0.00"), None)


def test_top_products_numbered_with_ties_to_smaller_name(spark):
    rows = [("c", p, Decimal("1")) for p in ["x", "y", "y", "x", "z"]]
    df = spark.createDataFrame(rows, "customer string, product string, amount decimal(18,2)")
    got = [tuple(r) for r in purchases.top_products(df, k=2).collect()]
    assert got == [(1, "x", 2), (2, "y", 2)]


# ----------------------------------------------------------------- movie feed

def _movie_lines(spark, lines):
    rows = [(i, "f1", datetime(2024, 1, 1, tzinfo=timezone.utc), line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, received_at timestamp, line string")


def test_movie_line_validation(spark):
    lines = ["1::2::3.5::100", "  1::2::4::100\t\r", "1::2::nan::5", "1::2::inf::5", "1::2::1e400::5",
             "1::2::3", "99999999999999999999::1::1::1", "1::2::3::4::extra", "userId::movieId::rating::ts",
             "", "-1::2::0::-5", "1:2:3:4"]
    parsed = parse_movie_lines(_movie_lines(spark, lines))
    got = {r.line_id: (r.user_id, r.item_id, r.rating, r.ts) for r in parsed.valid.collect()}
    assert got == {0: (1, 2, 3.5, 100), 1: (1, 2, 4.0, 100), 7: (1, 2, 3.0, 4), 10: (-1, 2, 0.0, -5)}
    assert parsed.rejected.count() == len(lines) - 4


def test_merge_is_order_free_and_late_lines_do_not_overwrite(spark):
    schema = "line_id bigint, user_id bigint, item_id bigint, rating double, ts bigint"
    early = [(1, 1, 1, 4.0, 200), (2, 1, 2, 3.0, 100)]
    late = [(3, 1, 1, 1.0, 50), (4, 1, 2, 5.0, 100), (5, 2, 1, 2.0, 10)]
    all_rows = spark.createDataFrame(early + late, schema)
    once = {tuple(r) for r in merge_latest_ratings(all_rows).collect()}
    in_two = merge_latest_ratings(
        merge_latest_ratings(spark.createDataFrame(early, schema))
        .unionByName(merge_latest_ratings(spark.createDataFrame(late, schema)))
    )
    assert {tuple(r) for r in in_two.collect()} == once
    assert once == {(1, 1, 4.0, 200, 1), (1, 2, 5.0, 100, 4), (2, 1, 2.0, 10, 5)}


# ------------------------------------------------------------- questionnaire

def _answers(spark, rows):
    return spark.createDataFrame(
        rows, "answer_id bigint, user_id bigint, isbn string, answer string, answered_at timestamp")


def test_score_histogram_against_brute_force(spark):
    # half scores round away from zero; one user rates a single movie, one always gives 4
    rows = [(1, 4.0), (1, 4.4), (1, 3.5), (2, 2.5), (2, 2.5), (2, 1.0), (3, 5.0), (4, 4.0), (4, 4.0)]
    got = {
        (r.user_id, r.score): (r.n_ratings, r.user_ratings, r.user_scores, r.share, r.one_score_user)
        for r in ratings.score_histogram(spark.createDataFrame(rows, "user_id bigint, rating double")).collect()
    }
    want = {}
    for user in {u for u, _ in rows}:
        scores = [float(Decimal(str(v)).quantize(Decimal("1"), "ROUND_HALF_UP")) for u, v in rows if u == user]
        for score in set(scores):
            n = scores.count(score)
            want[(user, score)] = (n, len(scores), len(set(scores)), n / len(scores),
                                   len(set(scores)) == 1 and len(scores) >= 2)
    assert got == want
    assert got[(4, 4.0)][4] and not got[(3, 5.0)][4] and got[(1, 4.0)][0] == 3


def test_rating_lines_round_trip(spark):
    rows = [(0, "034545104X", 8.0, 1700000000), (7, "0002005018", 10.0, 1)]
    df = spark.createDataFrame(rows, "user_id bigint, isbn string, rating double, ts bigint")
    text = rating_lines(df).withColumn("file_name", F.lit("a.txt"))
    back = parse_rating_lines(text).valid.select("user_id", "isbn", "rating", "ts")
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


# -------------------------------------------------------------------- splits

def test_buckets_follow_ts_or_md5(spark):
    rows = [(1, "x1", 5.0, -7), (1, "x1", 5.0, 13), (2, " y2 ", 3.0, None), (3, "z", 0.0, None)]
    df = spark.createDataFrame(rows, "user_id bigint, isbn string, rating double, ts bigint")
    df = df.withColumn("isbn", F.trim("isbn"))
    got = [(r.user_id, r.isbn, r.bucket, r.split) for r in ratings.assign_buckets(df).collect()]

    def md5_bucket(user, isbn):
        return int(hashlib.md5(f"42:{user}:{isbn}".encode()).hexdigest()[:8], 16) % 10

    def split(b):
        return "train" if b <= 5 else "validation" if b <= 7 else "test"

    want = [(1, "x1", 3), (1, "x1", 3), (2, "y2", md5_bucket(2, "y2")), (3, "z", md5_bucket(3, "z"))]
    assert sorted(got) == sorted((u, i, b, split(b)) for u, i, b in want)


def test_holdout_split_does_not_depend_on_partitioning(spark):
    df = spark.range(2000).select((F.col("id") % 97).alias("user_id"), (F.col("id") % 89).alias("item_id"))
    a = ratings.holdout_split(df.repartition(1)).groupBy("split").count()
    b = ratings.holdout_split(df.repartition(7)).groupBy("split").count()
    assert sorted(a.collect()) == sorted(b.collect())
    frac = ratings.holdout_split(df).where("split = 'train'").count() / 2000
    assert 0.75 < frac < 0.85


# ----------------------------------------------------------------- learning

def test_cluster_quality_on_two_given_centres(spark):
    pts = [[0.0, 0.0, 0.0], [1.0, 0.0, 0.0], [2.0, 0.0, 0.0], [8.0, 9.0, 9.0], [9.0, 9.0, 9.0], [10.0, 9.0, 9.0]]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(pts)], "line_id bigint, features array<double>")
    assigned = cluster.assign_clusters(df, [[1.0, 0.0, 0.0], [9.0, 9.0, 9.0]])
    assert [r.cluster_id for r in assigned.orderBy("line_id").collect()] == [0, 0, 0, 1, 1, 1]
    q = cluster.cluster_quality(assigned).first()
    assert q.n_points == 6 and q.inertia == pytest.approx(4.0) and q.variance == pytest.approx(4 / 6)


def test_ties_go_to_the_lower_cluster(spark):
    df = spark.createDataFrame([(0, [5.0, 0.0, 0.0])], "line_id bigint, features array<double>")
    r = cluster.assign_clusters(df, [[0.0, 0.0, 0.0], [10.0, 0.0, 0.0]]).first()
    assert (r.cluster_id, r.sq_dist) == (0, 25.0)


def test_forest_vote_and_soft_prediction_laws(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 4))
    y = (x[:, 0] + 0.5 * x[:, 1] > 0).astype(float)
    rows = [(i, float(y[i]), [float(v) for v in x[i]]) for i in range(200)]
    df = spark.createDataFrame(rows, "example_id bigint, label double, features array<double>")
    forest = trees.fit_forest(df)
    vote = {r.example_id: (r.votes_1, r.prediction) for r in trees.predict_vote(forest, df).collect()}
    soft = {r.example_id: (r.p_1, r.prediction) for r in trees.predict(forest, df).collect()}
    assert set(vote) == set(soft) == set(range(200))
    for votes, pred in vote.values():
        assert 0 <= votes <= 3 and pred == (1.0 if votes >= 2 else 0.0)
    for p1, pred in soft.values():
        assert 0.0 <= p1 <= 1.0 and pred == (1.0 if p1 > 0.5 else 0.0)
    agree = sum(vote[i][1] == y[i] for i in range(200)) / 200
    assert agree > 0.8
    nodes = trees.tree_nodes(spark, forest)
    size = trees.forest_size(nodes).first()
    assert size.num_trees == 3 and size.total_nodes == nodes.count()
