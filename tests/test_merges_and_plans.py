"""Repeated merges, repeatable fits, split boundaries and pushed filters."""

import pytest
from pyspark.sql import functions as F

from tastekit.operators import cluster, purchases, ratings, text, trees
from tastekit.plans import books, movies
from tastekit.sources.books import clean_book_ratings
from tastekit.sources.points import parse_point_lines


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_merging_two_halves_equals_merging_the_whole_feed(spark, data_root, tmp_path):
    feed = spark.read.parquet(f"{data_root}/sf0.001/movie_rating_lines.parquet")
    for name, part in (("odd", F.col("line_id") % 2 == 1), ("even", F.col("line_id") % 2 == 0), ("whole", F.lit(True))):
        feed.where(part).write.parquet(f"{tmp_path}/{name}/movie_rating_lines.parquet")
    whole = rows(movies.merge_movie_ratings(spark, f"{tmp_path}/whole", f"{tmp_path}/a"))
    for order, out in ((("odd", "even", "even"), "b"), (("even", "odd"), "c")):
        for half in order:
            merged = movies.merge_movie_ratings(spark, f"{tmp_path}/{half}", f"{tmp_path}/{out}")
        assert rows(merged) == whole


def test_forest_is_the_same_on_every_fit(spark):
    examples = spark.range(3000).select(
        F.col("id").alias("example_id"), (F.col("id") % 7 > F.rand(1) * 6).cast("double").alias("label"),
        F.array(*[(F.pmod(F.xxhash64("id", F.lit(i)), F.lit(50)) + F.col("id") % 7).cast("double") for i in range(4)]).alias("features"),
    )
    trees_of = [trees.fit_forest(examples.repartition(n)).toDebugString.split("\n", 1)[1] for n in (3, 9)]
    assert trees_of[0] == trees_of[1]


def test_rating_filter_reaches_the_scan(spark, data_root):
    plan = books.top_rated_per_reader(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(rating,0.0)" in plan
    assert "ts:bigint" not in plan


def test_typed_and_rejected_book_ratings_add_up(spark):
    given = [(1, " 0306406152 ", 5.0, None), (1, None, 5.0, 1), (2, "x", float("nan"), 1), (2, "x", None, 1), (3, "x", 0.0, 2)]
    parsed = clean_book_ratings(spark.createDataFrame(given, "user_id long, isbn string, rating double, ts long"))
    assert rows(parsed.valid.select("user_id", "isbn", "rating")) == [(1, "0306406152", 5.0), (3, "x", 0.0)]
    assert parsed.rejected.count() == 3


def test_hashed_counts_hold_every_token(spark):
    given = spark.createDataFrame([(1, "a b a"), (2, ""), (3, "a b a")], "doc_id long, text string").withColumnRenamed("text", "line")
    got = {r["doc_id"]: r for r in text.hashed_term_counts(given.withColumn("text", F.col("line"))).collect()}
    for r in got.values():
        assert sum(r["values"]) == r["n_tokens"]
        assert r["indices"] == sorted(set(r["indices"]))
    assert got[1]["indices"] == got[3]["indices"] and got[1]["values"] == got[3]["values"]


def test_cluster_quality_without_points(spark):
    none = spark.createDataFrame([], "features array<double>")
    row = cluster.cluster_quality(cluster.assign_clusters(none, [])).first()
    assert (row["n_points"], row["inertia"], row["variance"]) == (0, 0.0, None)


@pytest.mark.parametrize("token,valid", [("1.5", True), ("-2", True), ("1e5", True), ("+2.5E-3", True), (".5", False), ("5.", False), ("e5", False), ("1e999", False), ("nan", False)])
def test_point_numbers_need_digits_on_both_sides(spark, token, valid):
    lines = spark.createDataFrame([(1, f"{token} 1 1")], "line_id long, line string")
    assert parse_point_lines(lines).valid.count() == valid


def test_zero_personal_ratings_do_not_train(spark, data_root):
    unread = spark.createDataFrame([(0, "0306406152", 0.0, None)], "user_id long, isbn string, rating double, ts long")
    with pytest.raises(ValueError, match="no positive"):
        books.tuned_book_model(spark, f"{data_root}/sf0.001", personal=unread)


def test_estimated_customers_come_from_one_scan(spark):
    bought = spark.range(20_000).selectExpr("concat('c', id % 5000) customer", "concat('p', id % 13) product", "cast(1 as decimal(18,2)) amount")
    estimate = purchases.purchase_summary(bought, approx_customers=True)
    row = estimate.first()
    assert abs(row["n_customers"] - 5000) < 250 and row["n_orders"] == 20_000 and row["top_product"] == "p0"
    assert estimate._jdf.queryExecution().executedPlan().toString().count("Range (") == 1


def test_holdout_cut_includes_the_last_draw_below_the_fraction(spark, monkeypatch):
    monkeypatch.setattr(ratings, "md5_u32", lambda *keys, seed: F.col("draw"))
    draws = spark.createDataFrame([(3435973836,), (3435973837,)], "draw long")
    assert rows(ratings.holdout_split(draws)) == [(3435973836, "train"), (3435973837, "test")]
