"""Movie jobs: load the ``user::movie::rating::ts`` feed, split it, fit ALS and recommend.

Every function takes the session and the folder holding the tables and
returns a DataFrame. Loading jobs and the full recommendation job also write
their outputs to ``out_dir`` (default: a new folder under the shared
checkpoint folder).
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastekit.merged_table import MergedTable
from tastekit.operators import metrics, ranking, ratings, recommend, similar
from tastekit.runtime import materialize, output_dir, read_table, write_table
from tastekit.sources.movies import (
    CURRENT_RATING_SCHEMA,
    LINE_SCHEMA,
    REJECT_SCHEMA,
    merge_latest_ratings,
    movie_load_audit,
    parse_movie_lines,
)


# Reference SQL (DuckDB dialect) over the raw tables, each a view named as its table.
# Tests run it beside the Spark jobs; it states what the jobs return, not how they run.
FLAGGED_MOVIE_LINES_SQL = r"""
WITH parts AS (
  SELECT line_id, file_name, received_at, line,
         string_split(regexp_replace(line, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '::') AS f
  FROM movie_rating_lines
)
SELECT *, coalesce(
    len(f) >= 4
    AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(f[3] AS DOUBLE))
    AND regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL, false) AS ok
FROM parts
"""

MOVIE_RATINGS_SQL = f"""
SELECT line_id, file_name, TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS item_id,
       TRY_CAST(f[3] AS DOUBLE) AS rating, TRY_CAST(f[4] AS BIGINT) AS ts
FROM ({FLAGGED_MOVIE_LINES_SQL}) WHERE ok
"""

INVALID_MOVIE_LINES_SQL = f"""
SELECT line_id, file_name, line FROM ({FLAGGED_MOVIE_LINES_SQL}) WHERE NOT ok
"""

MOVIE_LOAD_AUDIT_SQL = f"""
SELECT file_name, count(*) AS n_lines, count(*) FILTER (WHERE ok) AS n_valid,
       count(*) FILTER (WHERE NOT ok) AS n_invalid,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM ({FLAGGED_MOVIE_LINES_SQL}) GROUP BY file_name
"""

CURRENT_MOVIE_RATINGS_SQL = f"""
SELECT user_id, item_id, rating, ts, line_id FROM ({MOVIE_RATINGS_SQL})
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, line_id DESC) = 1
"""

SMALLEST_IDS_SQL = f"""
WITH r AS ({MOVIE_RATINGS_SQL})
SELECT 'user' AS kind, CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS rank, id
FROM (SELECT DISTINCT user_id AS id FROM r) QUALIFY rank <= 3
UNION ALL
SELECT 'item' AS kind, CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS rank, id
FROM (SELECT DISTINCT item_id AS id FROM r) QUALIFY rank <= 3
"""

SCORE_HISTOGRAM_SQL = f"""
WITH h AS (
  SELECT user_id, round(rating) AS score, count(*) AS n_ratings
  FROM ({CURRENT_MOVIE_RATINGS_SQL}) GROUP BY user_id, round(rating)
)
SELECT user_id, score, n_ratings,
       sum(n_ratings) OVER (PARTITION BY user_id) AS user_ratings,
       count(*) OVER (PARTITION BY user_id) AS user_scores,
       n_ratings / sum(n_ratings) OVER (PARTITION BY user_id) AS share,
       count(*) OVER (PARTITION BY user_id) = 1 AND sum(n_ratings) OVER (PARTITION BY user_id) >= 2
         AS one_score_user
FROM h
"""

SIMILAR_MOVIES_SQL = f"""
WITH r AS ({CURRENT_MOVIE_RATINGS_SQL}),
m AS (SELECT item_id, sum(rating * rating) AS squares FROM r GROUP BY item_id HAVING squares > 0),
p AS (
  SELECT a.item_id, b.item_id AS similar_id, count(*) AS n_common, sum(a.rating * b.rating) AS product
  FROM r AS a JOIN r AS b ON a.user_id = b.user_id AND a.item_id <> b.item_id
  GROUP BY a.item_id, b.item_id HAVING count(*) >= 5
),
c AS (
  SELECT p.item_id, similar_id, round(product / sqrt(x.squares * y.squares), 6) AS similarity, n_common
  FROM p JOIN m AS x ON p.item_id = x.item_id JOIN m AS y ON p.similar_id = y.item_id
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, similar_id) AS INTEGER) AS rank,
       similar_id, similarity, n_common
FROM c QUALIFY rank <= 10
"""

HOLDOUT_SQL = f"""
SELECT *, CAST('0x' || substr(md5('42:' || user_id || ':' || item_id), 1, 8) AS BIGINT) < 0.8 * 4294967296 AS train
FROM ({MOVIE_RATINGS_SQL})
"""

# the stand-in predictor: 3 + user mod 3 + item mod 4, and nothing for every tenth item
MATCHED_PREDICTIONS_SQL = f"""
SELECT line_id, user_id, item_id, rating,
       CAST(3 + ((user_id % 3) + 3) % 3 + ((item_id % 4) + 4) % 4 AS DOUBLE) AS prediction
FROM ({HOLDOUT_SQL}) WHERE NOT train AND item_id % 10 <> 0
"""

PREDICTOR_METRICS_SQL = f"""
WITH s AS ({HOLDOUT_SQL}),
m AS (SELECT avg(rating) AS mean FROM s WHERE train),
t AS (
  SELECT rating, prediction, mean FROM m, (SELECT * FROM s WHERE NOT train) AS h
  LEFT JOIN (SELECT line_id, prediction FROM ({MATCHED_PREDICTIONS_SQL})) AS p ON h.line_id = p.line_id
),
e AS (
  SELECT 'scored' AS denominator, (SELECT count(*) FROM t) AS n_rows, count(*) AS n_scored,
         sqrt(avg((prediction - rating) ** 2)) AS model_rmse, sqrt(avg((rating - mean) ** 2)) AS baseline_rmse
  FROM t WHERE prediction IS NOT NULL
  UNION ALL
  SELECT 'all', count(*), count(prediction),
         sqrt(sum((prediction - rating) ** 2) / count(*)), sqrt(avg((rating - mean) ** 2))
  FROM t
)
SELECT *, (baseline_rmse - model_rmse) / baseline_rmse * 100 AS improvement_pct FROM e
"""

POPULAR_RANKING_SQL = f"""
WITH s AS ({HOLDOUT_SQL}),
t AS (SELECT DISTINCT user_id, item_id FROM s WHERE train),
liked AS (SELECT DISTINCT user_id, item_id FROM s WHERE NOT train AND rating >= 4 AND user_id IN (SELECT user_id FROM t)),
items AS (SELECT item_id, count(*) AS n FROM t GROUP BY item_id),
lists AS (
  SELECT u.user_id, i.item_id, row_number() OVER (PARTITION BY u.user_id ORDER BY n DESC, i.item_id) AS rank
  FROM (SELECT DISTINCT user_id FROM liked) AS u, items AS i
  WHERE (u.user_id, i.item_id) NOT IN (SELECT (user_id, item_id) FROM t)
  QUALIFY rank <= 10
),
h AS (
  SELECT user_id, count(*) AS n_liked, count(rank) AS hits, coalesce(sum(1 / log2(rank + 1)), 0) AS gain
  FROM liked LEFT JOIN lists USING (user_id, item_id) GROUP BY user_id
)
SELECT 'popular' AS recommender, count(*) AS n_users, avg(hits / 10) AS precision, avg(hits / n_liked) AS recall,
       avg(gain / list_sum(list_transform(range(1, least(n_liked, 10) + 1), lambda r: 1 / log2(r + 1)))) AS ndcg
FROM h
"""

# Explicit ALS settings of the movie job: rank, iterations, regularisation, seed.
MOVIE_RANK = 10
MOVIE_ITERS = 5
MOVIE_REG = 0.01
MOVIE_SEED = 42

# Merges after which the current ratings are folded into one table.
FOLD_AFTER = 20


def movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_rating_lines", LINE_SCHEMA)


def load_movie_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the feed; write typed ratings and quarantined lines; return the ratings table."""
    parsed = parse_movie_lines(movie_lines(spark, data_dir))
    out = output_dir(spark, out_dir, "movie-load")
    return parsed.write(f"{out}/ratings").valid


def movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid typed ratings, as a lazy plan (no output written)."""
    return parse_movie_lines(movie_lines(spark, data_dir)).valid


def invalid_movie_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed line the loader rejects: ``(line_id, file_name, line)``."""
    return parse_movie_lines(movie_lines(spark, data_dir)).rejected.select("line_id", "file_name", "line")


def movie_load_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed file: lines received, loaded and rejected, first and last arrival."""
    return movie_load_audit(movie_lines(spark, data_dir))


def merge_movie_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the feed into the current ratings in ``out_dir``: one per (user, movie), newest ``ts`` winning.

    What earlier runs have merged or quarantined there is kept. A run writes
    what its own feed gives, beside what is there already, and every
    ``FOLD_AFTER`` runs all is folded into one table. The merge is a maximum,
    so feeds can come in any order and more than once, and a run that failed
    can simply be repeated.
    """
    parsed = parse_movie_lines(movie_lines(spark, data_dir))
    out = output_dir(spark, out_dir, "movie-merge")
    quarantine = MergedTable(spark, f"{out}/quarantine", REJECT_SCHEMA, DataFrame.distinct)
    current = MergedTable(spark, f"{out}/current_ratings", CURRENT_RATING_SCHEMA, merge_latest_ratings)
    for table, rows in ((quarantine, parsed.rejected), (current, merge_latest_ratings(parsed.valid))):
        table.write(rows)
        if table.n_changes() >= FOLD_AFTER:
            table.fold()
    return current.read()


def movie_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each user spreads current ratings over whole-number scores.

    Counts the current ratings (newest per user and movie, so repeated or
    superseded feed lines do not count twice) per user and rounded score,
    with each user's total, number of scores used and the share of each
    score. ``one_score_user`` flags users who give every movie the same
    score, whose ratings carry little signal for the factorisation model.
    """
    current = merge_latest_ratings(movie_ratings(spark, data_dir))
    return ratings.score_histogram(current)


def similar_movies(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ten movies most like each movie, judged by the users who rated both; written and returned."""
    current = materialize(merge_latest_ratings(movie_ratings(spark, data_dir)), "current-ratings")
    return write_table(similar.similar_items(current), output_dir(spark, out_dir, "similar-movies"), "similar_movies")


def pick_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three smallest user ids and the three smallest movie ids."""
    return ratings.pick_ids(movie_ratings(spark, data_dir), 3)


def random_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rating with ``split`` 'train' (80%) or 'test', decided by an MD5 draw of its pair."""
    split = ratings.holdout_split(movie_ratings(spark, data_dir))
    return split.select("line_id", "user_id", "item_id", "rating", "split")


def random_split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of a seeded independent 80/20 split of the loaded ratings."""
    return ratings.random_split_sizes(movie_ratings(spark, data_dir), "line_id")


def _holdout(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    # The typed, split ratings are written once under the shared checkpoint
    # folder: the fit, the counts and the scoring then read compact Parquet
    # instead of re-parsing the raw feed, and the lineage is cut before the fit.
    split = materialize(ratings.holdout_split(movie_ratings(spark, data_dir)), "movie-split")
    return split.where(F.col("split") == "train"), split.where(F.col("split") == "test")


def fixed_predictor_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model and mean-baseline RMSE of the stand-in predictor, under both denominators."""
    train, test = _holdout(spark, data_dir)
    mean = train.agg(F.avg("rating")).scalar()
    scored = test.withColumn("prediction", metrics.stand_in_prediction())
    return metrics.predictor_metrics(scored, mean)


def match_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test ratings joined to one stand-in prediction per distinct pair."""
    _, test = _holdout(spark, data_dir)
    preds = test.select("user_id", "item_id").distinct().withColumn(
        "prediction", metrics.stand_in_prediction()
    ).where(F.col("prediction").isNotNull())
    matched = metrics.match_predictions(test.select("line_id", "user_id", "item_id", "rating"), preds)
    return matched.select("line_id", "user_id", "item_id", "rating", "prediction")


def fit_movie_model(train: DataFrame) -> ALSModel:
    return recommend.fit_als(train, rank=MOVIE_RANK, max_iter=MOVIE_ITERS, reg=MOVIE_REG, seed=MOVIE_SEED)


def fitted_movie_model(spark: SparkSession, data_dir: str) -> tuple[ALSModel, DataFrame, DataFrame]:
    """The model fitted on the train side of the holdout split, with train and test."""
    train, test = _holdout(spark, data_dir)
    return fit_movie_model(train), train, test


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model predictions for the test ratings whose user and movie occur in train."""
    model, _, test = fitted_movie_model(spark, data_dir)
    scored = recommend.score_pairs(model, test.select("line_id", "user_id", "item_id", "rating"))
    return scored.select("line_id", "user_id", "item_id", "rating", "prediction")


def fit_als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted user and item factor tables: ``(side, id, features)``."""
    model, _, _ = fitted_movie_model(spark, data_dir)
    return recommend.factor_tables(model)


def recommend_items_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 movies for every train user."""
    model, _, _ = fitted_movie_model(spark, data_dir)
    return recommend.recommend_items(model, 10)


def recommend_users_all_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 users for every train movie."""
    model, _, _ = fitted_movie_model(spark, data_dir)
    return recommend.recommend_users(model, 10)


def _picked(spark: SparkSession, data_dir: str, kind: str, col: str) -> DataFrame:
    return pick_ids(spark, data_dir).where(F.col("kind") == kind).select(F.col("id").alias(col))


def recommend_items_for_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 movies for the three smallest user ids."""
    model, _, _ = fitted_movie_model(spark, data_dir)
    return recommend.recommend_items(model, 10, users=_picked(spark, data_dir, "user", "user_id"))


def recommend_users_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 users for the three smallest movie ids."""
    model, _, _ = fitted_movie_model(spark, data_dir)
    return recommend.recommend_users(model, 10, items=_picked(spark, data_dir, "item", "item_id"))


def holdout_rmse(model: ALSModel, train: DataFrame, test: DataFrame) -> DataFrame:
    """One row: ``n_train``, ``n_test``, ``n_scored`` and ``rmse`` over scored test rows."""
    scored = recommend.score_pairs(model, test.select("user_id", "item_id", "rating"))
    n_train = train.agg(F.count(F.lit(1))).scalar()
    n_test = test.agg(F.count(F.lit(1))).scalar()
    return scored.agg(
        F.count(F.lit(1)).alias("n_scored"), metrics.rmse_column("prediction", "rating").alias("rmse")
    ).select(
        n_train.cast("bigint").alias("n_train"), n_test.cast("bigint").alias("n_test"),
        F.col("n_scored").cast("bigint"), F.col("rmse").cast("double"),
    )


def movie_holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE of the movie model on the scorable test rows."""
    model, train, test = fitted_movie_model(spark, data_dir)
    return holdout_rmse(model, train, test)


def movie_recommendation_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load, split, fit once, then write the holdout metric and four recommendation tables.

    The loaded ratings are written first and every later step reads that
    table, so the feed is parsed once and the fit reads durable input.
    Returns ``(output, n_rows)`` per written table.
    """
    out = output_dir(spark, out_dir, "movie-job")
    loaded = load_movie_ratings(spark, data_dir, out)
    split = ratings.holdout_split(loaded)
    train, test = split.where(F.col("split") == "train"), split.where(F.col("split") == "test")
    model = fit_movie_model(train)
    model.write().overwrite().save(f"{out}/model")
    picked = ratings.pick_ids(loaded, 3)
    users = picked.where(F.col("kind") == "user").select(F.col("id").alias("user_id"))
    items = picked.where(F.col("kind") == "item").select(F.col("id").alias("item_id"))
    outputs = {
        "holdout": holdout_rmse(model, train, test),
        "user_recs": recommend.recommend_items(model, 10),
        "item_recs": recommend.recommend_users(model, 10),
        "user_subset_recs": recommend.recommend_items(model, 10, users=users),
        "item_subset_recs": recommend.recommend_users(model, 10, items=items),
    }
    counts = None
    for name, df in outputs.items():
        written = write_table(df, out, name)
        row = written.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(
            F.lit(name).alias("output"), "n_rows"
        )
        counts = row if counts is None else counts.unionByName(row)
    return counts


def movie_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good the top ten of the movie model are, next to simply recommending the most rated movies.

    Judged are all users with a training rating who liked a held-out movie,
    that is rated it 4 or more. Neither list holds movies rated in training.
    """
    model, train, test = fitted_movie_model(spark, data_dir)
    n_rated = materialize(train.groupBy("user_id").agg(F.count_distinct("item_id").alias("n_rated")), "users-in-train")
    liked = test.where("rating >= 4").select("user_id", "item_id").distinct()
    liked = materialize(liked.join(n_rated.select("user_id"), "user_id", "left_semi"), "liked-movies")
    judged = n_rated.join(liked.select("user_id").distinct(), "user_id", "left_semi")
    lists = {"model": ranking.model_lists(model, train, judged), "popular": ranking.popular_lists(train, judged)}
    rows = [ranking.list_quality(found, liked).withColumn("recommender", F.lit(name)) for name, found in lists.items()]
    return rows[0].unionByName(rows[1]).select("recommender", "n_users", "precision", "recall", "ndcg")
