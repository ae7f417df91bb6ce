"""Book jobs: clean the rating feed, load the catalog, split, tune ALS and recommend.

The rating feed keys books by ISBN text. Factorisation needs 32-bit ids, so
the tuned jobs map ISBNs through a dense id table that is written next to
the model and mapped back before any result leaves the job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastekit.operators import ratings, recommend
from tastekit.operators.catalog import duplicate_isbns, latest_titles, rated_books, ratings_without_catalog, unified_isbn
from tastekit.operators.coverage import covering_items
from tastekit.operators.ids import dense_ids
from tastekit.operators.metrics import improvement_pct, rmse_column, titled_top
from tastekit.operators.survey import personal_ratings as personal_from_answers
from tastekit.operators.survey import stand_in_scores, unrated_candidates
from tastekit.plans.survey import PERSONAL_RATINGS_SQL
from tastekit.runtime import materialize, output_dir, read_table, write_table
from tastekit.sources.books import clean_book_ratings as clean_ratings
from tastekit.sources.books import parse_catalog_lines, parse_shortlist
from tastekit.sources.survey import validate_answers

PERSONAL_USER = 0

# Reference SQL (DuckDB dialect) over the raw tables, each a view named as its table.
# Tests run it beside the Spark jobs; it states what the jobs return, not how they run.
CLEAN_BOOK_RATINGS_SQL = r"""
SELECT user_id, regexp_replace(isbn, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS isbn, rating, ts
FROM book_ratings WHERE isbn IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
"""

VALID_CATALOG_LINES_SQL = r"""
WITH parts AS (
  SELECT line_id,
         string_split(regexp_replace(line, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), ';') AS f
  FROM book_lines
), fields AS (
  SELECT line_id, regexp_replace(f[1], '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS isbn,
         f[2] AS title, len(f) AS n_fields
  FROM parts
)
SELECT line_id, isbn, title FROM fields
WHERE n_fields >= 2 AND regexp_full_match(isbn, '[0-9]{9}[0-9Xx]')
"""

BOOK_CATALOG_SQL = f"""
SELECT isbn, title FROM ({VALID_CATALOG_LINES_SQL})
QUALIFY row_number() OVER (PARTITION BY isbn ORDER BY line_id DESC) = 1
"""

CATALOG_DUPLICATES_SQL = f"""
SELECT isbn, count(*) AS n_lines, arg_min(title, line_id) AS first_title,
       arg_max(title, line_id) AS kept_title
FROM ({VALID_CATALOG_LINES_SQL}) GROUP BY isbn HAVING count(*) > 1
"""

SHORTLIST_SQL = r"""
WITH parts AS (
  SELECT slot, string_split(regexp_replace(line, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), ',') AS f
  FROM shortlist
)
SELECT slot, regexp_replace(f[1], '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS isbn, f[2] AS description
FROM parts
"""

RATING_PROFILE_SQL = f"""
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT isbn) AS n_books
FROM ({CLEAN_BOOK_RATINGS_SQL})
"""

TOP_RATED_PER_READER_SQL = f"""
WITH pairs AS (
  SELECT user_id, isbn, max(rating) AS rating FROM ({CLEAN_BOOK_RATINGS_SQL})
  WHERE rating > 0 GROUP BY user_id, isbn
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, isbn) AS INTEGER) AS rank,
       isbn, rating
FROM pairs QUALIFY rank <= 10
"""

RATINGS_WITHOUT_CATALOG_SQL = f"""
SELECT isbn, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users
FROM ({CLEAN_BOOK_RATINGS_SQL})
WHERE isbn NOT IN (SELECT isbn FROM ({VALID_CATALOG_LINES_SQL}))
GROUP BY isbn
"""

RATING_BUCKETS_SQL = f"""
WITH b AS (
  SELECT *, CAST(CASE WHEN ts IS NOT NULL THEN ((ts % 10) + 10) % 10
              ELSE CAST('0x' || substr(md5('42:' || CAST(user_id AS VARCHAR) || ':' || isbn), 1, 8)
                        AS UBIGINT) % 10 END AS INTEGER) AS bucket
  FROM ({CLEAN_BOOK_RATINGS_SQL})
)
SELECT user_id, isbn, rating, ts, bucket,
       CASE WHEN bucket <= 5 THEN 'train' WHEN bucket <= 7 THEN 'validation' ELSE 'test' END AS split
FROM b
"""

SPLIT_SIZES_SQL = f"""
WITH b AS ({RATING_BUCKETS_SQL}),
p AS (SELECT * FROM ({PERSONAL_RATINGS_SQL}) WHERE user_id = 0),
s AS (SELECT * FROM (VALUES ('train'), ('validation'), ('test')) AS t(split))
SELECT s.split, (SELECT count(*) FROM b WHERE b.split = s.split)
       + CASE WHEN s.split = 'train' THEN (SELECT count(*) FROM p) ELSE 0 END AS n_rows
FROM s
"""

COLD_START_COVERAGE_SQL = f"""
WITH b AS ({RATING_BUCKETS_SQL}),
u AS (SELECT DISTINCT user_id FROM b WHERE split = 'train'),
k AS (SELECT DISTINCT isbn FROM b WHERE split = 'train'),
h AS (
  SELECT b.split, b.user_id IN (SELECT user_id FROM u) AS known_user,
         b.isbn IN (SELECT isbn FROM k) AS known_book
  FROM b WHERE b.split IN ('validation', 'test')
),
s AS (SELECT * FROM (VALUES ('validation'), ('test')) AS t(split))
SELECT s.split,
       count(h.split) AS n_rows,
       count(h.split) FILTER (WHERE NOT h.known_user) AS n_unknown_user,
       count(h.split) FILTER (WHERE NOT h.known_book) AS n_unknown_book,
       count(h.split) FILTER (WHERE h.known_user AND h.known_book) AS n_scorable
FROM s LEFT JOIN h ON s.split = h.split GROUP BY s.split
"""

UNRATED_CANDIDATES_SQL = f"""
SELECT CAST(0 AS BIGINT) AS user_id, isbn FROM ({BOOK_CATALOG_SQL})
WHERE isbn NOT IN (SELECT isbn FROM ({PERSONAL_RATINGS_SQL}) WHERE user_id = 0)
"""

TITLED_TOP_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY score DESC, isbn) AS INTEGER) AS rank, isbn, title, score,
       printf('%2d: %s', row_number() OVER (ORDER BY score DESC, isbn), title) AS display
FROM (SELECT isbn, (CAST(substr(isbn, 1, 9) AS BIGINT) % 97) / 10.0 AS score FROM ({UNRATED_CANDIDATES_SQL}))
JOIN ({BOOK_CATALOG_SQL}) USING (isbn)
QUALIFY rank <= 50
"""

UNIFIED_ISBN = r"replace(regexp_replace(isbn, '[ \t-]', '', 'g'), 'x', 'X')"

UNIFIED_ISBNS_SQL = f"""
WITH r AS (SELECT user_id, isbn AS given, {UNIFIED_ISBN} AS isbn FROM ({CLEAN_BOOK_RATINGS_SQL})),
t AS (
  SELECT {UNIFIED_ISBN} AS isbn, arg_max(title, line_id) AS title
  FROM ({VALID_CATALOG_LINES_SQL}) GROUP BY {UNIFIED_ISBN}
),
b AS (
  SELECT isbn, count(DISTINCT given) AS n_spellings, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users
  FROM r GROUP BY isbn
)
SELECT b.isbn,
       regexp_full_match(b.isbn, '[0-9]{{9}}[0-9X]')
         AND list_sum(list_transform(range(10), lambda i: (10 - i) * (instr('0123456789X', b.isbn[i + 1]) - 1))) % 11 = 0 AS is_valid,
       n_spellings, n_ratings, n_users, title
FROM b LEFT JOIN t ON b.isbn = t.isbn
"""

MEAN_BASELINE_SQL = f"""
WITH b AS ({RATING_BUCKETS_SQL}),
h AS (SELECT count(*) AS n_history, avg(rating) AS mean_rating FROM b WHERE split <> 'test')
SELECT h.n_history, (SELECT count(*) FROM b WHERE split = 'test') AS n_test, h.mean_rating,
       (SELECT sqrt(avg((rating - h.mean_rating) * (rating - h.mean_rating))) FROM b WHERE split = 'test')
         AS baseline_rmse
FROM h
"""


def clean_book_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Usable ratings, written with a quarantine of unusable rows; returns the clean table."""
    parsed = clean_ratings(read_table(spark, data_dir, "book_ratings"))
    out = output_dir(spark, out_dir, "book-ratings")
    return parsed.write(f"{out}/ratings").valid


def book_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean ratings as a lazy plan."""
    return clean_ratings(read_table(spark, data_dir, "book_ratings")).valid


def catalog_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_catalog_lines(read_table(spark, data_dir, "book_lines")).valid


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One title per isbn, the last line winning."""
    return latest_titles(catalog_lines(spark, data_dir))


def load_book_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the catalog table and the quarantined lines; return the catalog."""
    parsed = parse_catalog_lines(read_table(spark, data_dir, "book_lines"))
    out = output_dir(spark, out_dir, "book-catalog")
    write_table(parsed.rejected, out, "quarantine")
    return write_table(latest_titles(parsed.valid), out, "catalog")


def catalog_duplicate_isbns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isbns on more than one catalog line, with the first and the kept title."""
    return duplicate_isbns(catalog_lines(spark, data_dir))


def load_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The questionnaire's books: ``(slot, isbn, description)``."""
    return parse_shortlist(read_table(spark, data_dir, "shortlist"))


def rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, distinct readers and distinct books, exactly."""
    return ratings.rating_profile(book_ratings(spark, data_dir))


def approx_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings exactly; readers and books by HyperLogLog++ (1% standard error)."""
    return ratings.rating_profile(book_ratings(spark, data_dir), approx=True)


def bucketed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.assign_buckets(book_ratings(spark, data_dir))


def rating_buckets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every clean rating with its bucket and split; writes the three split tables.

    The split tables are written partitioned by ``split`` in one pass, so the
    input is read once and each split is a folder of its own.
    """
    bucketed = bucketed_ratings(spark, data_dir).select("user_id", "isbn", "rating", "ts", "bucket", "split")
    out = output_dir(spark, out_dir, "book-splits")
    bucketed.write.mode("overwrite").partitionBy("split").parquet(f"{out}/splits")
    return spark.read.parquet(f"{out}/splits").select("user_id", "isbn", "rating", "ts", "bucket", "split")


def personal_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each respondent's personal ratings from the questionnaire."""
    return personal_from_answers(validate_answers(read_table(spark, data_dir, "survey_answers")))


def personal_of(spark: SparkSession, data_dir: str, user_id: int = PERSONAL_USER) -> DataFrame:
    return personal_ratings(spark, data_dir).where(F.col("user_id") == F.lit(user_id))


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per split, with user 0's personal ratings counted in train."""
    return ratings.split_sizes(bucketed_ratings(spark, data_dir), personal_of(spark, data_dir))


def isbn_dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """A dense 0..n-1 integer id for each distinct rated isbn."""
    return dense_ids(book_ratings(spark, data_dir), "isbn", "item_id")


def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE on test of always predicting the train-plus-validation mean."""
    return ratings.mean_baseline(bucketed_ratings(spark, data_dir))


def cold_start_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows whose user or book never occurs in train."""
    return ratings.cold_start_coverage(bucketed_ratings(spark, data_dir))


def ratings_without_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated isbns with no catalog entry, with rating and user counts."""
    return ratings_without_catalog(book_ratings(spark, data_dir), catalog(spark, data_dir))


def top_rated_per_reader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reader's ten highest-rated distinct books, ranked from 1."""
    return ratings.top_rated_per_reader(book_ratings(spark, data_dir), 10)


def unrated_candidates_job(spark: SparkSession, data_dir: str, user_id: int = PERSONAL_USER) -> DataFrame:
    """Catalog books the personal user has not rated in the questionnaire."""
    return unrated_candidates(catalog(spark, data_dir), personal_ratings(spark, data_dir), user_id)


def titled_top_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 best candidates by the stand-in score, numbered and titled."""
    cat = catalog(spark, data_dir)
    cands = unrated_candidates(cat, personal_ratings(spark, data_dir), PERSONAL_USER)
    return titled_top(stand_in_scores(cands), cat, 50, "score")


@dataclass
class BookModel:
    """Everything the tuned book jobs share: splits, id mapping, grid and winner."""

    train: DataFrame
    validation: DataFrame
    test: DataFrame
    ids: DataFrame
    grid: recommend.GridResult
    personal: DataFrame


def tuned_book_model(spark: SparkSession, data_dir: str, personal: DataFrame | None = None,
                     user_id: int = PERSONAL_USER, settings=None) -> BookModel:
    """Split the corpus, add the personal ratings to train, map isbns and tune ALS.

    The id table covers the corpus isbns and the personal user's isbns, and
    is written to the shared folder before the fits. The split tables carry
    integer ids and are written too, so every trial reads the same durable
    input and a lost executor cannot change which rows a fit sees.
    """
    corpus = bucketed_ratings(spark, data_dir)
    if personal is None:
        personal = personal_of(spark, data_dir, user_id)
    personal = personal.where((F.col("user_id") == F.lit(user_id)) & (F.col("rating") > 0))
    if personal.isEmpty():
        raise ValueError(f"user {user_id} has no positive personal rating")
    ids = dense_ids(corpus.select("isbn").unionByName(personal.select("isbn")), "isbn", "item_id")
    keyed = corpus.join(ids, "isbn").select("user_id", "isbn", "item_id", "rating", "split")
    keyed = materialize(keyed, "book-keyed")
    personal_keyed = personal.join(ids, "isbn").select(
        "user_id", "isbn", "item_id", "rating", F.lit("train").alias("split")
    )
    train = keyed.where(F.col("split") == "train").unionByName(personal_keyed)
    validation = keyed.where(F.col("split") == "validation")
    test = keyed.where(F.col("split") == "test")
    result = recommend.tune_als(train, validation, settings=settings)
    return BookModel(train, validation, test, ids, result, personal)


def tune_als_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight grid trials with their validation RMSE and the winner flagged."""
    return tuned_book_model(spark, data_dir).grid.trials


def model_report(bm: BookModel) -> DataFrame:
    """One row: the winner's settings, validation and test RMSE, mean baseline and improvement.

    The baseline is scored on the same test rows as the model (those whose
    user and book are in train), so the comparison is like for like.
    """
    best = bm.grid.trials.where("is_best")
    history = bm.train.unionByName(bm.validation)
    mean = history.agg(F.avg("rating")).scalar()
    scored = recommend.score_pairs(bm.grid.best_model, bm.test.select("user_id", "item_id", "rating"))
    test_stats = scored.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_test_scored"),
        rmse_column("prediction", "rating").alias("test_rmse"),
        F.sqrt(F.avg(F.pow(F.col("rating") - mean, 2))).alias("baseline_rmse"),
    )

    def n_rows(df: DataFrame) -> Column:
        return df.agg(F.count(F.lit(1))).scalar().cast("bigint")

    def chosen(col: str) -> Column:
        return best.select(col).scalar()

    return test_stats.select(
        chosen("rank").cast("int").alias("best_rank"), chosen("reg").cast("double").alias("best_reg"),
        chosen("iters").cast("int").alias("best_iters"),
        chosen("validation_rmse").cast("double").alias("validation_rmse"),
        F.col("test_rmse").cast("double"), F.col("baseline_rmse").cast("double"),
        improvement_pct(F.col("baseline_rmse"), F.col("test_rmse")).cast("double").alias("improvement_pct"),
        n_rows(bm.train).alias("n_train"), n_rows(bm.validation).alias("n_validation"),
        n_rows(bm.test).alias("n_test"), "n_test_scored",
    )


def book_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report of the tuned book model against the mean baseline."""
    return model_report(tuned_book_model(spark, data_dir))


def personal_book_recommendations(spark: SparkSession, data_dir: str, personal: DataFrame | None = None,
                                  user_id: int = PERSONAL_USER, k: int = 50,
                                  out_dir: str | None = None) -> DataFrame:
    """The whole book job: profile, split, tune, report, and the user's titled top ``k``.

    ``personal`` holds the user's ratings ``(user_id, isbn, rating, ts)``;
    by default they come from the questionnaire answers. Raises when the user
    has no positive rating. Writes the profile, split sizes, trials, report
    and recommendations to ``out_dir``.
    """
    out = output_dir(spark, out_dir, "book-job")
    write_table(ratings.rating_profile(book_ratings(spark, data_dir)), out, "profile")
    bm = tuned_book_model(spark, data_dir, personal, user_id)
    write_table(ratings.split_sizes(bucketed_ratings(spark, data_dir), bm.personal), out, "split_sizes")
    write_table(bm.grid.trials, out, "trials")
    write_table(model_report(bm), out, "report")
    bm.grid.best_model.write().overwrite().save(f"{out}/model")
    bm.ids.write.mode("overwrite").parquet(f"{out}/model_ids")
    cat = catalog(spark, data_dir)
    cands = unrated_candidates(cat, bm.personal, user_id)
    in_train = bm.train.select("isbn", "item_id").distinct()
    pairs = cands.join(in_train, "isbn")
    scored = recommend.score_pairs(bm.grid.best_model, pairs).withColumnRenamed("prediction", "score")
    top = titled_top(scored, cat, k, "score").select(
        "rank", "isbn", "title", F.col("score").alias("prediction")
    )
    return write_table(top, out, "recommendations")


def book_recommendations_for_all_users(spark: SparkSession, data_dir: str,
                                       out_dir: str | None = None) -> DataFrame:
    """Ten titled books for every reader in train from the tuned model; writes the table."""
    bm = tuned_book_model(spark, data_dir)
    recs = recommend.recommend_items(bm.grid.best_model, 10)
    titles = materialize(bm.ids.join(catalog(spark, data_dir), "isbn", "left").select("item_id", "isbn", "title"), "book-titles")
    titled = recs.join(titles, "item_id").select("user_id", "rank", "isbn", "title", "prediction")
    out = output_dir(spark, out_dir, "book-recs")
    return write_table(titled, out, "recommendations")


def unify_book_isbns(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per book as the ratings name it, whatever the spelling of its isbn, with its title.

    Writes ``isbn_map``, which leads from every given spelling to its unified
    form, and the books themselves.
    """
    out = output_dir(spark, out_dir, "unified-isbns")
    rated = book_ratings(spark, data_dir)
    known = rated.select("isbn").union(catalog_lines(spark, data_dir).select("isbn")).distinct()
    write_table(known.select(F.col("isbn").alias("given_isbn"), unified_isbn("isbn").alias("isbn")), out, "isbn_map")
    return write_table(rated_books(rated, catalog_lines(spark, data_dir)), out, "books")


def choose_questionnaire_books(spark: SparkSession, data_dir: str, out_dir: str | None = None, slots: int = 11) -> DataFrame:
    """The books to ask new readers about, picked so that nearly every reader knows one.

    A reader knows the catalogued books they rated above 0. The picks are also
    written as ``isbn,title`` lines to ``shortlist``, the form that
    :func:`load_shortlist` reads.
    """
    titles = catalog(spark, data_dir).select("isbn", "title")
    known = book_ratings(spark, data_dir).where("rating > 0").join(titles, "isbn", "left_semi")
    picks = covering_items(known.select("user_id", F.col("isbn").alias("item")), slots).withColumnRenamed("item", "isbn")
    out = output_dir(spark, out_dir, "questionnaire-books")
    chosen = write_table(picks.join(titles, "isbn").select("slot", "isbn", "title", "n_readers", "n_new_readers"), out, "picks")
    chosen.orderBy("slot").select(F.concat_ws(",", "isbn", "title")).coalesce(1).write.mode("overwrite").text(f"{out}/shortlist")
    return chosen
