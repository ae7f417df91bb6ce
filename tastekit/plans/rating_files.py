"""Jobs over a folder of rating text files: the corpus, and a file with the user's own ratings.

The lines are ``user;isbn;rating``, with a fourth field ``ts`` or without.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastekit.operators import ratings, recommend
from tastekit.operators.ids import dense_ids
from tastekit.runtime import materialize, output_dir
from tastekit.sources.books import RATING_COLUMNS, parse_rating_lines
from tastekit.sources.files import has_file, read_lines

PERSONAL_FILE = "personal.txt"

# Reference SQL (DuckDB dialect) over the table rating_file_lines, which holds the lines of the files.
RATING_FILES_SQL = r"""
WITH lines AS (
  SELECT file_name, unnest(regexp_split_to_array(line, '\r\n|\r|\n')) AS line FROM rating_file_lines
), parts AS (
  SELECT file_name, list_transform(string_split(line, ';'), lambda x: trim(x, e' \t\r')) AS f FROM lines
)
SELECT file_name, CAST(f[1] AS BIGINT) AS user_id, f[2] AS isbn, CAST(f[3] AS DOUBLE) AS rating, CAST(f[4] AS BIGINT) AS ts
FROM parts
WHERE len(f) >= 3 AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND f[2] <> ''
  AND regexp_full_match(f[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[3] AS DOUBLE))
  AND (len(f) = 3 OR (regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL))
  AND (file_name <> 'personal.txt' OR TRY_CAST(f[3] AS DOUBLE) > 0)
"""


def load_text_ratings(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The ratings ``(user_id, isbn, rating, ts)`` in a folder of text files, as a written table.

    Unusable lines go to a quarantine with their file name and the reason.
    """
    parsed = parse_rating_lines(read_lines(spark, folder))
    return parsed.write(f"{output_dir(spark, out_dir, 'text-ratings')}/ratings").valid.select(*RATING_COLUMNS)


def load_rating_files(spark: SparkSession, folder: str, personal_file: str = PERSONAL_FILE, out_dir: str | None = None) -> DataFrame:
    """The ratings of all files in a folder, with the name of each one's file, as a written table.

    Of the user's own file, only ratings above 0 are kept, as 0 means 'not
    read' there. It is an error if the file exists but has no such rating, since
    nothing could be recommended. Unusable lines go to a quarantine with their
    file name and the reason.
    """
    if has_file(spark, folder, personal_file):
        own = parse_rating_lines(read_lines(spark, folder, only=personal_file)).valid
        if own.where("rating > 0").isEmpty():
            raise ValueError(f"{personal_file} has no rating above 0")
    parsed = parse_rating_lines(read_lines(spark, folder))
    unread = (F.col("file_name") == personal_file) & F.coalesce(F.col("rating") <= 0, F.lit(False))
    return parsed._replace(tagged=parsed.tagged.where(~unread)).write(f"{output_dir(spark, out_dir, 'rating-files')}/ratings").valid


def tuned_model(loaded: DataFrame, personal_file: str = PERSONAL_FILE, settings=None) -> tuple[DataFrame, recommend.GridResult]:
    """The best factorisation model for loaded rating files, and the ratings it was chosen with.

    Corpus ratings are split by their bucket; the user's own all go to train.
    The ratings carry ``bucket``, ``split`` and the integer ``item_id`` that
    the model knows a book by.
    """
    own = F.col("file_name") == personal_file
    split = ratings.assign_buckets(loaded).withColumn("split", F.when(own, "train").otherwise(F.col("split"))).withColumn(
        "bucket", F.when(~own, F.col("bucket"))
    )
    keyed = materialize(split.join(dense_ids(loaded, "isbn", "item_id"), "isbn"), "rating-splits")
    tuned = recommend.tune_als(keyed.where("split = 'train'"), keyed.where("split = 'validation'"), settings=settings)
    return keyed, tuned


def rmse_by_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """The tuned model's error in each held-out bucket, next to that of always predicting the mean.

    Similar errors in all buckets show that the split favours none. Both
    errors are over the ratings whose user and book occur in train.
    """
    keyed, tuned = tuned_model(load_rating_files(spark, folder))
    mean = keyed.where("split <> 'test'").agg(F.avg("rating")).first()[0]
    held = keyed.where("split <> 'train'").select("bucket", "split", "user_id", "item_id", "rating")
    scored = recommend.score_pairs(tuned.best_model, held.drop("split")).groupBy("bucket").agg(
        F.count("*").alias("n_scored"), F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.lit(mean), 2))).alias("baseline_rmse"),
    )
    rows = held.groupBy("bucket", "split").agg(F.count("*").alias("n_rows"))
    return rows.join(scored, "bucket", "left").select(
        "bucket", "split", "n_rows", F.coalesce("n_scored", F.lit(0)).cast("long").alias("n_scored"), "rmse", "baseline_rmse"
    )
