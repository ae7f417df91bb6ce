"""Questionnaire jobs: validate answers, count them, and keep personal ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastekit.operators import survey
from tastekit.runtime import output_dir, read_table, write_table
from tastekit.sources.sinks import write_rating_lines
from tastekit.sources.survey import validate_answers as validate


# Reference SQL (DuckDB dialect) over the raw tables, each a view named as its table.
# Tests run it beside the Spark jobs; it states what the jobs return, not how they run.
VALIDATED_ANSWERS_SQL = r"""
WITH a AS (
  SELECT DISTINCT ON (answer_id) * FROM survey_answers ORDER BY answer_id
), n AS (
  SELECT *, CASE WHEN regexp_full_match(answer, '[0-9]+')
                 THEN TRY_CAST(coalesce(nullif(ltrim(answer, '0'), ''), '0') AS DECIMAL(38,0)) END AS num
  FROM a
)
SELECT answer_id, user_id, isbn, answer, answered_at,
       CASE WHEN num = 0 THEN 'unread' WHEN num BETWEEN 1 AND 10 THEN 'rated' ELSE 'invalid' END AS status,
       CASE WHEN num BETWEEN 0 AND 10 THEN CAST(num AS INTEGER) END AS value
FROM n
"""

ANSWER_COUNTS_SQL = f"""
SELECT user_id, count(*) AS n_answers,
       count(*) FILTER (WHERE status = 'rated') AS n_rated,
       count(*) FILTER (WHERE status = 'unread') AS n_unread,
       count(*) FILTER (WHERE status = 'invalid') AS n_invalid,
       count(*) FILTER (WHERE status = 'rated') = 0 AS no_rating
FROM ({VALIDATED_ANSWERS_SQL}) GROUP BY user_id
"""

PERSONAL_RATINGS_SQL = f"""
WITH latest AS (
  SELECT * FROM ({VALIDATED_ANSWERS_SQL}) WHERE status IN ('rated', 'unread')
  QUALIFY row_number() OVER (PARTITION BY user_id, isbn ORDER BY answered_at DESC, answer_id DESC) = 1
)
SELECT user_id, isbn, CAST(value AS DOUBLE) AS rating,
       CAST(floor(epoch_us(answered_at) / 1000000.0) AS BIGINT) AS ts
FROM latest WHERE status = 'rated'
"""


def validate_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct answer marked 'rated', 'unread' or 'invalid', with its integer value."""
    return validate(read_table(spark, data_dir, "survey_answers"))


def answer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per respondent: answers by status, flagging those with no rating."""
    return survey.answer_counts(validate_answers(spark, data_dir))


def personal_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return each respondent's personal ratings."""
    ratings = survey.personal_ratings(validate_answers(spark, data_dir))
    return write_table(ratings, output_dir(spark, out_dir, "personal-ratings"), "personal_ratings")


def write_personal_ratings(spark: SparkSession, data_dir: str, path: str | None = None,
                           mode: str = "ignore") -> DataFrame:
    """Write personal ratings as ``user;isbn;rating;ts`` text lines and return the lines.

    With the default mode an existing folder at ``path`` is left as it is.
    """
    ratings = survey.personal_ratings(validate_answers(spark, data_dir))
    target = path or output_dir(spark, None, "personal-lines")
    return write_rating_lines(ratings, target, mode)
