"""The book feeds: the rating table, the ``isbn;title;...`` catalog and the shortlist.

Ratings arrive as typed rows that still need checking; the catalog and the
shortlist arrive as raw text lines. Each reader returns valid and rejected
rows, so a bad row is set aside with a reason instead of stopping the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastekit.functions import field, is_finite_number_text, is_integer_text, split_literal, strip_ws
from tastekit.sources.parsed import Parsed, split_on_reason

RATING_COLUMNS = ["user_id", "isbn", "rating", "ts"]

# Nine ASCII digits followed by a check digit or X (either case).
ISBN10_PATTERN = r"\A[0-9]{9}[0-9Xx]\z"

# What may surround a rating line and its fields.
LINE_PADDING = " \t\r"


def clean_book_ratings(ratings: DataFrame) -> Parsed:
    """Usable ratings ``(user_id, isbn, rating, ts)`` with the isbn stripped of edge white space.

    Rows with a null isbn, or a null or NaN rating, are rejected. Zero ratings
    ("seen, not rated"), out-of-range ratings, repeats and re-rates are kept;
    ``ts`` may be null. Case and hyphens in the isbn are kept as given.
    """
    flagged = ratings.withColumn("isbn", strip_ws("isbn")).withColumn(
        "reason",
        F.when(F.col("isbn").isNull(), F.lit("isbn is null"))
        .when(F.col("rating").isNull(), F.lit("rating is null"))
        .when(F.isnan("rating"), F.lit("rating is NaN")),
    )
    # columns here are typed already, so plain filters on them can be pushed into the scan
    usable = F.col("isbn").isNotNull() & F.col("rating").isNotNull() & ~F.isnan("rating")
    valid = ratings.where(usable).withColumn("isbn", strip_ws("isbn")).select(*RATING_COLUMNS)
    return split_on_reason(flagged, RATING_COLUMNS, RATING_COLUMNS)._replace(valid=valid)


def flag_catalog_lines(lines: DataFrame, sep: str = ";") -> DataFrame:
    """Catalog lines with ``isbn``, ``title`` and a ``reason`` (null when valid)."""
    parts = split_literal(strip_ws("line"), sep)
    isbn = strip_ws(field(F.col("_parts"), 0))
    return (
        lines.withColumn("_parts", parts)
        .withColumn(
            "reason",
            F.when(F.size("_parts") < 2, F.lit("no title field")).when(
                ~isbn.rlike(ISBN10_PATTERN), F.lit("first field is not an ISBN-10")
            ),
        )
        .withColumn("isbn", isbn)
        .withColumn("title", field(F.col("_parts"), 1))
        .drop("_parts")
    )


def parse_catalog_lines(lines: DataFrame, sep: str = ";") -> Parsed:
    """Valid catalog lines ``(line_id, isbn, title)`` and rejected lines.

    The title is the second field as split, so it ends at the next separator
    and keeps inner and edge spaces. A later line for the same isbn is kept
    here; :func:`tastekit.operators.catalog.latest_titles` picks one per isbn.
    """
    return split_on_reason(
        flag_catalog_lines(lines, sep), ["line_id", "isbn", "title"], ["line_id", "line"]
    )


def parse_shortlist(shortlist: DataFrame, sep: str = ",") -> DataFrame:
    """The questionnaire's books ``(slot, isbn, description)``.

    The line is stripped and split on ``sep``; the isbn is trimmed and the
    description is the second field exactly as split, leading space included.
    """
    parts = split_literal(strip_ws("line"), sep)
    return shortlist.select(
        F.col("slot").cast("int").alias("slot"),
        strip_ws(field(parts, 0)).alias("isbn"),
        field(parts, 1).alias("description"),
    )


def parse_rating_lines(lines: DataFrame, sep: str = ";") -> Parsed:
    """Typed ratings ``(file_name, user_id, isbn, rating, ts)`` from ``user;isbn;rating[;ts]`` lines.

    Spaces, tabs and CR around the line and around each field don't count. A
    line is valid when it has a 64-bit integer user, an isbn, a finite rating
    and, if there is a fourth field, an integer ``ts``. Later fields are
    ignored. Headers, blank lines, quoted fields and lines with another
    separator are rejected with a reason. Repeated lines stay.
    """

    def part(i: int) -> Column:
        return F.trim(field(F.col("_parts"), i), F.lit(LINE_PADDING))

    flagged = lines.withColumn("_parts", split_literal("line", sep)).withColumn(
        "reason",
        F.when(F.size("_parts") < 3, F.lit("fewer than three fields"))
        .when(~is_integer_text(part(0)), F.lit("user is not an integer"))
        .when(part(1) == "", F.lit("isbn is empty"))
        .when(~is_finite_number_text(part(2)), F.lit("rating is not a finite number"))
        .when((F.size("_parts") > 3) & ~is_integer_text(part(3)), F.lit("ts is not an integer")),
    )
    ok = F.col("reason").isNull()
    typed = flagged.withColumns({
        "user_id": F.when(ok, part(0).cast("bigint")), "isbn": F.when(ok, part(1)),
        "rating": F.when(ok, part(2).cast("double")), "ts": F.when(ok, part(3).cast("bigint")),
    })
    return split_on_reason(typed, ["file_name", *RATING_COLUMNS], ["file_name", "line"])
