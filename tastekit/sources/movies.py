"""The movie rating feed: ``user::movie::rating::ts`` text lines.

A line is valid when, after stripping edge white space, splitting on the
literal ``::`` gives at least four fields, fields 1, 2 and 4 are 64-bit
integers and field 3 is a finite number. Later fields are ignored. Blank
lines, the header and lines with another separator are rejected with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tastekit.functions import field, is_finite_number_text, is_integer_text, split_literal, strip_ws
from tastekit.sources.parsed import Parsed, split_on_reason

SEPARATOR = "::"

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("file_name", T.StringType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

CURRENT_RATING_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.DoubleType()), T.StructField("ts", T.LongType()),
    T.StructField("line_id", T.LongType()),
])
REJECT_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("line", T.StringType()), T.StructField("reason", T.StringType()),
])

RATING_COLUMNS = ["line_id", "file_name", "user_id", "item_id", "rating", "ts"]


def movie_fields(line: Column) -> Column:
    """The split fields of a stripped feed line."""
    return split_literal(strip_ws(line), SEPARATOR)


def movie_line_reason(parts: Column) -> Column:
    """Why a split line is invalid, or null when it is valid."""
    return (
        F.when(F.size(parts) < 4, F.lit("fewer than four fields"))
        .when(~is_integer_text(field(parts, 0)), F.lit("user is not an integer"))
        .when(~is_integer_text(field(parts, 1)), F.lit("item is not an integer"))
        .when(~is_finite_number_text(field(parts, 2)), F.lit("rating is not a finite number"))
        .when(~is_integer_text(field(parts, 3)), F.lit("ts is not an integer"))
    )


def flag_movie_lines(lines: DataFrame) -> DataFrame:
    """Add typed fields and a ``reason`` (null for valid lines) to raw feed lines."""
    parts = movie_fields(F.col("line"))
    return (
        lines.withColumn("_parts", parts)
        .withColumn("reason", movie_line_reason(F.col("_parts")))
        .withColumn("user_id", F.when(F.col("reason").isNull(), field(F.col("_parts"), 0).cast("bigint")))
        .withColumn("item_id", F.when(F.col("reason").isNull(), field(F.col("_parts"), 1).cast("bigint")))
        .withColumn("rating", F.when(F.col("reason").isNull(), field(F.col("_parts"), 2).cast("double")))
        .withColumn("ts", F.when(F.col("reason").isNull(), field(F.col("_parts"), 3).cast("bigint")))
        .drop("_parts")
    )


def parse_movie_lines(lines: DataFrame) -> Parsed:
    """Typed ratings ``(line_id, file_name, user_id, item_id, rating, ts)`` and rejected lines.

    Lines delivered twice stay separate rows; zero and out-of-range ratings are kept.
    """
    return split_on_reason(
        flag_movie_lines(lines), RATING_COLUMNS, ["line_id", "file_name", "line"]
    )


def movie_load_audit(lines: DataFrame) -> DataFrame:
    """Per feed file: lines received, loaded and rejected, and the arrival span.

    One aggregation over the flagged lines; partial aggregation runs before
    the shuffle, so a large file costs one row per map task.
    """
    flagged = flag_movie_lines(lines)
    return flagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("reason").isNull()).alias("n_valid"),
        F.count_if(F.col("reason").isNotNull()).alias("n_invalid"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def merge_latest_ratings(ratings: DataFrame) -> DataFrame:
    """One current rating per (user, item): greatest ``ts`` wins, ties to greatest ``line_id``.

    The winner is the maximum of a (ts, line_id, rating) struct, which is
    associative, commutative and idempotent: merging the same lines again, in
    any order or batching, gives the same table, and a late line with an older
    ``ts`` never replaces a newer rating.
    """
    latest = ratings.groupBy("user_id", "item_id").agg(
        F.max(F.struct("ts", "line_id", "rating")).alias("_w")
    )
    return latest.select(
        "user_id", "item_id", F.col("_w.rating").alias("rating"),
        F.col("_w.ts").alias("ts"), F.col("_w.line_id").alias("line_id"),
    )
