"""Text sinks: ratings written as ``user;isbn;rating;ts`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rating_lines(ratings: DataFrame, sep: str = ";") -> DataFrame:
    """One ``line`` per rating: user, isbn, the rating as an integer, and ts."""
    return ratings.select(
        F.concat_ws(
            sep,
            F.col("user_id").cast("string"),
            F.col("isbn"),
            F.col("rating").cast("bigint").cast("string"),
            F.col("ts").cast("string"),
        ).alias("line")
    )


def write_rating_lines(ratings: DataFrame, path: str, mode: str = "ignore") -> DataFrame:
    """Write ratings as a text folder at ``path`` and return the lines.

    With mode 'ignore' (the default) an existing folder is left untouched;
    'overwrite' replaces it. The lines read back with
    :func:`tastekit.plans.rating_files.load_text_ratings` give the ratings again.
    """
    lines = rating_lines(ratings)
    lines.write.mode(mode).text(path)
    return lines
