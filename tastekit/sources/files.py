"""Text files: every line of a file or folder, with the name of the file it is in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ROW_BITS = 33  # what Spark's increasing ids leave for the rows of one task


def read_lines(spark: SparkSession, path: str, only: str | None = None) -> DataFrame:
    """The lines ``(file_name, line)`` of the text files at ``path``.

    LF, CR and CRLF end a line. Files whose names begin with '_' or '.' are
    skipped, and ``only`` narrows a folder down to the files with that name. A
    long file is read by several tasks. A missing path is an error.
    """
    reader = spark.read if only is None else spark.read.option("pathGlobFilter", only)
    return reader.text(path).select(_plain("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))


def _plain(name: str) -> Column:
    """A name that Spark gives as part of a URI, where a plus sign stands for itself."""
    return F.url_decode(F.replace(F.col(name), F.lit("+"), F.lit("%2B")))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines ``(line_id, line)`` of a text file, or of a folder of parts in the order of their names.

    A later line has a larger ``line_id``. The numbers have gaps: a file is
    read in blocks by several tasks, and each numbers its lines by itself, from
    the place of its block on.
    """
    rows = spark.read.text(path).select(
        _plain("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << ROW_BITS) - 1)).alias("row"), F.col("value").alias("line"),
    )
    # one row per block of a file, a hundred megabytes or so
    blocks = rows.select("file", "start").distinct().withColumn("block", F.row_number().over(Window.orderBy("file", "start")))
    return rows.join(blocks, ["file", "start"]).select((F.shiftleft(F.col("block").cast("long"), ROW_BITS) + F.col("row")).alias("line_id"), "line")


def has_file(spark: SparkSession, folder: str, name: str) -> bool:
    """Whether the folder holds a file of that name, be it empty or not."""
    return bool(spark.read.option("pathGlobFilter", name).text(folder).inputFiles())
