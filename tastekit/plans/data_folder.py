"""Load a folder of text files into typed tables: ratings, catalog, purchases, points and messages."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastekit.operators.catalog import latest_titles
from tastekit.runtime import output_dir, write_table
from tastekit.sources.books import parse_catalog_lines
from tastekit.sources.files import read_numbered_lines
from tastekit.sources.messages import label_messages
from tastekit.sources.movies import parse_movie_lines
from tastekit.sources.points import parse_point_lines
from tastekit.sources.purchases import parse_purchase_lines

LOADERS = {
    "movies.dat": parse_movie_lines,
    "books.csv": parse_catalog_lines,
    "purchases.csv": parse_purchase_lines,
    "points.txt": parse_point_lines,
}
MESSAGES = ("spam.txt", "ham.txt")


def load_data_folder(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load the six files of ``folder`` and report what each one gave.

    The files are ``movies.dat``, ``books.csv``, ``purchases.csv``,
    ``points.txt``, ``spam.txt`` and ``ham.txt``; each may also be a folder of
    parts. If one is missing, nothing is written. Writes a table for each file
    but one for both kinds of messages, the catalog with one title per isbn,
    and all unusable lines with their file name as ``quarantine``.

    Returns ``file_name``, ``n_lines`` in the text, ``n_invalid`` and the
    ``n_rows`` loaded.
    """
    lines = {name: read_numbered_lines(spark, os.path.join(folder, name)) for name in [*LOADERS, *MESSAGES]}
    out = output_dir(spark, out_dir, "data-folder")
    counts, rejected = [], []

    def report(name: str, rows: DataFrame, valid: DataFrame, invalid: DataFrame | None = None) -> None:
        """Count the loaded rows, and the lines that were valid or not."""
        sizes = [df.agg(F.count("*").alias("n")).scalar() if df is not None else F.lit(0) for df in (rows, valid, invalid)]
        counts.append(spark.range(1).select(
            F.lit(name).alias("file_name"), (sizes[1] + sizes[2]).cast("long").alias("n_lines"),
            sizes[2].cast("long").alias("n_invalid"), sizes[0].cast("long").alias("n_rows"),
        ))

    for name, parse in LOADERS.items():
        loaded = parse(lines[name].withColumn("file_name", F.lit(name))).write(f"{out}/{name.partition('.')[0]}")
        rows = write_table(latest_titles(loaded.valid), out, "catalog") if name == "books.csv" else loaded.valid
        report(name, rows, loaded.valid, loaded.rejected)
        rejected.append(loaded.rejected.select(F.lit(name).alias("file_name"), "line_id", "line", "reason"))
    for name in MESSAGES:
        said = label_messages(lines[name].withColumn("source", F.lit(name)))
        written = write_table(said, f"{out}/messages", f"source={name}")
        report(name, written, written)
    write_table(reduce(DataFrame.unionByName, rejected), out, "quarantine")
    return reduce(DataFrame.unionByName, counts)
