"""Tables kept current by streaming jobs, stored one folder per micro-batch.

A micro-batch writes only into ``<table>/batch_id=<n>``, with overwrite. When
a batch is replayed after a failure (the query checkpoint had not yet marked
it done), the replay replaces its own earlier attempt, so nothing is written
twice. Nothing older is ever rewritten, so a batch costs the same however
large the table has grown.

Running counts hold per-batch deltas that add up when the table is read. Tables
that are current by key are a :class:`tastekit.merged_table.MergedTable`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BATCH_COLUMN = "batch_id"


def batch_path(table_path: str, batch_id: int) -> str:
    """The folder that micro-batch ``batch_id`` owns under ``table_path``."""
    return os.path.join(table_path, f"{BATCH_COLUMN}={int(batch_id)}")


def write_batch(df: DataFrame, table_path: str, batch_id: int) -> None:
    """Write ``df`` as micro-batch ``batch_id`` of the table, replacing any earlier attempt."""
    df.write.mode("overwrite").parquet(batch_path(table_path, batch_id))


def read_batches(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """All micro-batches of the table with their ``batch_id``; empty before the first batch.

    ``schema`` is the row schema without ``batch_id``; it is given explicitly
    so that an empty table and a table of empty batches read the same way.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
    try:
        return spark.read.schema(full).option("basePath", table_path).parquet(table_path)
    except Exception as exc:  # the folder does not exist yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], full)
