"""Session-level helpers: reading tables by name and finding shared scratch space.

Intermediate tables, saved models and streaming state live under the folder
that the cluster names in ``spark.checkpoint.dir``. That folder is shared by
all executors, so a lost executor never loses a written table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``, with a declared ``schema`` if given."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(os.path.join(data_dir, f"{name}.parquet"))


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured for this session.

    ``spark.checkpoint.dir`` is read from the session. When it is unset and
    Spark runs in local mode, a fresh folder under the system temporary
    directory is created and registered; on a cluster an unset value is an
    error, because a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        import tempfile

        root = tempfile.mkdtemp(prefix="tastekit-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.removeprefix("file:")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder for an intermediate table."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    Used where a result must stay fixed for the rest of a run (for example an
    id mapping that later steps join against) and where lineage should be cut.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def output_dir(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """``out_dir`` when given, else a new folder for ``job`` under the checkpoint folder."""
    return out_dir if out_dir else scratch_path(spark, job)


def write_table(df: DataFrame, out_dir: str, name: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as the Parquet table ``out_dir/name`` and return the written table.

    Reading the written table back means callers continue from durable data
    rather than recomputing the lineage that produced it.
    """
    path = os.path.join(out_dir, name)
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
