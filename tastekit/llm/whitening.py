"""Whitening of embeddings: leading principal components, each scaled to variance 1.

Spark adds up the centred covariance over all distinct vectors. The driver only
gets a matrix of dimension by dimension, finds its leading eigenvectors and
sends them to the tasks, which project every vector.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastekit.llm.eigen import leading_eigenpairs
from tastekit.llm.nearest import whole_vectors
from tastekit.runtime import materialize, read_table

WHITENED = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def _rows(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype="<i8").reshape(len(column), -1)


def _sums(vectors: DataFrame) -> np.ndarray:
    """Exact sum of each dimension."""

    def add(batches):
        total = 0
        for pdf in batches:
            if len(pdf):
                total = total + _rows(pdf["v"]).sum(axis=0)
        if not np.isscalar(total):
            yield pd.DataFrame({"i": np.arange(len(total), dtype=np.int32), "s": total})

    found = vectors.mapInPandas(add, "i int, s long").groupBy("i").agg(F.sum("s").alias("s")).toPandas()
    return found.sort_values("i")["s"].to_numpy()


def _covariance(vectors: DataFrame, n: int, centre: np.ndarray, projection: np.ndarray | None = None) -> np.ndarray:
    """Mean product of each pair of dimensions, centred first, and projected if a projection is given.

    Each task adds up its own matrix, so what is shuffled depends on the number of tasks and not of rows.
    """
    width = len(centre) if projection is None else projection.shape[1]
    upper = np.triu_indices(width)

    def add(batches):
        total = np.zeros((width, width))
        for pdf in batches:
            y = _rows(pdf["v"]) - centre
            y = y if projection is None else y @ projection
            total += y.T @ y
        yield pd.DataFrame({"i": upper[0].astype(np.int32), "j": upper[1].astype(np.int32), "s": total[upper]})

    found = vectors.mapInPandas(add, "i int, j int, s double").groupBy("i", "j").agg(F.sum("s").alias("s")).toPandas()
    matrix = np.zeros((width, width))
    matrix[found["i"], found["j"]] = found["s"] / n
    return matrix + np.triu(matrix, 1).T


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256) -> DataFrame:
    """Each vector's coordinates on the leading ``components``, in units of their standard deviation.

    Vectors ``(vec_id, embedding)`` are first rounded down to whole numbers of
    1/``scale``. Mean, covariance and components come from each distinct
    vector once, so copies weigh nothing, but every row gets its result.
    Vectors that are null or empty, hold null or non-finite components, or
    differ in size from the most frequent size are left out, as are rows
    without a ``vec_id``. Directions without variance are no components, so
    fewer than two distinct vectors give no row. Repeated rows stay.

    Returns one row per vector and component: ``n`` distinct vectors,
    ``deviation`` (squared distance to the mean, times n squared, exact),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the covariance of the whitened data is from
    the identity at most).
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, scale)
    distinct = materialize(whole.select("v").distinct(), "distinct-vectors")
    n = distinct.count()
    if not n:
        return spark.createDataFrame([], WHITENED)
    fit = distinct.coalesce(spark.sparkContext.defaultParallelism)
    sums = _sums(fit)
    centre = sums / n
    covariance = _covariance(fit, n, centre)
    variance = float(np.trace(covariance))
    values, directions = leading_eigenpairs(covariance, components)
    real = values > variance * len(centre) * np.finfo(np.float64).eps
    if not real.any():
        return spark.createDataFrame([], WHITENED)
    projection = directions[:, real] / np.sqrt(values[real])
    error = float(np.abs(_covariance(fit, n, centre, projection) - np.eye(projection.shape[1])).max())
    squares = sum(int(s) ** 2 for s in sums)

    def project(batches):
        for pdf in batches:
            x = _rows(pdf["v"])
            products = (x @ sums).tolist()
            yield pd.DataFrame({
                "vec_id": pdf["vec_id"],
                "deviation": [Decimal(n * n * own - 2 * n * both + squares) for own, both in zip(pdf["squares"].tolist(), products)],
                "whitened": list((x - centre) @ projection),
            })

    projected = whole.mapInPandas(project, "vec_id long, deviation decimal(38,0), whitened array<double>")
    shares = F.array(*[F.lit(float(v / variance)) for v in values[real]])
    return projected.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their four leading components."""
    return whiten(read_table(spark, data_dir, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
