"""Labelled feature vectors for the tree and forest classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastekit.sources.parsed import Parsed, split_on_reason


def validate_examples(examples: DataFrame, dims: int = 4, labels=(0.0, 1.0)) -> Parsed:
    """Usable examples with a ``role`` ('train' when labelled, 'score' when not).

    An example is usable when ``features`` has exactly ``dims`` elements, none
    null or NaN, and its label is null or one of ``labels``. Copied rows under
    a new id stay separate. Unusable rows are rejected with a reason.
    """
    feats = F.col("features")
    flagged = examples.withColumn(
        "reason",
        F.when(F.size(feats) != dims, F.lit(f"not {dims} features"))
        .when(F.exists(feats, lambda x: x.isNull() | F.isnan(x)), F.lit("null or NaN feature"))
        .when(
            F.col("label").isNotNull() & ~F.col("label").isin(*[float(v) for v in labels]),
            F.lit("unknown label"),
        ),
    ).withColumn("role", F.when(F.col("label").isNull(), F.lit("score")).otherwise(F.lit("train")))
    return split_on_reason(
        flagged, ["example_id", "label", "features", "role"], ["example_id", "label", "features"]
    )
