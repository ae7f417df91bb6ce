"""Message files: one message per line, one file per class."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The class label that each message file carries.
DEFAULT_LABELS = {"spam.txt": 1.0, "ham.txt": 0.0}


def label_messages(lines: DataFrame, labels: Mapping[str, float] = DEFAULT_LABELS) -> DataFrame:
    """One labelled message per line: ``(doc_id, text, label)``.

    ``lines`` has ``line_id``, ``source`` (the file) and ``line``. Every line
    is kept, empty ones included, and the text is not changed. Lines from a
    file not named in ``labels`` get a null label.
    """
    label = F.lit(None).cast("double")
    for source, value in labels.items():
        label = F.when(F.col("source") == source, F.lit(float(value))).otherwise(label)
    return lines.select(
        F.col("line_id").alias("doc_id"), F.col("line").alias("text"), label.alias("label")
    )
