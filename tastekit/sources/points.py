"""Point files: three numbers per line separated by single spaces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastekit.functions import is_finite_number_text
from tastekit.sources.parsed import Parsed, split_on_reason

# Optional sign, digits, optional fraction, optional exponent.
COORDINATE = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def parse_point_lines(lines: DataFrame, dims: int = 3, sep: str = " ") -> Parsed:
    """Valid points ``(line_id, features array<double>)`` and rejected lines.

    The line is split on the single separator character, so a trailing or
    doubled space makes an empty token and the line invalid; tabs are not
    separators. Every token must be a finite number ('nan' is not).
    """
    tokens = F.split(F.col("line"), sep, -1)
    flagged = (
        lines.withColumn("_tokens", tokens)
        .withColumn(
            "reason",
            F.when(F.size("_tokens") != dims, F.lit(f"not {dims} tokens")).when(
                ~F.forall("_tokens", lambda t: t.rlike(COORDINATE) & is_finite_number_text(t)), F.lit("token is not a finite number")
            ),
        )
        .withColumn(
            "features", F.when(F.col("reason").isNull(), F.transform("_tokens", lambda t: t.cast("double")))
        )
        .drop("_tokens")
    )
    return split_on_reason(flagged, ["line_id", "features"], ["line_id", "line"])
