"""The result type shared by all readers: typed rows and quarantined rows of one input."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OUTCOME = "outcome"


class Parsed(NamedTuple):
    """Typed rows and quarantined rows of one input.

    ``tagged`` holds every row once, with the columns of both sides and an
    ``outcome`` of 'valid' or 'rejected'; ``valid`` and ``rejected`` are
    its two sides.
    """

    valid: DataFrame
    rejected: DataFrame
    tagged: DataFrame
    valid_cols: tuple[str, ...]
    rejected_cols: tuple[str, ...]

    def write(self, path: str, mode: str = "overwrite") -> Parsed:
        """Write both sides in one pass over the input and return them as written tables.

        The tagged rows are written partitioned by ``outcome``, so the input
        is read and parsed once for both tables, and reading one side back
        prunes to its own folder.
        """
        spark = self.tagged.sparkSession
        self.tagged.write.mode(mode).partitionBy(OUTCOME).parquet(path)
        written = spark.read.schema(self.tagged.schema).parquet(path)
        return _sides(written, self.valid_cols, self.rejected_cols)


def split_on_reason(flagged: DataFrame, valid_cols: list, rejected_cols: list) -> Parsed:
    """Split rows on a nullable ``reason`` column: null means valid.

    Validity is decided once per row in a single projection, where Spark
    evaluates the shared parse (split fields, checks, casts) once. The
    one-row ``inline`` after it keeps the optimizer from pushing the
    validity filter below that projection, which would re-derive the parse
    for every branch of the filter condition.
    """
    ok = F.col("reason").isNull()

    def kept(c: str):
        # a column of one side only is stored for that side's rows only
        if c in valid_cols and c not in rejected_cols:
            return F.when(ok, F.col(c)).alias(c)
        if c in rejected_cols and c not in valid_cols:
            return F.when(~ok, F.col(c)).alias(c)
        return F.col(c)

    cols = list(dict.fromkeys([*valid_cols, *rejected_cols]))
    outcome = F.when(ok, F.lit("valid")).otherwise(F.lit("rejected"))
    tagged = flagged.select(
        F.inline(F.array(F.struct(*[kept(c) for c in cols], "reason", outcome.alias(OUTCOME))))
    )
    return _sides(tagged, valid_cols, rejected_cols)


def _sides(tagged: DataFrame, valid_cols, rejected_cols) -> Parsed:
    valid = tagged.where(F.col(OUTCOME) == "valid").select(*valid_cols)
    rejected = tagged.where(F.col(OUTCOME) == "rejected").select(*rejected_cols, "reason")
    return Parsed(valid, rejected, tagged, tuple(valid_cols), tuple(rejected_cols))
