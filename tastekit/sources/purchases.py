"""The purchase file: ``customer,product,amount`` text lines, no quoting.

A line is valid when splitting it on ',' gives at least three fields and the
third, trimmed, is a plain decimal number. Customer and product are kept
exactly as written; the amount is rounded half away from zero to cents and
held as a decimal, so totals do not depend on how rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastekit.functions import field, is_decimal_text, split_literal, strip_ws
from tastekit.sources.parsed import Parsed, split_on_reason

PURCHASE_COLUMNS = ["line_id", "customer", "product", "amount"]


def parse_purchase_lines(lines: DataFrame, scale: int = 2) -> Parsed:
    """Typed purchases ``(line_id, customer, product, amount decimal(18, scale))``.

    Repeated purchases stay separate rows; fields after the third are ignored.
    A product name with a comma shifts a word into the amount field and so
    lands in the rejected table, as do headers, blank lines and missing amounts.
    """
    parts = split_literal(F.col("line"), ",")
    amount_text = strip_ws(field(F.col("_parts"), 2))
    flagged = (
        lines.withColumn("_parts", parts)
        .withColumn(
            "reason",
            F.when(F.size("_parts") < 3, F.lit("fewer than three fields")).when(
                ~is_decimal_text(amount_text) | amount_text.isNull(), F.lit("amount is not a decimal")
            ),
        )
        .withColumn(
            "amount",
            F.when(
                F.col("reason").isNull(),
                F.round(_first_digits(amount_text, scale + 1).try_cast(f"decimal(38,{scale + 1})"), scale)
                .try_cast(f"decimal(18,{scale})"),
            ),
        )
        .withColumn(
            "reason",
            F.coalesce(
                "reason", F.when(F.col("amount").isNull(), F.lit("amount out of range"))
            ),
        )
        .withColumn("customer", field(F.col("_parts"), 0))
        .withColumn("product", field(F.col("_parts"), 1))
        .drop("_parts")
    )
    return split_on_reason(flagged, PURCHASE_COLUMNS, ["line_id", "line"])


def _first_digits(text, fraction_digits: int):
    """The number text cut after ``fraction_digits`` fraction digits.

    Rounding half away from zero to ``n`` places depends only on the digit
    at place ``n + 1``, so cutting there first keeps the rounding exact for
    any number of written digits (a cast to a fixed scale would round once
    already and could round twice).
    """
    return F.regexp_extract(text, rf"\A[+-]?[0-9]+(\.[0-9]{{0,{fraction_digits}}})?", 0)
