"""Text checks and splitting as JVM-side column expressions.

Spark's ``rlike`` searches rather than matches, and ``$`` also matches before
a final line break, so every pattern here is anchored with ``\\A`` and ``\\z``.
Spark's one-argument ``trim`` removes spaces only; ``strip_ws`` also removes tabs, CR, LF, FF and VT.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional minus sign and ASCII digits: user, item and time fields.
INTEGER_PATTERN = r"\A-?[0-9]+\z"
# Optional sign, digits, optional fraction: money amounts.
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
# Optional sign, digits with optional fraction, optional exponent: ratings and coordinates.
NUMBER_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# ASCII digits only, no sign or white space: questionnaire answers.
DIGITS_PATTERN = r"\A[0-9]+\z"


# The white space that ``strip_ws`` removes: space, tab, LF, CR, FF and VT.
WHITESPACE = " \t\n\r\f\u000b"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space (space, tab, CR, LF, FF, VT).

    A plain character trim, not a regular expression, since it runs on
    every raw line.
    """
    return F.trim(_col(col), F.lit(WHITESPACE))


def split_literal(col: Column | str, sep: str) -> Column:
    """Split on the literal separator ``sep``, keeping empty and trailing fields."""
    return F.split(_col(col), re.escape(sep), -1)


def field(parts: Column, index: int) -> Column:
    """The 0-based field ``index`` of a split array, or null when it is missing."""
    return F.get(parts, index)


def is_integer_text(col: Column | str) -> Column:
    """True when the text is an optional '-' and ASCII digits that fit in 64 bits."""
    c = _col(col)
    return c.rlike(INTEGER_PATTERN) & c.try_cast("bigint").isNotNull()


def is_decimal_text(col: Column | str) -> Column:
    """True when the text is a plain decimal number: sign, digits, optional fraction."""
    return _col(col).rlike(DECIMAL_PATTERN)


def is_finite_number_text(col: Column | str) -> Column:
    """True when the text is a decimal number, optionally with exponent, that is finite.

    NaN and infinity spellings fail the pattern; an exponent so large that the
    double overflows fails the finiteness check.
    """
    c = _col(col)
    as_double = c.try_cast("double")
    return (
        c.rlike(NUMBER_PATTERN)
        & as_double.isNotNull()
        & (F.abs(as_double) < F.lit(float("inf")))
    )


def is_digits(col: Column | str) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return _col(col).rlike(DIGITS_PATTERN)


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
