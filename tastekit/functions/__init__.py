"""Column expressions shared by the readers and operators."""

from tastekit.functions.hashing import md5_u32, ten_way_bucket
from tastekit.functions.text import (
    field,
    is_decimal_text,
    is_digits,
    is_finite_number_text,
    is_integer_text,
    split_literal,
    strip_ws,
)

__all__ = [
    "field",
    "is_decimal_text",
    "is_digits",
    "is_finite_number_text",
    "is_integer_text",
    "md5_u32",
    "split_literal",
    "strip_ws",
    "ten_way_bucket",
]
