"""Strict text-to-integer reading."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SIGNED_DIGITS = r"^(?U)\s*([+-]?[0-9]+)\s*$"


def parse_int(text: Column) -> Column:
    """Optional white space and sign around ASCII digits that fit 32 bits; else null.

    ``'1500'`` and ``' 12 '`` read as numbers; ``'?'``, ``'2100.0'``, ``''`` and
    null give null.
    """
    digits = F.regexp_extract(text, _SIGNED_DIGITS, 1)
    return F.when(text.rlike(_SIGNED_DIGITS), digits.try_cast("int"))


def floor_div(value: Column, divisor: int) -> Column:
    """Integer division rounding toward negative infinity, as Python's ``//``."""
    exact_multiple = value - F.pmod(value, F.lit(divisor))
    return F.call_function("div", exact_multiple, F.lit(divisor))
