"""Normalisation of record text and its split into lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "﻿"

# White space as Python's str.split() and str.strip() see it, listed as code
# points: tab to carriage return, U+001C to U+001F, space, U+0085, U+00A0,
# U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE_CLASS = (
    r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
WHITESPACE_RUN = "[" + WHITESPACE_CLASS + "]+"
NOT_WHITESPACE = "[^" + WHITESPACE_CLASS + "]"


def drop_byte_order_mark(text: Column) -> Column:
    """Remove a byte-order mark at the very start of the text."""
    return F.regexp_replace(text, "^" + BYTE_ORDER_MARK, "")


def drop_line_end_cr(text: Column) -> Column:
    """Turn CRLF line ends into LF; a lone CR is left as it is."""
    return F.regexp_replace(text, "\r\n", "\n")


def drop_every_cr(text: Column) -> Column:
    """Remove every carriage return."""
    return F.regexp_replace(text, "\r", "")


def record_text(pgn: Column) -> Column:
    """Record text as the parser reads it: no leading byte-order mark, LF line ends."""
    return drop_line_end_cr(drop_byte_order_mark(pgn))


def record_lines(pgn: Column) -> Column:
    """The record's lines, split at LF after normalisation (trailing empties kept)."""
    return F.split(record_text(pgn), "\n", -1)


def utf8_length(text: Column) -> Column:
    """Length of the text in UTF-8 bytes."""
    return F.octet_length(text).cast("bigint")


def newline_count(text: Column) -> Column:
    """Number of LF characters in the text."""
    return F.length(text) - F.length(F.regexp_replace(text, "\n", ""))

