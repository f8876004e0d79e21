"""Movetext: the lines after the tags, cut into move tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from knightline.functions.text import NOT_WHITESPACE, WHITESPACE_RUN

RESULTS = ["1-0", "0-1", "1/2-1/2", "*"]

_COMMENT = r"\{[^}]*\}"

# A token starting with one of these characters is a move number, a result or a comment piece.
_DROPPED_FIRST = list("0123456789{}")


def movetext_start(lines: Column) -> Column:
    """1-based index of the first non-blank line that is not a tag line; 0 when none."""
    starts = F.transform(lines, lambda line: (~line.startswith("[")) & line.rlike(NOT_WHITESPACE))
    return F.array_position(starts, F.lit(True)).cast("int")


def movetext(lines: Column, start: Column | None = None) -> Column:
    """Lines from the first non-blank line that is not a tag line to the end, joined by spaces."""
    first = movetext_start(lines) if start is None else start
    return F.when(first > 0, F.array_join(F.slice(lines, first, F.size(lines)), " ")).otherwise(F.lit(""))


def move_tokens(lines: Column, start: Column | None = None) -> Column:
    """Move tokens by the default rules.

    Brace comments are deleted without leaving a space, the text is split on
    white space, and a token is dropped when it starts with a digit, ``{`` or
    ``}``, contains ``[%clk``, or is a result. NAGs, parentheses and variation
    moves stay in order.
    """
    text = F.regexp_replace(movetext(lines, start), _COMMENT, "")
    tokens = F.split(text, WHITESPACE_RUN)
    return F.filter(
        tokens,
        lambda t: (t != "") & ~F.substring(t, 1, 1).isin(*_DROPPED_FIRST) & ~t.contains("[%clk") & ~t.isin(*RESULTS),
    )


def outside_variations(text: Column) -> Column:
    """``text`` with a space for every variation; one that is never closed runs to the end.

    The fold goes over the stretches between parentheses, not over moves, so a
    long game without variations is a single step.
    """
    start = F.struct(F.lit(0).alias("depth"), F.lit("").alias("kept"))

    def step(acc: Column, piece: Column) -> Column:
        opens, closes = piece.startswith("("), piece.startswith(")")
        depth = F.when(opens, acc["depth"] + 1).when(closes, F.greatest(acc["depth"] - 1, F.lit(0))).otherwise(acc["depth"])
        rest = F.when(closes, F.substring(piece, 2, 1 << 30)).otherwise(piece)
        return F.struct(depth.alias("depth"), F.when(depth == 0, F.concat(acc["kept"], F.lit(" "), rest)).otherwise(acc["kept"]).alias("kept"))

    return F.aggregate(F.split(text, r"(?=[()])"), start, step)["kept"]


def bare_move(token: Column) -> Column:
    """A token without its move number, castling written with the letter O."""
    unnumbered = F.regexp_replace(token, r"^[0-9]+\.+", "")
    return F.regexp_replace(F.regexp_replace(unnumbered, r"^0-0-0", "O-O-O"), r"^0-0", "O-O")


def is_move(token: Column) -> Column:
    """Whether a :func:`bare_move` is a move: not empty, an annotation code, a number or a result."""
    return ~token.rlike(r"^(\$[0-9]+|[0-9]+\.*)?\z") & ~token.isin(*RESULTS)


def mainline_tokens(lines: Column, start: Column | None = None) -> Column:
    """Main-line move tokens.

    Brace comments become a space, parenthesised variations are dropped at any
    depth, move-number prefixes (``1.e4``, ``12...Nf6``) are cut off, ``0-0`` and
    ``0-0-0`` become ``O-O`` and ``O-O-O``, and NAGs, bare move numbers and
    results are dropped.
    """
    text = outside_variations(F.regexp_replace(movetext(lines, start), _COMMENT, " "))
    return F.filter(F.transform(F.split(text, WHITESPACE_RUN), bare_move), is_move)


# Stand in for the white space and parentheses of a comment, and for the start of a move.
_NOTE, _MOVE = "\x01", "\x02"


def annotated_mainline(lines: Column, start: Column | None = None) -> Column:
    """The moves of :func:`mainline_tokens`, each followed by its comments.

    A move owns the comments between it and the next main-line move, outside
    variations. Each comment first becomes a single token without parentheses, so
    variations and white space are read as before. :func:`written_move` and
    :func:`last_note` take the entries apart.
    """
    text = movetext(lines, start)
    between = F.split(text, _COMMENT, -1)
    comments = F.regexp_extract_all(text, F.lit(_COMMENT), 0)
    spacing = "[()" + WHITESPACE_RUN[1:-2] + "]"

    def with_comment(before: Column, comment: Column) -> Column:
        token = F.concat(F.lit(" " + _NOTE), F.regexp_replace(comment, spacing, _NOTE), F.lit(" "))
        return F.concat(before, F.coalesce(token, F.lit("")))

    marked = F.array_join(F.zip_with(between, comments, with_comment), "")
    tokens = F.transform(F.split(outside_variations(marked), WHITESPACE_RUN), bare_move)
    parts = F.transform(tokens, lambda t: F.when(t.startswith(_NOTE), t).when(is_move(t), F.concat(F.lit(_MOVE), t)).otherwise(""))
    moves = F.split(F.array_join(parts, ""), _MOVE, -1)
    return F.slice(moves, F.lit(2), F.size(moves))


def written_move(entry: Column) -> Column:
    """The move of an :func:`annotated_mainline` entry."""
    return F.substring_index(entry, _NOTE, 1)


def last_note(entry: Column, name: str) -> Column:
    """What the last ``[%name ...]`` of an :func:`annotated_mainline` entry holds; null when it has none."""
    found = F.regexp_extract_all(entry, F.lit(rf"\[%{name}{_NOTE}([^\]]*)\]"), 1)
    return F.try_element_at(found, F.lit(-1))


def clock_seconds(clock: Column) -> Column:
    """``h:mm:ss`` in seconds, which may have decimals; null for any other form."""
    h, m, s = (F.get(F.split(clock, ":"), k).try_cast("double") for k in range(3))
    return F.when(clock.rlike(r"^[0-9]+:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"), h * 3600 + m * 60 + s)


def pawns(value: Column) -> Column:
    """An evaluation in pawns; null for a mate or any other form."""
    return F.when(value.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z"), value.try_cast("double"))


def mate_in(value: Column) -> Column:
    """The moves to mate in ``#n``, negative when Black mates; null for any other form."""
    return F.when(value.rlike(r"^#[+-]?[0-9]+\z"), F.substring(value, 2, 1 << 30).try_cast("int"))
