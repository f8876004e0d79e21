"""Header tags: ``[Name "value"]`` lines parsed into a map."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tag_entries(lines: Column) -> Column:
    """Array of ``struct(k, v)``, one per line that starts with ``[``, in line order.

    The name runs from after the bracket to the first space. The value is the
    text after the first double quote, up to the next one or the line end, so an
    escaped quote ends it early; a line without a double quote has a null value.
    """
    tag_lines = F.filter(lines, lambda line: line.startswith("["))
    return F.transform(
        tag_lines,
        lambda line: F.struct(
            F.substring_index(F.substring(line, 2, 1 << 30), " ", 1).alias("k"),
            F.when(line.contains('"'), F.substring_index(F.substring_index(line, '"', 2), '"', -1)).alias("v"),
        ),
    )


def sorted_entries(entries: Column) -> Column:
    """Entries as ``struct(k, i, v)`` sorted by name, then line position, with the native array sort."""
    return F.array_sort(F.transform(entries, lambda e, i: F.struct(e["k"].alias("k"), i.alias("i"), e["v"].alias("v"))))


def tags_from_sorted(ordered: Column) -> Column:
    """``map<string,string>`` from sorted entries; the last repeat of a name wins.

    An entry is kept when the next one in (name, position) order has another
    name, which is linear in the number of tags. Pass a column reference to a
    :func:`sorted_entries` column, so that the sort runs once per record.
    """
    last = F.filter(ordered, lambda e, i: F.coalesce(F.get(ordered, i + 1)["k"] != e["k"], F.lit(True)))
    return F.map_from_entries(F.transform(last, lambda e: F.struct(e["k"].alias("k"), e["v"].alias("v"))))


def tag(tags: Column, name: str) -> Column:
    """The value of one tag, or null when the tag is absent or has no quoted value."""
    return F.try_element_at(tags, F.lit(name))


def has_tag(tags: Column, name: str) -> Column:
    """Whether the record carries the tag at all, even without a value."""
    return F.map_contains_key(tags, F.lit(name))
