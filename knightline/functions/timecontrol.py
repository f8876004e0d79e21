"""TimeControl tag values brought to ``minutes+increment`` text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from knightline.functions.numbers import floor_div

BASE_UNITS = ("seconds", "minutes", "auto")


def _int_text(digits: Column) -> Column:
    """Digits as an integer written without leading zeros (any length)."""
    return F.regexp_replace(digits, r"^0+(?=[0-9])", "")


def normalize_time_control(raw: Column, base_unit: str = "seconds", has_utc_date: Column | None = None) -> Column:
    """Ordered rules; the first whose test holds decides, and a failure in it gives null.

    1. null, empty, ``-`` or ``?``: null.
    2. ``B+I`` of digits: ``B div 60`` (or ``B`` when the base is in minutes) ``+ I``.
    3. contains ``/``: the second ``/`` field before the first ``:`` is seconds ``S``: ``S div 60 +0``.
    4. digits then ``min``: those minutes ``+`` the digits before the first ``sec``, else 0.
    5. only digits ``N``: ``N div 60 +0``.
    6. anything else: null.

    ``base_unit`` is ``seconds`` (the default reading), ``minutes``, or ``auto``:
    minutes when the record has no UTCDate tag and ``B < 180``.
    """
    if base_unit not in BASE_UNITS:
        raise ValueError(f"base_unit must be one of {BASE_UNITS}")
    tc = F.lower(raw)

    # Rule 2: only digits and '+', with at least one of each.
    plus_fields = F.split(tc, r"\+", -1)
    plus_test = tc.contains("+") & ~tc.contains("/") & F.regexp_replace(tc, r"\+", "").rlike(r"^[0-9]+\z")
    b_text = F.get(plus_fields, 0)
    i_text = F.get(plus_fields, 1)
    plus_ok = (F.size(plus_fields) == 2) & (b_text != "") & (i_text != "")
    b = b_text.try_cast("bigint")
    i = i_text.try_cast("bigint")
    base_seconds = floor_div(b, 60).cast("string")
    base_minutes = b.cast("string")
    if base_unit == "seconds":
        base = base_seconds
    elif base_unit == "minutes":
        base = base_minutes
    else:
        if has_utc_date is None:
            raise ValueError("base_unit='auto' needs has_utc_date")
        base = F.when(~has_utc_date & (b < 180), base_minutes).otherwise(base_seconds)
    plus_value = F.when(plus_ok, F.concat(base, F.lit("+"), i.cast("string")))

    # Rule 3: a moves/seconds notation such as 40/7200:3600.
    main_part = F.get(F.split(tc, ":", -1), 0)
    seconds_text = F.get(F.split(main_part, "/", -1), 1)
    seconds = F.regexp_extract(seconds_text, r"^(?U)\s*([+-]?[0-9]+)\s*$", 1)
    slash_value = F.when(
        seconds_text.rlike(r"^(?U)\s*[+-]?[0-9]+\s*$"),
        F.concat(floor_div(seconds.try_cast("bigint"), 60).cast("string"), F.lit("+0")),
    )

    # Rule 4: free text with minutes and optional seconds.
    minute_test = tc.rlike(r"(?U)[0-9]+\s*min")
    minutes = _int_text(F.regexp_extract(tc, r"(?U)([0-9]+)\s*min", 1))
    sec = F.regexp_extract(tc, r"(?U)([0-9]+)\s*sec", 1)
    minute_value = F.concat(minutes, F.lit("+"), F.when(sec != "", _int_text(sec)).otherwise(F.lit("0")))

    # Rule 5: a bare number of seconds.
    digits_test = tc.rlike(r"^[0-9]+\z")
    digits_value = F.concat(floor_div(tc.try_cast("bigint"), 60).cast("string"), F.lit("+0"))

    return (
        F.when(tc.isNull() | tc.isin("", "-", "?"), F.lit(None).cast("string"))
        .when(plus_test, plus_value)
        .when(tc.contains("/"), slash_value)
        .when(minute_test, minute_value)
        .when(digits_test, digits_value)
        .otherwise(F.lit(None).cast("string"))
    )
