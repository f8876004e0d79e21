"""Game dates written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_date(text: Column) -> Column:
    """The date in ``yyyy.MM.dd`` text; null unless it is a valid calendar date."""
    return F.when(text.rlike(r"^[0-9]{4}\.[0-9]{2}\.[0-9]{2}\z"), F.try_to_date(text, "yyyy.MM.dd"))


def game_day() -> Column:
    """``UTC_Date`` as a calendar date."""
    return calendar_date(F.col("UTC_Date"))
