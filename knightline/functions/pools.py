"""Rating pools: ``lichess``, ``online`` or ``otb``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POOLS = ("lichess", "online", "otb")


def has_clock_comment(pgn: Column) -> Column:
    """True when the record text carries a ``[%clk`` clock comment anywhere."""
    return pgn.contains("[%clk")


def rating_type(clock: Column, site: Column, event: Column) -> Column:
    """``lichess`` when ``clock`` holds or the site names lichess; else ``online`` when
    the event names it; else ``otb``. Never null.

    ``clock`` is a boolean column, normally :func:`has_clock_comment`; pass
    ``F.lit(False)`` to judge by the site and event alone.
    """
    lichess = F.coalesce(clock, F.lit(False)) | F.coalesce(F.lower(site).contains("lichess"), F.lit(False))
    online = F.coalesce(F.lower(event).contains("online"), F.lit(False))
    return F.when(lichess, F.lit("lichess")).when(online, F.lit("online")).otherwise(F.lit("otb"))
