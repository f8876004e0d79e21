"""Lookups on the stored game table: exact matches and small samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def find_games(games: DataFrame, predicate: Column, n: int | None = None, order_by: Sequence[Column] | None = None) -> DataFrame:
    """Rows matching ``predicate``; at most ``n``, the first ``n`` in ``order_by`` when given.

    With an order, Spark plans the limit as a top-k per task plus a final merge,
    never a full sort.
    """
    matched = games.filter(predicate)
    if order_by:
        matched = matched.orderBy(*order_by)
    return matched.limit(n) if n is not None else matched


def find_by_event_and_players(games: DataFrame, event: str, white: str, black: str, order_by=None) -> DataFrame:
    """One game with exactly this event and these players; a null never matches."""
    cond = (F.col("Event") == event) & (F.col("White_Player") == white) & (F.col("Black_Player") == black)
    return find_games(games, cond, 1, order_by)


def find_by_players(games: DataFrame, white: str, black: str, order_by=None) -> DataFrame:
    """One game with exactly these players in these colours."""
    cond = (F.col("White_Player") == white) & (F.col("Black_Player") == black)
    return find_games(games, cond, 1, order_by)


def date_partition(date: str) -> tuple[str | None, str | None]:
    """The ``year`` and ``month`` partition values a ``yyyy.MM.dd`` date falls in."""
    parts = date.split(".")
    return parts[0], parts[1] if len(parts) > 1 else None


def find_by_players_and_date(games: DataFrame, white: str, black: str, date: str, order_by=None) -> DataFrame:
    """One game of these players on this UTC date.

    ``year`` and ``month`` derive from the date, so testing them too lets a
    partitioned store read only that month's folder and those of rows that were
    stored without a year or month.
    """
    year, month = date_partition(date)
    cond = (F.col("White_Player") == white) & (F.col("Black_Player") == black) & (F.col("UTC_Date") == date)
    cond = cond & (F.col("year").isNull() | (F.col("year") == year))
    cond = cond & (F.col("month").isNull() | (F.col("month") == month) if month is not None else F.col("month").isNull())
    return find_games(games, cond, 1, order_by)


def find_long_games(games: DataFrame, more_than: int = 100, n: int = 5, order_by=None) -> DataFrame:
    """Up to ``n`` games with more than ``more_than`` plies."""
    return find_games(games, F.col("Move_Count") > more_than, n, order_by)


def find_white_rated_above(games: DataFrame, elo: int = 2000, n: int = 5, order_by=None) -> DataFrame:
    """Up to ``n`` games where White is rated above ``elo``."""
    return find_games(games, F.col("White_Elo") > elo, n, order_by)


def find_black_rated_below(games: DataFrame, elo: int = 2000, n: int = 5, order_by=None) -> DataFrame:
    """Up to ``n`` games where Black is rated below ``elo``."""
    return find_games(games, F.col("Black_Elo") < elo, n, order_by)


def find_by_rating_type(games: DataFrame, rating_type: str = "otb", n: int = 5, order_by=None) -> DataFrame:
    """Up to ``n`` games of one rating pool."""
    return find_games(games, F.col("Rating_Type") == rating_type, n, order_by)


def find_with_time_control(games: DataFrame, n: int = 5, order_by=None) -> DataFrame:
    """Up to ``n`` games that carry a time control (an empty one counts)."""
    return find_games(games, F.col("Time_Control").isNotNull(), n, order_by)


def count_games(games: DataFrame) -> DataFrame:
    """One row: ``games``, every stored row counted."""
    return games.agg(F.count(F.lit(1)).cast("bigint").alias("games"))


def preview_games(games: DataFrame, n: int = 5, order_by=None) -> DataFrame:
    """The first ``n`` games, in ``order_by`` when given."""
    return find_games(games, F.lit(True), n, order_by)


def game_order() -> list[Column]:
    """A total order over distinct games, for reproducible lookups and samples."""
    return [
        F.col("UTC_Date").asc_nulls_last(),
        F.col("UTC_Time").asc_nulls_last(),
        F.col("Event").asc_nulls_last(),
        F.col("White_Player").asc_nulls_last(),
        F.col("Black_Player").asc_nulls_last(),
        F.col("Round").asc_nulls_last(),
        F.array_join("Moves", " ").asc_nulls_last(),
        F.col("Time_Control").asc_nulls_last(),
        F.col("Result").asc_nulls_last(),
        F.col("ECO").asc_nulls_last(),
        F.col("White_Elo").asc_nulls_last(),
        F.col("Black_Elo").asc_nulls_last(),
        F.col("Rating_Type").asc_nulls_last(),
    ]


# Reference SQL (DuckDB, over views named like the tables) stating what the queries above return.

COUNT_GAMES_SQL = """
SELECT CAST(count(*) AS BIGINT) AS games FROM game_store
"""

READ_GAMES_SQL = """
SELECT * FROM game_store
"""
