"""Games rendered back to PGN text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knightline.operators.ordering import with_ordinal

RESULTS = ("1-0", "0-1", "1/2-1/2", "*")


def tag_line(name: str, value: Column) -> Column:
    """``[Name "value"]``; null when ``value`` is null."""
    return F.concat(F.lit(f"[{name} \""), value, F.lit('"]'))


def numbered_moves(moves: Column) -> Column:
    """``1. w b 2. w b ...``: a number before every White ply; an odd last ply stands alone."""
    numbered = F.transform(
        moves,
        lambda m, i: F.when(i % 2 == 0, F.concat((F.floor(i / 2) + 1).cast("string"), F.lit(". "), m)).otherwise(m),
    )
    return F.array_join(numbered, " ")


def movetext_line(moves: Column, result: Column) -> Column:
    """Numbered moves, a space and the result; just the result when there are no moves."""
    return F.when(F.size(moves) > 0, F.concat(numbered_moves(moves), F.lit(" "), result)).otherwise(result)


def _present(value: Column) -> Column:
    return value.isNotNull() & (value != "")


def pgn_text() -> Column:
    """One game as PGN, with the fixed tag order and defaults of the store's export.

    Tags Event, Site (always ``?``), Date (``????.??.??`` when unknown), Round,
    White, Black and Result (``*`` when unknown), others ``?`` when null; then
    WhiteElo and BlackElo when known, ECO and TimeControl when not empty; a
    blank line and the movetext.
    """
    result = F.coalesce(F.col("Result"), F.lit("*"))
    q = F.lit("?")
    lines = F.array(
        tag_line("Event", F.coalesce(F.col("Event"), q)),
        tag_line("Site", q),
        tag_line("Date", F.coalesce(F.col("UTC_Date"), F.lit("????.??.??"))),
        tag_line("Round", F.coalesce(F.col("Round"), q)),
        tag_line("White", F.coalesce(F.col("White_Player"), q)),
        tag_line("Black", F.coalesce(F.col("Black_Player"), q)),
        tag_line("Result", result),
        tag_line("WhiteElo", F.col("White_Elo").cast("string")),
        tag_line("BlackElo", F.col("Black_Elo").cast("string")),
        F.when(_present(F.col("ECO")), tag_line("ECO", F.col("ECO"))),
        F.when(_present(F.col("Time_Control")), tag_line("TimeControl", F.col("Time_Control"))),
        F.lit(""),
        movetext_line(F.coalesce(F.col("Moves"), F.array().cast("array<string>")), result),
    )
    return F.array_join(F.filter(lines, lambda line: line.isNotNull()), "\n")


def export_pgn(games: DataFrame) -> DataFrame:
    """``pgn`` per stored game, repeats included."""
    return games.select(pgn_text().alias("pgn"))


def _seconds_time_control() -> Column:
    """A stored ``minutes+increment`` written back in seconds, as archives carry it."""
    parts = F.split(F.col("Time_Control"), r"\+", -1)
    minutes = F.get(parts, 0)
    ok = (F.size(parts) == 2) & F.col("Time_Control").rlike(r"^[0-9]+\+[0-9]+\z")
    seconds = (minutes.try_cast("decimal(36,0)") * 60).cast("decimal(38,0)").cast("string")
    return F.when(ok, F.concat(seconds, F.lit("+"), F.get(parts, 1))).otherwise(F.col("Time_Control"))


def roundtrip_pgn_text() -> Column:
    """One game as PGN that the clean-up job reads back into the same stored row.

    It writes the UTC date and time, the time control in seconds, a Site that
    keeps the ``lichess`` pool, and a result token the move reader drops.
    """
    pool = F.col("Rating_Type")
    site = F.when(pool == "lichess", F.lit("lichess")).otherwise(F.lit("?"))
    terminator = F.when(F.col("Result").isin(*RESULTS), F.col("Result")).otherwise(F.lit("*"))
    lines = F.array(
        F.when(F.col("Event").isNotNull(), tag_line("Event", F.col("Event"))),
        tag_line("Site", site),
        F.when(F.col("UTC_Date").isNotNull(), tag_line("UTCDate", F.col("UTC_Date"))),
        F.when(F.col("UTC_Time").isNotNull(), tag_line("UTCTime", F.col("UTC_Time"))),
        F.when(F.col("Round").isNotNull(), tag_line("Round", F.col("Round"))),
        F.when(F.col("White_Player").isNotNull(), tag_line("White", F.col("White_Player"))),
        F.when(F.col("Black_Player").isNotNull(), tag_line("Black", F.col("Black_Player"))),
        F.when(F.col("Result").isNotNull(), tag_line("Result", F.col("Result"))),
        tag_line("WhiteElo", F.col("White_Elo").cast("string")),
        tag_line("BlackElo", F.col("Black_Elo").cast("string")),
        F.when(F.col("ECO").isNotNull(), tag_line("ECO", F.col("ECO"))),
        F.when(F.col("Time_Control").isNotNull(), tag_line("TimeControl", _seconds_time_control())),
        F.lit(""),
        movetext_line(F.coalesce(F.col("Moves"), F.array().cast("array<string>")), terminator),
        F.lit(""),
    )
    return F.array_join(F.filter(lines, lambda line: line.isNotNull()), "\n")


def export_pgn_roundtrip(games: DataFrame) -> DataFrame:
    """``pgn`` per stored game that curation turns back into the stored row."""
    return games.select(roundtrip_pgn_text().alias("pgn"))


def export_player_games(games: DataFrame, player: str) -> DataFrame:
    """All games of one player, in either colour, as PGN with their place in date order.

    The order is ``UTC_Date``, ``UTC_Time`` (nulls last), then the text. The
    ordinal comes from a distributed sort, so a player with a great many games
    is not gathered on one task.
    """
    mine = games.filter((F.col("White_Player") == player) | (F.col("Black_Player") == player))
    rendered = mine.select("UTC_Date", "UTC_Time", pgn_text().alias("pgn"))
    order = [F.col("UTC_Date").asc_nulls_last(), F.col("UTC_Time").asc_nulls_last(), F.col("pgn").asc()]
    return with_ordinal(rendered, order, "ordinal").select("ordinal", "pgn")


# Reference SQL (DuckDB, over views named like the tables) stating what the exports above return.

_PGN_TEXT_SQL = """concat_ws(chr(10),
    '[Event "' || coalesce(Event, '?') || '"]',
    '[Site "?"]',
    '[Date "' || coalesce(UTC_Date, '????.??.??') || '"]',
    '[Round "' || coalesce(Round, '?') || '"]',
    '[White "' || coalesce(White_Player, '?') || '"]',
    '[Black "' || coalesce(Black_Player, '?') || '"]',
    '[Result "' || coalesce(Result, '*') || '"]',
    CASE WHEN White_Elo IS NOT NULL THEN '[WhiteElo "' || CAST(White_Elo AS VARCHAR) || '"]' END,
    CASE WHEN Black_Elo IS NOT NULL THEN '[BlackElo "' || CAST(Black_Elo AS VARCHAR) || '"]' END,
    CASE WHEN ECO IS NOT NULL AND ECO <> '' THEN '[ECO "' || ECO || '"]' END,
    CASE WHEN Time_Control IS NOT NULL AND Time_Control <> '' THEN '[TimeControl "' || Time_Control || '"]' END,
    '',
    CASE WHEN len(Moves) > 0
         THEN array_to_string(list_transform(Moves, lambda m, i: CASE WHEN i % 2 = 1 THEN CAST((i + 1) // 2 AS VARCHAR) || '. ' || m ELSE m END), ' ')
              || ' ' || coalesce(Result, '*')
         ELSE coalesce(Result, '*') END)"""

EXPORT_PGN_SQL = f"SELECT {_PGN_TEXT_SQL} AS pgn FROM game_store"

EXPORT_PLAYER_GAMES_SQL = f"""
WITH probe AS (
  SELECT White_Player AS player FROM game_store
  WHERE UTC_Date IS NOT NULL AND Event IS NOT NULL AND White_Player IS NOT NULL AND Black_Player IS NOT NULL
  ORDER BY UTC_Date ASC NULLS LAST, UTC_Time ASC NULLS LAST, Event ASC NULLS LAST, White_Player ASC NULLS LAST,
    Black_Player ASC NULLS LAST, Round ASC NULLS LAST, array_to_string(Moves, ' ') ASC NULLS LAST,
    Time_Control ASC NULLS LAST, Result ASC NULLS LAST, ECO ASC NULLS LAST, White_Elo ASC NULLS LAST,
    Black_Elo ASC NULLS LAST, Rating_Type ASC NULLS LAST
  LIMIT 1
), mine AS (
  SELECT UTC_Date, UTC_Time, {_PGN_TEXT_SQL} AS pgn FROM game_store, probe
  WHERE White_Player = probe.player OR Black_Player = probe.player
)
SELECT CAST(row_number() OVER (ORDER BY UTC_Date ASC NULLS LAST, UTC_Time ASC NULLS LAST, pgn ASC) AS BIGINT) AS ordinal, pgn
FROM mine
"""

