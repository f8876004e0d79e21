"""Jobs that study stored and curated games and write what they find beside their result."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knightline.operators import missing_openings, positions, records
from knightline.operators.earlier_ratings import rating_at_game
from knightline.session import written_copy
from knightline.sources import player_lookup, store

logger = logging.getLogger(__name__)


def fill_missing_openings(games: DataFrame, path: str, min_games: int = 10) -> DataFrame:
    """Infer the opening of every game without a code, and write the games with their openings filled in.

    ``path`` gets the games under ``games``, in the layout of the game table, and under
    ``recovery`` how often the opening of a game with a code is found again when its
    code is hidden. Returns the inferred openings.
    """
    games = written_copy(games, "curated-games")
    inferred = written_copy(missing_openings.infer_missing_openings(games, min_games), "inferred-openings")
    store.write_games(missing_openings.fill_openings(games, inferred), f"{path}/games")
    missing_openings.hidden_opening_recovery(games, min_games=min_games).write.parquet(f"{path}/recovery")
    return inferred


def count_positions(games: DataFrame, path: str) -> DataFrame:
    """How many games reach each position; the games that can't be replayed to their end are written to ``path``."""
    replayed = written_copy(positions.replay_games(games), "replayed-games")
    positions.unplayable_moves(replayed).write.parquet(path)
    return positions.positions_reached(replayed)


def trace_records(landed: DataFrame, shown: int | None = None) -> DataFrame:
    """Trace every record through curation, and log the trace of record ``shown`` to be read.

    Without ``shown`` the record with the smallest id among the dropped ones is logged.
    """
    traced = written_copy(records.trace_records(landed), "record-traces")
    if shown is None:
        shown = traced.where("status <> 'kept'").agg(F.min("record_id")).first()[0]
    for row in records.readable_trace(traced, shown).collect() if shown is not None else ():
        logger.info(row["text"])
    return traced


def fill_missing_ratings(games: DataFrame, path: str) -> DataFrame:
    """Find earlier ratings for games that lack one, and write the games with them filled in to ``path``."""
    games = written_copy(games, "curated-games")
    found = written_copy(rating_at_game(games), "ratings-at-games")
    ratings = found.select("record_id", "white_rating", "black_rating")
    filled = games.join(ratings, "record_id").withColumns({"White_Elo": F.col("white_rating"), "Black_Elo": F.col("black_rating")})
    store.write_games(filled.select(*games.columns), path)
    return found


def build_player_lookup(games: DataFrame, path: str) -> DataFrame:
    """Write the table for lookups by player, and return it as read back."""
    player_lookup.write_player_lookup(games, path)
    return player_lookup.read_player_lookup(games.sparkSession, path)
